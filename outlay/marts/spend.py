"""Spend aggregates for dashboards and management reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    expr,
    when,
)

from outlay import policy
from outlay.functions.dates import period_to_bitmap_position
from outlay.functions.numbers import ratio, sum_of_totals
from outlay.staging.invoices import IS_VALID_SPEND

BAND_WIDTH_USD = 1_000


def spend_by_category_period(fact: DataFrame) -> DataFrame:
    """Aggregate nominal and adjusted spend by category and month.

    Unknown suppliers have a null category.
    """
    return (
        fact.filter(IS_VALID_SPEND)
        .groupBy("category", "periodo", "year", "year_month_label", "quarter_label")
        .agg(
            count("*").alias("invoice_count"),
            count_distinct("id_proveedor").alias("supplier_count"),
            F.sum("monto_usd").alias("total_usd_nominal"),
            F.sum("monto_homogeneo_usd").alias("total_homogeneo_usd"),
        )
        .withColumn("avg_invoice_usd", ratio("total_usd_nominal", "invoice_count"))
    )


def spend_by_area_supplier(fact: DataFrame) -> DataFrame:
    """Aggregate spend, invoice date range and active months by buying area and supplier."""
    group_cols = ("area_interna", "id_proveedor", "supplier_name", "category")
    bitmap_bucket, month_bit = period_to_bitmap_position("periodo")
    return (
        fact.filter(IS_VALID_SPEND)
        .groupBy(*group_cols, bitmap_bucket)
        .agg(
            count("*").alias("invoices"),
            F.sum("monto_usd").alias("nominal"),
            F.sum("monto_homogeneo_usd").alias("adjusted"),
            F.min("fecha").alias("first_day"),
            F.max("fecha").alias("last_day"),
            bit_or(month_bit).alias("months"),
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("invoices").alias("invoice_count"),
            sum_of_totals("nominal").alias("total_usd_nominal"),
            F.sum("adjusted").alias("total_homogeneo_usd"),
            F.min("first_day").alias("primera_factura"),
            F.max("last_day").alias("ultima_factura"),
            F.sum(bit_count("months")).alias("periodos_activos"),
        )
    )


def executive_kpi_summary(fact: DataFrame) -> DataFrame:
    """Summarize monthly volumes, spend and purchases above the direct-purchase limit.

    Months missing from the price index have null labels and are grouped into a single row.
    """
    period_cols = ["year", "month_num", "year_month_label", "quarter_label"]
    over_limit_usd = when(
        col("monto_usd") > policy.DIRECT_PURCHASE_LIMIT_USD, col("monto_usd")
    )
    # Two distinct counts make Spark triple the input rows, so pre-aggregate by supplier and area.
    supplier_area_df = (
        fact.filter(IS_VALID_SPEND)
        .groupBy(*period_cols, "id_proveedor", "area_interna")
        .agg(
            count("*").alias("invoices"),
            F.sum("monto_usd").alias("nominal"),
            count("monto_homogeneo_usd").alias("adjusted_invoices"),
            F.sum("monto_homogeneo_usd").alias("adjusted"),
            count(over_limit_usd).alias("large_invoices"),
            F.sum(over_limit_usd).alias("large"),
        )
    )
    return supplier_area_df.groupBy(*period_cols).agg(
        F.sum("invoices").alias("invoice_count"),
        count_distinct("id_proveedor").alias("supplier_count"),
        count_distinct("area_interna").alias("area_count"),
        sum_of_totals("nominal").alias("raw_usd_spend"),
        F.sum("adjusted").alias("homogeneous_usd_spend"),
        ratio(F.sum("nominal"), F.sum("invoices")).alias("avg_invoice_usd"),
        ratio(F.sum("adjusted"), F.sum("adjusted_invoices")).alias(
            "avg_invoice_homogeneo_usd"
        ),
        F.sum("large_invoices").alias("invoices_above_15k"),
        sum_of_totals("large").alias("spend_above_15k_usd"),
    )


def compute_spend_year_over_year(fact: DataFrame) -> DataFrame:
    """Compare monthly spend by area and category with the same month of the prior year."""
    monthly_df = (
        fact.filter(IS_VALID_SPEND)
        .groupBy("area_interna", "category", "periodo")
        .agg(
            F.sum("monto_usd").alias("total_usd"),
            F.sum("monto_homogeneo_usd").alias("total_homogeneo"),
        )
    )
    # As YYYYMM numbers, periods a year apart differ by exactly 100.
    prior_year_window = (
        Window.partitionBy("area_interna", "category")
        .orderBy("periodo")
        .rangeBetween(-100, -100)
    )
    return monthly_df.withColumns(
        {
            "prior_usd": F.max("total_usd").over(prior_year_window),
            "prior_homogeneo": F.max("total_homogeneo").over(prior_year_window),
        }
    ).withColumns(
        {
            "nominal_ratio": ratio("total_usd", "prior_usd"),
            "real_ratio": ratio("total_homogeneo", "prior_homogeneo"),
        }
    )


def build_low_value_spend_profile(invoices_df: DataFrame) -> DataFrame:
    """Aggregate each area's invoices into USD 1,000 bands.

    The last band holds all invoices above the direct-purchase limit.
    """
    last_band = policy.DIRECT_PURCHASE_LIMIT_USD // BAND_WIDTH_USD + 1
    band = expr(
        f"int(least(ceil(double(monto_usd) / {BAND_WIDTH_USD}), {last_band})) AS band"
    )
    bands_df = (
        invoices_df.filter(IS_VALID_SPEND)
        .groupBy("area_interna", band)
        .agg(
            count("*").alias("invoice_count"),
            count_distinct("id_proveedor").alias("supplier_count"),
            F.sum("monto_usd").alias("total_usd"),
        )
    )
    area_window = Window.partitionBy("area_interna")
    area_total = F.sum("total_usd").over(area_window)
    return bands_df.withColumns(
        {
            "spend_share": ratio("total_usd", area_total),
            "cumulative_share": ratio(
                F.sum("total_usd").over(area_window.orderBy("band")), area_total
            ),
        }
    )
