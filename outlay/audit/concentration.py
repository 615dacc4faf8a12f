"""Supplier concentration and repeat favoritism metrics by area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    least,
    lit,
    row_number,
    when,
)

from outlay import policy
from outlay.functions.dates import (
    period_to_bitmap_position,
    period_to_month_index,
    month_index_to_period,
)
from outlay.functions.numbers import ratio, sum_of_totals
from outlay.functions.tiers import assign_tier
from outlay.operators.joins import lookup
from outlay.operators.ordered import with_running_totals
from outlay.staging.invoices import IS_AUDITABLE

TOP_SUPPLIERS = 5
TRAILING_MONTHS = 12

_AREA_SUPPLIER_KEYS = ("area_interna", "id_proveedor", "supplier_name", "category")
_SQUARED_SPEND = "spend_homogeneo * spend_homogeneo"


def spend_sort_order() -> list[Column]:
    """Return sort keys for descending spend, rounded to cents so float error can't affect ranks."""
    return [F.round("spend_homogeneo", 2).desc_nulls_last(), col("id_proveedor")]


def audited_supplier_spend(fact: DataFrame) -> DataFrame:
    """Aggregate spend, invoice count and active months by area and known supplier."""
    bitmap_bucket, month_bit = period_to_bitmap_position("periodo")
    return (
        fact.filter(f"{IS_AUDITABLE} AND area_interna IS NOT NULL")
        .groupBy(*_AREA_SUPPLIER_KEYS, bitmap_bucket)
        .agg(
            F.sum("monto_homogeneo_usd").alias("adjusted"),
            F.sum("monto_usd").alias("nominal"),
            count("*").alias("invoices"),
            bit_or(month_bit).alias("months"),
        )
        .groupBy(*_AREA_SUPPLIER_KEYS)
        .agg(
            F.sum("adjusted").alias("spend_homogeneo"),
            sum_of_totals("nominal").alias("spend_usd"),
            F.sum("invoices").alias("invoice_count"),
            F.sum(bit_count("months")).alias("periodos_activos"),
        )
    )


def concentration_by_area(fact: DataFrame) -> DataFrame:
    """Compute each supplier's spend share and rank per area, and flag dominant top suppliers."""
    ranked = with_running_totals(
        audited_supplier_spend(fact),
        ["area_interna"],
        spend_sort_order(),
        {"rank_area": lit(1)},
    )
    area_totals = ranked.groupBy("area_interna").agg(
        F.sum("spend_homogeneo").alias("area_total_homogeneo"),
        sum_of_totals("spend_usd").alias("area_total_usd"),
        F.sum("invoice_count").alias("area_invoices"),
        count("*").alias("area_supplier_count"),
    )
    shares = lookup(ranked, area_totals, ["area_interna"]).withColumns(
        {
            "share_homogeneo": ratio("spend_homogeneo", "area_total_homogeneo"),
            "share_usd": ratio("spend_usd", "area_total_usd"),
        }
    )
    return shares.selectExpr(
        "* EXCEPT (rank_area)",
        "rank_area",
        f"share_homogeneo * share_homogeneo * {policy.HHI_SCALE} AS hhi_comp",
        "rank_area = 1 AS is_top1",
        f"rank_area <= {TOP_SUPPLIERS} AS is_top5",
        *(
            f"rank_area = 1 AND share_homogeneo > {threshold}D AS {flag}"
            for flag, threshold in policy.LEADER_SHARE_FLAGS.items()
        ),
    )


def compute_area_concentration(supplier_spend: DataFrame) -> DataFrame:
    """Compute total spend, supplier count, HHI, top supplier and top-five spend per area.

    Only the top five need ranking, which Spark does with a bounded top-k before the shuffle.
    """
    area_metrics = supplier_spend.groupBy("area_interna").agg(
        F.sum("spend_homogeneo").alias("area_total_homogeneo"),
        count("*").alias("supplier_count"),
        _hhi_score().alias("hhi_score"),
    )
    rank = row_number().over(
        Window.partitionBy("area_interna").orderBy(*spend_sort_order())
    )
    top_suppliers = (
        supplier_spend.withColumn("rank", rank)
        .filter(f"rank <= {TOP_SUPPLIERS}")
        .groupBy("area_interna")
        .agg(
            expr(
                "min_by(struct(id_proveedor, supplier_name, spend_homogeneo), rank) AS leader"
            ),
            F.sum("spend_homogeneo").alias("top5_spend"),
        )
    )
    return area_metrics.join(top_suppliers, "area_interna")


def hhi_by_area(supplier_spend: DataFrame) -> DataFrame:
    """Compute each area's Herfindahl-Hirschman index (HHI), top-supplier metrics and risk label.

    Accepts the output of either `audited_supplier_spend` or `concentration_by_area`.
    """
    # Suppliers outside the top five contribute 0, so if any exist an all-null sum becomes 0.
    top5_default = when(col("supplier_count") > TOP_SUPPLIERS, 0.0)
    return compute_area_concentration(supplier_spend).select(
        "area_interna",
        "area_total_homogeneo",
        "supplier_count",
        "hhi_score",
        ratio("leader.spend_homogeneo", "area_total_homogeneo").alias("top1_share"),
        col("leader.supplier_name").alias("top1_supplier"),
        col("leader.spend_homogeneo").alias("top1_spend"),
        coalesce(ratio("top5_spend", "area_total_homogeneo"), top5_default).alias(
            "top5_share"
        ),
        coalesce("top5_spend", top5_default).alias("top5_spend"),
        _concentration_risk(),
        assign_tier("hhi_score", policy.HHI_LABEL_TIERS, policy.LOWEST_HHI_LABEL).alias(
            "hhi_label"
        ),
    )


def hhi_by_firm(supplier_spend: DataFrame, firms: DataFrame) -> DataFrame:
    """Compute each area's HHI at both the firm level and the supplier id level.

    A firm registered under multiple ids makes an area look more competitive than it is.
    """
    firm_spend = (
        lookup(supplier_spend, firms, ["id_proveedor"])
        .groupBy("area_interna", "group_id")
        .agg(
            count("*").alias("ids"),
            F.sum("spend_homogeneo").alias("spend_homogeneo"),
            expr(f"sum({_SQUARED_SPEND}) AS squared_by_id"),
        )
    )
    return (
        firm_spend.groupBy("area_interna")
        .agg(
            F.sum("ids").alias("supplier_count"),
            count("*").alias("firm_count"),
            _hhi_score("squared_by_id").alias("hhi_by_id"),
            _hhi_score().alias("hhi_score"),
            ratio(F.max("spend_homogeneo"), F.sum("spend_homogeneo")).alias(
                "top1_share"
            ),
        )
        .select("*", _concentration_risk())
    )


def compute_trailing_year_hhi(fact: DataFrame) -> DataFrame:
    """Compute each area's trailing 12-month HHI for every month in which it has spend."""
    monthly_spend = (
        fact.filter(
            f"{IS_AUDITABLE} AND area_interna IS NOT NULL AND monto_homogeneo_usd > 0"
        )
        .groupBy(
            "area_interna",
            "id_proveedor",
            period_to_month_index("periodo").alias("month"),
        )
        .agg(F.sum("monto_homogeneo_usd").alias("spend_homogeneo"))
    )
    # Sum each trailing window on the row of the area-supplier pair's last active month in it.
    # This avoids aggregation state per pair and window, and each pair has at most one row a month.
    month_window = Window.partitionBy("area_interna", "id_proveedor").orderBy("month")
    lags = range(1, TRAILING_MONTHS)
    months_to_next = lead("month").over(month_window) - col("month")
    lagged_terms = (
        f"IF(gap_{n} + age < {TRAILING_MONTHS}, spend_{n}, 0)" for n in lags
    )
    trailing_spend = (
        monthly_spend.select(
            "*",
            least(months_to_next, lit(TRAILING_MONTHS)).alias("windows"),
            *(
                (col("month") - lag("month", n).over(month_window)).alias(f"gap_{n}")
                for n in lags
            ),
            *(
                lag("spend_homogeneo", n).over(month_window).alias(f"spend_{n}")
                for n in lags
            ),
        )
        .withColumn("age", expr("explode(sequence(0, windows - 1))"))
        .select(
            "area_interna",
            "age",
            month_index_to_period("month + age").alias("periodo"),
            expr(f"spend_homogeneo + {' + '.join(lagged_terms)} AS spend_homogeneo"),
        )
    )
    return (
        trailing_spend.groupBy("area_interna", "periodo")
        .agg(
            F.min("age").alias("age"),
            count("*").alias("supplier_count"),
            F.sum("spend_homogeneo").alias("spend_homogeneo"),
            _hhi_score().alias("hhi_score"),
            ratio(F.max("spend_homogeneo"), F.sum("spend_homogeneo")).alias(
                "top1_share"
            ),
        )
        .filter("age = 0")
        .drop("age")
        .select("*", _concentration_risk())
    )


def repeat_favoritism(fact: DataFrame) -> DataFrame:
    """Find suppliers ranked first by spend in an area in multiple months, consecutive or not."""
    monthly_spend = (
        fact.filter(IS_AUDITABLE)
        .groupBy(*_AREA_SUPPLIER_KEYS, "periodo")
        .agg(F.sum("monto_homogeneo_usd").alias("spend_homogeneo"))
    )
    # With the rank = 1 filter, each task shuffles only one row per month and area.
    rank_window = Window.partitionBy("periodo", "area_interna").orderBy(
        *spend_sort_order()
    )
    severity = assign_tier(
        "periodos_como_top",
        policy.FAVORITISM_TIERS,
        policy.LOWEST_FAVORITISM,
        inclusive=True,
    )
    return (
        monthly_spend.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .groupBy(*_AREA_SUPPLIER_KEYS)
        .agg(
            count("*").alias("periodos_como_top"),
            F.sum("spend_homogeneo").alias("gasto_total_como_top"),
            F.min("periodo").alias("primer_periodo_top"),
            F.max("periodo").alias("ultimo_periodo_top"),
        )
        .filter(col("periodos_como_top") >= policy.FAVORITISM_MIN_MONTHS)
        .withColumn("favoritism_severity", severity)
    )


def _hhi_score(squared_spend: str = _SQUARED_SPEND) -> Column:
    """Compute the HHI as the sum of squares divided by the squared sum, which avoids a join."""
    hhi_expr = (
        f"try_divide(sum({squared_spend}), sum(spend_homogeneo) * sum(spend_homogeneo))"
    )
    return expr(f"bigint(round({policy.HHI_SCALE} * {hhi_expr}))")


def _concentration_risk() -> Column:
    risk = assign_tier("hhi_score", policy.HHI_RISK_TIERS, policy.LOWEST_HHI_RISK)
    return risk.alias("concentration_risk")
