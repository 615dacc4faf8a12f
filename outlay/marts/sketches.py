"""Approximate distinct counts and percentiles using small, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from outlay.functions.dates import period_start
from outlay.functions.numbers import AMOUNT_TYPE
from outlay.marts.fact import join_supplier_attributes
from outlay.staging.invoices import IS_VALID_SPEND

# 2^14 HyperLogLog registers: at most 16 KiB per sketch, with a standard error of 0.8%.
SUPPLIER_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error of about 0.1%.
AMOUNT_SKETCH_SIZE = 4096
PERCENTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def monthly_supplier_sketches(invoices: DataFrame) -> DataFrame:
    """Compute the invoice count and a HyperLogLog sketch of supplier IDs per area and month."""
    # The sketch ignores empty strings, so add a prefix to ensure an empty ID is counted.
    prefixed_id = concat(lit("#"), "id_proveedor")
    return (
        invoices.filter(IS_VALID_SPEND)
        .groupBy("area_interna", "periodo")
        .agg(
            count("*").alias("invoice_count"),
            hll_sketch_agg(prefixed_id, SUPPLIER_SKETCH_BITS).alias("suppliers"),
        )
    )


def estimate_suppliers_by_calendar_span(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct suppliers per area by month, quarter and year, using only the sketches."""
    spans_df = sketches_df.withColumn(
        "grain", expr("explode(array('month', 'quarter', 'year'))")
    ).withColumn(
        "span_start", call_function("trunc", period_start("periodo"), col("grain"))
    )
    return _merge_sketches(spans_df, "area_interna", "grain", "span_start")


def estimate_suppliers_between(
    sketches_df: DataFrame, first_period: int, last_period: int
) -> DataFrame:
    """Estimate distinct suppliers per area over an inclusive range of months."""
    return _merge_sketches(
        sketches_df.filter(col("periodo").between(first_period, last_period)),
        "area_interna",
    )


def _merge_sketches(sketches_df: DataFrame, *group_cols: str) -> DataFrame:
    return sketches_df.groupBy(*group_cols).agg(
        F.sum("invoice_count").alias("invoice_count"),
        hll_sketch_estimate(hll_union_agg("suppliers")).alias("supplier_estimate"),
    )


def estimate_amount_percentiles(invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amounts per area and category.

    Amounts are scaled by 10,000 and sketched as integers, so each estimate is an actual invoice
    amount.
    """
    ranks_sql = ", ".join(f"{rank}D" for rank in PERCENTILES.values())
    sketch_sql = (
        f"kll_sketch_agg_bigint(bigint(monto_usd * 10000), {AMOUNT_SKETCH_SIZE})"
    )
    return (
        join_supplier_attributes(invoices.filter(IS_VALID_SPEND), suppliers, "category")
        .groupBy("area_interna", "category")
        .agg(
            count("*").alias("invoice_count"),
            expr(
                f"kll_sketch_get_quantile_bigint({sketch_sql}, array({ranks_sql})) AS units"
            ),
        )
        .withColumns(
            {
                name: expr(f"cast(units[{index}] * 0.0001BD AS {AMOUNT_TYPE})")
                for index, name in enumerate(PERCENTILES)
            }
        )
        .drop("units")
    )
