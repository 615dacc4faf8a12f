"""Prioritise categories for framework agreements and project their savings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    expr,
    when,
    zeroifnull,
)

from outlay import policy
from outlay.functions.numbers import ratio, sum_of_totals
from outlay.staging.invoices import IS_VALID_SPEND

IS_TOP_CANDIDATE = f"candidacy_status = '{policy.TOP_CANDIDATE}'"
BASE_SAVING_RATE = "(kpi_min + kpi_max) / 2"

_SAVINGS_PROJECTION_COLUMNS = (
    "factibilidad",
    "factibilidad_tier",
    "kpi_min",
    "kpi_max",
)
_SAVING_RATES = {
    "min_savings_usd": "kpi_min",
    "base_savings_usd": BASE_SAVING_RATE,
    "max_savings_usd": "kpi_max",
}
_METRIC_BY_SCORE = {
    "freq_score": "invoice_count",
    "dispersion_score": "distinct_suppliers",
    "savings_score": "base_savings_usd",
}


def sourcing_candidates(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank categories by purchase frequency, supplier dispersion and projected savings.

    Each metric is normalized by its maximum across categories. Categories with too few suppliers
    to be worth consolidating are ranked but never prioritised.
    """
    projected_savings = (
        _aggregate_category_spend(fact)
        .join(
            categories.select("category", *_SAVINGS_PROJECTION_COLUMNS),
            "category",
            "left",
        )
        .withColumns(
            {
                name: expr(f"round(total_homogeneo * factibilidad * ({rate}))")
                for name, rate in _SAVING_RATES.items()
            }
        )
    )
    # There is only one row per category from here on, so unpartitioned windows are cheap.
    scores = {
        score: ratio(metric, F.max(metric).over(Window.partitionBy()))
        for score, metric in _METRIC_BY_SCORE.items()
    }
    return (
        projected_savings.withColumns(scores)
        .withColumn("composite", _compute_composite_score())
        .withColumns(
            {
                "candidate_rank": dense_rank().over(Window.orderBy(desc("composite"))),
                "eligible": col("distinct_suppliers")
                > policy.FRAGMENTATION_SUPPLIER_THRESHOLD,
            }
        )
        .withColumn("candidacy_status", _classify_candidacy())
        .selectExpr(
            "category",
            "candidate_rank",
            "candidacy_status",
            "invoice_count",
            "distinct_suppliers",
            "distinct_areas",
            "eligible",
            "total_usd",
            "total_homogeneo",
            "avg_invoice_homogeneo",
            "max_invoice_usd",
            "facturas_sobre_umbral",
            *_SAVINGS_PROJECTION_COLUMNS,
            *_SAVING_RATES,
            *_METRIC_BY_SCORE,
            "round(composite, 4) AS composite_score",
        )
    )


def executive_savings_summary(candidates: DataFrame) -> DataFrame:
    """Return one row with addressable spend and the top candidates' spend and savings range."""

    def sum_for_top_candidates(column: str) -> str:
        return f"sum(IF({IS_TOP_CANDIDATE}, {column}, 0))"

    return candidates.selectExpr(
        "count(category) AS total_categories",
        f"count_if({IS_TOP_CANDIDATE}) AS top_candidates",
        "sum(total_homogeneo) AS total_addressable_spend",
        f"{sum_for_top_candidates('total_homogeneo')} AS candidate_spend",
        f"{sum_for_top_candidates('min_savings_usd')} AS total_min_savings",
        f"{sum_for_top_candidates('base_savings_usd')} AS total_base_savings",
        f"{sum_for_top_candidates('max_savings_usd')} AS total_max_savings",
    )


def _aggregate_category_spend(fact: DataFrame) -> DataFrame:
    # Two distinct counts make Spark triple the input rows, so pre-aggregate by supplier and area.
    supplier_area_spend = (
        fact.filter(IS_VALID_SPEND)
        .groupBy("category", "id_proveedor", "area_interna")
        .agg(
            count("*").alias("invoices"),
            F.sum("monto_usd").alias("nominal"),
            count("monto_homogeneo_usd").alias("adjusted_invoices"),
            F.sum("monto_homogeneo_usd").alias("adjusted"),
            F.max("monto_usd").alias("largest"),
            count_if(col("monto_usd") > policy.DIRECT_PURCHASE_LIMIT_USD).alias(
                "large"
            ),
        )
    )
    return supplier_area_spend.groupBy("category").agg(
        F.sum("invoices").alias("invoice_count"),
        count_distinct("id_proveedor").alias("distinct_suppliers"),
        count_distinct("area_interna").alias("distinct_areas"),
        sum_of_totals("nominal").alias("total_usd"),
        F.sum("adjusted").alias("total_homogeneo"),
        ratio(F.sum("adjusted"), F.sum("adjusted_invoices")).alias(
            "avg_invoice_homogeneo"
        ),
        F.max("largest").alias("max_invoice_usd"),
        F.sum("large").alias("facturas_sobre_umbral"),
    )


def _compute_composite_score() -> Column:
    """Return the weighted sum of the scores, treating a missing savings score as 0."""
    weights = policy.CANDIDATE_WEIGHTS
    return (
        weights["freq_score"] * col("freq_score")
        + weights["dispersion_score"] * col("dispersion_score")
        + weights["savings_score"] * zeroifnull("savings_score")
    )


def _classify_candidacy() -> Column:
    rank = when(col("eligible"), col("candidate_rank"))
    return (
        when(rank <= policy.TOP_CANDIDATE_RANKS, policy.TOP_CANDIDATE)
        .when(rank <= policy.SECONDARY_CANDIDATE_RANKS, policy.SECONDARY_CANDIDATE)
        .otherwise(policy.NOT_A_CANDIDATE)
    )
