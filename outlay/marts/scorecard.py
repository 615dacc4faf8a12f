"""Headline metrics for the executive dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from outlay.sourcing.candidates import executive_savings_summary
from outlay.staging.invoices import IS_VALID_SPEND


def build_executive_scorecard(
    fact_df: DataFrame, alerts_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Summarize spend, inflation gap, alerts, savings and the top sourcing candidate in one row.

    `alerts_df` is the output of `aggregate_alerts_by_supplier`.
    """
    spend_df = fact_df.filter(IS_VALID_SPEND).agg(
        count("*").alias("invoice_count"),
        expr("count(DISTINCT IF(fk_valido, id_proveedor, NULL)) AS active_suppliers"),
        F.sum("monto_usd").alias("raw_usd_spend"),
        F.sum("monto_homogeneo_usd").alias("homogeneous_usd_spend"),
    )
    compliance_df = alerts_df.selectExpr(
        "coalesce(sum(alert_count), 0) AS alert_count",
        "coalesce(sum(critical_alerts), 0) AS critical_alerts",
        "sum(total_alerted_usd) AS total_alerted_usd",
    )
    top_candidate_df = candidates_df.filter("eligible").selectExpr(
        """min_by(struct(category AS top_category, distinct_suppliers AS top_category_suppliers),
                  struct(candidate_rank, category IS NULL, category))"""
    )
    subqueries = {
        "compliance": _to_scalar_subquery(compliance_df),
        "best": top_candidate_df.scalar(),
        "savings": _to_scalar_subquery(
            executive_savings_summary(candidates_df).select("total_base_savings")
        ),
    }
    return spend_df.withColumns(subqueries).selectExpr(
        *spend_df.columns,
        "round(homogeneous_usd_spend - raw_usd_spend, 2) AS inflation_gap_usd",
        *(f"{name}.*" for name in subqueries),
    )


def _to_scalar_subquery(df: DataFrame) -> Column:
    return df.select(struct(*df.columns)).scalar()
