"""Supplier risk scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from outlay import policy
from outlay.audit.concentration import compute_area_concentration
from outlay.functions.numbers import ratio
from outlay.operators.joins import lookup

# Each signal is a weight out of 100 and an expression normalized to 0..1. Counts saturate, reaching
# half their weight at five alerts or two critical alerts. Null feasibility defaults to 0.5.
RISK_SIGNALS = (
    (30, "alert_count / (alert_count + 5)"),
    (20, "critical_alerts / (critical_alerts + 2)"),
    (25, "max_share"),
    (15, f"led_area_hhi / {policy.HHI_SCALE}"),
    (10, "1 - coalesce(double(factibilidad), 0.5D)"),
)


def score_supplier_risk(
    supplier_spend: DataFrame, alert_stats: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute a risk score from 0 to 100 for each supplier in `audited_supplier_spend`.

    `alert_stats` is the output of `aggregate_alerts_by_supplier`. Risk increases with the
    supplier's split-purchase alerts, its largest share of an area's spend and the HHI of areas
    where it ranks first. It decreases with the feasibility of re-sourcing its category.
    """
    area_metrics = compute_area_concentration(supplier_spend).selectExpr(
        "area_interna",
        "area_total_homogeneo",
        "hhi_score",
        "leader.id_proveedor AS leader",
    )
    exposure = (
        lookup(supplier_spend, area_metrics, ["area_interna"])
        .groupBy("id_proveedor", "category")
        .agg(
            F.max(ratio("spend_homogeneo", "area_total_homogeneo")).alias("max_share"),
            expr("max(IF(leader = id_proveedor, hhi_score, NULL)) AS led_area_hhi"),
        )
    )
    metric_cols = ["alert_count", "critical_alerts", "max_share", "led_area_hhi"]
    supplier_metrics = lookup(
        exposure.join(alert_stats, "id_proveedor", "left").fillna(0, metric_cols),
        categories.select("category", "factibilidad"),
        ["category"],
    )
    return supplier_metrics.select(
        "id_proveedor", *metric_cols, "factibilidad", risk_score()
    )


def risk_score() -> Column:
    """Return the weighted sum of `RISK_SIGNALS`, with each signal clamped to 0..1."""
    terms = (
        f"{weight} * least(greatest({signal}, 0D), 1D)"
        for weight, signal in RISK_SIGNALS
    )
    return expr(" + ".join(terms)).alias("risk_score")
