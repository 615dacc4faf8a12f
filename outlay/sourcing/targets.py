"""Track the monthly targets of the programme to centralise purchasing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from outlay import policy
from outlay.functions.dates import date_to_period
from outlay.staging.invoices import IS_VALID_SPEND


def roadmap_target_tracking(
    invoices: DataFrame, agreements: DataFrame, verdicts: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count suppliers, active agreements, approvals and critical alerts for each month with spend.

    The targets are 30% fewer active suppliers year over year, every large purchase preauthorized,
    and no critical alerts. `verdicts` is the output of `preauthorization_compliance`.
    """
    supplier_counts = (
        invoices.filter(IS_VALID_SPEND)
        .groupBy("periodo")
        .agg(
            expr(
                "count(DISTINCT IF(fk_valido, id_proveedor, NULL)) AS active_suppliers"
            )
        )
    )
    # Count agreements active at month end: +1 in the start month, -1 in the month of valid_to + 1.
    agreement_deltas = (
        agreements.selectExpr(
            "stack(2, valid_from, 1, valid_to + 1, -1) AS (day, change)"
        )
        .groupBy(date_to_period("day").alias("periodo"))
        .agg(F.sum("change").alias("change"))
    )
    approval_counts = verdicts.groupBy(date_to_period("fecha").alias("periodo")).agg(
        count("*").alias("large_purchases"),
        expr("count_if(verdict = 'OK') AS preauthorized"),
    )
    critical_alert_counts = (
        alerts.filter(col("severity") == policy.CRITICAL)
        .groupBy(date_to_period("anchor_date").alias("periodo"))
        .agg(count("*").alias("critical_alerts"))
    )
    monthly_metrics = reduce(
        lambda left, right: left.join(right, "periodo", "full"),
        (supplier_counts, agreement_deltas, approval_counts, critical_alert_counts),
    ).fillna(0, ["change", "large_purchases", "preauthorized", "critical_alerts"])

    period_window = Window.orderBy("periodo")
    prior_year_suppliers = F.max("active_suppliers").over(
        period_window.rangeBetween(-100, -100)
    )
    return (
        monthly_metrics.withColumn("suppliers_year_before", prior_year_suppliers)
        .withColumn("agreements_in_force", F.sum("change").over(period_window))
        .filter("active_suppliers IS NOT NULL")
        .selectExpr(
            "periodo",
            "active_suppliers",
            "suppliers_year_before",
            f"""100 * active_suppliers <= {policy.SUPPLIER_TARGET_PERCENT} * suppliers_year_before
                AS supplier_target_met""",
            "agreements_in_force",
            "large_purchases",
            "preauthorized",
            "preauthorized = large_purchases AS preauthorization_target_met",
            "critical_alerts",
            "critical_alerts = 0 AS alert_target_met",
        )
    )
