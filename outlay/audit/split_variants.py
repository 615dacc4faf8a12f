"""Variants of the split-purchase rule with different grains and parameters."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, date_add, expr, unix_date

from outlay import policy
from outlay.audit.identity import find_shared_tax_numbers
from outlay.audit.split_purchases import (
    SUPPLIER_AREA_KEYS,
    find_alert_windows,
    filter_auditable_invoices,
    daily_totals,
    severity,
    trailing_days_window,
)
from outlay.functions.numbers import sum_of_totals
from outlay.operators.joins import lookup
from outlay.sourcing.items import IS_VALID_PURCHASE
from outlay.staging.invoices import IS_VALID_SPEND

SENSITIVITY_WINDOW_DAYS = (3, 7, 14, 30)
SENSITIVITY_LIMITS_USD = (10_000, 15_000, 30_000)


def find_split_alerts_by_item(items: DataFrame) -> DataFrame:
    """Find windows in which a supplier billed an area above the limit for a single item."""
    keys = (*SUPPLIER_AREA_KEYS, "sku")
    auditable_items = items.filter(f"{IS_VALID_PURCHASE} AND area_interna IS NOT NULL")
    return find_alert_windows(auditable_items, keys, "item_usd").select(
        *keys,
        col("fecha").alias("window_end"),
        "window_start",
        "window_invoice_count",
        "window_total_usd",
        severity("window_total_usd").alias("severity"),
    )


def split_alerts_by_tax_id(invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Find windows in which supplier ids sharing a tax number together exceed the limit.

    `missed_by_supplier_rule` flags windows where no single supplier id exceeds it.
    """
    limit = policy.DIRECT_PURCHASE_LIMIT_USD
    valid_invoices = filter_auditable_invoices(invoices, gate=IS_VALID_SPEND)
    shared_tax_invoices = lookup(
        valid_invoices, find_shared_tax_numbers(suppliers), ["id_proveedor"], "inner"
    )
    daily_spend = daily_totals(shared_tax_invoices, ["tax_number", *SUPPLIER_AREA_KEYS])
    # Explode each supplier's daily total into every trailing window that contains that day.
    supplier_windows = (
        daily_spend.withColumn(
            "age", expr(f"explode(sequence(0, {policy.SPLIT_WINDOW_DAYS - 1}))")
        )
        .groupBy(
            "tax_number",
            *SUPPLIER_AREA_KEYS,
            date_add("fecha", "age").alias("window_end"),
        )
        .agg(
            F.min("age").alias("age"),
            F.sum("day_count").alias("invoices"),
            sum_of_totals("day_usd").alias("usd"),
        )
    )
    return (
        supplier_windows.groupBy("tax_number", "area_interna", "window_end")
        .agg(
            F.min("age").alias("age"),
            F.sum("invoices").alias("window_invoice_count"),
            count("*").alias("supplier_count"),
            sum_of_totals("usd").alias("window_total_usd"),
            F.max("usd").alias("largest_supplier_usd"),
        )
        .filter(f"age = 0 AND supplier_count > 1 AND window_total_usd > {limit}")
        .withColumn("missed_by_supplier_rule", col("largest_supplier_usd") <= limit)
        .drop("age")
    )


def compute_split_rule_sensitivity(
    invoices: DataFrame,
    window_days: Sequence[int] = SENSITIVITY_WINDOW_DAYS,
    limits_usd: Sequence[int] = SENSITIVITY_LIMITS_USD,
) -> DataFrame:
    """Count alerts for each window length and limit, sorting the daily totals only once.

    A true split is an alert whose window contains no individual invoice above the limit.
    """
    window_cols = {}
    for days in window_days:
        window_cols[f"total_{days}"] = F.sum("day_usd").over(
            trailing_days_window(SUPPLIER_AREA_KEYS, days)
        )
        window_cols[f"largest_{days}"] = F.max("day_largest_usd").over(
            trailing_days_window(SUPPLIER_AREA_KEYS, days)
        )
    rules = list(product(window_days, limits_usd))
    stack_args = ", ".join(
        f"{days}, {limit}L, total_{days}, largest_{days}" for days, limit in rules
    )
    alert_counts = (
        daily_totals(filter_auditable_invoices(invoices), SUPPLIER_AREA_KEYS)
        .withColumn("day_number", unix_date("fecha"))
        .withColumns(window_cols)
        .filter(f"total_{max(window_days)} > {min(limits_usd)}")
        .selectExpr(
            "id_proveedor",
            "day_count",
            f"stack({len(rules)}, {stack_args}) AS (window_days, limit_usd, total, largest)",
        )
        .filter("total > limit_usd")
        .groupBy("window_days", "limit_usd")
        .agg(
            F.sum("day_count").alias("alert_count"),
            expr("sum(IF(largest <= limit_usd, day_count, 0)) AS true_split_count"),
            count_distinct("id_proveedor").alias("supplier_count"),
        )
    )
    values_sql = ", ".join(f"({days}, {limit}L)" for days, limit in rules)
    rule_grid = invoices.sparkSession.sql(
        f"VALUES {values_sql} AS rules(window_days, limit_usd)"
    )
    return rule_grid.join(alert_counts, ["window_days", "limit_usd"], "left").fillna(0)
