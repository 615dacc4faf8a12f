"""Detect purchases split across invoices to stay under the direct-purchase limit.

An alert is raised when a supplier bills an area more than the limit within a trailing window of
days. Invoices with the same date share a window, so they are pre-aggregated by day and the window
slides over the daily totals. This limits each supplier and area to one row per day, regardless of
invoice volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    expr,
    inline,
    lag,
    lit,
    unix_date,
    when,
    xxhash64,
)

from outlay import policy
from outlay.functions.numbers import TOTAL, ratio
from outlay.functions.tiers import assign_tier
from outlay.marts.fact import join_supplier_attributes
from outlay.operators.joins import lookup
from outlay.operators.sieve import split_by_bloom_filter
from outlay.sources.scratch import materialize
from outlay.staging.invoices import IS_AUDITABLE, IS_VALID_SPEND

SUPPLIER_AREA_KEYS = ("id_proveedor", "area_interna")


def filter_auditable_invoices(
    invoices: DataFrame, gate: str = IS_AUDITABLE
) -> DataFrame:
    """Return staged invoices that satisfy the `gate` predicate and have a non-null area."""
    return invoices.filter(f"{gate} AND area_interna IS NOT NULL").selectExpr(
        "id_factura", *SUPPLIER_AREA_KEYS, "fecha_parsed AS fecha", "monto_usd"
    )


def prefilter_alert_candidates(
    auditable_invoices: DataFrame,
    limit_usd: int = policy.DIRECT_PURCHASE_LIMIT_USD,
    window_days: int = policy.SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Use a Bloom filter to drop most invoices that are not in any window above the limit.

    Dates are grouped into overlapping buckets so that every window fits entirely in one bucket.
    Because amounts are positive, a bucket within the limit cannot contain an alert, and dropping
    invoices cannot create one.
    """
    bucket_days = 2 * window_days
    first_bucket, last_bucket = (
        f"(unix_date(fecha) + {offset}) div {bucket_days}"
        for offset in (0, window_days - 1)
    )
    buckets_over_limit = (
        auditable_invoices.withColumn(
            "stretch", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
        )
        .groupBy(xxhash64(*SUPPLIER_AREA_KEYS, "stretch"))
        .agg(expr("sum(double(ceil(monto_usd))) AS at_most_usd"))
        .filter(col("at_most_usd") > limit_usd)
        .drop("at_most_usd")
    )
    key_hashes = (
        xxhash64(*SUPPLIER_AREA_KEYS, expr(bucket))
        for bucket in (first_bucket, last_bucket)
    )
    candidates, _ = split_by_bloom_filter(
        auditable_invoices, *((key_hash, buckets_over_limit) for key_hash in key_hashes)
    )
    return materialize(candidates)


def daily_totals(
    rows: DataFrame, keys: Sequence[str], amount_col: str = "monto_usd"
) -> DataFrame:
    """Compute the row count and the sum and maximum of `amount_col` per key and `fecha`."""
    return rows.groupBy(*keys, "fecha").agg(
        count("*").alias("day_count"),
        F.sum(amount_col).alias("day_usd"),
        F.max(amount_col).alias("day_largest_usd"),
    )


def trailing_days_window(keys: Sequence[str], days: int) -> WindowSpec:
    """Return a range window of `days` calendar days ending at the current row's `day_number`."""
    return Window.partitionBy(*keys).orderBy("day_number").rangeBetween(1 - days, 0)


def find_alert_windows(
    rows: DataFrame,
    keys: Sequence[str],
    amount_col: str = "monto_usd",
    *,
    limit_usd: int = policy.DIRECT_PURCHASE_LIMIT_USD,
    window_days: int = policy.SPLIT_WINDOW_DAYS,
) -> DataFrame:
    """Return one row per key and `fecha` whose trailing window total exceeds the limit."""
    windows = _with_window_totals(
        daily_totals(rows, keys, amount_col), keys, window_days
    )
    return windows.filter(col("window_total_usd") > limit_usd)


def severity(total_col: str) -> Column:
    """Return the alert severity tier for the window total in `total_col`."""
    return assign_tier(total_col, policy.SEVERITY_TIERS, policy.LOWEST_SEVERITY)


def split_purchase_alerts(
    invoices: DataFrame,
    suppliers: DataFrame,
    *,
    limit_usd: int = policy.DIRECT_PURCHASE_LIMIT_USD,
    window_days: int = policy.SPLIT_WINDOW_DAYS,
    in_passes: bool = False,
) -> DataFrame:
    """Return one alert for each invoice (the anchor) whose trailing window exceeds the limit.

    A single invoice above the limit also raises an alert, identifiable by `window_invoice_count`.
    With `in_passes`, `prefilter_alert_candidates` runs first so only candidates are shuffled.
    """
    # Unknown suppliers are dropped later, when the few alert windows are joined to the dimension.
    anchors = filter_auditable_invoices(invoices, gate=IS_VALID_SPEND)
    if in_passes:
        anchors = prefilter_alert_candidates(anchors, limit_usd, window_days)
    windows = find_alert_windows(
        anchors, SUPPLIER_AREA_KEYS, limit_usd=limit_usd, window_days=window_days
    )
    enriched_windows = join_supplier_attributes(
        windows, suppliers, "supplier_name", "category", how="inner"
    )
    alerts = lookup(
        anchors, enriched_windows, [*SUPPLIER_AREA_KEYS, "fecha"], "inner"
    ).selectExpr(
        "md5(concat(id_factura, string(window_start), string(fecha))) AS alert_id",
        "id_factura AS anchor_invoice",
        "id_proveedor",
        "supplier_name",
        "area_interna",
        "category",
        "fecha AS anchor_date",
        "window_start",
        "fecha AS window_end",
        "window_invoice_count",
        "window_total_usd",
        "monto_usd AS anchor_amount_usd",
        f"cast(window_total_usd - {limit_usd} AS {TOTAL}) AS excedente_usd",
        f"cast(window_total_usd / {limit_usd} AS decimal(28,2)) AS bypass_ratio",
    )
    return alerts.withColumn("severity", severity("window_total_usd"))


def find_split_purchase_members(
    invoices: DataFrame, *, in_passes: bool = False
) -> DataFrame:
    """Return one row per alert window and invoice. An invoice is in at most seven windows."""
    candidates = filter_auditable_invoices(invoices)
    if in_passes:
        candidates = prefilter_alert_candidates(candidates)
    exploded_windows = find_alert_windows(candidates, SUPPLIER_AREA_KEYS).selectExpr(
        *SUPPLIER_AREA_KEYS,
        """struct(fecha AS window_end, window_start, day_count AS alert_count, window_total_usd)
           AS alerted""",
        "explode(sequence(unix_date(window_start), day_number)) AS day_number",
    )
    windows_by_day = exploded_windows.groupBy(
        *SUPPLIER_AREA_KEYS, date_from_unix_date("day_number").alias("fecha")
    ).agg(collect_list("alerted").alias("windows"))
    return lookup(
        candidates, windows_by_day, [*SUPPLIER_AREA_KEYS, "fecha"], "inner"
    ).select(*SUPPLIER_AREA_KEYS, inline("windows"), "id_factura", "fecha", "monto_usd")


def split_purchase_evidence(
    invoices: DataFrame, *, in_passes: bool = False
) -> DataFrame:
    """Return one row per alert window with a sorted array of all its invoices.

    Each array holds a week of invoices for one supplier and area. If that is too large for a row,
    use `find_split_purchase_members`, which returns the same data flattened.
    """
    sorted_invoices = "sort_array(collect_list(struct(fecha, id_factura, monto_usd)))"
    invoice_struct = "struct(m.id_factura AS fac, m.fecha AS dt, m.monto_usd AS amt)"
    return (
        find_split_purchase_members(invoices, in_passes=in_passes)
        .groupBy(
            *SUPPLIER_AREA_KEYS,
            "window_end",
            "window_start",
            "alert_count",
            "window_total_usd",
        )
        .agg(
            expr(
                f"transform({sorted_invoices}, m -> {invoice_struct}) AS window_facturas"
            )
        )
    )


def split_purchase_summary(alerts: DataFrame) -> DataFrame:
    """Summarize alerts by severity, area and category. Invoices are counted once per window."""
    return alerts.groupBy("severity", "area_interna", "category").agg(
        count("*").alias("alert_count"),
        count_distinct("id_proveedor").alias("suppliers_involved"),
        F.sum("window_total_usd").alias("total_alerted_usd"),
        F.sum("excedente_usd").alias("total_excedente_usd"),
        ratio(F.sum("bypass_ratio"), count("*")).alias("avg_bypass_ratio"),
        F.max("anchor_date").alias("ultima_alerta"),
    )


def aggregate_alerts_by_supplier(invoices: DataFrame) -> DataFrame:
    """Aggregate alert counts and amounts per flagged supplier without building per-alert rows."""
    is_critical = severity("window_total_usd") == policy.CRITICAL
    return (
        find_alert_windows(filter_auditable_invoices(invoices), SUPPLIER_AREA_KEYS)
        .groupBy("id_proveedor")
        .agg(
            F.sum("day_count").alias("alert_count"),
            F.sum(when(is_critical, col("day_count")).otherwise(0)).alias(
                "critical_alerts"
            ),
            expr("sum(window_total_usd * day_count) AS total_alerted_usd"),
        )
    )


def build_split_purchase_episodes(invoices: DataFrame) -> DataFrame:
    """Merge alerts whose windows share an invoice into episodes, counting each invoice once."""
    day_window = Window.partitionBy(*SUPPLIER_AREA_KEYS).orderBy("day_number")
    daily_metrics = _with_window_totals(
        daily_totals(filter_auditable_invoices(invoices), SUPPLIER_AREA_KEYS),
        SUPPLIER_AREA_KEYS,
        policy.SPLIT_WINDOW_DAYS,
    ).withColumns(
        {
            "invoices_to_date": F.sum("day_count").over(day_window),
            "usd_to_date": F.sum("day_usd").over(day_window).cast(TOTAL),
        }
    )
    overlaps_previous = coalesce(
        lag("fecha").over(day_window) >= col("window_start"), lit(False)
    )
    # An episode includes every invoice in its date range, so each total is the running total
    # after its last window minus the running total before its first.
    episodes = (
        daily_metrics.filter(col("window_total_usd") > policy.DIRECT_PURCHASE_LIMIT_USD)
        .withColumn("opens", ~overlaps_previous)
        .withColumn("episode", count_if("opens").over(day_window))
        .groupBy(*SUPPLIER_AREA_KEYS, "episode")
        .agg(
            F.min("window_start").alias("episode_start"),
            F.max("fecha").alias("episode_end"),
            F.sum("day_count").alias("alert_count"),
            _running_total_delta("invoices_to_date", "window_invoice_count").alias(
                "invoice_count"
            ),
            _running_total_delta("usd_to_date", "window_total_usd")
            .cast(TOTAL)
            .alias("total_usd"),
            F.max("window_total_usd").alias("peak_window_usd"),
        )
    )
    return episodes.drop("episode").withColumn("severity", severity("peak_window_usd"))


def _running_total_delta(running_total_col: str, window_total_col: str) -> Column:
    return expr(
        f"max({running_total_col}) - min({running_total_col} - {window_total_col})"
    )


def _with_window_totals(
    daily_spend: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    window = trailing_days_window(keys, days)
    return daily_spend.withColumn("day_number", unix_date("fecha")).withColumns(
        {
            "window_start": F.min("fecha").over(window),
            "window_invoice_count": F.sum("day_count").over(window),
            "window_total_usd": F.sum("day_usd").over(window).cast(TOTAL),
        }
    )
