"""The five live tables. Each takes streaming DataFrames and stores its files under `folder`.

A stateful aggregation resolves the winning event per invoice and emits only the invoices present
in the micro-batch. These are checked by the same functions as in the batch jobs, and only the delta
is written. Results are independent of arrival order, batch boundaries, redelivery and restarts.

The state also tracks every month partition an invoice has belonged to, so a micro-batch reads only
the partitions of its own invoices, regardless of how much history is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
)

from outlay import policy
from outlay.audit.preauthorization import preauthorization_compliance, parse_decisions
from outlay.audit.split_purchases import split_purchase_alerts
from outlay.feed import events, refresh
from outlay.functions.dates import parse_dmy_date, date_to_period, utc_date
from outlay.functions.numbers import sum_of_totals
from outlay.functions.text import trim_text
from outlay.marts.currency import with_adjusted_amount
from outlay.operators.frames import union_all
from outlay.plans.catalog import ALERT_LAYOUT, INVOICE_LAYOUT
from outlay.sources.store import (
    MONTH_COLUMN,
    Layout,
    Month,
    StoredTable,
    collect_distinct_months,
)
from outlay.staging.invoices import IS_VALID_SPEND, flag_known_supplier, parse_invoices
from outlay.streaming.changelog import ChangeLog
from outlay.streaming.runner import LiveTable, MicroBatch

_INGESTED_COLUMNS = (
    "id_proveedor",
    "monto_usd",
    "area_interna",
    "fecha_parsed",
    "articulos",
    "fk_valido",
)
_DAILY_COUNTS = {
    "event_count": "true",
    "missing_ids": "coalesce(id_factura, '') = ''",
    "unknown_suppliers": "NOT fk_valido",
    "bad_amounts": "NOT monto_positivo",
    "bad_dates": "NOT fecha_ok",
    "late_bookings": f"operacion = '{events.CREATED}' AND datediff(event_day, fecha_parsed) > 1",
}


def current_invoices(
    feed: DataFrame, suppliers: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain one typed row per invoice in the feed; cancelled ones keep only their counters."""
    invoices = _open_change_log(
        feed, f"{folder}/invoices", _build_monthly_layout("fecha_parsed")
    )

    def process_batch(batch: MicroBatch) -> None:
        changes = events.staged_changes(batch.rows, suppliers).selectExpr(
            "id_factura",
            "last_event",
            "event_count",
            "cancelled",
            *(f"IF(cancelled, NULL, {name}) AS {name}" for name in _INGESTED_COLUMNS),
        )
        invoices.upsert(
            changes,
            batch.rows.select("id_factura"),
            _collect_affected_months(batch, "months"),
        )

    unique_events = events.counting_events(feed).dropDuplicates(["id_evento"])
    updates = _resolve_invoice_events(unique_events, event_count=count("*"))
    return LiveTable(invoices, updates, process_batch, folder, every)


def split_alerts(
    feed: DataFrame, suppliers: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Raise, update and retract split-purchase alerts for the feed's active invoices."""
    invoices = _open_change_log(feed, f"{folder}/invoices", INVOICE_LAYOUT)
    alerts = _open_change_log(feed, f"{folder}/alerts", ALERT_LAYOUT)

    def process_batch(batch: MicroBatch) -> None:
        changes = batch.scratch.keep(events.staged_changes(batch.rows, suppliers))
        if not alerts.exists():
            invoices.create_like(events.live_invoices(changes))
            alerts.create_like(split_purchase_alerts(invoices.read(), suppliers))
        months = _collect_affected_months(batch, "months")
        refresh.revise_alerts(
            alerts, invoices, changes, suppliers, batch.scratch, months
        )
        refresh.merge_invoices(invoices, changes, months)

    return LiveTable(
        alerts,
        _resolve_invoice_events(events.counting_events(feed)),
        process_batch,
        folder,
        every,
    )


def monthly_spend(
    feed: DataFrame, time: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain nominal and adjusted spend by month and area for the feed's active invoices."""
    invoices = _open_change_log(feed, f"{folder}/invoices", Layout(by_month=True))
    spend = StoredTable(feed.sparkSession, f"{folder}/spend")

    def process_batch(batch: MicroBatch) -> None:
        inserts = (
            events.invoice_changes(batch.rows)
            .filter(f"NOT cancelled AND {IS_VALID_SPEND}")
            .select("id_factura", "periodo", "area_interna", "monto_usd")
        )
        invoices.create_like(inserts)
        retractions = invoices.matching(
            batch.rows.select("id_factura"), _collect_affected_months(batch, "months")
        )
        # Write totals first: once the invoices are updated, a replay cannot see their old values.
        if not spend.written_by(batch.run_id):
            contributions = [
                _compute_monthly_deltas(inserts, 1),
                _compute_monthly_deltas(retractions, -1),
            ]
            if spend.exists():
                contributions.append(spend.read().drop("homogeneous_usd_spend"))
            spend.replace(
                _aggregate_monthly_totals(union_all(contributions), time), batch.run_id
            )
        invoices.exchange(retractions, inserts)

    return LiveTable(
        spend,
        _resolve_invoice_events(events.counting_events(feed)),
        process_batch,
        folder,
        every,
    )


def quality_monitor(
    feed: DataFrame, suppliers: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Count errors and late bookings in new and corrected invoices per UTC day, with an alarm."""
    daily_metrics = StoredTable(feed.sparkSession, f"{folder}/days")

    def process_batch(batch: MicroBatch) -> None:
        if daily_metrics.written_by(batch.run_id):
            return
        trimmed_df = trim_text(batch.rows)
        counts = (
            flag_known_supplier(
                parse_invoices(trimmed_df),
                events.cited_suppliers(suppliers, trimmed_df),
            )
            .withColumn("event_day", utc_date("emitido_ts"))
            .groupBy("event_day")
            .agg(
                *(
                    expr(f"count_if({predicate}) AS {name}")
                    for name, predicate in _DAILY_COUNTS.items()
                )
            )
        )
        if daily_metrics.exists():
            counts = counts.unionByName(daily_metrics.read().drop("alarm"))
        totals = counts.groupBy("event_day").sum(*_DAILY_COUNTS).toDF(*counts.columns)
        alarm_expr = "missing_ids + unknown_suppliers + bad_dates > 0 AS alarm"
        daily_metrics.replace(totals.selectExpr("*", alarm_expr), batch.run_id)

    bookings = feed.filter(col("operacion").isin(events.CREATED, events.CORRECTED))
    updates = bookings.drop("area_interna", "articulos").dropDuplicates(["id_evento"])
    return LiveTable(daily_metrics, updates, process_batch, folder, every)


def preauthorization(
    feed: DataFrame, raw_decisions: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Maintain approval verdicts for active invoices above the limit, in any arrival order."""
    decisions = _open_change_log(
        feed, f"{folder}/decisions", _build_monthly_layout("decided_on")
    )
    verdicts = _open_change_log(
        feed, f"{folder}/verdicts", _build_monthly_layout("fecha")
    )

    def process_batch(batch: MicroBatch) -> None:
        batch_decisions = batch.rows.filter("decision IS NOT NULL").select(
            "id_factura", "decided_on", "decision", "decision.id_autorizacion"
        )
        decision_months = _collect_affected_months(batch, "decision_months")
        decision_ids = batch_decisions.select("id_autorizacion").distinct()
        decisions.upsert(batch_decisions.distinct(), decision_ids, decision_months)
        affected_invoices = batch.rows.filter("operacion IS NOT NULL")
        new_verdicts = preauthorization_compliance(
            events.invoice_changes(affected_invoices).filter("NOT cancelled"),
            decisions.matching(affected_invoices.select("id_factura"), decision_months),
        )
        verdicts.upsert(
            new_verdicts,
            affected_invoices.select("id_factura"),
            _collect_affected_months(batch, "months"),
        )

    # Route decisions through the stateful aggregation so it re-emits their invoice's winning event.
    parsed_decisions = parse_decisions(raw_decisions)
    combined_events = events.counting_events(feed).unionByName(
        parsed_decisions.select("id_factura", "decided_on"), allowMissingColumns=True
    )
    invoices = _resolve_invoice_events(
        combined_events, decision_months=_collect_event_periods("decided_on")
    )
    updates = invoices.unionByName(parsed_decisions, allowMissingColumns=True)
    return LiveTable(verdicts, updates, process_batch, folder, every)


def _resolve_invoice_events(events_df: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the winning event per invoice, with the `months` of all its events."""
    invoice_date = when(col("operacion") != events.CANCELLED, parse_dmy_date("fecha"))
    dated_events = events_df.withColumn("day", invoice_date)
    return events.deciding_events(
        dated_events, months=_collect_event_periods("day"), **extra_aggs
    ).drop("day")


def _collect_event_periods(date_column: str) -> Column:
    """Aggregate the distinct periods of `date_column`, using 0 for null dates."""
    return collect_set(coalesce(date_to_period(date_column), lit(0)))


def _collect_affected_months(batch: MicroBatch, months_column: str) -> list[Month]:
    months_df = batch.rows.select(explode(months_column).alias(MONTH_COLUMN))
    return [month or None for month in collect_distinct_months(months_df)]


def _compute_monthly_deltas(invoices: DataFrame, sign: int) -> DataFrame:
    """Return each invoice's contribution to its monthly totals, negated when `sign` is -1."""
    return invoices.selectExpr(
        "periodo",
        "area_interna",
        f"{sign} AS invoice_count",
        f"IF(monto_usd > {policy.DIRECT_PURCHASE_LIMIT_USD}, {sign}, 0) AS invoices_above_15k",
        f"{sign} * monto_usd AS raw_usd_spend",
    )


def _aggregate_monthly_totals(contributions: DataFrame, time: DataFrame) -> DataFrame:
    """Sum the exact values, then recompute adjusted spend from the sum to avoid rounding drift."""
    totals = contributions.groupBy("periodo", "area_interna").agg(
        F.sum("invoice_count").alias("invoice_count"),
        F.sum("invoices_above_15k").alias("invoices_above_15k"),
        sum_of_totals("raw_usd_spend").alias("monto_usd"),
    )
    return with_adjusted_amount(totals.filter("invoice_count > 0"), time).selectExpr(
        "periodo",
        "area_interna",
        "invoice_count",
        "invoices_above_15k",
        "monto_usd AS raw_usd_spend",
        "monto_homogeneo_usd AS homogeneous_usd_spend",
    )


def _build_monthly_layout(date_column: str) -> Layout:
    return Layout(by_month=True, month_from=date_column)


def _open_change_log(feed: DataFrame, path: str, layout: Layout) -> ChangeLog:
    return ChangeLog(StoredTable(feed.sparkSession, path, layout))
