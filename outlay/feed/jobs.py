"""Jobs that build and store a table from the sources, then apply the change feed to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.feed import events, refresh, trail
from outlay.plans.warehouse import Workspace
from outlay.sources.scratch import ScratchDir, materialize


def invoice_feed_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's new, corrected and cancelled invoices and return the staging table."""
    tables = Workspace(spark, data_dir)
    tables.publish("stage_invoices")
    invoices_table = tables.storage("stage_invoices")
    refresh.merge_invoices(invoices_table, _build_staged_changes(tables))
    return invoices_table.read()


def fact_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the fact table from the feed and report whether each month was rewritten."""
    tables = Workspace(spark, data_dir)
    tables.keep("stage_suppliers", "stage_invoices")
    before_df = tables.publish("fact_invoices")
    fact_table = tables.storage("fact_invoices")
    affected_periods = refresh.refresh_fact(
        fact_table,
        _build_staged_changes(tables),
        tables["dim_suppliers"],
        tables["dim_time"],
    )
    return refresh.refresh_report(before_df, fact_table.read(), affected_periods)


def split_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored alerts from the feed and return those raised, altered or cleared."""
    tables = Workspace(spark, data_dir)
    tables.publish("stage_invoices")
    tables.publish("split_purchase_alerts")
    invoices_table = tables.storage("stage_invoices")
    alerts_table = tables.storage("split_purchase_alerts")
    revisions = refresh.revise_alerts(
        alerts_table,
        invoices_table,
        _build_staged_changes(tables),
        tables["dim_suppliers"],
        ScratchDir(spark),
    )
    return refresh.alert_changes(revisions)


def invoice_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the audit trail with each invoice version, its changes and its validity interval."""
    tables = Workspace(spark, data_dir)
    # Restage the initial versions, as the feed may already be merged into the stored invoices.
    initial_df = materialize(tables.derive_for_writing("stage_invoices"))
    versions_df = trail.invoice_audit_trail(initial_df, tables["facturas_erp"])
    return tables.publish("invoice_audit_trail", versions_df)


def _build_staged_changes(tables: Workspace) -> DataFrame:
    latest_events_df = events.deciding_events(
        events.counting_events(tables["facturas_erp"])
    )
    return materialize(
        events.staged_changes(latest_events_df, tables["stage_suppliers"])
    )
