"""Streaming jobs that process a source folder's available change events and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.plans.warehouse import Workspace
from outlay.streaming.sources import start_live_table


def stream_invoice_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every invoice in the change feed."""
    return start_live_table(Workspace(spark, data_dir), "current_invoices").final_rows()


def stream_split_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current split-purchase alerts for the feed's active invoices."""
    alerts = start_live_table(Workspace(spark, data_dir), "split_alerts").final_rows()
    return alerts.select(
        "anchor_invoice",
        "alert_id",
        "id_proveedor",
        "area_interna",
        "anchor_date",
        "window_start",
        "window_invoice_count",
        "window_total_usd",
        "severity",
    )


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nominal and adjusted spend by month and area for the feed's active invoices."""
    return start_live_table(Workspace(spark, data_dir), "monthly_spend").final_rows()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily data quality and late-booking counts, with an alarm on critical failures."""
    return start_live_table(Workspace(spark, data_dir), "quality_monitor").final_rows()


def stream_preauthorization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approval verdict for each active invoice above the limit, joining two streams."""
    return start_live_table(Workspace(spark, data_dir), "preauthorization").final_rows()
