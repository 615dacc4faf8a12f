"""Jobs that build data marts from a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.audit.split_purchases import aggregate_alerts_by_supplier
from outlay.marts import currency, extracts, scorecard, sketches, spend
from outlay.plans.warehouse import Workspace


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the supplier dimension."""
    return Workspace(spark, data_dir).publish("dim_suppliers")


def dim_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the category dimension with supplier counts and savings projections."""
    return Workspace(spark, data_dir).publish("dim_categories")


def dim_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the buying area dimension with consecutive IDs."""
    return Workspace(spark, data_dir).publish("dim_areas")


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly time dimension with labels, price index, deflator and exchange rate."""
    return Workspace(spark, data_dir).publish("dim_time")


def fact_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the invoice fact table, partitioned by month, with amounts in constant dollars."""
    return Workspace(spark, data_dir).publish("fact_invoices")


def spend_by_category_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of nominal and adjusted spend per category and month."""
    return Workspace(spark, data_dir).publish("spend_by_category_period")


def spend_by_area_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the mart of spend and activity per area and supplier."""
    return Workspace(spark, data_dir).publish("spend_by_area_supplier")


def executive_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the monthly executive KPI summary."""
    return Workspace(spark, data_dir).publish("executive_kpi_summary")


def deflator_table(
    spark: SparkSession, data_dir: str, base_period: int = 202602
) -> DataFrame:
    """Return each month's deflator, exchange rate and the base-period value of USD 10,000."""
    workspace = Workspace(spark, data_dir)
    return currency.build_deflator_table(
        workspace["dim_time"], workspace["stage_fx"], base_period
    )


def constant_currency_rebase(
    spark: SparkSession, data_dir: str, base_period: int = 202506
) -> DataFrame:
    """Restate spend per area and month in the constant dollars of `base_period`."""
    workspace = Workspace(spark, data_dir)
    return currency.rebase_constant_currency(
        workspace["fact_invoices"], workspace["dim_time"], base_period
    )


def spend_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly spend per area and category with the same month of the previous year."""
    workspace = Workspace(spark, data_dir)
    return spend.compute_spend_year_over_year(workspace["fact_invoices"])


def low_value_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's invoice distribution by amount band, up to the direct-purchase limit."""
    workspace = Workspace(spark, data_dir)
    return spend.build_low_value_spend_profile(workspace["stage_invoices"])


def executive_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of headline spend, inflation, alert and savings metrics."""
    workspace = Workspace(spark, data_dir)
    workspace.keep("stage_suppliers", "stage_invoices", "sourcing_candidates")
    return scorecard.build_executive_scorecard(
        workspace["fact_invoices"],
        aggregate_alerts_by_supplier(workspace["stage_invoices"]),
        workspace["sourcing_candidates"],
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly sketches and estimate distinct suppliers per month, quarter and year."""
    workspace = Workspace(spark, data_dir)
    return sketches.estimate_suppliers_by_calendar_span(
        workspace.publish("supplier_sketches")
    )


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 invoice amounts per area and category."""
    workspace = Workspace(spark, data_dir)
    return sketches.estimate_amount_percentiles(
        workspace["stage_invoices"], workspace["dim_suppliers"]
    )


def area_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one directory of invoices, alerts and suppliers per area, and return the index."""
    workspace = Workspace(spark, data_dir)
    workspace.keep("stage_suppliers", "stage_invoices")
    return extracts.publish_area_extracts(
        workspace.derive_for_writing("fact_invoices"),
        workspace.derive_for_writing("split_purchase_alerts"),
        workspace["concentration_by_area"],
        f"{workspace.root}/extracts",
    )
