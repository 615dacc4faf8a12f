"""Data-quality jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.plans.warehouse import Workspace
from outlay.quality import checks, report


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of all twenty checks and write their detail rows under `quality/`."""
    tables = Workspace(spark, data_dir)
    tables.keep("stage_suppliers", "stage_invoices")
    return report.quality_report(tables)


def post_run_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged, fact and alert tables, then validate them and return the result."""
    tables = Workspace(spark, data_dir)
    tables.require("stage_suppliers")
    tables.require("stage_invoices")
    tables.require("fact_invoices", "split_purchase_alerts")
    return report.post_run_validation(tables)


def dq_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the five staged tables. Passes if empty."""
    return checks.find_duplicate_keys(Workspace(spark, data_dir))


def dq_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and staged row counts for the five sources, with dropped rows by reason."""
    return checks.reconcile_row_counts(Workspace(spark, data_dir))


def dq_orphan_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice supplier ids missing from the supplier master. Passes if empty."""
    tables = Workspace(spark, data_dir)
    return checks.find_orphan_suppliers(
        tables["stage_invoices"], tables["stage_suppliers"]
    )


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the critical invoice fields. Passes if empty."""
    tables = Workspace(spark, data_dir)
    return checks.count_critical_nulls(tables["stage_invoices"])


def dq_amount_and_date_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of null or non-positive invoice amounts and the date-parse failure rate."""
    tables = Workspace(spark, data_dir)
    return checks.count_amount_and_date_failures(tables["stage_invoices"])


def dq_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice months missing an exchange rate or a price index. Passes if empty."""
    tables = Workspace(spark, data_dir)
    return checks.check_period_coverage(
        tables["stage_invoices"], tables["stage_cpi"], tables["stage_fx"]
    )


def dq_adjusted_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean adjusted and nominal amounts per month to detect currency adjustment errors."""
    tables = Workspace(spark, data_dir)
    return checks.check_adjusted_ratio(tables["fact_invoices"])


def dq_deflator_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CPI row with the status of its deflator range check."""
    tables = Workspace(spark, data_dir)
    return checks.check_deflator_range(tables["stage_cpi"])


def dq_tax_id_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of suppliers by tax id format validity."""
    tables = Workspace(spark, data_dir)
    return checks.check_tax_id_format(tables["stage_suppliers"])


def dq_tax_id_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tax numbers shared by multiple suppliers. Passes if empty."""
    tables = Workspace(spark, data_dir)
    return checks.find_duplicate_tax_ids(tables["stage_suppliers"])


def dq_category_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suppliers per category, including non-canonical categories."""
    tables = Workspace(spark, data_dir)
    return checks.compute_category_distribution(tables["stage_suppliers"])


def dq_unmatched_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find savings projections whose category matches no supplier. Passes if empty."""
    tables = Workspace(spark, data_dir)
    return checks.find_unmatched_savings(
        tables["stage_savings"], tables["stage_suppliers"]
    )


def dq_savings_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feasibility, rate range and spread of each savings projection."""
    tables = Workspace(spark, data_dir)
    return checks.check_savings_rules(tables["stage_savings"])
