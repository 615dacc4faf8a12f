"""Audit jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.audit import (
    concentration,
    double_billing,
    identity,
    preauthorization,
    split_purchases,
    split_variants,
    supplier_risk,
)
from outlay.plans.warehouse import Workspace
from outlay.sources.scratch import materialize
from outlay.sourcing.items import invoice_items


def split_purchase_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the alerts for suppliers that bill an area above the limit within seven days."""
    return Workspace(spark, data_dir).publish("split_purchase_alerts")


def split_purchase_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of alert windows and their invoice lists."""
    return Workspace(spark, data_dir).publish("split_purchase_evidence")


def split_purchase_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per alert window and invoice. Scales to windows of any size."""
    workspace = Workspace(spark, data_dir)
    return split_purchases.find_split_purchase_members(workspace["stage_invoices"])


def split_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the alerts and publish a summary view by severity, area and category."""
    workspace = Workspace(spark, data_dir)
    workspace.require("split_purchase_alerts")
    return workspace.publish("split_purchase_summary")


def split_purchase_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping alerts into episodes, counting each invoice once."""
    workspace = Workspace(spark, data_dir)
    return split_purchases.build_split_purchase_episodes(workspace["stage_invoices"])


def split_alerts_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the seven-day split-purchase rule to the invoice amounts allocated to each item."""
    workspace = Workspace(spark, data_dir)
    return split_variants.find_split_alerts_by_item(
        invoice_items(workspace["stage_invoices"])
    )


def split_alerts_by_tax_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases split across supplier ids that share a tax number."""
    workspace = Workspace(spark, data_dir)
    return split_variants.split_alerts_by_tax_id(
        workspace["stage_invoices"], workspace["stage_suppliers"]
    )


def split_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that alternative window lengths and limits would raise."""
    workspace = Workspace(spark, data_dir)
    return split_variants.compute_split_rule_sensitivity(workspace["stage_invoices"])


def double_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that repeat the same supplier, area and amount within a few days."""
    workspace = Workspace(spark, data_dir)
    return double_billing.find_double_billing_suspects(workspace["stage_invoices"])


def concentration_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of supplier spend shares and ranks by area."""
    return Workspace(spark, data_dir).publish("concentration_by_area")


def hhi_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of HHI and concentration risk by area."""
    workspace = Workspace(spark, data_dir)
    supplier_spend = concentration.audited_supplier_spend(workspace["fact_invoices"])
    return workspace.publish("hhi_by_area", concentration.hhi_by_area(supplier_spend))


def hhi_by_firm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's HHI, treating all supplier ids of a firm as one supplier."""
    workspace = Workspace(spark, data_dir)
    firms = identity.resolve_supplier_entities(workspace["stage_suppliers"])
    supplier_spend = concentration.audited_supplier_spend(workspace["fact_invoices"])
    return concentration.hhi_by_firm(supplier_spend, firms)


def hhi_trailing_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 12-month HHI by area and month."""
    workspace = Workspace(spark, data_dir)
    return concentration.compute_trailing_year_hhi(workspace["fact_invoices"])


def repeat_favoritism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact table and publish a view of each area's recurring top suppliers."""
    workspace = Workspace(spark, data_dir)
    workspace.require("fact_invoices")
    return workspace.publish("repeat_favoritism")


def preauthorization_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each purchase above the approval limit was approved in advance and in full."""
    workspace = Workspace(spark, data_dir)
    decisions = preauthorization.parse_decisions(workspace["autorizaciones"])
    return preauthorization.preauthorization_compliance(
        workspace["stage_invoices"], decisions
    )


def supplier_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score supplier risk from alerts, spend concentration and category sourcing feasibility."""
    workspace = Workspace(spark, data_dir)
    workspace.keep("stage_suppliers", "stage_invoices")
    supplier_spend = materialize(
        concentration.audited_supplier_spend(workspace["fact_invoices"])
    )
    alert_stats = split_purchases.aggregate_alerts_by_supplier(
        workspace["stage_invoices"]
    )
    return supplier_risk.score_supplier_risk(
        supplier_spend, alert_stats, workspace["dim_categories"]
    )


def shared_tax_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per supplier id that shares a tax number. Scales to groups of any size."""
    workspace = Workspace(spark, data_dir)
    return identity.find_shared_tax_numbers(workspace["stage_suppliers"])


def supplier_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group supplier ids into firms by tax number and name, and compute each firm's spend."""
    workspace = Workspace(spark, data_dir)
    return identity.supplier_identity_groups(
        workspace["stage_suppliers"], workspace["stage_invoices"]
    )
