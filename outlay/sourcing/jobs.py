"""Sourcing jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.audit.preauthorization import preauthorization_compliance, parse_decisions
from outlay.plans.warehouse import Workspace
from outlay.sourcing import (
    agreements,
    items,
    price_index,
    savings,
    supplier_base,
    targets,
)


def sourcing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories for framework agreements and overwrite the stored ranking."""
    return Workspace(spark, data_dir).publish("sourcing_candidates")


def executive_savings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the candidates and publish the top candidates' spend and savings range as a view."""
    workspace = Workspace(spark, data_dir)
    workspace.require("sourcing_candidates")
    return workspace.publish("executive_savings_summary")


def invoice_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice and listed item, with its share of the amount."""
    workspace = Workspace(spark, data_dir)
    return items.invoice_items(workspace["stage_invoices"])


def item_fragmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the suppliers for each item to find demand worth consolidating."""
    workspace = Workspace(spark, data_dir)
    return items.compute_item_fragmentation(
        items.invoice_items(workspace["stage_invoices"])
    )


def purchase_type_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each invoice as a framework agreement or spot purchase and write the result."""
    workspace = Workspace(spark, data_dir)
    tagged = _load_tagged_purchases(workspace)
    workspace.publish_together({"purchase_types": tagged, "agreement_periods": None})
    return workspace["purchase_types"]


def agreement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each category's quarterly spend under framework agreements."""
    workspace = Workspace(spark, data_dir)
    return agreements.compute_agreement_coverage(
        _load_tagged_purchases(workspace), workspace["dim_suppliers"]
    )


def quote_prevalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each quote against the agreed prices in effect on its date."""
    workspace = Workspace(spark, data_dir)
    return agreements.quote_prevalidation(
        workspace["cotizaciones"], _load_valid_agreements(workspace)
    )


def agreement_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's monthly spend on items under agreement only with other suppliers."""
    workspace = Workspace(spark, data_dir)
    line_items = items.invoice_items(workspace["stage_invoices"])
    return agreements.agreement_leakage(line_items, _load_valid_agreements(workspace))


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of quoted prices per category, alongside the general price index."""
    workspace = Workspace(spark, data_dir)
    quotes = agreements.typed_quotes(workspace["cotizaciones"])
    return price_index.compute_category_price_index(
        quotes, workspace["dim_suppliers"], workspace["dim_time"]
    )


def roadmap_target_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly supplier, agreement, approval and critical alert counts against targets."""
    workspace = Workspace(spark, data_dir)
    workspace.keep("stage_invoices")
    invoices = workspace["stage_invoices"]
    verdicts = preauthorization_compliance(
        invoices, parse_decisions(workspace["autorizaciones"])
    )
    return targets.roadmap_target_tracking(
        invoices,
        _load_valid_agreements(workspace),
        verdicts,
        workspace["split_purchase_alerts"],
    )


def savings_realized_vs_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's savings since the baseline with the target and the projection."""
    workspace = Workspace(spark, data_dir)
    return savings.compare_realized_to_projected_savings(
        workspace["fact_invoices"], workspace["dim_categories"]
    )


def supplier_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank suppliers by adjusted spend and flag the core suppliers that account for 80% of it."""
    workspace = Workspace(spark, data_dir)
    return supplier_base.supplier_pareto(workspace["fact_invoices"])


def small_supplier_phaseout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-spend suppliers without an active agreement as candidates for removal."""
    workspace = Workspace(spark, data_dir)
    return supplier_base.find_phaseout_candidates(
        workspace["stage_invoices"],
        workspace["dim_suppliers"],
        workspace["stage_cpi"],
        _load_valid_agreements(workspace),
    )


def supplier_consolidation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of suppliers per category that covers every purchased item."""
    workspace = Workspace(spark, data_dir)
    line_items = items.invoice_items(workspace["stage_invoices"])
    return supplier_base.plan_supplier_consolidation(
        line_items, workspace["dim_suppliers"]
    )


def _load_valid_agreements(workspace: Workspace) -> DataFrame:
    return agreements.get_valid_agreements(workspace["acuerdos_marco"])


def _load_tagged_purchases(workspace: Workspace) -> DataFrame:
    return agreements.purchase_type_tagging(
        workspace["stage_invoices"], _load_valid_agreements(workspace)
    )
