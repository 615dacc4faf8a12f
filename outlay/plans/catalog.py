"""Catalog of warehouse tables, with each table's layer, builder and storage layout."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from outlay.audit import concentration, split_purchases
from outlay.marts import dimensions, fact, sketches, spend
from outlay.sources.schemas import CSV_COLUMNS
from outlay.sources.store import Layout
from outlay.sourcing import agreements, candidates
from outlay.staging import invoices, lookups, quarantine, suppliers

RAW, STAGING, MART, AUDIT = LAYERS = ("raw", "staging", "mart", "audit")


@dataclass(frozen=True)
class TableSpec:
    """Definition of how a warehouse table is built and stored.

    build: called with the `inputs` tables, in order.
    view: the table is computed on every read instead of being materialized.
    in_passes: `build` supports this option, which rescans its first input to reduce shuffling.
    evenly_spread: the passes produce evenly sized tasks, so the write skips the shuffle by month.
    """

    layer: str
    build: Callable[..., DataFrame] | None = None
    inputs: tuple[str, ...] = ()
    layout: Layout = Layout()
    view: bool = False
    in_passes: bool = False
    evenly_spread: bool = False


TIMESTAMPED_LAYOUT = Layout(stamp="etl_ts")
INVOICE_LAYOUT = Layout(
    by_month=True, sort_by=("id_proveedor", "area_interna"), stamp="etl_ts"
)
FACT_LAYOUT = Layout(
    by_month=True, sort_by=("id_proveedor", "area_interna", "category"), stamp="etl_ts"
)
ALERT_LAYOUT = Layout(
    by_month=True,
    month_from="anchor_date",
    sort_by=("id_proveedor", "area_interna"),
    stamp="alert_ts",
)

# Tables built by a batch run, in dependency order.
BATCH_TABLES = {
    **{source: TableSpec(RAW) for source in CSV_COLUMNS},
    "stage_suppliers": TableSpec(
        STAGING, suppliers.stage_suppliers, ("proveedores",), TIMESTAMPED_LAYOUT
    ),
    "stage_invoices": TableSpec(
        STAGING,
        invoices.stage_invoices,
        ("facturas", "stage_suppliers"),
        INVOICE_LAYOUT,
        in_passes=True,
    ),
    "stage_cpi": TableSpec(STAGING, lookups.stage_cpi, ("ipc",), TIMESTAMPED_LAYOUT),
    "stage_fx": TableSpec(STAGING, lookups.stage_fx, ("tc",), TIMESTAMPED_LAYOUT),
    "stage_savings": TableSpec(
        STAGING, lookups.stage_savings, ("savings_proy",), TIMESTAMPED_LAYOUT
    ),
    "dim_suppliers": TableSpec(MART, dimensions.dim_suppliers, ("stage_suppliers",)),
    "dim_categories": TableSpec(
        MART, dimensions.dim_categories, ("stage_suppliers", "stage_savings")
    ),
    "dim_areas": TableSpec(MART, dimensions.dim_areas, ("stage_invoices",)),
    "dim_time": TableSpec(MART, dimensions.dim_time, ("stage_cpi", "stage_fx")),
    "fact_invoices": TableSpec(
        MART,
        fact.fact_invoices,
        ("stage_invoices", "dim_suppliers", "dim_time"),
        FACT_LAYOUT,
        in_passes=True,
        evenly_spread=True,
    ),
    "spend_by_category_period": TableSpec(
        MART, spend.spend_by_category_period, ("fact_invoices",)
    ),
    "spend_by_area_supplier": TableSpec(
        MART, spend.spend_by_area_supplier, ("fact_invoices",)
    ),
    "executive_kpi_summary": TableSpec(
        MART, spend.executive_kpi_summary, ("fact_invoices",)
    ),
    "sourcing_candidates": TableSpec(
        MART,
        candidates.sourcing_candidates,
        ("fact_invoices", "dim_categories"),
        TIMESTAMPED_LAYOUT,
    ),
    "executive_savings_summary": TableSpec(
        MART, candidates.executive_savings_summary, ("sourcing_candidates",), view=True
    ),
    "split_purchase_alerts": TableSpec(
        AUDIT,
        split_purchases.split_purchase_alerts,
        ("stage_invoices", "dim_suppliers"),
        ALERT_LAYOUT,
        in_passes=True,
        evenly_spread=True,
    ),
    "split_purchase_evidence": TableSpec(
        AUDIT,
        split_purchases.split_purchase_evidence,
        ("stage_invoices",),
        in_passes=True,
    ),
    "split_purchase_summary": TableSpec(
        AUDIT,
        split_purchases.split_purchase_summary,
        ("split_purchase_alerts",),
        view=True,
    ),
    "concentration_by_area": TableSpec(
        AUDIT, concentration.concentration_by_area, ("fact_invoices",)
    ),
    "hhi_by_area": TableSpec(
        AUDIT, concentration.hhi_by_area, ("concentration_by_area",)
    ),
    "repeat_favoritism": TableSpec(
        AUDIT, concentration.repeat_favoritism, ("fact_invoices",), view=True
    ),
}

# Also includes tables published by other jobs. If a table has no builder, the job supplies its rows.
TABLES = {
    **BATCH_TABLES,
    **{f"uploaded_{source}": TableSpec(RAW) for source in CSV_COLUMNS},
    "upload_report": TableSpec(RAW),
    "invoice_quarantine": TableSpec(
        STAGING, quarantine.invoice_quarantine, ("facturas", "stage_suppliers")
    ),
    "purchase_types": TableSpec(
        MART,
        layout=Layout(by_month=True, month_from="fecha", sort_by=("id_proveedor",)),
    ),
    "agreement_periods": TableSpec(
        MART, agreements.agreement_periods, ("acuerdos_marco",)
    ),
    "invoice_audit_trail": TableSpec(AUDIT),
    "supplier_sketches": TableSpec(
        MART, sketches.monthly_supplier_sketches, ("stage_invoices",)
    ),
}
