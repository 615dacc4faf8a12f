"""Layer and table descriptions shown in the catalog."""

DESCRIPTIONS = {
    "raw": "The source files as untouched text.",
    "staging": "The sources typed, deduplicated and flagged.",
    "mart": "The star schema of spend, its summaries and the sourcing candidates.",
    "audit": "Findings on split purchases and supplier concentration.",
    "proveedores": "The supplier master as loaded.",
    "facturas": "The invoices as loaded.",
    "ipc": "The monthly consumer price index as loaded.",
    "tc": "The monthly exchange rates as loaded.",
    "savings_proy": "The projected savings per category as loaded.",
    "stage_suppliers": "One row per supplier, with its canonical category and tax-id flag.",
    "stage_invoices": "One typed row per invoice, flagged for supplier, amount and date.",
    "stage_cpi": "The typed price index with its recomputed deflator.",
    "stage_fx": "The typed exchange rates.",
    "stage_savings": "Saving rates as fractions, with a feasibility tier.",
    "dim_suppliers": "The supplier dimension.",
    "dim_categories": "Each category's supplier count and savings projection.",
    "dim_areas": "The buying areas, numbered.",
    "dim_time": "Each month's labels, price index, deflator and exchange rate.",
    "fact_invoices": "Every invoice with its supplier, month and amount in constant dollars.",
    "spend_by_category_period": "Nominal and adjusted spend per category and month.",
    "spend_by_area_supplier": "Spend and activity per buying area and supplier.",
    "executive_kpi_summary": "Monthly volumes, spend and purchases above the limit.",
    "sourcing_candidates": "Categories ranked for framework agreements.",
    "executive_savings_summary": "The top candidates' spend and range of savings.",
    "split_purchase_alerts": "Invoices whose supplier billed the area above the limit in a week.",
    "split_purchase_evidence": "The invoices behind each alerted window.",
    "split_purchase_summary": "Alerts per severity, area and category.",
    "concentration_by_area": "Each supplier's share and rank in each area.",
    "hhi_by_area": "Each area's concentration index and leading suppliers.",
    "repeat_favoritism": "Suppliers that led an area in two months or more.",
}
