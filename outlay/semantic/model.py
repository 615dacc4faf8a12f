"""The five explores: the single source of truth for dashboard dimensions and measures."""

from __future__ import annotations

from outlay import policy
from outlay.semantic.fields import (
    Aggregate,
    Dimension,
    Explore,
    Formula,
    average,
    build_date_dimensions,
    columns,
    build_conditional_expr,
    safe_divide,
)
from outlay.sourcing.candidates import IS_TOP_CANDIDATE

_ROW_COUNT = Aggregate("count")
_SUPPLIER_COUNT = Aggregate("distinct", "id_proveedor")
_ABOVE_LIMIT = f"monto_usd > {policy.DIRECT_PURCHASE_LIMIT_USD}"
_LARGE_INVOICE_COUNT = Aggregate("count", build_conditional_expr(_ABOVE_LIMIT))
_NOMINAL_SPEND = Aggregate("sum", "monto_usd")
_ADJUSTED_SPEND = Aggregate("sum", "monto_homogeneo_usd")
_HAS_ACTIVE_AGREEMENT = "exists(agreement_periods.periods, p -> fecha >= p.valid_from AND fecha <= p.valid_to)"
_PURCHASE_TYPE = (
    f"IF({_HAS_ACTIVE_AGREEMENT}, '{policy.UNDER_AGREEMENT}', '{policy.SPOT}')"
)

SPEND = Explore(
    joins={
        "dim_suppliers": "id_proveedor",
        "dim_categories": "category",
        "dim_areas": "area_interna",
        "dim_time": "periodo",
        "agreement_periods": "id_proveedor",
    },
    dimensions={
        **columns(
            "invoice_key", "id_factura", "id_proveedor", "supplier_name", "category"
        ),
        **columns(
            "area_interna", "articulos", "periodo", "monto_usd", "monto_homogeneo_usd"
        ),
        **columns(
            "tc_periodo", "deflation_coeff", "fk_valido", "monto_positivo", "fecha_ok"
        ),
        **build_date_dimensions("fecha", "fecha"),
        "tipo_compra": Dimension(_PURCHASE_TYPE, "agreement_periods"),
        "sobre_umbral_15k": Dimension(f"coalesce({_ABOVE_LIMIT}, false)"),
        **columns(
            "supplier_key", "cuit", "provincia", "cuit_valido", via="dim_suppliers"
        ),
        **columns(
            "factibilidad",
            "factibilidad_tier",
            "kpi_min",
            "kpi_max",
            via="dim_categories",
        ),
        **columns("tiene_savings_proy", via="dim_categories"),
        "category_supplier_count": Dimension(
            "dim_categories.supplier_count", "dim_categories"
        ),
        **columns("area_id", via="dim_areas"),
        **columns("year_month_label", "quarter_label", "ipc", via="dim_time"),
        **build_date_dimensions("month", "dim_time.month_date", via="dim_time"),
    },
    measures={
        "invoice_count": _ROW_COUNT,
        "supplier_count": _SUPPLIER_COUNT,
        "raw_usd_spend": _NOMINAL_SPEND,
        "homogeneous_usd_spend": _ADJUSTED_SPEND,
        "avg_invoice_usd": average("monto_usd"),
        "avg_invoice_homogeneo": average("monto_homogeneo_usd"),
        "max_invoice_usd": Aggregate("max", "monto_usd"),
        "invoices_sobre_15k": _LARGE_INVOICE_COUNT,
        "pct_sobre_15k": safe_divide(_LARGE_INVOICE_COUNT, _ROW_COUNT),
        "gap_nominal_vs_homogeneo": Formula(
            "round({0} - {1}, 2)", (_ADJUSTED_SPEND, _NOMINAL_SPEND)
        ),
        "known_suppliers": Aggregate(
            "distinct", "dim_suppliers.id_proveedor", "dim_suppliers"
        ),
        "area_count": Aggregate("distinct", "dim_areas.area_interna", "dim_areas"),
    },
)

ALERTS = Explore(
    joins={"dim_suppliers": "id_proveedor"},
    dimensions={
        **columns(
            "alert_id", "id_proveedor", "supplier_name", "area_interna", "category"
        ),
        **columns(
            "window_total_usd", "window_invoice_count", "excedente_usd", "bypass_ratio"
        ),
        **columns("severity"),
        **build_date_dimensions("anchor", "anchor_date"),
        **columns("cuit", "provincia", via="dim_suppliers"),
    },
    measures={
        "alert_count": _ROW_COUNT,
        "suppliers_involucrados": _SUPPLIER_COUNT,
        "total_alerted_usd": Aggregate("sum", "window_total_usd"),
        "total_excedente_usd": Aggregate("sum", "excedente_usd"),
        "avg_bypass_ratio": average("bypass_ratio"),
    },
)

CONCENTRATION = Explore(
    joins={"dim_suppliers": "id_proveedor"},
    dimensions={
        **columns(
            "area_interna", "id_proveedor", "supplier_name", "category", "rank_area"
        ),
        **columns("share_homogeneo", "flag_favoritism_40", "is_top5"),
        "pair_spend_homogeneo": Dimension("spend_homogeneo"),
        **columns("cuit", "provincia", via="dim_suppliers"),
    },
    measures={
        "pair_count": _ROW_COUNT,
        "spend_homogeneo": Aggregate("sum", "spend_homogeneo"),
        "count_favoritism": Aggregate(
            "distinct", build_conditional_expr("flag_favoritism_40", "area_interna")
        ),
    },
)

HHI = Explore(
    dimensions={
        **columns("area_interna", "hhi_score", "hhi_label", "concentration_risk"),
        **columns("top1_share", "top1_supplier", "top5_share", "area_total_homogeneo"),
    },
    measures={
        "area_count": _ROW_COUNT,
        "avg_hhi": average("hhi_score"),
        "areas_alto_riesgo": Aggregate(
            "count",
            build_conditional_expr(f"concentration_risk = '{policy.HIGH_RISK}'"),
        ),
    },
)

SOURCING = Explore(
    dimensions={
        **columns(
            "category",
            "candidacy_status",
            "candidate_rank",
            "eligible",
            "composite_score",
        ),
        **columns("invoice_count", "distinct_suppliers", "total_homogeneo"),
        **columns("factibilidad", "factibilidad_tier"),
        **columns("min_savings_usd", "base_savings_usd", "max_savings_usd"),
    },
    measures={
        "total_min_savings": Aggregate(
            "sum", build_conditional_expr(IS_TOP_CANDIDATE, "min_savings_usd")
        ),
        "total_base_savings": Aggregate(
            "sum", build_conditional_expr(IS_TOP_CANDIDATE, "base_savings_usd")
        ),
        "total_max_savings": Aggregate(
            "sum", build_conditional_expr(IS_TOP_CANDIDATE, "max_savings_usd")
        ),
        "candidate_count": Aggregate(
            "count", build_conditional_expr(IS_TOP_CANDIDATE, "category")
        ),
    },
)

# Each explore is named after its base table.
EXPLORES = {
    "fact_invoices": SPEND,
    "split_purchase_alerts": ALERTS,
    "concentration_by_area": CONCENTRATION,
    "hhi_by_area": HHI,
    "sourcing_candidates": SOURCING,
}
