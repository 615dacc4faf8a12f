"""Tests for policy thresholds using hand-computed cases, independent of the reference SQL."""

from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from outlay import Workspace
from outlay.audit import concentration, split_purchases
from tests.support import assert_same_rows, write_sources

FIRST_DAY = date(2026, 2, 1)
CPI = [
    ("202602", "2026-02-28 0:00:00", "200", "200", "28/2/2026", None),
    ("202501", "2025-01-31 0:00:00", "150", "200", "28/2/2026", None),
]
FX_RATES = [("1.300", "202603"), ("1.250", "202602"), ("1.000", "202501")]


@pytest.fixture
def tables_of(spark, tmp_path):
    """Return a factory that builds a Workspace from (supplier, area, day offset, amount) tuples.

    Offsets are relative to 1 February 2026. A supplier's category is the first letter of its id.
    """

    def build_workspace(purchases, **overrides):
        invoices = [
            (
                f"F{number}",
                supplier,
                str(usd),
                area,
                f"{FIRST_DAY + timedelta(day):%d/%m/%Y}",
                "A",
            )
            for number, (supplier, area, day, usd) in enumerate(purchases)
        ]
        suppliers = {
            (supplier, None, supplier, None, supplier[0]) for supplier, *_ in purchases
        }
        sources = {
            "facturas": invoices,
            "proveedores": suppliers,
            "ipc": CPI,
            "tc": FX_RATES,
        }
        return Workspace(spark, write_sources(tmp_path, sources | overrides))

    return build_workspace


def test_adjusted_amounts_use_latest_cpi_month_as_base(tables_of):
    fact_df = tables_of([("S", "a", day, 10_000) for day in (-380, 0, 30)])[
        "fact_invoices"
    ]
    rows = fact_df.select(
        "periodo", "tc_base", "monto_ars_nominal", "monto_homogeneo_usd"
    ).collect()
    expected = [
        (202501, 1250, 10_000_000, 10_000 * 1000 * 1.333333333 / 1250),
        (202602, 1250, 12_500_000, 10_000.0),
        (202603, 1250, None, None),
    ]
    assert_same_rows(rows, expected)


def test_invoices_stay_unadjusted_without_cpi(tables_of):
    fact_df = tables_of([("S", "a", 0, 5)], ipc=[])["fact_invoices"]
    assert fact_df.select("monto_usd", "tc_base", "monto_homogeneo_usd").collect() == [
        (5, None, None)
    ]


def test_split_purchase_windows_and_severities(tables_of):
    purchases = [("S", "week", 0, 8000), ("S", "week", 6, 7001), ("S", "week", 7, 1)]
    purchases += [("S", "same day", 0, 8000)] * 2 + [("S", None, 0, 99_000)]
    purchases += [
        ("S", str(usd), 0, usd) for usd in (15_000, 15_075, 30_000, 50_000, 50_001)
    ]
    alerts_df = tables_of(purchases)["split_purchase_alerts"]
    result_df = alerts_df.select(
        "area_interna", "window_invoice_count", "bypass_ratio", "severity"
    )
    expected = [
        ("week", 2, Decimal("1.00"), "MEDIO"),
        *[("same day", 2, Decimal("1.07"), "MEDIO")] * 2,
        ("15075", 1, Decimal("1.01"), "MEDIO"),
        ("30000", 1, Decimal("2.00"), "MEDIO"),
        ("50000", 1, Decimal("3.33"), "ALTO"),
        ("50001", 1, Decimal("3.33"), "CRÍTICO"),
    ]
    assert_same_rows(result_df.collect(), expected)
    week_alert = alerts_df.filter("area_interna = 'week'").first()
    assert week_alert.alert_id == md5(b"F12026-02-012026-02-07").hexdigest()


def test_episodes_merge_on_shared_invoice_but_not_on_adjacency(tables_of):
    invoices_df = tables_of([("S", "a", day, 16_000) for day in (0, 6, 12, 19)])[
        "stage_invoices"
    ]
    episodes_df = split_purchases.build_split_purchase_episodes(invoices_df)
    result_df = episodes_df.select(
        "episode_start", "alert_count", "total_usd", "peak_window_usd"
    )
    assert sorted(result_df.collect()) == [
        (FIRST_DAY, 3, 48_000, 32_000),
        (FIRST_DAY + timedelta(19), 1, 16_000, 16_000),
    ]


def test_concentration_thresholds_are_exclusive(tables_of):
    spend = {
        "sole": [9],
        "pair": [5, 5],
        "four": [5] * 4,
        "seven": [20, 20, 15, 15, 10, 10, 10],
    }
    spend["at 1500"] = [25, 20, 10, 10, 10, 10, 5, 5, 5]
    purchases = [
        (f"S{rank}", area, 0, usd)
        for area, amounts in spend.items()
        for rank, usd in enumerate(amounts)
    ]
    purchases += [(f"S{rank}", "unadjusted", 30, 1) for rank in range(6)]
    hhi_df = tables_of(purchases)["hhi_by_area"]
    rows = hhi_df.select(
        "area_interna", "hhi_score", "concentration_risk", "top5_share"
    ).collect()
    expected = [
        ("sole", 10_000, "RIESGO ALTO", 1.0),
        ("pair", 5000, "RIESGO ALTO", 1.0),
        ("four", 2500, "RIESGO MEDIO", 1.0),
        ("seven", 1550, "RIESGO MEDIO", 0.8),
        ("at 1500", 1500, "BAJO RIESGO", 0.75),
        ("unadjusted", None, "BAJO RIESGO", 0.0),
    ]
    assert_same_rows(rows, expected)


def test_favoritism_severity_by_months_as_top_supplier(tables_of):
    purchases = [
        ("S", str(months), -31 * i, 1)
        for months in (1, 2, 3, 5, 6)
        for i in range(months)
    ]
    favoritism_df = concentration.repeat_favoritism(
        tables_of(purchases)["fact_invoices"]
    )
    assert dict(
        favoritism_df.select("periodos_como_top", "favoritism_severity").collect()
    ) == {
        2: "AISLADO",
        3: "FAVORITISM RECURRENTE",
        5: "FAVORITISM RECURRENTE",
        6: "FAVORITISM SISTEMÁTICO",
    }


def test_ineligible_category_is_ranked_but_not_prioritized(tables_of):
    purchases = [(f"A{number}", "a", 0, 1000) for number in range(20)] * 2
    purchases += [(f"B{number}", "a", 0, 1000) for number in range(21)]
    workspace = tables_of(purchases, savings_proy=[("a", "0,5", "2%", "4%", "2%")])
    result_df = workspace["sourcing_candidates"].select(
        "category",
        "candidate_rank",
        "candidacy_status",
        "base_savings_usd",
        "composite_score",
    )
    expected = [
        ("A", 1, "NO PRIORIZADO", 40_000 * 0.5 * 0.03, 0.4 + 0.3 * 20 / 21 + 0.3),
        ("B", 2, "TOP CANDIDATO ACUERDO MARCO", None, 0.4 * 21 / 40 + 0.3),
    ]
    assert_same_rows(
        result_df.collect(), [(*row[:4], round(row[4], 4)) for row in expected]
    )
