"""Test audit verdicts and boundary cases on small tables against hand-computed expected results.

The names, tax IDs and malformed values are synthetic test data.
"""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from outlay.plans.parallel import JobPool
from outlay.registry import get_all_jobs
from tests.support import assert_same_rows, write_sources

CPI = [("202602", "2026-02-28 0:00:00", "200", "200", "28/2/2026", None)]
FX_RATES = [("1.000", "202602")]


def make_invoice(
    invoice_id, amount_usd="100", day="10/2/2026", supplier="S", area="a", items="A"
):
    return invoice_id, supplier, amount_usd, area, day, items


def make_supplier(supplier_id, cuit=None, category="Hardware"):
    return supplier_id, cuit, f"Firm {supplier_id}", None, category


def at(day, hour=0):
    return datetime(2026, 2, day, hour, tzinfo=timezone.utc)


PREAUTHORIZATION_TABLES = {
    "facturas": [
        make_invoice("at the limit", "10.000"),
        make_invoice("undated", "20.000", None),
        *(
            make_invoice(name, "10.000,01")
            for name in (
                "none",
                "late",
                "revoked",
                "tied",
                "low",
                "vague",
                "exact",
                "lower case",
            )
        ),
    ],
    "autorizaciones": [
        (1, "late", at(11), "APROBADA", "99.000", None),
        (2, "revoked", at(9), "RECHAZADA", "99.000", None),
        (3, "revoked", at(8), "APROBADA", "99.000", None),
        (4, "tied", at(9), "PENDIENTE", None, None),
        (5, "tied", at(9), "APROBADA", "99.000", None),
        (6, "low", at(9), "APROBADA", "10.000", None),
        (7, "vague", at(9), "APROBADA", "sin tope", None),
        (8, " exact ", at(10, 23), "APROBADA", " 10000,01", None),
        (9, "exact", at(11), "RECHAZADA", None, None),
        (10, "lower case", at(9), "aprobada", "99.000", None),
        (11, "NONE", at(9), "APROBADA", "99.000", None),
    ],
}

AGREEMENT_TABLES = {
    "acuerdos_marco": [
        (1, "S", "1/2/2026", "10/2/2026", [("A", "10"), ("A", "12"), ("B", "0")]),
        (3, "S", "5/2/2026", "6/2/2026", [("A", "9")]),
        (2, "S", "5/2/2026", "7/2/2026", None),
        (4, " T ", "1/1/2026", " ", [("A", "8"), ("C", "5")]),
        (5, "U", "28/2/2026", "1/2/2026", [("B", "1")]),
        (6, "U", "1/2/2026", "soon", [("B", "1")]),
        (7, None, "1/2/2026", "28/2/2026", [("D", "7")]),
    ],
    "facturas": [
        make_invoice("before", day="31/1/2026"),
        make_invoice("first day", day="1/2/2026"),
        make_invoice("overlap", day="6/2/2026"),
        make_invoice("last day", "90", items="A|B|C"),
        make_invoice("after", "30", "11/2/2026"),
        make_invoice("undated", day=None),
        make_invoice("open end", day="1/1/2099", supplier="T"),
        make_invoice("never", supplier="U", items="B"),
        make_invoice("nobody", "20", supplier=None, items="D"),
    ],
    "cotizaciones": [
        (1, "S", "a", "10/2/2026", "A", "10"),
        (2, "S", "a", "10/2/2026", " A", "10,0001"),
        (3, "S", "a", "6/2/2026", "A", "10"),
        (4, "S", "a", "11/2/2026", "A", "1"),
        (5, "S", "a", "10/2/2026", "B", "1"),
        (6, "S", "a", "10/2/2026", "a", "1"),
        (7, None, "a", "10/2/2026", "D", "1"),
        (8, "S", "a", "2026-02-10", "A", "1"),
        (9, "S", "a", "10/2/2026", " ", "1"),
        (10, "S", "a", "10/2/2026", "A", "0"),
    ],
}

INVALID_TABLES = {
    "proveedores": [make_supplier("S")],
    "facturas": [
        make_invoice(None),
        make_invoice(" "),
        make_invoice("twice"),
        make_invoice("twice "),
        make_invoice("twice", "200"),
        make_invoice("zero", "0"),
        make_invoice("no day", day="30/2/2026"),
        make_invoice("stranger", supplier="s"),
        make_invoice("all", "cien", None, None),
    ],
}

FEED_TABLES = {
    "proveedores": [make_supplier("S")],
    "ipc": CPI,
    "tc": FX_RATES,
    "facturas": [
        make_invoice("quiet", day="1/11/2025"),
        make_invoice("moved", "8.000", "1/12/2025"),
        make_invoice("neighbour", "8.000"),
        make_invoice("cancelled", "16.000", area="b"),
        make_invoice("raised", "16.000", area="c"),
    ],
    "facturas_erp": [
        (2, at(12), "CAMBIO", *make_invoice("moved", "8.000", "4/2/2026")),
        (9, at(11), "CAMBIO", *make_invoice("moved", "8.000", "1/12/2025")),
        (3, at(11), "BAJA", *make_invoice("cancelled", "1")),
        (5, at(11), "ALTA", *make_invoice(" raised", "30.001", area="c", items=None)),
        (5, at(11), "ALTA", *make_invoice(" raised", "30.001", area="c", items=None)),
        (4, at(11), "BAJA", *make_invoice("raised")),
        (6, at(11), "CAMBIO", *make_invoice("new", day=None)),
        (7, at(13), "baja", *make_invoice("quiet")),
        (8, at(13), "BAJA", *make_invoice("unknown")),
    ],
}

SUPPLIER_IDENTITY_TABLES = {
    "proveedores": [
        make_supplier("A1", "30-11111111-1"),
        make_supplier("A2", "30111111111"),
        make_supplier("Y", "00-00000000-0"),
        make_supplier("Z", "00-00000000-0"),
    ],
    "ipc": CPI,
    "tc": FX_RATES,
    "facturas": [
        make_invoice("1", "10.000", "1/2/2026", "A1"),
        make_invoice("2", "5.000", "6/2/2026", "A2"),
        make_invoice("3", "5.000", "7/2/2026", "A2"),
        make_invoice("4", "10.000", "7/2/2026", "Y"),
        make_invoice("5", "10.000", "7/2/2026", "Z"),
        make_invoice("6", "50.000", "1/2/2026", "A1", "b"),
        make_invoice("7", "5.000", "1/2/2026", "A2", "b"),
        make_invoice("8", "5.000", "8/2/2026", "A2", "b"),
    ],
}

SUPPLIER_TARGET_TABLES = {
    "proveedores": [make_supplier(f"S{n}") for n in range(10)],
    "facturas": [
        make_invoice(f"{day} {n}", day=day, supplier=f"S{n}")
        for day, count in (
            ("1/1/2025", 10),
            ("1/2/2025", 10),
            ("1/1/2026", 7),
            ("9/2/2026", 8),
        )
        for n in range(count)
    ]
    + [
        make_invoice("unapproved", "25.000", "31/1/2026", "S0"),
        make_invoice("approved", "25.001", "2/2/2026", "S0"),
        make_invoice("stranger", day="1/1/2026", supplier="X"),
    ],
    "autorizaciones": [(1, "approved", at(1), "APROBADA", "30.000", None)],
    "acuerdos_marco": [
        (1, None, "31/1/2025", "31/1/2026", None),
        (2, "S0", "1/2/2025", "27/2/2026", None),
        (3, "S0", "1/2/2025", None, None),
    ],
}

# Job name -> (source tables, columns to compare, expected rows).
EXAMPLES = {
    "preauthorization_compliance": (
        PREAUTHORIZATION_TABLES,
        "id_factura, id_autorizacion, verdict",
        [
            ("none", None, "NONE"),
            ("late", None, "LATE"),
            ("revoked", 2, "NOT_APPROVED"),
            ("tied", 5, "OK"),
            ("low", 6, "EXCEEDED"),
            ("vague", 7, "EXCEEDED"),
            ("exact", 8, "OK"),
            ("lower case", 10, "NOT_APPROVED"),
        ],
    ),
    "quote_prevalidation": (
        AGREEMENT_TABLES,
        "id_cotizacion, int(agreed_usd), int(best_usd), verdict",
        [
            (1, 10, 8, "WITHIN"),
            (2, 10, 8, "ABOVE"),
            (3, 9, 8, "ABOVE"),
            (4, None, 8, "OFF_AGREEMENT"),
            (5, None, None, "NO_AGREEMENT"),
            (6, None, None, "NO_AGREEMENT"),
            (7, None, 7, "OFF_AGREEMENT"),
            *((quote_id, None, None, "INVALID") for quote_id in (8, 9, 10)),
        ],
    ),
    "purchase_type_tagging": (
        AGREEMENT_TABLES,
        "id_factura, tipo_compra, id_acuerdo",
        [
            ("first day", "ACUERDO MARCO", 1),
            ("overlap", "ACUERDO MARCO", 3),
            ("last day", "ACUERDO MARCO", 1),
            ("open end", "ACUERDO MARCO", 4),
            *(
                (name, "SPOT", None)
                for name in ("before", "after", "undated", "never", "nobody")
            ),
        ],
    ),
    "explore_purchase_type": (
        AGREEMENT_TABLES,
        "sort_position, fecha_year, tipo_compra, invoice_count, supplier_count, int(raw_usd_spend)",
        [
            (1, 2099, "ACUERDO MARCO", 1, 1, 100),
            (2, 2026, "ACUERDO MARCO", 3, 1, 290),
            (3, 2026, "SPOT", 4, 2, 250),
            (4, None, "SPOT", 1, 1, 100),
        ],
    ),
    "agreement_leakage": (
        AGREEMENT_TABLES,
        "periodo, line_count, leaked_lines, int(covered_usd), int(leaked_usd), int(unlisted_usd), "
        "top_leaked_sku",
        [
            (202601, 1, 1, 0, 100, 0, "A"),
            (202602, 8, 3, 230, 80, 130, "A"),
            (209901, 1, 0, 100, 0, 0, None),
        ],
    ),
    "invoice_quarantine": (
        INVALID_TABLES,
        "id_factura, monto_usd, reasons",
        [
            (None, "100", "NO_ID"),
            ("", "100", "NO_ID"),
            ("twice", "100", "REPEAT"),
            ("twice", "200", "CONFLICT"),
            ("zero", "0", "BAD_AMOUNT"),
            ("no day", "100", "BAD_DATE"),
            ("stranger", "100", "UNKNOWN_SUPPLIER"),
            ("all", "cien", "BAD_AMOUNT,BAD_DATE,UNKNOWN_SUPPLIER"),
        ],
    ),
    "invoice_feed_merge": (
        FEED_TABLES,
        "id_factura, int(monto_usd), periodo, articulos, last_event",
        [
            ("quiet", 100, 202511, "A", None),
            ("moved", 8000, 202602, "A", 2),
            ("neighbour", 8000, 202602, "A", None),
            ("raised", 30_001, 202602, None, 5),
            ("new", 100, None, "A", 6),
        ],
    ),
    "fact_incremental_refresh": (
        FEED_TABLES,
        "periodo, rows_before, rows_after, int(total_usd), total_homogeneo, touched",
        [
            (202511, 1, 1, 100, None, False),
            (202512, 1, 0, None, None, True),
            (202602, 3, 3, 46_001, 46_001.0, True),
            (None, 0, 1, 100, None, True),
        ],
    ),
    "split_alert_changes": (
        FEED_TABLES,
        "anchor_invoice, change, int(old_total_usd), int(new_total_usd), "
        "old_severity, new_severity",
        [
            ("neighbour", "NEW", None, 16_000, None, "MEDIO"),
            ("cancelled", "CLEARED", 16_000, None, "MEDIO", None),
            ("raised", "CHANGED", 16_000, 30_001, "MEDIO", "ALTO"),
        ],
    ),
    "invoice_audit_trail": (
        FEED_TABLES,
        "id_factura, version_no, id_evento, double(unix_seconds(valid_to)), change, "
        "int(monto_usd), changed_fields",
        [
            ("quiet", 1, None, None, "LOADED", 100, None),
            ("neighbour", 1, None, None, "LOADED", 8000, None),
            ("moved", 1, None, at(11).timestamp(), "LOADED", 8000, None),
            ("moved", 2, 9, at(12).timestamp(), "CORRECTED", 8000, ""),
            ("moved", 3, 2, None, "CORRECTED", 8000, "fecha_parsed"),
            ("cancelled", 1, None, at(11).timestamp(), "LOADED", 16_000, None),
            ("cancelled", 2, 3, None, "CANCELLED", None, None),
            ("raised", 1, None, at(11).timestamp(), "LOADED", 16_000, None),
            ("raised", 2, 4, at(11).timestamp(), "CANCELLED", None, None),
            ("raised", 3, 5, None, "CREATED", 30_001, None),
            ("new", 1, 6, None, "CREATED", 100, None),
            ("unknown", 1, 8, None, "CANCELLED", None, None),
        ],
    ),
    "split_alerts_by_tax_id": (
        SUPPLIER_IDENTITY_TABLES,
        "*",
        [
            (
                "30111111111",
                "a",
                date(2026, 2, 7),
                3,
                2,
                Decimal(20_000),
                Decimal(10_000),
                True,
            ),
            (
                "30111111111",
                "b",
                date(2026, 2, 1),
                2,
                2,
                Decimal(55_000),
                Decimal(50_000),
                False,
            ),
        ],
    ),
    "supplier_pareto": (
        SUPPLIER_IDENTITY_TABLES,
        "id_proveedor, invoice_count, spend_rank, cumulative_share, is_core",
        [
            ("A1", 2, 1, 0.6, True),
            ("A2", 4, 2, 0.8, True),
            ("Y", 1, 3, 0.9, False),
            ("Z", 1, 4, 1.0, False),
        ],
    ),
    "hhi_by_firm": (
        SUPPLIER_IDENTITY_TABLES,
        "*",
        [
            ("a", 4, 3, 2500, 3750, 0.5, "RIESGO ALTO"),
            ("b", 2, 1, 7222, 10_000, 1.0, "RIESGO ALTO"),
        ],
    ),
    "roadmap_target_tracking": (
        SUPPLIER_TARGET_TABLES,
        "*",
        [
            (202501, 10, None, None, 1, 0, 0, True, 0, True),
            (202502, 10, None, None, 3, 0, 0, True, 0, True),
            (202601, 7, 10, True, 3, 1, 0, False, 0, True),
            (202602, 8, 10, False, 1, 1, 1, True, 1, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(job, source_dir):
        sources, columns, _ = EXAMPLES[job]
        result_df = get_all_jobs()[job](spark, write_sources(source_dir, sources))
        return result_df.selectExpr(*columns.split(", ")).collect()

    with JobPool(spark, 8) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
            for job in EXAMPLES
        }


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXAMPLES[job][2])


VALID_TABLES = {
    "proveedores": [make_supplier("S", "30-1234567-1")],
    "facturas": [make_invoice("sound", "0,0001")],
    "ipc": CPI,
    "tc": FX_RATES,
    "savings_proy": [("HARDWARE", "1", "2%", "2%", "0,01%")],
}
