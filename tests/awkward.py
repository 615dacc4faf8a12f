"""Small synthetic source tables with many ties, boundary values and invalid values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
SUPPLIER_IDS = [f"P{number:02}" for number in range(70)]
AREAS = [
    "Obras",
    "Obras",
    "Obras",
    "OBRAS",
    "I+D / Lab",
    "Salud, Ambiente",
    "Depósito",
    "",
    None,
]
CATEGORIES = (
    ["hardware"] * 8
    + ["CONSULTORIA", "Consultoría"] * 4
    + ["libreria", "a/b c", "", None]
)
AMOUNTS = [
    "15000",
    "15.000,0001",
    "7500",
    "7.500,00",
    "10000",
    "10000,01",
    "30.000",
    "50000",
]
AMOUNTS += ["1000"]
BAD_AMOUNTS = [
    None,
    "",
    "0",
    "-5,5",
    "n/a",
    "1e3",
    "1,2,3",
    "12.5",
    ",5",
    "0,00004",
    "1" * 15,
]
BAD_DATES = [
    None,
    "",
    "31/2/2025",
    "2025-03-01",
    "1/3/25",
    "1/3/2025 0:00",
    "1/1/0000",
    "5/5/1492",
]
ITEMS = ["A", "A", "B", "C", "a", "A|B", "A | A", f"|B{NBSP}||C|"]
ITEMS += ["|", "", None, "two\nlines", 'x,"y"']
BASE_DATES = [
    date(2024, 3, 25),
    date(2024, 12, 24),
    date(2025, 3, 25),
    date(2025, 9, 24),
    date(2026, 1, 25),
]
BASE_TIMESTAMP = datetime(2026, 2, 1, 12, tzinfo=timezone.utc)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_pad(text: str | None) -> str | None:
        if text is None or rng.random() < 0.8:
            return text
        return choice(["", " ", NBSP, "\t"]) + text + choice(["", WIDE_SPACE, "\r\n"])

    def make_date() -> str | None:
        if rng.random() < 0.08:
            return choice(BAD_DATES)
        value = choice(BASE_DATES) + timedelta(rng.randrange(16))
        return maybe_pad(
            choice([f"{value:%d/%m/%Y}", f"{value.day}/{value.month}/{value.year}"])
        )

    def make_amount() -> str | None:
        typical = [f"{rng.randrange(1, 6000)},{rng.randrange(100):02}"]
        return maybe_pad(
            choice(
                choice(
                    [AMOUNTS, AMOUNTS, typical, typical, typical, typical, BAD_AMOUNTS]
                )
            )
        )

    def make_supplier_id() -> str | None:
        unknown_ids = [None, "", "p00", "GHOST"]
        pools = (
            [SUPPLIER_IDS[:1]] * 3
            + [SUPPLIER_IDS[:6]] * 2
            + [SUPPLIER_IDS] * 4
            + [unknown_ids]
        )
        return maybe_pad(choice(choice(pools)))

    def make_invoice_id(cardinality: int) -> str | None:
        if rng.random() < 0.03:
            return choice([None, "", " "])
        return maybe_pad(f"F{rng.randrange(cardinality)}")

    def make_invoice_row(id_cardinality: int) -> tuple:
        return (
            make_invoice_id(id_cardinality),
            make_supplier_id(),
            make_amount(),
            maybe_pad(choice(AREAS)),
            make_date(),
            choice(ITEMS),
        )

    def make_supplier_row(supplier_id: str | None) -> tuple:
        digits = 1_000_000 + rng.randrange(3 if supplier_id in SUPPLIER_IDS[:6] else 60)
        invalid_tax_ids = ["00-00000000-0", "pending", "", None]
        tax_id = choice([f"20-{digits}-3"] * 4 + [f"20{digits}3", *invalid_tax_ids])
        names = [f"Firma {rng.randrange(60)} S.A.", f"FIRMA {rng.randrange(60)} sa"]
        name = choice([*names, "...", None])
        province = choice(["río alto", "RÍO ALTO", "santa-fe/sur", "", None])
        return tuple(
            map(maybe_pad, (supplier_id, tax_id, name, province, choice(CATEGORIES)))
        )

    def make_cpi_row(period: int, level: int) -> tuple:
        measured_at = f"{period // 100}-{period % 100:02}-01 0:00:00"
        return str(period), measured_at, f"{level},5", "1.000,5", "28/2/2026", " 1.2 "

    def make_timestamp() -> datetime:
        return BASE_TIMESTAMP + timedelta(hours=6 * rng.randrange(-10, 10))

    def make_price_list() -> list | None:
        offers = [
            {"sku": maybe_pad(choice(ITEMS)), "precio_usd": make_amount()}
            for _ in range(4)
        ]
        return choice([offers, offers, offers + [None], [], None])

    invoices = [make_invoice_row(2500) for _ in range(1200)]
    operations = ["ALTA", "ALTA", "ALTA", "CAMBIO", "CAMBIO", "BAJA", "PRUEBA", " ALTA"]
    events = [
        (event_id, make_timestamp(), choice(operations), *make_invoice_row(400))
        for event_id in range(700)
    ]
    events += rng.sample(events, 60)
    rng.shuffle(events)
    periods = [
        202403,
        202404,
        202412,
        202503,
        202504,
        202506,
        202509,
        202510,
        202601,
        202602,
    ]
    return {
        "proveedores": [
            make_supplier_row(key)
            for key in SUPPLIER_IDS + SUPPLIER_IDS[:15] + [None, "", NBSP]
        ],
        "facturas": invoices + invoices[:40] * 2 + [(None,) * 6],
        "ipc": [make_cpi_row(period, 910 + 10 * i) for i, period in enumerate(periods)]
        + [
            (" 202601", "2026-01-31 00:00:00", "990,5", "900", None, None),
            ("202501", "enero", "0", "1.000,5", "30/2/2026", "x"),
            ("202301", "2023-01-01 0:00:00", "3", "1.000,5", "", ""),
            ("footnote", None, None, None, None, None),
            ("9" * 20, None, None, None, None, None),
            (None,) * 6,
        ],
        "tc": [
            (f"1.{100 + 7 * i},25", str(period)) for i, period in enumerate(periods[1:])
        ]
        + [
            ("1.500", "202603"),
            ("999", "+202509"),
            (None, "202501"),
            ("5", "mean"),
            (None, None),
        ],
        "savings_proy": [
            ("HARDWARE", "0,7", "3,5 %", "5%", "1,5%"),
            ("hardware ", "0,7", None, "9%", None),
            ("consultoría", "1", "6%", "4%", "2%"),
            ("LIBRERIA", "0.4", "1,00005%", "tbd", "%"),
            ("A/B C", None, "1%", "2,015%", "1%"),
            ("", "0,3", "1%", "2%", "1,01%"),
            (None, "1", "1%", "2%", "1%"),
        ],
        "facturas_erp": events,
        "autorizaciones": [
            (
                authorization_id,
                make_invoice_id(450),
                make_timestamp() - timedelta(choice([0, 0, 400])),
                choice(["APROBADA"] * 4 + ["RECHAZADA", "APROBADA ", None]),
                make_amount(),
                "U1",
            )
            for authorization_id in range(700)
        ],
        "acuerdos_marco": [
            (
                agreement_id,
                make_supplier_id(),
                make_date(),
                choice([make_date(), make_date(), make_date(), None, " "]),
                make_price_list(),
            )
            for agreement_id in range(60)
        ],
        "cotizaciones": [
            (
                quote_id,
                make_supplier_id(),
                choice(AREAS),
                make_date(),
                maybe_pad(choice(ITEMS)),
                make_amount(),
            )
            for quote_id in range(400)
        ],
    }
