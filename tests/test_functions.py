"""Tests for column functions against hand-computed values. The malformed inputs are synthetic."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from outlay import policy
from outlay.functions import dates, numbers, text
from outlay.functions.tiers import assign_tier
from tests.support import make_df


@pytest.fixture
def check(spark):
    def assert_column_values(column, cases, dtype="string"):
        df = make_df(spark, [(value,) for value in cases], f"value {dtype}")
        assert [row[0] for row in df.select(column).collect()] == list(cases.values())

    return assert_column_values


def test_parse_locale_number(check):
    valid = {
        "7345,04": "7345.04",
        "1.420,31": "1420.31",
        "1.430": "1430",
        "12.5": "125",
        "+5,": "5",
        ",5": "0.5",
        "0,00005": "0.0001",
        "-0,00005": "-0.0001",
        "0" * 60 + "7": "7",
        "1," + "4" * 60: "1.4444",
        "9" * 14 + ",9999": "9" * 14 + ".9999",
    }
    invalid = [None, "", ".", ",", "-", "1,2,3", "1e3", "1 0", "5-", "+-5", "١٢", "5\n"]
    invalid += ["1" * 15, "9" * 14 + ",99995"]
    cases = {value: Decimal(number) for value, number in valid.items()}
    check(numbers.parse_locale_number("value"), cases | dict.fromkeys(invalid))


def test_parse_percent_keeps_six_decimal_places(check):
    cases = {"3,5": Decimal("0.035"), "0,0001": Decimal("0.000001"), "tbd": None}
    check(numbers.parse_percent_as_fraction("value"), cases)


def test_parse_integer(check):
    cases = {
        "202601": 202601,
        "+7": 7,
        "-007": -7,
        "1.0": None,
        "9" * 19: None,
        "": None,
    }
    check(numbers.parse_integer("value"), cases)


def test_parse_dmy_date(check):
    valid = {
        "4/9/2025": date(2025, 9, 4),
        "29/02/2024": date(2024, 2, 29),
        "1/1/0001": date.min,
    }
    invalid = [
        "29/2/2025",
        "7/19/2025",
        "0/1/2025",
        "1/1/25",
        "2025-09-04",
        "1/1/2025 0:00",
    ]
    invalid += ["1/1/0000", "001/1/2025", "", None]
    check(dates.parse_dmy_date("value"), valid | dict.fromkeys(invalid))


def test_parse_local_timestamp(check):
    valid = {
        "2026-02-28 0:00:00": datetime(2026, 2, 28),
        "2026-02-28 23:59:01": datetime(2026, 2, 28, 23, 59, 1),
    }
    invalid = [
        "2026-02-30 0:00:00",
        "2026-02-28 24:00:00",
        "2026-02-28 1:00:60",
        "2026-02-28",
    ]
    check(dates.parse_local_timestamp("value"), valid | dict.fromkeys(invalid))


def test_utc_date_ignores_session_time_zone(check):
    cases = {
        datetime(2026, 1, 1, 0, 0, 1, tzinfo=timezone.utc): date(2026, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500, tzinfo=timezone.utc): date(
            1969, 12, 31
        ),
    }
    check(dates.utc_date("value"), cases, "timestamp")


def test_period_arithmetic(check):
    check(
        dates.period_to_month_index("value"), {202512: 24311, 202601: 24312}, "bigint"
    )
    check(
        dates.month_index_to_period("value"), {24311: 202512, 24312: 202601}, "bigint"
    )
    start_dates = {
        202602: date(2026, 2, 1),
        202613: None,
        202600: None,
        -5: None,
        2**62: None,
    }
    check(dates.period_start("value"), start_dates, "bigint")


def test_trim_removes_exactly_unicode_whitespace(spark):
    non_space = "\N{ZERO WIDTH SPACE}\x1f"
    cases = {f"{space}a {space}b{space}": f"a {space}b" for space in text.WHITE_SPACE}
    cases |= {
        non_space: non_space,
        "~é~ ": "~é~",
        text.WHITE_SPACE: "",
        "": "",
        None: None,
    }
    df = text.trim_text(make_df(spark, [(value,) for value in cases], "value string"))
    assert [row.value for row in df.collect()] == list(cases.values())


def test_title_case(check):
    cases = {
        "santa-fe/sur": "Santa-Fe/Sur",
        "RÍO  ÁLTO": "Río  Álto",
        "o'higgins_2do": "O'Higgins_2do",
        "a\N{NO-BREAK SPACE}b¿c": "A\N{NO-BREAK SPACE}B¿c",
        "": "",
        None: None,
    }
    check(text.title_case("value"), cases)


def test_distinct_items(check):
    cases = {"A": ["A"], "A | b||A|": ["A", "b"], "x  y|\t|z": ["x  y", "z"]}
    cases |= {"|": [], "": [], None: None, "a | | b": ["a", "b"]}
    long_item = "a" + " " * 500_000 + "b"
    cases[f"{long_item}|c"] = [long_item, "c"]
    check(text.distinct_items("value"), cases)


def test_tax_numbers_and_name_keys(check):
    tax_ids = {"30-12345678-9": "30123456789", "01 2345678 9": "0123456789"}
    check(
        text.tax_number("value"),
        tax_ids | dict.fromkeys(["00-00000000-0", "30-123456-9", None]),
    )
    check(
        text.name_key("value"), {"Peña & Cía. 2": "peñacía2", "...": None, None: None}
    )


def test_tier_thresholds_are_exclusive_by_default(check):
    severities = {
        30_000: "MEDIO",
        30_001: "ALTO",
        50_000: "ALTO",
        50_001: "CRÍTICO",
        None: "MEDIO",
    }
    check(assign_tier("value", policy.SEVERITY_TIERS, "MEDIO"), severities, "int")
    check(
        assign_tier("value", [(3, "high")], "low", inclusive=True),
        {2: "low", 3: "high"},
        "int",
    )
