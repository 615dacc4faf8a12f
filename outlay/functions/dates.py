"""Column expressions for dates and `YYYYMM` periods, independent of the session time zone.

Each function takes a column name. The period functions also accept a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, lit, shiftright


def parse_dmy_date(column: str) -> Column:
    """Parse a trimmed `d/m/yyyy` string with optional zero padding. Return null if invalid."""
    # Reordering for the ISO cast is faster than a formatter, which throws on invalid dates.
    day = f"substring_index({column}, '/', 1)"
    month = f"substring_index(substring_index({column}, '/', 2), '/', -1)"
    year = f"substring_index({column}, '/', -1)"
    pattern = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
    return expr(f"""
        CASE WHEN {column} RLIKE r'{pattern}'
        THEN try_cast(concat_ws('-', {year}, {month}, {day}) AS date) END""")


def parse_local_timestamp(column: str) -> Column:
    """Parse a trimmed `yyyy-mm-dd h:mm:ss` string as `timestamp_ntz`. Return null if invalid."""
    pattern = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"
    return expr(
        f"CASE WHEN {column} RLIKE r'{pattern}' THEN try_cast({column} AS timestamp_ntz) END"
    )


def utc_date(column: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return expr(
        f"date_from_unix_date(cast(floor(unix_seconds({column}) / 86400) AS int))"
    )


def date_to_period(column: str) -> Column:
    """Convert a date to its `YYYYMM` period."""
    return expr(f"year({column}) * 100L + month({column})")


def period_to_month_index(period: str) -> Column:
    """Convert a period to months since year 0, so that consecutive periods differ by one."""
    return expr(f"({period}) div 100 * 12 + ({period}) % 100 - 1")


def period_to_bitmap_position(period: str) -> tuple[Column, Column]:
    """Return a period's 64-month bucket and bit mask, for storing a set of months as a bitmap."""
    month_index = period_to_month_index(period)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), month_index.bitwiseAND(63).cast("int")
    )
    return shiftright(month_index, 6), mask


def month_index_to_period(month_index: str) -> Column:
    """Convert a month index to a `YYYYMM` period. Inverse of `period_to_month_index`."""
    return expr(f"({month_index}) div 12 * 100 + ({month_index}) % 12 + 1")


def period_start(period: str) -> Column:
    """Return the first day of a period, or null if the period is invalid."""
    return expr(f"""
        CASE WHEN ({period}) BETWEEN 101 AND 999912 AND ({period}) % 100 BETWEEN 1 AND 12
        THEN make_date(int(({period}) div 100), int(({period}) % 100), 1) END""")
