"""Parsing locale-formatted numbers, and arithmetic that is safe on nulls and zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

AMOUNT_TYPE = "decimal(18,4)"
TOTAL = "decimal(28,4)"
RATE_TYPE = "decimal(20,6)"


def parse_locale_number(column: str) -> Column:
    """Parse a trimmed number in '1.234,56' format. Return null if invalid."""
    # The pattern rejects exponents and non-ASCII digits, which the cast would accept.
    return expr(
        rf"""
        CASE WHEN {column} RLIKE r'^[-+0-9.,]++\z'
        THEN try_cast(replace(replace({column}, '.', ''), ',', '.') AS {AMOUNT_TYPE}) END"""
    )


def parse_percent_as_fraction(column: str) -> Column:
    """Parse a locale-formatted percentage without a percent sign: '3,5' becomes 0.035."""
    return (parse_locale_number(column) / 100).cast(RATE_TYPE)


def parse_integer(column: str) -> Column:
    """Parse trimmed ASCII digits with an optional sign. Return null if invalid or on overflow."""
    return expr(
        rf"CASE WHEN {column} RLIKE r'^[-+]?[0-9]++\z' THEN try_cast({column} AS bigint) END"
    )


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles. Return null if an operand is null or the denominator is zero."""
    if isinstance(numerator, str):
        numerator = col(numerator)
    return try_divide(numerator.cast("double"), denominator)


def percentage(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, exact to two decimal places."""
    return try_divide(count.cast("decimal(19,0)") * 100, total).cast("decimal(5,2)")


def sum_of_totals(column: Column | str) -> Column:
    """Sum monetary subtotals without widening their decimal type."""
    return F.sum(column).cast(TOTAL)
