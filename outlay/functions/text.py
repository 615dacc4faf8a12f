"""Trimming, casing and normalising manually entered text. Each function takes a column name."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    expr,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    when,
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Tax id format: two digits, seven or eight digits, one check digit.
TAX_ID_FORMAT = r"^[0-9]{2}-[0-9]{7,8}-[0-9]\z"

# The lookbehind tries each whitespace run once instead of retrying from each of its characters.
_PADDED_PIPE = r"(?:(?<!\p{IsWhite_Space})\p{IsWhite_Space}++)?\|\p{IsWhite_Space}*+"


def trim_text(df: DataFrame, untouched: Collection[str] = ()) -> DataFrame:
    """Trim Unicode whitespace from all string columns except those in `untouched`."""
    return df.selectExpr(
        *(
            (
                f"{_trim_sql(name)} AS {name}"
                if dtype == "string" and name not in untouched
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def _trim_sql(column: str) -> str:
    # Trimming by a character set is slow, so skip it when both ends are visible ASCII.
    return f"""
        CASE WHEN {column} BETWEEN '!' AND '~'
              AND substring(binary({column}), -1) BETWEEN binary('!') AND binary('~')
        THEN {column} ELSE btrim({column}, '{WHITE_SPACE}') END"""


def title_case(column: str) -> Column:
    """Capitalise each word, treating whitespace and ASCII punctuation as word boundaries."""
    words = rf"split({column}, r'(?<=[\p{{IsWhite_Space}}\p{{Punct}}])')"
    capitalised = "concat(upper(substring(word, 1, 1)), lower(substring(word, 2)))"
    return expr(f"array_join(transform({words}, word -> {capitalised}), '')")


def distinct_items(column: str) -> Column:
    """Split a trimmed, pipe-delimited string into an array of distinct non-empty items."""
    parts = split(column, _PADDED_PIPE)
    items = when(col(column).contains("|"), array_distinct(parts))
    return array_remove(items.when(isnotnull(column), array(column)), "")


def tax_number(column: str) -> Column:
    """Extract the digits of a tax id. Return null unless there are 10 or 11, not all zero."""
    digits = regexp_replace(column, "[^0-9]+", "")
    return when(digits.rlike("^(?!0+$)[0-9]{10,11}$"), digits)


def name_key(column: str) -> Column:
    """Normalise a name to lowercase letters and digits. Return null if the result is empty."""
    return nullif(regexp_replace(lower(column), r"[^\p{L}\p{Nd}]+", ""), lit(""))
