"""Point-in-time lookup of the minimum or maximum value in effect, without a range join.

A range join compares every date of a key with every interval of that key, which is quadratic for
a hot key. Instead, each interval is assigned a level: the highest bit in which the day numbers of
its endpoints differ. At that level it spans a suffix of an even block of days and a prefix of the
next, odd block. A running aggregate, forwards through even blocks and backwards through odd ones,
then includes exactly the intervals that cover a day. Each interval produces two rows, and each
date one row per level in use for its key: at most 22, regardless of interval length or overlap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    isnotnull,
    length,
    lit,
)

from outlay.operators.joins import lookup


def merge_intervals(intervals_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent intervals per key. `valid_from` and `valid_to` are inclusive."""
    # Keep one row per start date, so the number of calendar days bounds each window partition.
    starts_df = intervals_df.groupBy(*on, "valid_from").agg(
        F.max("valid_to").alias("valid_to")
    )
    date_window = Window.partitionBy(*on).orderBy("valid_from")
    previous_max_end = F.max("valid_to").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        starts_df.withColumn("after_gap", datediff("valid_from", previous_max_end) > 1)
        .withColumn("span", count_if("after_gap").over(date_window))
        .groupBy(*on, "span")
        .agg(
            F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")
        )
        .drop("span")
    )


def with_best_in_force(
    df: DataFrame,
    date_col: str,
    intervals_df: DataFrame,
    on: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add `value_col`, aggregated over the key's intervals that contain `date_col`.

    `agg_func` is `F.min` or `F.max`. `intervals_df` must have the `on` columns, `value_col`, and
    the inclusive dates `valid_from` <= `valid_to`. Rows with no matching interval get null, and no
    row is duplicated.
    """
    differing_bits = _day_number("valid_from").bitwiseXOR(_day_number("valid_to"))
    endpoints_df = intervals_df.select(
        *on,
        (length(F.bin(differing_bits)) - 1).alias("level"),
        explode(array("valid_from", "valid_to")).alias(date_col),
        value_col,
    )
    levels_df = (
        endpoints_df.groupBy(*on, "level")
        .agg(F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day"))
        .groupBy(*on)
        .agg(expr("collect_list(struct(level, first_day, last_day)) AS levels"))
    )
    query_dates_df = (
        lookup(df.select(*on, date_col).dropna(), levels_df, on, "inner")
        .select(*on, date_col, inline("levels"))
        .filter(col(date_col).between(col("first_day"), col("last_day")))
        .select(*on, "level", date_col, lit(True).alias("asked"))
    )

    # This aggregation leaves one row per key, level and day, so the window is safe from skew.
    points_df = (
        endpoints_df.unionByName(query_dates_df, allowMissingColumns=True)
        .groupBy(*on, "level", date_col)
        .agg(agg_func(value_col).alias(value_col), F.max("asked").alias("asked"))
        .withColumn("number", _day_number(date_col))
        .withColumn("block", expr("shiftright(number, level)"))
    )
    sweep_window = Window.partitionBy(*on, "level", "block").orderBy(
        expr("IF(block % 2 = 0, number, -number)")
    )
    effective_values_df = (
        points_df.withColumn(value_col, agg_func(value_col).over(sweep_window))
        .filter(col("asked") & isnotnull(value_col))
        .groupBy(*on, date_col)
        .agg(agg_func(value_col).alias(value_col))
    )
    return lookup(df, effective_values_df, [*on, date_col])


def _day_number(date_col: str) -> Column:
    return expr(f"datediff({date_col}, DATE '0001-01-01')")
