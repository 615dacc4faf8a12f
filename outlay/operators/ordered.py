"""Row numbers, running totals and lag/lead over groups of any size.

A standard window sorts each group in one task. Here the rows are range-partitioned by group and
sort keys, which splits a large group into consecutive slices. Window functions run within each
slice, which is seeded with one extra row holding the state of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from outlay.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_SEED_COLUMN = "_seed"


def sort_order(keys: Sequence[str], columns: Sequence[str]) -> list[Column]:
    """Build sort expressions for `keys`, then for the remaining `columns`, with nulls last.

    Each key has the form `name` or `name:desc`.
    """
    descending = {key.removesuffix(":desc"): key.endswith(":desc") for key in keys}
    if unknown := [name for name in descending if name not in columns]:
        raise ValueError(
            f"Unknown sort field {unknown}; choose from {', '.join(columns)}."
        )
    return [
        (desc_nulls_last if descending.get(name) else asc_nulls_last)(f"`{name}`")
        for name in dict.fromkeys([*descending, *columns])
    ]


def with_running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per group, including the current row, for each entry in `totals`.

    `order_by` must have no ties. A running total of the constant 1 gives the row number.
    """
    sliced_df = _range_partition(df, partition_by, order_by).withColumns(dict(totals))
    preceding_slices_window = (
        Window.partitionBy(*partition_by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds_df = (
        sliced_df.groupBy(*partition_by, _SLICE_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns(
            {name: F.sum(name).over(preceding_slices_window) for name in totals}
        )
    )
    running_window = _slice_window(partition_by, order_by).rowsBetween(
        Window.unboundedPreceding, 0
    )
    return _evaluate_with_seeds(
        sliced_df, seeds_df, {name: F.sum(name).over(running_window) for name in totals}
    )


def with_previous_row(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the group's previous row, in ascending order, as the struct `output_col`.

    The struct is null for the first row of each group.
    """
    value_cols = [
        column for column in df.columns if column not in (*partition_by, *order_by)
    ]
    sliced_df = _range_partition(df, partition_by, order_by).withColumn(
        output_col, struct(*order_by, *value_cols)
    )
    seeds_df = (
        sliced_df.groupBy(*partition_by, _SLICE_COLUMN)
        .agg(F.max(output_col).alias(output_col))
        .withColumn(
            output_col,
            lag(output_col).over(
                Window.partitionBy(*partition_by).orderBy(_SLICE_COLUMN)
            ),
        )
        .filter(isnotnull(output_col))
    )
    return _evaluate_with_seeds(
        sliced_df,
        seeds_df,
        {output_col: lag(output_col).over(_slice_window(partition_by, order_by))},
    )


def with_adjacent_rows(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the 1-based row number `place` and the group's `previous` and `next` rows as structs.

    The order is ascending with nulls first. The `partition_by` columns must not contain nulls.
    """
    value_cols = [
        column for column in df.columns if column not in (*partition_by, *order_by)
    ]
    sliced_df = _range_partition(df, partition_by, order_by)
    row_struct = struct(*order_by, *value_cols)
    cross_slice_window = Window.partitionBy(*partition_by).orderBy(_SLICE_COLUMN)
    boundaries_df = sliced_df.groupBy(*partition_by, _SLICE_COLUMN).agg(
        (F.sum(count("*")).over(cross_slice_window) - count("*")).alias("place"),
        lag(F.max(row_struct)).over(cross_slice_window).alias("previous"),
        lead(F.min(row_struct)).over(cross_slice_window).alias("next"),
    )
    within_slice_window = Window.partitionBy(*partition_by, _SLICE_COLUMN).orderBy(
        *order_by
    )
    window_exprs = {
        "place": col("place") + row_number().over(within_slice_window),
        "previous": coalesce(lag(row_struct).over(within_slice_window), "previous"),
        "next": coalesce(lead(row_struct).over(within_slice_window), "next"),
    }
    return (
        sliced_df.join(boundaries_df, [*partition_by, _SLICE_COLUMN])
        .withColumns(window_exprs)
        .drop(_SLICE_COLUMN)
    )


def _range_partition(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range bounds are resampled on each evaluation, so materialize to keep the slices stable.
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    return materialize(partitioned_df.withColumn(_SLICE_COLUMN, spark_partition_id()))


def _slice_window(partition_by: Sequence[str], order_by: Sequence[Column | str]):
    return Window.partitionBy(*partition_by, _SLICE_COLUMN).orderBy(
        asc_nulls_last(_SEED_COLUMN), *order_by
    )


def _evaluate_with_seeds(
    sliced_df: DataFrame, seeds_df: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    seeded_df = sliced_df.unionByName(
        seeds_df.withColumn(_SEED_COLUMN, lit(True)), allowMissingColumns=True
    )
    return (
        seeded_df.withColumns(window_exprs)
        .filter(isnull(_SEED_COLUMN))
        .drop(_SLICE_COLUMN, _SEED_COLUMN)
    )
