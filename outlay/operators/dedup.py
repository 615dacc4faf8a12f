"""Deterministic deduplication by key.

Both operators are aggregations, so duplicates of a hot key are combined before the shuffle, and
both support streaming. Any named `aggregations` are computed over all of a key's input rows and
added as extra columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def keep_first(df: DataFrame, key: str, **aggregations: Column) -> DataFrame:
    """Keep the first row per key, sorting by the other columns in schema order, nulls last."""
    value_cols = [name for name in df.columns if name != key]
    nulls_last_fields = ", ".join(
        f"{name} IS NULL AS no_{name}, {name}" for name in value_cols
    )
    return _select_row_per_key(
        df, [key], f"min(struct({nulls_last_fields}))", aggregations
    )


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Keep the row with the greatest `order_by` values per key; nulls sort lowest.

    The remaining columns break ties.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    return _select_row_per_key(
        df, keys, f"max(struct({', '.join(sort_cols)}))", aggregations
    )


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    selection_expr: str,
    aggregations: Mapping[str, Column],
) -> DataFrame:
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregations.items())
    deduplicated_df = df.groupBy(*keys).agg(
        expr(f"{selection_expr} AS kept"), *agg_exprs
    )
    columns = [name if name in keys else f"kept.{name}" for name in df.columns]
    return deduplicated_df.selectExpr(*columns, *aggregations)
