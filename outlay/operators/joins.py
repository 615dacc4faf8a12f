"""Skew-tolerant many-to-one joins that spread hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

BUSIEST_KEYS = 100

_ROUTE_COLUMN = "_route"


def lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df`, which must be unique on the join key.

    Spark broadcasts `lookup_df` only if its measured size allows. Otherwise both sides are shuffled
    and adaptive query execution (AQE) splits skewed partitions, except when the join shares its
    partitioning with an upstream or downstream aggregation. Adding a hash of the key to the join
    keys forces separate shuffles, so the skew join optimization always applies.
    """
    key_hash = F.hash(*on)
    df = df.withColumn(_ROUTE_COLUMN, key_hash)
    lookup_df = lookup_df.withColumn(_ROUTE_COLUMN, key_hash)
    return df.join(lookup_df, [*on, _ROUTE_COLUMN], how).drop(_ROUTE_COLUMN)


def lookup_busiest_apart(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run a left `lookup`, using a broadcast join for hot keys to avoid shuffling their rows.

    Hot keys are found in a separate pass, and only their rows of `lookup_df` are broadcast. The
    remaining rows are shuffled without hot keys, so their tasks are evenly sized.
    """
    key_counts_df = df.filter(isnotnull(key)).groupBy(key).count()
    hot_keys = [
        row[key] for row in key_counts_df.orderBy(desc("count"), key).take(BUSIEST_KEYS)
    ]
    is_hot_or_null = isnull(key) | col(key).isin(hot_keys)
    broadcast_joined_df = df.filter(is_hot_or_null).join(
        broadcast(lookup_df.filter(is_hot_or_null)), key, "left"
    )
    return lookup(df.filter(~is_hot_or_null), lookup_df, [key]).unionByName(
        broadcast_joined_df
    )


def require_unique(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Drop rows with null keys and enforce uniqueness of `key`.

    The check is lazy: any query that reads the result fails on a duplicate key.
    """
    attributes = [first(column).alias(column) for column in df.columns if column != key]
    message = concat(
        lit(f"{table_name}.{key} is not unique: "), col(key).cast("string")
    )
    return (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("_copies"), *attributes)
        .filter(when(col("_copies") > 1, raise_error(message)).otherwise(True))
        .drop("_copies")
    )
