"""Pass full document rows through an operator, regardless of their other column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    isnull,
    lit,
    struct,
    to_json,
    xxhash64,
)


def identity(content_columns: Sequence[str]) -> Column:
    """Build a compact, non-null join key from `doc_id` and a hash of `content_columns`."""
    return struct(
        "doc_id",
        xxhash64(*content_columns, *map(isnull, content_columns)).alias("content"),
    )


def take_rows(
    docs: DataFrame, copy_counts: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Return the row of `docs` for each `identity` in `copy_counts`, repeated `copies` times.

    Rows sharing an identity are deduplicated, keeping the one whose other columns sort first.
    Duplicates are collapsed before the texts are shuffled, which happens only once.
    """
    other_columns = docs.drop("doc_id", *content_columns).columns
    tiebreaker = to_json(
        struct("doc_id", *(f"`{name.replace('`', '``')}`" for name in other_columns))
    )
    # With identical key types, the join needs no cast and can reuse the window's shuffle.
    join_key = identity(content_columns).cast(copy_counts.schema["identity"].dataType)
    keyed_docs = docs.select(
        join_key.alias("identity"), tiebreaker.alias("rest"), struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy("rest"))
    return (
        keyed_docs.withColumn("place", row_number)
        .filter("place = 1")
        .join(copy_counts.select("identity", "copies"), "identity")
        .select("row", explode(array_repeat(lit(0), col("copies").cast("int"))))
        .select("row.*")
    )
