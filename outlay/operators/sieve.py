"""Bloom filters that separate out rows unaffected by a join or deduplication, without a shuffle.

The target hashes are aggregated into a Bloom filter of bounded size, which is broadcast. It has no
false negatives but some false positives, so the exact operation still runs on all candidate rows.
With hundreds of millions of hashes the filter saturates, matches nearly every row and saves no
work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, shiftright, xxhash64

from outlay.operators.joins import lookup

# Maximum number of 64-bit words in the filter, stored one per row.
FILTER_WORDS = 2**20

_MASK = (
    "(shiftleft(1L, int(_hash & 63)) | shiftleft(1L, int(shiftright(_hash, 6) & 63)))"
)
_IN_FILTER = f"(coalesce(_bits, 0) & {_MASK}) = {_MASK}"


def split_by_bloom_filter(
    rows: DataFrame, *probes: tuple[Column, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates that may match any of the `probes` and definite non-matches.

    Each probe pairs an `xxhash64` of a row's values with a single-column DataFrame of target
    hashes. Each returned DataFrame scans `rows` separately.
    """
    word_index = pmod(shiftright("_hash", 12), lit(FILTER_WORDS))
    flagged_df = rows.withColumn("_caught", lit(False))
    for row_hash, target_hashes_df in probes:
        bloom_filter_df = (
            target_hashes_df.toDF("_hash")
            .groupBy(word_index.alias("_word"))
            .agg(expr(f"bit_or({_MASK})"))
        )
        flagged_df = (
            flagged_df.withColumn("_hash", row_hash)
            .join(
                broadcast(bloom_filter_df.toDF("_word", "_bits")),
                word_index == col("_word"),
                "left",
            )
            .selectExpr(*rows.columns, f"_caught OR {_IN_FILTER} AS _caught")
        )
    return flagged_df.filter("_caught").drop("_caught"), flagged_df.filter(
        "NOT _caught"
    ).drop("_caught")


def sift_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches on all columns of `keys_df` and definite non-matches."""
    key_hash = xxhash64(*keys_df.columns)
    return split_by_bloom_filter(rows, (key_hash, keys_df.select(key_hash)))


def filter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `rows` to `keys_df`, pre-filtering so that few non-matching rows are shuffled.

    `keys_df` must have no duplicates.
    """
    candidates_df, _ = sift_by_keys(rows, keys_df)
    return lookup(candidates_df, keys_df, keys_df.columns, "left_semi")
