"""Near-duplicate detection with SimHash (Charikar, 2002), exact for the given Hamming distance.

Fingerprints are deduplicated before comparison. Two fingerprints within distance r must match on
at least one of any r + 1 disjoint bit masks, so those masks define buckets. Oversized buckets are
split recursively by the same rule, using the bits that vary among their members. Each bucket is
then compared using bit slicing and emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
)
from xxhash import xxh64_intdigest

from outlay.llm.arrays import lengths_to_offsets, concat_ranges, row_sums, run_offsets
from outlay.llm.bit_slices import BITS, find_hamming_pairs, label_components
from outlay.llm.rows import identity, take_rows
from outlay.llm.words import WHITE_SPACE, split_lowercase_words
from outlay.llm.workers import map_texts, ship_library
from outlay.operators.components import connected_components
from outlay.operators.frames import union_all
from outlay.operators.joins import lookup
from outlay.sources.scratch import ScratchDir, materialize

SEED = 42
# Buckets with more distinct fingerprints than this are split. Does not affect the results.
BUCKET_SIZE = 2048

_CONTENT_COLUMNS = ("text",)
_VARYING_BITS_SQL = "bit_or(fingerprint) ^ bit_and(fingerprint)"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row of `docs` (`doc_id`, `text`).

    Text is split on ASCII whitespace and A-Z is lowercased. A fingerprint bit is set if it is set
    in more than half of the shingles' XXH64 hashes, including duplicates. A text shorter than a
    shingle counts as one shingle. Fingerprints within Hamming distance `max_distance` are
    connected. `component_id` is the minimum id in the connected component, or null if all are null.

    Null and empty texts get fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows and rows with a null id are preserved. Other columns are ignored.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    component_ids = grouped.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    return lookup(grouped, component_ids, ["group"]).select(
        "identity.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    Keeps the row with the smallest id, ordering nulls last. Ties are broken by a hash of the text.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance, bucket_size)
    min_identity = expr(
        "min(struct(identity.doc_id IS NULL, identity)).identity AS identity"
    )
    representatives = (
        grouped.groupBy("group").agg(min_identity).withColumn("copies", lit(1))
    )
    return take_rows(docs, representatives, _CONTENT_COLUMNS)


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, bucket_size: int
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `group` (its component's min fingerprint)."""
    if shingle_words < 1 or not 0 <= radius < BITS:
        raise ValueError(
            f"Shingles need a word or more, and the distance lies in 0..{BITS - 1}."
        )
    ship_library(docs.sparkSession)
    hashed = map_texts(
        partial(_compute_fingerprints, size=shingle_words), "bits long", col("text")
    )
    fingerprinted = materialize(
        docs.select(
            identity(_CONTENT_COLUMNS).alias("identity"),
            hashed["bits"].alias("fingerprint"),
        )
    )
    with ScratchDir(docs.sparkSession) as scratch:
        distinct_fingerprints = scratch.keep(
            fingerprinted.select("fingerprint").distinct()
        )
        edges = (
            _build_buckets(distinct_fingerprints, radius, bucket_size, scratch)
            .repartition("mask", "key")
            .sortWithinPartitions("mask", "key", "fingerprint")
            .mapInArrow(
                partial(_build_spanning_forests, radius=radius),
                "fingerprint long, root long",
            )
        )
        roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprinted, roots, ["fingerprint"]).select(
        "identity", "fingerprint", coalesce("root", "fingerprint").alias("group")
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> dict:
    words = split_lowercase_words(texts, WHITE_SPACE)
    all_words = pa.LargeListArray.from_arrays([0, len(words.values)], words.values)
    joined_text = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[
        0
    ].as_py()
    starts = lengths_to_offsets(pc.binary_length(words.values).to_numpy() + 1)

    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    first_word = concat_ranges(words.offsets[:-1], counts)
    end_word = np.minimum(first_word + size, np.repeat(words.offsets[1:], counts))
    byte_slices = map(
        slice, memoryview(starts[first_word]), memoryview(starts[end_word] - 1)
    )
    shingles = map(joined_text.__getitem__, byte_slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(first_word)
    )

    offsets = lengths_to_offsets(counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(BITS // 2):
        # Count two bit positions per pass, one in each 32-bit lane of a uint64.
        votes = row_sums(hashes >> bit & 0x1_0000_0001, offsets)
        for shift in (0, 32):
            majority = 2 * (votes >> shift & 0xFFFF_FFFF) > counts
            fingerprints |= majority.astype(np.uint64) << (shift + bit)
    return {"bits": fingerprints.view(np.int64)}


def _build_buckets(
    fingerprints: DataFrame, radius: int, size: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each fingerprint to (`mask`, `key`) buckets, where `key` is `fingerprint & mask`."""
    # A split needs radius + 1 varying bits, which is guaranteed above 2^radius fingerprints.
    size = max(size, 2**radius)
    bucket_cols = ["mask", "key"]
    bit_values = [*(2**bit for bit in range(BITS - 1)), -(2 ** (BITS - 1))]
    masks = (
        lit(sum(bit_values[band :: radius + 1])).cast("long")
        for band in range(radius + 1)
    )
    members = _assign_buckets(fingerprints, array(*masks))
    finalized = []
    while True:
        oversized = scratch.keep(
            members.groupBy(*bucket_cols)
            .agg(count("*").alias("size"), expr(f"{_VARYING_BITS_SQL} AS varying"))
            .filter(col("size") > size)
            .select(*bucket_cols, _refine_masks(radius).alias("finer"))
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        finalized.append(lookup(members, oversized, bucket_cols, "left_anti"))
        to_rebucket = lookup(members, oversized, bucket_cols, "inner")
        members = scratch.keep(_assign_buckets(to_rebucket, col("finer")).distinct())


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    members = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    return members.withColumn("key", expr("fingerprint & mask"))


def _refine_masks(radius: int) -> Column:
    """Build sub-bucket masks, each with all constant bits and a disjoint subset of `varying`."""
    band_sql = f"bit_count(shiftrightunsigned(varying, bit)) % {radius + 1}"
    return expr(f"""
        transform(sequence(0, {radius}), part -> aggregate(sequence(0, {BITS - 1}), ~varying,
          (finer, bit) -> IF({band_sql} = part, finer | shiftleft(1L, bit), finer)))""")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for mask, key, fingerprints in _iter_complete_buckets(batches):
        offsets = run_offsets(mask, key)
        for first, end in pairwise(run_offsets(offsets[:-1] // BUCKET_SIZE)):
            members = fingerprints[offsets[first] : offsets[end]]
            bucket_offsets = offsets[first : end + 1] - offsets[first]
            pairs = find_hamming_pairs(members.view(np.uint64), bucket_offsets, radius)
            roots = members[label_components(len(members), *pairs)]
            non_root = members != roots
            yield pa.record_batch(
                {"fingerprint": members[non_root], "root": roots[non_root]}
            )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield masks, keys and fingerprints in chunks aligned to bucket boundaries."""
    buffer = np.empty((3, 0), np.int64)
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy() for name in ("mask", "key", "fingerprint")]
        buffer = np.hstack([buffer, columns])
        last_bucket_start = run_offsets(buffer[0], buffer[1])[-2]
        yield buffer[:, :last_bucket_start]
        buffer = buffer[:, last_bucket_start:]
    yield buffer
