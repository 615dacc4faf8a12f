"""Count aggregation in Spark for high-cardinality keys, most of which occur only once.

A corpus has about as many distinct trigrams as words, so one Spark row per key would shuffle many
times the corpus size. Instead, each task pre-aggregates its counts and emits one compressed block
per shard of the key space, at about four bytes per key. A hot key is emitted once per flush. With
thousands of shards the blocks would be tiny, so the shuffle then runs in multiple hops: keys are
first routed to a range of shards, where they are aggregated and repartitioned.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from outlay.llm.arrays import run_offsets
from outlay.llm.hash_arrays import HashTable, hash_columns, narrowed
from outlay.sources.scratch import materialize

BLOCK_SCHEMA = "shard long, size long, planes binary"
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int64(), "size": pa.int64(), "planes": pa.binary()}
)
# Approximate number of keys a task buffers before flushing.
FLUSH_KEYS = 2**20


class KeyCounts(NamedTuple):
    """Key components and counts, stored as unsigned matrices with one column per key."""

    keys: np.ndarray
    counts: np.ndarray


def sum_by_key(batches: Iterable[KeyCounts]) -> tuple[np.ndarray, KeyCounts]:
    """Sum counts by key, returning the key hashes and the totals, both sorted by hash."""
    keys, counts = map(np.hstack, zip(*batches))
    hashes = hash_columns(keys)
    order = np.argsort(hashes)
    offsets = run_offsets(hashes[order])
    sums = [
        narrowed(
            np.diff(np.cumsum(row[order], dtype=np.int64)[offsets[1:] - 1], prepend=0)
        )
        for row in counts
    ]
    first_indices = order[offsets[:-1]]
    return hashes[first_indices], KeyCounts(
        keys.take(first_indices, axis=1), np.vstack(sums)
    )


def encode_blocks(
    batches: Iterable[KeyCounts], table: HashTable, hop: int = 1
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate `batches` into `BLOCK_SCHEMA` rows, sharded by `table` for the given hop."""
    table, buffer = (
        replace(table, shard_bits=min(table.shard_bits, hop * table.fan_bits)),
        [],
    )
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.keys.shape[1] for buffered in buffer) >= FLUSH_KEYS:
            yield _partition_into_blocks(*sum_by_key(buffer), table)
            buffer = []
    if buffer:
        yield _partition_into_blocks(*sum_by_key(buffer), table)


def sum_blocks(
    blocks: DataFrame,
    table: HashTable,
    shape: tuple[int, int],
    finalize: Callable[[int, np.ndarray, KeyCounts], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Aggregate each shard and call `finalize` with its id, hashes and totals, even if it is empty.

    `shape` is the number of key components and counts per key. Returns the blocks produced by
    `finalize`.
    """

    def reduce_shard(key: tuple, rows: pa.Table) -> pa.Table:
        empty = KeyCounts(*(np.zeros((n_rows, 0), np.uint8) for n_rows in shape))
        output = finalize(
            key[0].as_py(), *sum_by_key(chain([empty], _decode_blocks(rows, shape)))
        )
        return pa.Table.from_batches(output, _BLOCK_ARROW_SCHEMA)

    for hop in range(2, -(-table.shard_bits // table.fan_bits) + 1):
        blocks = _reshuffle_blocks(blocks, table, shape, hop)
    all_shards = blocks.sparkSession.range(2**table.shard_bits, numPartitions=1).toDF(
        "shard"
    )
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return padded_blocks.groupBy("shard").applyInArrow(reduce_shard, BLOCK_SCHEMA)


def _reshuffle_blocks(
    blocks: DataFrame, table: HashTable, shape: tuple[int, int], hop: int
) -> DataFrame:
    """Repartition each shard range's blocks, salting them into as many groups as it has shards."""

    def reencode(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            encode_blocks(_decode_blocks(rows, shape), table, hop), _BLOCK_ARROW_SCHEMA
        )

    n_salts = 2 ** (table.shard_bits - (hop - 1) * table.fan_bits)
    # Materialize before salting, since a retried task may split its keys into different blocks.
    salted = materialize(blocks).withColumn("salt", pmod(xxhash64("planes"), n_salts))
    return salted.groupBy("shard", "salt").applyInArrow(reencode, BLOCK_SCHEMA)


def _partition_into_blocks(
    hashes: np.ndarray, totals: KeyCounts, table: HashTable
) -> pa.RecordBatch:
    shards = table.shard_of(hashes)
    compressor = zstandard.ZstdCompressor(level=1)
    rows = []
    for start, stop in pairwise(run_offsets(shards).tolist()):
        # Sort by the first key component so it can be delta-encoded.
        order = start + np.argsort(totals.keys[0, start:stop])
        first, *rest = (row[order] for row in (*totals.keys, *totals.counts))
        deltas = np.diff(first, prepend=first.dtype.type(0))
        planes = [
            plane
            for values in (deltas, *rest)
            for plane in _encode_varint_planes(values)
        ]
        # Flush after each plane so it is entropy-coded separately.
        stream = compressor.compressobj(size=sum(map(len, planes)))
        chunks = []
        for plane in planes:
            chunks += [
                stream.compress(plane),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        block = b"".join([*chunks, stream.flush()])
        rows.append(
            {"shard": int(shards[start]), "size": stop - start, "planes": block}
        )
    return pa.RecordBatch.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def _encode_varint_planes(values: np.ndarray) -> Iterator[bytes]:
    """Encode base-128 varints as byte planes: all first bytes, then any second bytes, and so on."""
    while len(values):
        has_more = values > 127
        yield (values.astype(np.uint8) | has_more.view(np.uint8) << 7).tobytes()
        values = values.compress(has_more) >> 7


def _decode_varint_planes(planes: io.BytesIO, size: int) -> np.ndarray:
    plane = np.frombuffer(planes.read(size), np.uint8)
    continued = np.flatnonzero(plane > 127)
    if not len(continued):
        return plane
    values = (plane & 127).astype(np.uint64)
    values[continued] |= (
        _decode_varint_planes(planes, len(continued)).astype(np.uint64) << 7
    )
    return values


def _decode_blocks(blocks: pa.Table, shape: tuple[int, int]) -> Iterator[KeyCounts]:
    for block in blocks.drop_null().to_pylist():
        planes = io.BytesIO(zstandard.decompress(block["planes"]))
        deltas, *rest = (
            _decode_varint_planes(planes, block["size"]) for _ in range(sum(shape))
        )
        rows = list(map(narrowed, (np.cumsum(deltas, dtype=np.uint64), *rest)))
        yield KeyCounts(np.vstack(rows[: shape[0]]), np.vstack(rows[shape[0] :]))
