"""Read-only tables mapping 64-bit hashes to rows of counts, stored as memory-mapped sorted arrays.

A hash's leading bits select the shard, the next bits select a bucket in that shard's directory, and
only the bits after those are stored, as a fingerprint. With 32-bit fingerprints, a key takes under
five bytes and the false positive rate is about two per billion lookups, regardless of table size.
Rows of counts have low cardinality, so they are dictionary-encoded.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd

from outlay.llm.arrays import dump_arrays, load_arrays, lengths_to_offsets, run_offsets
from outlay.llm.workers import create_shared, open_shared

FANOUT_BITS = 10
_KEYS_PER_ENTRY = 8


def extend_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence hash with one more value, using the SplitMix64 mixing steps."""
    mixed = hashes + values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ mixed >> 31


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Hash each column of `matrix`."""
    hashes = np.zeros(matrix.shape[1], np.uint64)
    for values in matrix:
        hashes = extend_hash(hashes, values)
    return hashes


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


@dataclass(frozen=True)
class HashTable:
    """The location and layout of a table with `2 ** shard_bits` files and `width` counts per row.

    While the table is built, each shuffle has a fan-out of at most `2 ** fan_bits` per task.
    """

    prefix: str
    shard_bits: int
    width: int
    stored_bits: int = 32
    fan_bits: int = FANOUT_BITS

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return _leading_bits(hashes, self.shard_bits)

    def write(self, shard: int, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard from sorted `hashes` and their corresponding columns of `counts`."""
        bucket_bits = (len(hashes) // _KEYS_PER_ENTRY).bit_length()
        buckets, fingerprints = self._split(hashes, bucket_bits)
        codes, uniques = pd.factorize(hash_columns(counts))
        index_by_code = np.zeros(len(uniques), np.int64)
        index_by_code[codes] = np.arange(len(codes))
        content = dump_arrays(
            directory=narrowed(
                lengths_to_offsets(np.bincount(buckets, minlength=2**bucket_bits))
            ),
            rests=fingerprints,
            codes=narrowed(codes),
            rows=narrowed(counts[:, index_by_code].ravel()),
        )
        with create_shared(self._file(shard)) as stream:
            stream.write(content)

    def open(self, shard: int) -> dict[str, np.ndarray]:
        with open_shared(self._file(shard)) as file:
            arrow_arrays = load_arrays(file.read_buffer())
        arrays = {name: values.to_numpy() for name, values in arrow_arrays.items()}
        return arrays | {"rows": arrays["rows"].reshape(self.width, -1)}

    def search(self, shard: dict[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
        """Look up the counts for `hashes` in an open shard, by binary search within each bucket."""
        directory = shard["directory"]
        stored_fingerprints = shard["rests"]
        if not len(stored_fingerprints):
            return np.zeros((self.width, len(hashes)), np.uint8)
        buckets, fingerprints = self._split(
            hashes, (len(directory) - 1).bit_length() - 1
        )
        positions = directory[buckets].astype(np.int64)
        remaining = directory[buckets + 1] - positions
        while (half := remaining >> 1).any():
            positions += half * (
                stored_fingerprints.take(positions + half, mode="clip") <= fingerprints
            )
            remaining -= half
        found = (remaining > 0) & (
            stored_fingerprints.take(positions, mode="clip") == fingerprints
        )
        return (
            shard["rows"].take(shard["codes"].take(positions, mode="clip"), axis=1)
            * found
        )

    def _file(self, shard: int) -> str:
        return f"{self.prefix}-{shard:06d}.arrows"

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        shifted = hashes << self.shard_bits
        fingerprints = _leading_bits(shifted << bucket_bits, self.stored_bits).astype(
            f"uint{self.stored_bits}"
        )
        return _leading_bits(shifted, bucket_bits).astype(np.int64), fingerprints


class TableReader:
    """A per-task reader that lazily opens and caches a table's shards."""

    def __init__(self, table: HashTable):
        self._table = table
        self._open = cache(table.open)

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return a column of counts per hash, or zeros if it is missing. Reads shards in order."""
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        shards = self._table.shard_of(unique_hashes)
        shard_counts = [
            self._table.search(
                self._open(int(shards[start])), unique_hashes[start:stop]
            )
            for start, stop in pairwise(run_offsets(shards))
        ]
        return np.hstack(
            [np.zeros((self._table.width, 0), np.uint8), *shard_counts]
        ).take(inverse, axis=1)


def _leading_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> (64 - bits) if bits else np.zeros_like(hashes)
