"""Bit-sliced Hamming search within buckets of 64-bit fingerprints, 64 distances per machine word.

Fingerprints are stored as bit planes: word `b` of plane `p` holds bit `p` of the 64 fingerprints in
block `b`. Each query is compared with a whole block at once, accumulating the 64 distances in
bit-sliced counters. The counters are initialised to overflow when the distance exceeds the radius,
and a block is pruned as soon as all its counters have overflowed.
"""

from __future__ import annotations

import numpy as np

from outlay.llm.arrays import concat_ranges

BITS = LANES = 64
_ALL_LANES = np.uint64(2**LANES - 1)
_PLANES_BETWEEN_CHECKS = 8


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_offsets: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs i < j of unsigned `fingerprints` in the same bucket within `radius`."""
    planes = _to_bit_planes(fingerprints)
    queries, blocks, active_masks = _get_candidate_blocks(bucket_offsets)
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[bool(initial_count >> bit & 1) for bit in range(counter_bits)]] = (
        _ALL_LANES
    )

    for first_bit in range(0, BITS, _PLANES_BETWEEN_CHECKS):
        query_fingerprints = fingerprints[queries]
        for low_bit in range(first_bit, first_bit + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[bit][blocks] ^ (query_fingerprints >> bit & 1) * _ALL_LANES
                for bit in (low_bit, low_bit + 1)
            )
            # Add two planes with a carry-save adder, then propagate the carry to the higher bits.
            partial_sum = a ^ b
            carry = (a & b) | (partial_sum & counters[0])
            counters[0] ^= partial_sum
            for counter_plane in counters[1:]:
                overflow = counter_plane & carry
                counter_plane ^= carry
                carry = overflow
            active_masks &= ~carry
        remaining = np.flatnonzero(active_masks)
        queries, blocks, active_masks, counters = (
            queries[remaining],
            blocks[remaining],
            active_masks[remaining],
            counters[:, remaining],
        )

    match_bits = np.unpackbits(
        active_masks.astype("<u8").view(np.uint8), bitorder="little"
    )
    candidate_indices, lanes = np.divmod(np.flatnonzero(match_bits), LANES)
    return queries[candidate_indices], blocks[candidate_indices] * LANES + lanes


def label_components(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES)).astype("<u8")
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        "<u8"
    )


def _get_candidate_blocks(
    bucket_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair each query index with the blocks and lane masks of later entries in its bucket."""
    stops = np.repeat(bucket_offsets[1:], np.diff(bucket_offsets))
    starts = np.arange(len(stops)) + 1
    counts = np.where(starts < stops, (stops - 1) // LANES - starts // LANES + 1, 0)
    queries = np.repeat(starts - 1, counts)
    blocks = concat_ranges(starts // LANES, counts)
    skip_low = np.maximum(starts[queries] - blocks * LANES, 0).astype(np.uint64)
    skip_high = np.maximum((blocks + 1) * LANES - stops[queries], 0).astype(np.uint64)
    return queries, blocks, (_ALL_LANES << skip_low) & (_ALL_LANES >> skip_high)
