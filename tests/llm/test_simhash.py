from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from outlay.llm import jobs
from outlay.llm.bit_slices import find_hamming_pairs, label_components
from outlay.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows

ROWS = [
    *EDGE_CASE_ROWS,
    *((i, generate_text(i % 3, 300) + f" Page {i}") for i in range(240)),
    *((300 + i, generate_text(300 + i, 1 + i)) for i in range(30)),
    *((400 + i, generate_text(7, 50).upper().replace(" ", "\n")) for i in range(100)),
]


def fingerprint(text: str | None) -> int:
    words = split_on_whitespace(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force(rows) -> list[tuple]:
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(list(groups), 2):
        if (left ^ right).bit_count() <= 3 and right not in groups[left]:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))
    id_fingerprints = [
        (row[0], value) for row, value in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            f"{simhash:016x}",
            min(
                (
                    doc_id
                    for doc_id, value in id_fingerprints
                    if value in groups[simhash]
                ),
                default=None,
            ),
        )
        for row, simhash in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30, 63])
def test_hamming_pairs_match_brute_force_within_each_bucket(radius):
    rng = np.random.default_rng(radius)
    noise = np.bitwise_and.reduce(rng.integers(0, 2**64, (5, 400), np.uint64))
    values = np.concatenate(
        [noise ^ np.uint64(0xF0F0_1234_5678_9ABC), ~noise[:20], noise[:20]]
    )
    offsets = np.array([0, 1, 3, 64, 128, 129, 330, 440])
    expected = [
        (i, j)
        for start, stop in pairwise(offsets)
        for i, j in combinations(range(start, stop), 2)
        if int(values[i] ^ values[j]).bit_count() <= radius
    ]
    assert sorted(zip(*find_hamming_pairs(values, offsets, radius))) == expected


def test_connected_components_are_labeled_by_smallest_index():
    chain = np.random.default_rng(0).permutation(np.arange(3, 500))
    assert label_components(501, chain[1:], chain[:-1]).tolist() == [
        0,
        1,
        2,
        *[3] * 497,
        500,
    ]


@pytest.mark.parametrize("bucket_size", [12, 2048])
def test_groups_match_brute_force_regardless_of_bucket_size(spark, bucket_size):
    expected = brute_force(ROWS)
    assert (
        max(Counter(group_id for _, group_id in {row[1:] for row in expected}).values())
        > 12
    )
    groups_df = find_near_duplicate_groups(
        documents(spark, ROWS), bucket_size=bucket_size
    )
    assert_same_rows(groups_df.collect(), expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        row[:2]
        for row, (*_, group_id) in zip(ROWS, brute_force(ROWS))
        if row[0] == group_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(deduplicated_df.select("doc_id", "text").collect(), expected)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_matches_brute_force_on_sample_data(spark, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        jobs.simhash_groups(spark, sample_dir).collect(), brute_force(docs)
    )
