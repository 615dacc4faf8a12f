from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from outlay.llm import jobs
from outlay.llm.hash_arrays import HashTable, TableReader
from outlay.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    load_model,
    score_documents,
    train_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_on_whitespace
from tests.support import assert_same_rows

BEGIN, END = object(), object()


class ReferenceModel:
    """Dictionary-based reference implementation of the modified Kneser-Ney model."""

    def __init__(self, texts, order):
        self.order = order
        counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        self.words = Counter(ngram[-1] for ngram in counts[order].elements())
        for level in range(order - 1, 0, -1):
            counts[level] = Counter(ngram[1:] for ngram in counts[level + 1])
        self.kept, self.total, self.freed = (defaultdict(float) for _ in range(3))
        for ngram_counts in counts.values():
            discounts = self.discounts(Counter(ngram_counts.values()))
            for ngram, count in ngram_counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.freed[ngram[:-1]] += count - self.kept[ngram]

    @staticmethod
    def discounts(n):
        if not all(n[k] for k in (1, 2, 3, 4)):
            return FALLBACK_DISCOUNTS
        y = n[1] / (n[1] + 2 * n[2])
        estimates = (
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        )
        return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS

    def ngrams(self, text):
        tokens = [
            *[BEGIN] * (self.order - 1),
            *split_on_whitespace(text, lower=True),
            END,
        ]
        return list(zip(*(tokens[start:] for start in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        total = self.total[context]
        return (
            (self.kept[ngram] + self.freed[context] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        counts = [self.words[ngram[-1]] for ngram in self.ngrams(text)]
        total = self.words.total() + 0.1 * (len(self.words) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(log10((count + 0.1) / total) for count in counts),
            sum(log10(self.probability(ngram)) for ngram in self.ngrams(text)),
        )


def generate_zipf_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(0, 60))
    )


TRAINING_ROWS = [
    *EDGE_CASE_ROWS[:-1],
    *((doc_id, generate_zipf_text(doc_id)) for doc_id in range(300)),
]
EVALUATION_ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_zipf_text(doc_id)) for doc_id in range(290, 330)),
]


@pytest.mark.parametrize("shard_bits, stored_bits", [(0, 32), (3, 32), (2, 64)])
@pytest.mark.parametrize("size", [0, 3, 20_000])
def test_hash_table_round_trip(tmp_path, shard_bits, stored_bits, size):
    rng = np.random.default_rng(size)
    table = HashTable(f"{tmp_path.as_uri()}/table", shard_bits, 2, stored_bits)
    hashes = np.sort(rng.integers(0, 2**64, size, np.uint64))
    counts = np.vstack([rng.integers(1, 4, size), rng.choice([0, 2**40], size)])
    for shard in range(2**shard_bits):
        in_shard = table.shard_of(hashes) == shard
        table.write(shard, hashes[in_shard], counts[:, in_shard])
    reader = TableReader(table)
    lookup_indices = rng.permutation(np.tile(np.arange(size), 2))
    assert np.array_equal(
        reader.counts(hashes[lookup_indices]), counts[:, lookup_indices]
    )
    missing_hashes = np.append(
        rng.integers(0, 2**64, 5000, np.uint64), np.uint64([0, 2**64 - 1])
    )
    assert not reader.counts(missing_hashes).any()


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceModel([row[1] for row in TRAINING_ROWS], 3)
    for context in [
        (BEGIN, BEGIN),
        (BEGIN, "w1"),
        ("w1", "w2"),
        ("new", "w1"),
        ("w1", "new"),
    ]:
        mass = sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unknown"]
        )
        assert mass == pytest.approx(1)


@pytest.mark.parametrize(
    "order, shard_bytes", [(1, 10**6), (2, 10**6), (3, 1000), (5, 10**6)]
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    model = train_model(
        documents(spark, TRAINING_ROWS), str(tmp_path), order, shard_bytes=shard_bytes
    )
    assert tuple(model.discounts(min(order, 3))[1:]) != FALLBACK_DISCOUNTS
    reference = ReferenceModel([row[1] for row in TRAINING_ROWS], order)
    scores = score_documents(
        documents(spark, EVALUATION_ROWS), load_model(spark, str(tmp_path))
    ).collect()
    expected = [(row[0], *reference.scores(row[1])) for row in EVALUATION_ROWS]
    assert_same_rows((row[:5] for row in scores), expected)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in scores
    )


def test_scores_match_reference_when_model_exceeds_mmap_limit(spark, tmp_path):
    model = train_model(
        documents(spark, TRAINING_ROWS), f"{tmp_path}/a b", fan_bits=2, mapped_bytes=0
    )
    scores_df = score_documents(
        documents(spark, EVALUATION_ROWS), model, mapped_bytes=0
    ).drop("perplexity")
    reference = ReferenceModel([row[1] for row in TRAINING_ROWS], 3)
    assert_same_rows(
        scores_df.collect(),
        ((row[0], *reference.scores(row[1])) for row in EVALUATION_ROWS),
    )
    assert score_documents(documents(spark, []), model, mapped_bytes=0).collect() == []


def test_large_counts_do_not_overflow(spark, tmp_path):
    rows = [(1, "a b " * 70_000), (2, " ".join(f"a {i}" for i in range(70_000)))]
    model = train_model(documents(spark, rows), str(tmp_path))
    reference = ReferenceModel(dict(rows).values(), 3)
    scores = score_documents(documents(spark, rows), model).drop("perplexity").collect()
    assert_same_rows(
        scores, ((doc_id, *reference.scores(text)) for doc_id, text in rows)
    )


def test_empty_input(spark, tmp_path):
    model = train_model(documents(spark, []), str(tmp_path))
    assert score_documents(documents(spark, []), model).collect() == []
    assert score_documents(documents(spark, [(1, "a")]), model).collect() == [
        (1, 2, 0, 0, 0, 1)
    ]


def test_job_fits_training_split_and_beats_baseline_on_holdout(spark, sample_dir):
    texts = dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out], 3
    )
    rows = jobs.language_model_scores(spark, sample_dir).collect()
    assert {row.train_tokens for row in rows} == {reference.words.total()}
    assert_same_rows(
        ((*row[:4], row.base_score, row.score) for row in rows),
        (
            (doc_id, doc_id in held_out, *reference.scores(text))
            for doc_id, text in texts.items()
        ),
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
