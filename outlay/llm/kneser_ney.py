"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), without pruning.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.
Spark counts the vocabulary, then the highest order, and derives each lower order from the distinct
n-grams above it. Every step is partitioned by the hash of the whole n-gram, which avoids skew from
frequent words and contexts. The counts are stored as sorted hash arrays. Scoring tasks memory-map
the whole model, with no shuffle, up to `mapped_bytes`; larger models are mapped shard by shard.

Each n-gram row stores its count. Below the highest order, this is the continuation count (the
number of distinct preceding words), followed by four statistics for the n-gram as a context: the
sum of the counts of its extensions, and how many of those counts are 1, 2, and 3 or more.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from xxhash import xxh64_intdigest

from outlay.llm.arrays import lengths_to_offsets, concat_ranges, row_sums
from outlay.llm.hash_arrays import (
    FANOUT_BITS,
    HashTable,
    extend_hash,
    hash_columns,
    narrowed,
)
from outlay.llm.lookups import (
    MAX_MAPPED_BYTES,
    Lookup,
    SliceProcessor,
    fits_one_task,
    with_mapped_tables,
    with_routed_lookups,
)
from outlay.llm.tallies import BLOCK_SCHEMA, KeyCounts, encode_blocks, sum_blocks
from outlay.llm.words import WHITE_SPACE, split_lowercase_words
from outlay.llm.workers import as_bytes, create_empty_folder, ship_library, text_slices
from outlay.sources.files import HadoopPath

# Maximum bytes of training text per shard, which bounds a counting task's memory.
SHARD_BYTES = 8 * 1024**2
# Discounts for counts of 1, 2, and 3 or more, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Additive smoothing constant for the unigram baseline.
BASELINE_SMOOTHING = 0.1

# Reserved word ids: 0 for unknown words, and 1 for start-of-text padding.
_BEGIN, _FIRST_WORD = 1, 2
# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = b""
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_Slices = Iterable[tuple[pa.RecordBatch, Sequence[Lookup]]]


@dataclass(frozen=True)
class LanguageModel:
    """A stored model. Level 0 is the vocabulary (count, word id), and level n holds the n-grams.

    `summaries[level]` holds the total count, the number of keys, and the counts of counts 1 to 4.
    """

    uri: str
    order: int
    shard_bits: int
    fan_bits: int
    summaries: list[list[int]] | None = None

    @property
    def train_tokens(self) -> int:
        return self.summaries[0][0]

    @property
    def vocabulary_size(self) -> int:
        return self.summaries[0][1]

    def table(self, level: int) -> HashTable:
        make_table = partial(
            HashTable, shard_bits=self.shard_bits, fan_bits=self.fan_bits
        )
        if level == 0:
            return make_table(f"{self.uri}/words", width=2, stored_bits=64)
        return make_table(
            f"{self.uri}/{level}-grams", width=5 if level < self.order else 1
        )

    def discounts(self, level: int) -> np.ndarray:
        """Return the discounts for counts of 0, 1, 2, and 3 or more."""
        n = [0, *self.summaries[level][2:]]
        if all(n[1:]):
            ratio = n[1] / (n[1] + 2 * n[2])
            estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
            if min(estimates) > 0:
                return np.array([0, *estimates])
        return np.array([0, *FALLBACK_DISCOUNTS])


def train_model(
    docs: DataFrame,
    folder: str,
    order: int = 3,
    *,
    shard_bytes: int = SHARD_BYTES,
    fan_bits: int = FANOUT_BITS,
    mapped_bytes: int = MAX_MAPPED_BYTES,
) -> LanguageModel:
    """Count every n-gram in the `text` of `docs`, and store the model in the empty `folder`.

    A null or empty text contributes only its end token. Long texts are not truncated, duplicate
    rows count each time, and other columns are ignored. A model trained on no rows gives every
    token probability 1. The keyword-only arguments partition the work and do not affect scores.
    """
    if order < 1:
        raise ValueError("The order must be 1 or more.")
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(col("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(
        -(-total_bytes // shard_bytes), spark.sparkContext.defaultParallelism
    )
    model = LanguageModel(
        create_empty_folder(spark, folder),
        order,
        (num_shards - 1).bit_length(),
        fan_bits,
    )

    word_blocks = texts.mapInArrow(partial(_count_words, model), BLOCK_SCHEMA)
    sum_blocks(
        word_blocks, model.table(0), (1, 1), partial(_store_words, model)
    ).count()
    blocks = _map_with_level_lookups(
        texts, model, 0, partial(_count_ngrams, model), BLOCK_SCHEMA, mapped_bytes
    )
    for level in range(order, 0, -1):
        table = model.table(level)
        store_shard = partial(_store_ngrams, model, level)
        blocks = sum_blocks(blocks, table, (level, table.width), store_shard)
    blocks.count()

    model = replace(model, summaries=_collect_level_summaries(spark, model))
    metadata = {name: value for name, value in asdict(model).items() if name != "uri"}
    HadoopPath(spark, f"{folder}/model.json").create(json.dumps(metadata).encode())
    return model


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that a completed `train_model` run wrote to `folder`."""
    metadata = json.loads(HadoopPath(spark, f"{folder}/model.json").read())
    return LanguageModel(HadoopPath(spark, folder).uri().rstrip("/"), **metadata)


def score_documents(
    docs: DataFrame, model: LanguageModel, mapped_bytes: int = MAX_MAPPED_BYTES
) -> DataFrame:
    """Compute the log10 probability `score` and `perplexity` per row of `docs` (`doc_id`, `text`).

    `n_tokens` includes the end token, `n_known` counts the tokens seen in training, and
    `base_score` is the score under additively smoothed unigrams. A null or empty text has only its
    end token, and long texts are not truncated. Duplicate rows and rows with a null id each produce
    an output row. Other columns are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
    )
    scores = _map_with_level_lookups(
        texts,
        model,
        model.order,
        partial(_score_slices, model),
        _SCORES_SCHEMA,
        mapped_bytes,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))


def _map_with_level_lookups(
    texts: DataFrame,
    model: LanguageModel,
    max_level: int,
    processor: SliceProcessor,
    schema: str,
    mapped_bytes: int,
) -> DataFrame:
    """Run `processor` over `texts` with lookups for levels 0 to `max_level`."""
    tables = [model.table(level) for level in range(max_level + 1)]
    model_bytes = HadoopPath(texts.sparkSession, unquote(model.uri)).total_size()
    if fits_one_task(model.uri, model_bytes, mapped_bytes):
        return with_mapped_tables(texts, tables, processor, schema)

    def request_words(rows: pa.RecordBatch, lookups: Sequence[Lookup]) -> dict:
        return {0: hash_columns(_Tokens(rows).keys)}

    def request_ngrams(rows: pa.RecordBatch, lookups: Sequence[Lookup]) -> dict:
        tokens = _Tokens(rows)
        _, ids = lookups[0](hash_columns(tokens.keys))
        padded_ids, _ = tokens.padded(ids, model.order)
        return dict(_ngram_hashes(padded_ids, max_level))

    return with_routed_lookups(
        texts,
        tables,
        processor,
        schema,
        [request_words, request_ngrams] if max_level else [request_words],
    )


class _Tokens:
    """Dictionary-encoded tokens: `places` indexes into `keys`, the distinct tokens' hashes."""

    def __init__(self, rows: pa.RecordBatch):
        words = split_lowercase_words(as_bytes(rows["text"]), WHITE_SPACE)
        encoded = words.values.dictionary_encode()
        distinct = [*encoded.dictionary.to_numpy(zero_copy_only=False), _END_TOKEN]
        self.keys = np.fromiter(
            map(xxh64_intdigest, distinct), np.uint64, len(distinct)
        )[None]
        self.places = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], len(distinct) - 1
        )
        self.lengths = words.counts + 1

    def padded(self, ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word ids with `order` - 1 start markers before each text, and token positions."""
        offsets = lengths_to_offsets(self.lengths + order - 1)
        positions = concat_ranges(offsets[:-1] + order - 1, self.lengths)
        padded_ids = np.full(offsets[-1], _BEGIN, ids.dtype)
        padded_ids[positions] = ids[self.places]
        return padded_ids, positions


def _ngram_hashes(
    padded_ids: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each level with the hashes of the n-grams ending at each position of `padded_ids`."""
    hashes = np.zeros(len(padded_ids), np.uint64)
    for level in range(1, order + 1):
        hashes = extend_hash(np.roll(hashes, 1), padded_ids)
        yield level, hashes


def _count_words(model: LanguageModel, batches: Iterator[pa.RecordBatch]):
    partial_counts = (
        KeyCounts(tokens.keys, narrowed(np.bincount(tokens.places))[None])
        for tokens in map(_Tokens, text_slices(batches))
    )
    return encode_blocks(partial_counts, model.table(0))


def _store_words(
    model: LanguageModel, shard: int, hashes: np.ndarray, tally: KeyCounts
):
    # Interleaving the shards' frequency ranks gives frequent words small ids, which compress well.
    counts = tally.counts[0].astype(np.int64)
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    ids = _FIRST_WORD + (ranks << model.shard_bits) + shard
    model.table(0).write(shard, hashes, np.vstack([counts, ids]))
    return []


def _count_ngrams(model: LanguageModel, slices: _Slices):
    def count_slice(rows: pa.RecordBatch, lookups: Sequence[Lookup]) -> KeyCounts:
        tokens = _Tokens(rows)
        _, ids = lookups[0](hash_columns(tokens.keys))
        padded_ids, positions = tokens.padded(narrowed(ids), model.order)
        ngrams = np.vstack(
            [padded_ids[positions - lag] for lag in reversed(range(model.order))]
        )
        return KeyCounts(ngrams, np.ones((1, len(positions)), np.uint8))

    return encode_blocks(
        (count_slice(*part) for part in slices), model.table(model.order)
    )


def _store_ngrams(
    model: LanguageModel, level: int, shard: int, hashes: np.ndarray, tally: KeyCounts
):
    """Write a shard and return its suffix and context counts for the next lower level."""
    model.table(level).write(shard, hashes, tally.counts)
    if level == 1:
        return []
    # N-grams made only of start markers occur as contexts, never as predicted events.
    ngrams = tally.keys[:, tally.counts[0] > 0]
    count = tally.counts[0, tally.counts[0] > 0]
    ones = np.ones(len(count), np.uint8)
    zeros = np.zeros(len(count), np.uint8)
    suffixes = KeyCounts(ngrams[1:], np.vstack([ones, zeros, zeros, zeros, zeros]))
    contexts = KeyCounts(
        ngrams[:-1], np.vstack([zeros, count, count == 1, count == 2, count > 2])
    )
    lower_table = model.table(level - 1)
    return [
        *encode_blocks([suffixes], lower_table),
        *encode_blocks([contexts], lower_table),
    ]


def _collect_level_summaries(
    spark: SparkSession, model: LanguageModel
) -> list[list[int]]:
    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            rows = []
            for level in range(model.order + 1):
                shard_data = model.table(level).open(shard)
                counts = shard_data["rows"][0].astype(np.int64)
                num_keys = np.bincount(shard_data["codes"], minlength=len(counts))
                counts_of_counts = (num_keys[counts == k].sum() for k in (1, 2, 3, 4))
                rows.append(
                    [
                        level,
                        num_keys @ counts,
                        num_keys[counts > 0].sum(),
                        *counts_of_counts,
                    ]
                )
            yield pa.record_batch(list(np.array(rows, np.int64).T), columns)

    columns = ["level", "total", "keys", "n1", "n2", "n3", "n4"]
    shards = spark.range(2**model.shard_bits)
    summaries = shards.mapInArrow(
        summarize_shards, ", ".join(f"{name} long" for name in columns)
    )
    return [
        list(row[1:])
        for row in sorted(summaries.groupBy("level").sum(*columns[1:]).collect())
    ]


def _score_slices(model: LanguageModel, slices: _Slices) -> Iterator[pa.RecordBatch]:
    smoothed_total = model.train_tokens + BASELINE_SMOOTHING * (
        model.vocabulary_size + 1
    )
    for rows, lookups in slices:
        tokens = _Tokens(rows)
        counts, ids = lookups[0](hash_columns(tokens.keys))
        baseline = np.log10((counts + BASELINE_SMOOTHING) / smoothed_total)
        probabilities = _interpolate_probabilities(
            model, lookups, *tokens.padded(ids, model.order)
        )
        offsets = lengths_to_offsets(tokens.lengths)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "n_tokens": tokens.lengths,
                "n_known": row_sums(
                    (counts > 0).astype(np.int64)[tokens.places], offsets
                ),
                "base_score": row_sums(baseline[tokens.places], offsets),
                "score": row_sums(np.log10(probabilities), offsets),
            }
        )


def _interpolate_probabilities(
    model: LanguageModel,
    lookups: Sequence[Lookup],
    padded_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Compute token probabilities at `positions`, interpolating up from a uniform distribution."""
    probability = np.full(len(positions), 1 / (model.vocabulary_size + 1))
    total, num_keys, n1, n2 = model.summaries[1][:4]
    context = np.array([[total], [n1], [n2], [num_keys - n1 - n2]])
    for level, hashes in _ngram_hashes(padded_ids, model.order):
        rows, discounts = lookups[level](hashes), model.discounts(level)
        count, total = rows[0, positions], context[0]
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts[1:], context[1:])
        )
        mass = count - discounts[np.minimum(count, 3)] + backoff_mass * probability
        np.divide(mass, total, out=probability, where=total > 0)
        context = rows[1:].take(positions - 1, axis=1)
    return probability
