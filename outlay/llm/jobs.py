"""Corpus jobs with production settings. Each job reads from a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from outlay.llm.decontamination import find_contamination
from outlay.llm.kneser_ney import score_documents, train_model
from outlay.llm.licenses import scan_licenses
from outlay.llm.mixing import plan_mix
from outlay.llm.quality import evaluate_quality, learn_quality_rules
from outlay.llm.simhash import find_near_duplicate_groups
from outlay.llm.token_counts import count_tokens
from outlay.llm.token_files import Encoder, read_token_files, write_token_files
from outlay.llm.warc import read_archives, write_archives
from outlay.sources.scratch import ScratchDir

# Assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
END_OF_DOCUMENT = 2
ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"

TOKENIZER_DIR_KEY = "spark.outlay.llm.tokenizer.dir"
OUTPUT_DIR_KEY = "spark.outlay.llm.output.dir"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def resolve_tokenizer_path(spark: SparkSession, name: str) -> str:
    """Resolve `name` under the `TOKENIZER_DIR_KEY` directory, falling back to $TOKENIZER_DIR."""
    tokenizer_dir = spark.conf.get(TOKENIZER_DIR_KEY, None) or os.environ.get(
        "TOKENIZER_DIR"
    )
    if not tokenizer_dir:
        raise RuntimeError(
            f"Set {TOKENIZER_DIR_KEY} or TOKENIZER_DIR to the folder with {name}."
        )
    return os.path.join(tokenizer_dir, name)


def resolve_output_folder(spark: SparkSession, name: str) -> str:
    """Resolve `name` under `OUTPUT_DIR_KEY`, or an application-scoped scratch directory if unset."""
    return f"{spark.conf.get(OUTPUT_DIR_KEY, None) or ScratchDir(spark).path}/{name}"


def export_tokens(docs: DataFrame) -> DataFrame:
    """Write `docs` as token files, then read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = resolve_output_folder(spark, "tokens")
    encoder = Encoder(resolve_tokenizer_path(spark, ENCODING_TOKENIZER), by_word=True)
    write_token_files(docs, output_dir, encoder, END_OF_DOCUMENT)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words used from each document in a corpus-sized mix capped at three epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS).usage()


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export bit-packed token files and return each document's offset, length and checksum."""
    return export_tokens(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag those that exceed a 4,096-token context."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(spark, COUNTING_TOKENIZER))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files and read back each page's record metadata."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), resolve_output_folder(spark, "warc")
    )
    return read_archives(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    docs, items = (
        read_table(spark, data_dir, table) for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_model(
        docs.filter(~held_out), resolve_output_folder(spark, "language_model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.first_word").alias("first_word"),
        array_max("mentions.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    docs, labels = (
        read_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return evaluate_quality(docs, learn_quality_rules(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    )
