"""Corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage except the last preserves the columns of `docs`, including extra
ones. Empty input produces empty output. See each operator's docstring for edge-case handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.llm.decontamination import decontaminate
from outlay.llm.jobs import SOURCE_WEIGHTS, export_tokens, read_table
from outlay.llm.mixing import plan_mix
from outlay.llm.quality import drop_low_quality, learn_quality_rules
from outlay.llm.simhash import drop_near_duplicates
from outlay.sources.scratch import ScratchDir


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or the rules learned from labelled data.

    Null and empty texts are dropped. Each row is evaluated only on its full text, including
    duplicate rows and rows with a null id.
    """
    labelled_docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    return drop_low_quality(docs, learn_quality_rules(labelled_docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each group of near duplicates.

    Identical rows also count as duplicates. Null and empty texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip the overlap from the rest.

    Rows with no overlap are unchanged, including null or empty texts, duplicates and null ids.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, emitting each zero to three times.

    Copies keep their id. A null source is treated as its own source. Null and empty texts are
    never sampled.
    """
    return plan_mix(docs, SOURCE_WEIGHTS).whole_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to token files and return the index read from them.

    A null or empty text is encoded as just the end token. Rows with a null id are written last.
    """
    return export_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", remove_benchmarks),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on `documents`, materializing each result in the shared scratch directory."""
    scratch = ScratchDir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), instead_of=docs)
    return docs
