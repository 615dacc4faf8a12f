"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from outlay.sql_statements import SqlStatements
from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row identity rest place copies size epoch slot found spans items n_words n_hit kept reason "
    "words lines hashes windows counts fingerprint group n_tokens start score part step payload "
    "content original a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def split_normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words, grouped into sentences."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeéilnorstu", k=rng.randint(2, 7)))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


EDGE_CASE_ROWS = [
    (900, None, "web"),
    (901, "", None),
    (902, " \t\r\n\x0b\x0c ", "web"),
    (903, "One", ""),
    (904, "ÉTÉ İi ΣΑΣ a b ﻿ x\x00y é ́z 日本語 🦀 ▁▁u \x1c <s> </s>", "Web"),
    (905, generate_text(905, 40), "web"),
    (905, generate_text(905, 40), "web"),
    (906, generate_text(906, 30), "books"),
    (906, generate_text(907, 30), "books"),
    (None, generate_text(908, 25), None),
    (None, None, None),
    (-5, generate_text(909, 60_000), "books"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, plus columns with conflicting names."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)
    )


def binary(texts: Iterable[str]) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.large_binary())


def run_reference_sql(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    conn = duckdb.connect()
    for table in ("documents", "benchmark", "pages"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return duckdb.from_arrow(
        conn.sql(SqlStatements().standalone(name)).to_arrow_table()
    )
