from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from outlay.llm import jobs
from outlay.llm.encoder import Encoder
from outlay.llm.token_files import write_token_files
from outlay.llm.token_ranges import read_token_ranges
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, make_df, settings

RANGE_SCHEMA = "start long, stop long"
# Skew the corpus with one large document so that its file spans many range join bins.
ROWS = [
    (doc_id, generate_text(doc_id, 5000 if doc_id == 40 else doc_id % 9))
    for doc_id in range(100)
]


def write(spark, rows, folder):
    encoder = Encoder(jobs.resolve_tokenizer_path(spark, jobs.ENCODING_TOKENIZER))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return write_token_files(documents(spark, rows), str(folder), encoder, 2)


def read(spark, ranges, folder):
    conflicting_columns = {
        name: lit(name) for name in ("cell", "file", "part", "size", "n_tokens", "ids")
    }
    ranges_df = make_df(spark, ranges, RANGE_SCHEMA).withColumns(conflicting_columns)
    return read_token_ranges(ranges_df, str(folder)).collect()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("tokens")


@pytest.fixture(scope="module", autouse=True)
def file_starts(spark, folder):
    return [row.start for row in write(spark, ROWS, folder).collect()]


@pytest.fixture(scope="module")
def ids(spark):
    tokenizer = Tokenizer.from_file(
        jobs.resolve_tokenizer_path(spark, jobs.ENCODING_TOKENIZER)
    )
    encodings = tokenizer.encode_batch(
        [text for _, text in ROWS], add_special_tokens=False
    )
    return np.array(
        [token for encoding in encodings for token in (*encoding.ids, 2)], "<u4"
    )


def test_ranges_span_documents_and_files(spark, folder, file_starts, ids):
    assert len(file_starts) > 4
    rng = random.Random(0)
    boundaries = {
        max(start + delta, 0) for start in file_starts for delta in (-1, 0, 1)
    }
    boundaries |= {len(ids), *rng.sample(range(len(ids)), 8)}
    ranges = [
        (start, stop) for start in boundaries for stop in boundaries if start < stop
    ]
    expected = (
        (start, stop, stop - start, ids[start:stop].tobytes()) for start, stop in ranges
    )
    assert_same_rows(read(spark, ranges, folder), expected)


def test_edge_case_ranges(spark, folder, ids):
    end = len(ids)
    empty_ranges = [
        (5, 5),
        (9, 3),
        (-9, -3),
        (end, end + 4),
        (None, 7),
        (7, None),
        (None, None),
    ]
    clipped_ranges = {
        (-4, 3): ids[:3],
        (end - 2, end + 9): ids[-2:],
        (-(2**63), 2**63 - 1): ids,
    }
    expected = dict.fromkeys(empty_ranges, ids[:0]) | clipped_ranges
    assert_same_rows(
        read(spark, [*expected] * 2, folder),
        (
            (*bounds, len(tokens), tokens.tobytes())
            for bounds, tokens in expected.items()
        ),
    )
    assert read(spark, [], folder) == []


def test_empty_corpus_returns_no_tokens(spark, tmp_path):
    write(spark, [], tmp_path)
    assert read(spark, [(0, 8)], tmp_path) == [(0, 8, 0, b"")]
