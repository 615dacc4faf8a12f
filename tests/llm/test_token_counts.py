from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from outlay.llm import jobs, token_counts
from outlay.llm.token_counts import PieceCounter, count_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, binary, documents, generate_text
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def path(spark):
    return jobs.resolve_tokenizer_path(spark, jobs.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def counter(path):
    return PieceCounter(path)


def expected_rows(tokenizer, rows):
    for doc_id, text, *_ in rows:
        n_tokens = len(tokenizer.encode(text or ""))
        yield doc_id, len((text or "").encode()), n_tokens, n_tokens > 4096


@settings(deadline=None, database=None, max_examples=150)
@given(st.lists(st.text() | st.text(" ▁\r\n;)=aeht<s>é0"), max_size=8))
def test_token_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(binary(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("longest_in_step", [0, 10**6])
def test_vectorized_and_heap_merges_match_sentencepiece_on_long_runs(
    monkeypatch, counter, library, longest_in_step
):
    monkeypatch.setattr(token_counts, "LONGEST_IN_STEP", longest_in_step)
    texts = [
        pattern * repeats
        for pattern in (" ", "=", "a", "ab", "the")
        for repeats in (*range(1, 40), 500)
    ]
    texts += [
        generate_text(1, 200).replace(" ", ""),
        "".join(random.Random(0).choices("日本🦀er", k=900)),
    ]
    assert counter.count(binary(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_edge_case_rows(spark, path, library):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a" * 100_000),
        (2, "a " * 4095 + "a"),
        (3, "a " * 4096 + "a"),
    ]
    actual = count_tokens(documents(spark, rows), path).collect()
    assert_same_rows(actual, expected_rows(library, rows))
    assert {row.doc_id: row.over_limit for row in actual}.items() >= {
        2: False,
        3: True,
    }.items()
    assert count_tokens(documents(spark, []), path).collect() == []


def test_job_counts_tokens_in_one_pass_without_shuffle(spark, library, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    counts_df = jobs.token_counts(spark, sample_dir)
    assert_same_rows(counts_df.collect(), expected_rows(library, docs))
    plan = get_executed_plan(counts_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
