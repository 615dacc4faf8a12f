from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import lit, size

from outlay.llm import jobs
from outlay.llm.decontamination import (
    ContaminationLimits,
    decontaminate,
    find_contamination,
)
from outlay.llm.workers import ship_library
from outlay.sources.files import HadoopPath
from outlay.sources.scratch import get_shared_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_normalized_words,
    generate_text,
    run_reference_sql,
)
from tests.support import (
    assert_matches,
    assert_same_rows,
    get_executed_plan,
    make_df,
    settings,
)

ITEM_SCHEMA = "item_id long, text string"
PASSAGE = " ".join(f"q{i}é" for i in range(13))


def brute_force(rows, items, window):
    for doc_id, text, *_ in rows:
        words = split_normalized_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = split_normalized_words(item_text)
            n = min(len(item_words), window)
            ngrams = {
                tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1)
            } - {()}
            for i in range(len(words) - n + 1):
                if tuple(words[i : i + n]) in ngrams:
                    hit_positions.update(range(i, i + n))
                    matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), bool(hit_positions) and 20 * len(
            hit_positions
        ) >= len(words), item_ids


@pytest.mark.parametrize("automaton_bytes", [90, 10**6])
def test_single_and_multi_pass_results_match_brute_force(spark, automaton_bytes):
    rng = random.Random(0)

    def make_text(max_words: int) -> str:
        return ", ".join(rng.choices("abcAé", k=rng.randint(0, max_words)))

    items = [(i % 11, make_text(9)) for i in range(14)]
    items += [
        (None, "one"),
        (20, None),
        (21, "?!"),
        (22, "a a a a a a a"),
        (23, generate_text(909, 20)),
    ]
    rows = [*EDGE_CASE_ROWS, *((doc_id, make_text(60)) for doc_id in range(150))]
    limits = ContaminationLimits(window=4, automaton_bytes=automaton_bytes)
    result = find_contamination(
        documents(spark, rows), make_df(spark, items, ITEM_SCHEMA), limits
    )
    assert_same_rows((row[:5] for row in result.collect()), brute_force(rows, items, 4))


def test_reports_longest_match_and_span(spark):
    items = make_df(spark, [(1, f"{PASSAGE} and more")], ITEM_SCHEMA)
    (result,) = find_contamination(
        documents(spark, [(1, f"é: {PASSAGE}, AND so")]), items
    ).collect()
    assert (result.longest_match, result.spans) == (
        14,
        [(1, 15, 4, len(PASSAGE.encode()) + 9)],
    )


def test_drops_contaminated_rows_and_removes_spans_below_threshold(spark):
    filler = generate_text(0, 247)
    unchanged_rows = [*EDGE_CASE_ROWS, (4, PASSAGE.partition(" ")[2], None)]
    rows = [
        (1, f"{filler} {PASSAGE}"),
        (2, f"{filler} é ({PASSAGE.replace('q', 'Q')})"),
        (3, f"{PASSAGE}! {filler} {filler} {filler} {PASSAGE}"),
        *unchanged_rows,
    ]
    docs = documents(spark, rows).withColumn("n_chars", lit(-1))
    clean_df = decontaminate(docs, make_df(spark, [(1, PASSAGE)], ITEM_SCHEMA))
    assert clean_df.dtypes == docs.dtypes
    redacted_rows = [(2, f"{filler} é ()"), (3, f"! {filler} {filler} {filler} ")]
    assert_same_rows(
        clean_df.select("doc_id", "text", "n_chars").collect(),
        [
            *((*row, len(row[1])) for row in redacted_rows),
            *((*row[:2], -1) for row in unchanged_rows),
        ],
    )


def test_short_item_counts_towards_coverage_but_is_not_removed(spark):
    filler, (seven_words, eight_words) = generate_text(0, 400), (
        "a b c d e f g",
        "h i j k l m n o",
    )
    rows = [
        (1, f"Yes, {filler}"),
        (2, "Yes, yes."),
        (3, f"{seven_words} {filler} {eight_words}"),
    ]
    items = make_df(spark, enumerate(["Yes", seven_words, eight_words]), ITEM_SCHEMA)
    clean_df = decontaminate(documents(spark, rows), items).select("doc_id", "text")
    assert sorted(clean_df.collect()) == [rows[0], (3, f"{seven_words} {filler} ")]


def test_multi_pass_materializes_hits_without_document_text(spark):
    rows = [
        (doc_id, f"{generate_text(doc_id, 5000)} {PASSAGE} and more")
        for doc_id in range(20)
    ]
    items = make_df(
        spark,
        enumerate([PASSAGE, f"{PASSAGE} and more", generate_text(99, 20)]),
        ITEM_SCHEMA,
    )
    ship_library(spark)
    shared_dir = HadoopPath(spark, get_shared_dir(spark))
    size_before = shared_dir.total_size()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = find_contamination(
            documents(spark, rows), items, ContaminationLimits(automaton_bytes=1)
        )
        assert (
            result.select("n_hit", size("spans"), "items").collect()
            == [(15, 1, [*"01"])] * 20
        )
    assert (
        shared_dir.total_size() - size_before < sum(len(text) for _, text in rows) / 10
    )


def test_empty_tables(spark):
    result = find_contamination(
        documents(spark, [(1, "a b")]), make_df(spark, [], ITEM_SCHEMA)
    )
    assert result.collect() == [(1, 2, 0, False, [], [], 0)]
    assert (
        decontaminate(
            documents(spark, []), make_df(spark, [(1, PASSAGE)], ITEM_SCHEMA)
        ).collect()
        == []
    )


def test_job_matches_reference_sql_without_shuffle(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches(result, run_reference_sql("benchmark_contamination", sample_dir))
    assert result.filter(
        "contaminated"
    ).count() > 0 and "Exchange" not in get_executed_plan(result)
