from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from outlay.llm import jobs
from outlay.llm.decision_lists import Rule, Threshold, learn_rules
from outlay.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_same_rows, get_executed_plan, make_df

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def brute_force(doc_id, text, *_):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "B\t", "\n", "\r\n", "#é🦀|"]
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=n % 70))) for n in range(300)),
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, rows), []).select(*BASE_COLUMNS).collect(),
        (brute_force(*row) for row in rows),
    )


def test_rejection_reason_is_first_matching_rule(spark):
    rules = [
        Rule((Threshold("digit_share", True, 0.5), Threshold("n_words", False, 12))),
        Rule((Threshold("digit_share", True, 0.1),)),
    ]
    repeated_text = "a b c d e " * 2
    cases = [
        (generate_text(0, 9), "n_words < 10"),
        (generate_text(0, 10), None),
        (repeated_text + generate_text(0, 40), None),
        (repeated_text + generate_text(0, 39), "repeat_word_share > 0.2"),
        (" ".join(map(str, range(12))), "digit_share > 0.5 AND n_words <= 12"),
        (" ".join(map(str, range(13))), "digit_share > 0.1"),
    ]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    )
    actual = (
        evaluate_quality(docs_df, rules)
        .orderBy("doc_id")
        .select("reason", "kept")
        .collect()
    )
    assert actual == [(reason, reason is None) for _, reason in cases]


def test_sequential_covering_recovers_true_rules_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_dataset():
        features = {name: rng.random(6000) for name in ("x", "y", "z", "noise")}
        return features, (features["x"] > 0.7) & (features["y"] <= 0.4) | (
            features["z"] > 0.9
        )

    features, labels = generate_dataset()
    rules = learn_rules(features, labels ^ (rng.random(6000) < 0.02), 0.9, 12)
    assert sorted(
        sorted(threshold.feature for threshold in rule.thresholds) for rule in rules
    ) == [
        ["x", "y"],
        ["z"],
    ]
    features, labels = generate_dataset()
    masks_by_rule = [
        [threshold.holds(features[threshold.feature]) for threshold in rule.thresholds]
        for rule in rules
    ]
    assert (
        np.any([np.all(masks, axis=0) for masks in masks_by_rule], axis=0) == labels
    ).mean() > 0.99
    assert learn_rules(features, rng.random(6000) < 0.1, 0.9, 12) == []


def test_learned_rules_generalize_to_held_out_labels(spark, medium_sample_dir):
    docs_df, labels_df = (
        jobs.read_table(spark, medium_sample_dir, t) for t in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    evaluated_df = evaluate_quality(docs_df, rules).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = Counter(
        evaluated_df.where("NOT base_failed").select("quality", "kept").collect()
    )
    assert (
        confusion_matrix[0, False] >= 4 * confusion_matrix[0, True]
        and confusion_matrix[0, False] > 5
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]


def test_edge_case_labels_and_rows(spark):
    # Synthetic low-quality documents with symbols appended to the words.
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 30).replace(" ", "### ")) for doc_id in range(12)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *low_quality_rows,
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(20, 50)),
    ]
    labels = [(row[0], int(row not in low_quality_rows)) for row in rows] + [
        (20, 0),
        (21, None),
        (777, 0),
    ]
    docs_df = documents(spark, rows)
    filtered_df = drop_low_quality(
        docs_df, learn_quality_rules(docs_df, make_df(spark, labels, LABEL_SCHEMA))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    expected = (
        row[:2]
        for row in rows
        if row not in low_quality_rows and not brute_force(*row)[-1]
    )
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), expected)
    assert learn_quality_rules(docs_df, make_df(spark, [], LABEL_SCHEMA)) == []
    assert (
        learn_quality_rules(documents(spark, []), make_df(spark, labels, LABEL_SCHEMA))
        == []
    )
    assert evaluate_quality(documents(spark, []), []).collect() == []


def test_job_matches_brute_force_without_python_udfs_or_shuffles(spark, sample_dir):
    docs = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result_df = jobs.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        result_df.select(*BASE_COLUMNS).collect(), (brute_force(*row) for row in docs)
    )
    assert result_df.where("kept AND base_failed").isEmpty()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(result_df))
