from __future__ import annotations

import random

import pytest

from outlay.llm import jobs
from outlay.llm.license_texts import PHRASES, TEMPLATES
from outlay.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    binary,
    documents,
    split_normalized_words,
    generate_text,
)
from tests.support import assert_same_rows

INDEX = LicenseIndex()
MIT_GRANT = TEMPLATES[0][1]


def scan_license_spans(text: str) -> list[tuple]:
    return INDEX.scan(binary([text]))["spans"][0]


def find_expected_mentions(text: str | None, phrases=PHRASES) -> list[tuple]:
    words = split_normalized_words(text)
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    )


@pytest.mark.parametrize(
    "label, template", TEMPLATES, ids=[label for label, _ in TEMPLATES]
)
def test_exact_template_is_preferred_over_similar_templates(label, template):
    commented = "# " + template.upper().replace(" ", "\n# ")
    assert scan_license_spans(
        f"{generate_text(1, 20)} {commented} {generate_text(2, 20)}"
    ) == [(20, 20 + len(split_normalized_words(template)), label, 1.0)]


def test_matching_tolerates_edits_but_not_long_gaps_or_reordering():
    words = split_normalized_words(MIT_GRANT)
    edited = [*words[:20], "acme", "widgets", *words[23:50], *words[52:]]
    assert scan_license_spans(" ".join(edited)) == [
        (0, len(edited), "mit", (len(words) - 5) / len(words))
    ]
    assert (
        scan_license_spans(" ".join([*words[:45], generate_text(3, 13), *words[45:]]))
        == []
    )
    assert scan_license_spans(" ".join([*words[45:], *words[:45]])) == []


def test_repeated_notices_produce_separate_spans():
    assert [
        span[:3] for span in scan_license_spans("All rights reserved. " * 5000)
    ] == [(start, start + 3, "all-rights-reserved") for start in range(0, 15000, 3)]


def test_finds_nested_and_overlapping_phrases():
    phrases = {"a": "1", "a b": "2", "b a b": "3", "a b a b": "4"}
    index = LicenseIndex(phrases, [("long", "c b a b a b c")])
    texts = [" ".join(random.Random(seed).choices("aabbc", k=40)) for seed in range(50)]
    assert index.scan(binary(texts))["mentions"] == [
        find_expected_mentions(text, phrases) for text in texts
    ]


def test_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "MIT-License; mit licensed; GNU Lesser General Public License"),
    ]
    findings_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "labels", "score"
    )
    expected = [
        (row[0], len(split_normalized_words(row[1])), [], 0.0) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(findings_df.collect(), [*expected, (1, 9, ["gpl", "mit"], 0.0)])
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_detects_licenses_in_sample_data(spark, medium_sample_dir):
    docs_df = jobs.read_table(spark, medium_sample_dir, "documents")
    texts = dict(docs_df.select("doc_id", "text").collect())
    findings = jobs.license_findings(spark, medium_sample_dir).collect()
    assert len(findings) == len(texts) and any(row.n_base for row in findings)
    for row in findings:
        text = texts[row.doc_id]
        positions, labels = (
            [mention[i] for mention in find_expected_mentions(text)] for i in (0, 1)
        )
        bounds = min(positions, default=None), max(positions, default=None)
        assert row[1:6] == (
            len(split_normalized_words(text)),
            len(positions),
            *bounds,
            ",".join(sorted({*labels})),
        )
        assert {*labels} <= {*row.labels.split(",")} and 0 <= row.score <= 1
        assert ("cc-by-nc" in row.labels) == ("CC BY-NC 4.0" in text)
