"""Find and remove benchmark text in training documents.

Benchmark items are indexed in a generalised suffix automaton, and documents are scanned map-side.
Words are delimited by non-alphanumeric ASCII characters, with A-Z lowercased. A window is an n-gram
of `window` consecutive words from an item, or the whole item if it is shorter. A document word is a
hit if it falls inside a matching window.

A benchmark that fits in one automaton needs no shuffle. A larger one takes one pass per automaton;
intermediate passes store only their hits, and the final pass looks them up by content hash.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
    substr,
    transform,
    unhex,
    when,
    zip_with,
)

from outlay.llm.suffix_automaton import ROOT, SuffixAutomaton
from outlay.llm.words import NOT_ALPHANUMERIC, split_lowercase_words
from outlay.llm.workers import map_texts, ship_library
from outlay.operators.frames import union_all
from outlay.operators.joins import lookup
from outlay.sources.scratch import ScratchDir

_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_FINDINGS_SCHEMA = (
    "n_words long, longest_match long, items array<string>, "
    f"spans array<struct<{', '.join(f'{name} long' for name in _SPAN_FIELDS)}>>"
)


@dataclass(frozen=True)
class ContaminationLimits:
    """Contamination thresholds and the size limit for each automaton.

    A document is contaminated if at least `percent` percent of its words are hits. In the other
    documents, only spans of at least `span_words` words are removed, so that a short item such as
    "Yes" does not fragment clean text. A benchmark with more than `automaton_bytes` of text is
    matched in several passes, which bounds the broadcast size.
    """

    window: int = 13
    percent: int = 5
    span_words: int = 8
    automaton_bytes: int = 3 * 1024**2


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Match each row of `docs` (`doc_id`, `text`) against benchmark `items` (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `n_hit`, `contaminated`, the sorted ids of the `items` with a
    window in the text, the merged `spans` of matched words, and the `longest_match` that contains a
    window.

    In both inputs, null and empty texts have no words, and long texts are not truncated. Items that
    share an id count once; an item with a null id still matches but is not listed. Duplicate
    documents and those with a null id each get a row. Other columns are ignored, and an empty
    benchmark produces no hits.
    """
    return _scan_documents(docs.select("doc_id", "text"), items, limits).select(
        "row.doc_id",
        "n_words",
        "n_hit",
        "contaminated",
        "items",
        "spans",
        "longest_match",
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    limits: ContaminationLimits = ContaminationLimits(),
) -> DataFrame:
    """Drop contaminated rows from `docs` and remove long matched spans from the rest.

    If present, `n_chars` is updated to the new length. Rows without such spans (including null
    texts) and all other columns are unchanged. Edge cases are handled as in `find_contamination`.
    """
    row = col("row")
    has_no_spans = F.size("spans") == 0
    long_spans = F.filter(
        "spans", lambda span: span.end_word - span.first_word >= limits.span_words
    )
    cleaned = row.withField(
        "text", when(has_no_spans, row["text"]).otherwise(col("rest"))
    )
    if "n_chars" in docs.columns:
        length = F.length("rest").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withField(
            "n_chars", when(has_no_spans, row["n_chars"]).otherwise(length)
        )
    return (
        _scan_documents(docs, items, limits)
        .filter("NOT contaminated")
        .withColumn("spans", long_spans)
        .withColumn(
            "rest", when(~has_no_spans, _remove_spans(row["text"], col("spans")))
        )
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end_byte"], lit(0).cast("long"))
    stops = array_append(spans["first_byte"], octet_length(text).cast("long"))

    def extract_unmatched(text_bytes: Column) -> Column:
        segments = zip_with(
            starts, stops, lambda a, b: substr(text_bytes, a + 1, b - a)
        )
        return segments.cast("array<string>")

    return array_join(
        flatten(transform(array(text.cast("binary")), extract_unmatched)), ""
    )


def _scan_documents(
    docs: DataFrame, items: DataFrame, limits: ContaminationLimits
) -> DataFrame:
    """Return each document as a `row` struct alongside its contamination findings."""
    spark = docs.sparkSession
    ship_library(spark)
    df = docs.select(
        struct("*").alias("row"), unhex(sha2("text", 256)).alias("content")
    )
    scratch = ScratchDir(spark)
    prior_findings = lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>")
    index, pass_results = None, []
    for block in _iter_item_blocks(items, limits.automaton_bytes):
        if index is not None:
            hits = df.select("content", _find_matches(index, prior_findings)).filter(
                "size(found.spans) > 0"
            )
            pass_results.append(
                scratch.keep(hits.select("content", "found.*").distinct())
            )
            index.destroy()
        index = spark.sparkContext.broadcast(WindowIndex(block, limits.window))
    if pass_results:
        df = lookup(df, scratch.keep(_merge_findings(pass_results)), ["content"])
        prior_findings = col("found")
    df = df.select("row", _find_matches(index, prior_findings))

    n_hit = "aggregate(found.spans, 0L, (n, span) -> n + span.end_word - span.first_word) AS n_hit"
    return df.selectExpr("row", "found.*", n_hit).withColumn(
        "contaminated", expr(f"n_hit > 0 AND 100 * n_hit >= {limits.percent} * n_words")
    )


def _find_matches(index: Broadcast, prior_findings: Column) -> Column:
    text = col("row.text")
    findings = map_texts(
        lambda *columns: index.value.scan(*columns),
        _FINDINGS_SCHEMA,
        text,
        prior_findings,
    )
    return findings.alias("found")


def _merge_findings(pass_results: Sequence[DataFrame]) -> DataFrame:
    """Merge findings by `content` hash into `found`. Each pass has at most one row per hash."""
    findings = struct(
        *(F.max(name).alias(name) for name in ("n_words", "longest_match")),
        *(flatten(collect_list(name)).alias(name) for name in ("items", "spans")),
    )
    return union_all(pass_results).groupBy("content").agg(findings.alias("found"))


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield one or more blocks of up to `block_bytes`; an oversized item gets its own block."""
    df = items.filter("text IS NOT NULL").selectExpr("string(item_id)", "binary(text)")
    block, size = [], 0
    for item_id, text in df.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + 1
    yield block


class WindowIndex:
    """A suffix automaton over benchmark items, with a map from each window state to item ids."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int):
        if window < 1:
            raise ValueError("A window needs a word or more.")
        texts = pa.array([text for _, text in items], pa.large_binary())
        self._automaton = automaton = SuffixAutomaton(
            split_lowercase_words(texts, NOT_ALPHANUMERIC)
        )
        self._window = window
        length, link = automaton.length, automaton.link
        last_window = automaton.nearest(
            {
                state
                for state in range(len(link))
                if length[link[state]] < window <= length[state]
            }
        )
        self._owners = defaultdict(list)
        for (item_id, _), prefixes in zip(items, automaton.prefixes):
            window_states = {last_window[state] for state in prefixes[window - 1 :]}
            for state in window_states or prefixes[-1:]:
                self._owners[state].append(item_id)
        self._next_window = automaton.nearest(self._owners)
        self._shortest = min([window, *(length[state] for state in self._owners)])

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> dict:
        """Scan `texts` and merge the results with `prior_findings` from other automata."""
        words = split_lowercase_words(texts, NOT_ALPHANUMERIC)
        _, longest, item_ids, spans = (
            field.to_pylist() for field in prior_findings.flatten()
        )
        longest, item_ids = [length or 0 for length in longest], [
            set(ids or ()) for ids in item_ids
        ]
        hits = [
            [(span["first_word"], span["end_word"]) for span in doc_spans or ()]
            for doc_spans in spans
        ]
        for doc_index, matches in groupby(
            self._automaton.matches(words, self._shortest), itemgetter(0)
        ):
            window_states = set()
            for _, end, state, length in matches:
                if suffix_states := self._windows_ending(state, length):
                    window_states.update(suffix_states)
                    hits[doc_index].append((end - self._size(suffix_states[0]), end))
                    longest[doc_index] = max(longest[doc_index], length)
            item_ids[doc_index].update(
                item_id for state in window_states for item_id in self._owners[state]
            )
        return {
            "n_words": words.counts,
            "longest_match": longest,
            "items": [sorted(ids - {None}) for ids in item_ids],
            "spans": [
                [
                    (start, end, *words.byte_span(doc_index, start, end))
                    for start, end in _merged(doc_hits)
                ]
                for doc_index, doc_hits in enumerate(hits)
            ],
        }

    def _size(self, window_state: int) -> int:
        return min(self._automaton.length[window_state], self._window)

    def _windows_ending(self, state: int, length: int) -> list[int]:
        """Return the states of windows that are suffixes of a `length`-word match, longest first."""
        window_states = []
        while (state := self._next_window[state]) != ROOT:
            if self._size(state) <= length:
                window_states.append(state)
            state = self._automaton.link[state]
        return window_states


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
