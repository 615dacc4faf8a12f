"""Detect licence texts in documents and report their positions and coverage.

Phrases and templates share one generalised suffix automaton, and each document is streamed through
it without a shuffle. Maximal matches are used as anchors. Anchors that occur in the same order in
the document and a template are chained into a span, tolerating changed names, years and line
decoration.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, takewhile
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from outlay.llm.license_texts import PHRASES, TEMPLATES
from outlay.llm.suffix_automaton import ROOT, SuffixAutomaton
from outlay.llm.words import NOT_ALPHANUMERIC, split_lowercase_words
from outlay.llm.workers import map_texts, ship_library

# Limit the total size of the indexed texts, because the automaton is broadcast.
MAX_TEMPLATE_BYTES = 4 * 1024**2

_FINDINGS_SCHEMA = (
    "n_words long, mentions array<struct<first_word long, label string>>, "
    "spans array<struct<first_word long, end_word long, label string, coverage double>>"
)


class _MatchChain(NamedTuple):
    """A chain of matches that covers `covered` words of a template and ends at `template_end`."""

    covered: int
    first_word: int
    end_word: int
    template_end: int


class LicenseIndex:
    """An index of labelled `phrases` (full matches only) and `templates` (partial matches allowed).

    Anchors have at least `anchor_words` words. A chain may skip up to `gap_words` words between
    anchors, in both text and template, and must cover at least `min_coverage` of the template.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        anchor_words: int = 3,
        gap_words: int = 12,
        min_coverage: float = 0.8,
    ):
        texts = pa.array(
            [*phrases, *(text for _, text in templates)], pa.large_binary()
        )
        if texts.nbytes > MAX_TEMPLATE_BYTES:
            raise ValueError(
                f"One scan can look for {MAX_TEMPLATE_BYTES} bytes of text at most."
            )
        if anchor_words < 1:
            raise ValueError("An anchor needs a word or more.")
        self._automaton = automaton = SuffixAutomaton(
            split_lowercase_words(texts, NOT_ALPHANUMERIC)
        )
        self._anchor_words = anchor_words
        self._gap_words = gap_words
        self._min_coverage = min_coverage

        self._phrase_labels = defaultdict(list)
        for label, prefixes in zip(phrases.values(), automaton.prefixes):
            for final_state in prefixes[-1:]:
                self._phrase_labels[final_state].append(label)
        self._next_phrase = automaton.nearest(self._phrase_labels)
        phrase_lengths = [automaton.length[state] for state in self._phrase_labels]
        self._shortest = min([anchor_words, *phrase_lengths])

        self._templates = []
        self._endings = defaultdict(list)
        for (label, _), prefixes in zip(templates, automaton.prefixes[len(phrases) :]):
            for end, prefix in enumerate(prefixes, 1):
                for state in self._long_suffixes(prefix):
                    self._endings[state].append((len(self._templates), end))
            self._templates.append((label, len(prefixes)))

    def scan(self, texts: pa.Array) -> dict:
        words = split_lowercase_words(texts, NOT_ALPHANUMERIC)
        mentions = [[]] * len(texts)
        spans = [[]] * len(texts)
        for index, group in groupby(
            self._automaton.matches(words, self._shortest), itemgetter(0)
        ):
            matches = [match[1:] for match in group]
            mentions[index], spans[index] = sorted(
                self._mentions(matches)
            ), self._spans(matches)
        return {"n_words": words.counts, "mentions": mentions, "spans": spans}

    def _long_suffixes(self, state: int) -> Iterator[int]:
        while self._automaton.length[state] >= self._anchor_words:
            yield state
            state = self._automaton.link[state]

    def _mentions(self, matches: list[tuple]) -> Iterator[tuple[int, str]]:
        for end, state, length in matches:
            while (state := self._next_phrase[state]) != ROOT:
                if (size := self._automaton.length[state]) <= length:
                    yield from (
                        (end - size, label) for label in self._phrase_labels[state]
                    )
                state = self._automaton.link[state]

    def _anchors(self, matches: list[tuple]) -> list[tuple[int, int, int, int]]:
        """Return the maximal matches as sorted (template id, end, template end, length) tuples."""
        anchor_lengths = {}
        for end, match_state, length in matches:
            for state in (
                self._long_suffixes(match_state) if length >= self._anchor_words else ()
            ):
                size = min(length, self._automaton.length[state])
                for template_id, template_end in self._endings.get(state, ()):
                    anchor_lengths.setdefault((template_id, end, template_end), size)
                    anchor_lengths.pop((template_id, end - 1, template_end - 1), None)
        return sorted((*position, size) for position, size in anchor_lengths.items())

    def _chains(self, anchors: Iterator[tuple]) -> list[_MatchChain]:
        """Return the best chain ending at each anchor of a single template."""
        chains: list[_MatchChain] = []
        for _, end, template_end, length in anchors:
            max_step = length + self._gap_words
            best = (length, end - length)
            for prev in takewhile(
                lambda chain: end - chain.end_word <= max_step, reversed(chains)
            ):
                steps = (end - prev.end_word, template_end - prev.template_end)
                if min(steps) > 0 and max(steps) <= max_step:
                    best = max(
                        best, (prev.covered + min(length, *steps), prev.first_word)
                    )
            chains.append(_MatchChain(*best, end, template_end))
        return chains

    def _spans(self, matches: list[tuple]) -> list[tuple[int, int, str, float]]:
        """Return disjoint spans, resolving overlaps by highest covered minus missing word count."""
        candidates = []
        for template_id, anchors in groupby(self._anchors(matches), itemgetter(0)):
            label, size = self._templates[template_id]
            candidates += [
                (size - 2 * covered, start, end, label, covered / size)
                for covered, start, end, _ in self._chains(anchors)
                if covered / size >= self._min_coverage
            ]
        spans = []
        for _, start, end, label, coverage in sorted(candidates):
            index = bisect_left(spans, end, key=itemgetter(0))
            if index == 0 or spans[index - 1][1] <= start:
                spans.insert(index, (start, end, label, coverage))
        return spans


def scan_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Scan each row of `docs` (`doc_id`, `text`) for licence phrases and templates.

    Returns `doc_id`, `n_words`, `mentions`, `spans`, `labels` and `score`. `mentions` holds phrase
    matches and `spans` holds template matches, with zero-based word positions. `labels` holds the
    sorted distinct labels of both, and `score` is the highest coverage, or 0 if there are no spans.
    Words are split on non-alphanumeric ASCII characters, and matching ignores ASCII case.

    Null and empty texts have no words, and long texts are not truncated. Duplicate rows and rows
    with a null id each produce an output row. Other columns are ignored, and there is no shuffle.
    """
    ship_library(docs.sparkSession)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index or LicenseIndex())
    findings = map_texts(
        lambda texts: broadcast_index.value.scan(texts), _FINDINGS_SCHEMA, col("text")
    )
    return docs.select("doc_id", findings.alias("found")).selectExpr(
        "doc_id",
        "found.*",
        "sort_array(array_union(found.mentions.label, found.spans.label)) AS labels",
        "coalesce(array_max(found.spans.coverage), 0D) AS score",
    )
