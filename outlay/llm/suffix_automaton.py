"""A word-level generalised suffix automaton (Blumer et al., 1987) for streaming text matching."""

from __future__ import annotations

from collections.abc import Container, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow.compute as pc

from outlay.llm.words import Words

ROOT = 0


class SuffixAutomaton:
    """Accepts every word n-gram of the given sequences, using at most two states per word.

    A state represents the n-grams with the same end positions: the longest has `length[state]`
    words, and the rest are its suffixes down to `length[link[state]] + 1` words. `prefixes[i][j]`
    is the state for the first `j + 1` words of sequence `i`.
    """

    def __init__(self, sequences: Words):
        encoded = sequences.values.dictionary_encode()
        tokens = encoded.indices.to_pylist()
        self._vocabulary = encoded.dictionary
        self._moves: list[dict[int, int]] = [{}]
        self.link, self.length = [ROOT], [0]
        self.prefixes: list[list[int]] = []
        for start, stop in pairwise(sequences.offsets):
            _, *states = accumulate(tokens[start:stop], self._extend, initial=ROOT)
            self.prefixes.append(states)

    def nearest(self, marked: Container[int]) -> list[int]:
        """Return each state's nearest marked suffix-link ancestor (including itself), or `ROOT`."""
        nearest = [ROOT] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            nearest[state] = state if state in marked else nearest[self.link[state]]
        return nearest

    def matches(
        self, words: Words, min_length: int
    ) -> Iterator[tuple[int, int, int, int]]:
        """Compute the matching statistics of `words` for matches of at least `min_length` words.

        Yields (text_idx, end, state, length) in input order, where `length` is the word count of
        the longest match ending at `end` (exclusive) in that text. An out-of-vocabulary word resets
        the automaton to the root, so only spans of at least `min_length` known words are scanned.
        """
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        tokens = np.insert(tokens, words.offsets, -1)
        text_starts = words.offsets + np.arange(len(words.offsets)) + 1
        spans = (np.flatnonzero(np.diff(tokens >= 0)) + 1).reshape(-1, 2)
        spans = spans[spans[:, 1] - spans[:, 0] >= min_length]
        text_indices = np.searchsorted(text_starts, spans[:, 0], "right") - 1

        transitions = self._moves
        link = self.link
        lengths = self.length
        for text_idx, text_start, (start, stop) in zip(
            text_indices.tolist(), text_starts[text_indices].tolist(), spans.tolist()
        ):
            state, length = ROOT, 0
            for end, token in enumerate(
                tokens[start:stop].tolist(), start - text_start + 1
            ):
                while token not in transitions[state]:
                    state = link[state]
                    length = lengths[state]
                state = transitions[state][token]
                length = length + 1
                if length >= min_length:
                    yield text_idx, end, state, length

    def _extend(self, last: int, token: int) -> int:
        """Append `token` to the longest n-gram of state `last` and return the resulting state."""
        if token in self._moves[last]:
            return self._solid_move(last, token)
        new_state = self._add_state({}, ROOT, self.length[last] + 1)
        state = last
        while token not in self._moves[state]:
            self._moves[state][token] = new_state
            if state == ROOT:
                return new_state
            state = self.link[state]
        self.link[new_state] = self._solid_move(state, token)
        return new_state

    def _solid_move(self, state: int, token: int) -> int:
        """Follow the `token` transition, cloning the target if it represents longer n-grams too."""
        target = self._moves[state][token]
        length = self.length[state] + 1
        if self.length[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self.link[target], length)
        self.link[target] = clone
        while self._moves[state][token] == target:
            self._moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
