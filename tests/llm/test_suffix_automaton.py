from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from outlay.llm.suffix_automaton import SuffixAutomaton
from outlay.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_lowercase_words
from tests.llm.corpus import binary, split_normalized_words, split_on_whitespace


def tokenize_letters(texts: list[str]):
    return split_lowercase_words(binary(map(" ".join, texts)), WHITE_SPACE)


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("aZ É\t\x0b_9"), max_size=5))
def test_word_splitting_matches_reference(texts):
    for separators, expected in (
        (WHITE_SPACE, [split_on_whitespace(text, lower=True) for text in texts]),
        (NOT_ALPHANUMERIC, [split_normalized_words(text) for text in texts]),
    ):
        words = split_lowercase_words(binary(texts), separators)
        assert [word.decode() for word in words.values.to_pylist()] == sum(expected, [])
        assert words.counts.tolist() == list(map(len, expected))


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.text("abc", max_size=12), max_size=5),
    st.lists(st.text("abcd")),
    st.integers(1, 3),
)
def test_matching_statistics_equal_brute_force(sequences, texts, min_length):
    automaton = SuffixAutomaton(tokenize_letters(sequences))
    expected = []
    for text_index, text in enumerate(texts):
        for end in range(1, len(text) + 1):
            match_lengths = (
                n
                for n in range(1, end + 1)
                if text[end - n : end] in "|".join(sequences)
            )
            if (length := max(match_lengths, default=0)) >= min_length:
                expected.append((text_index, end, length))
    matches = automaton.matches(tokenize_letters(texts), min_length)
    assert [
        (text_index, end, length) for text_index, end, _, length in matches
    ] == expected
    assert len(automaton.link) <= 2 * sum(map(len, sequences)) + 1
