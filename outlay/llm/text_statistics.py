"""Per-document statistics for quality rules, as Spark expressions: one scan and no shuffle."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from outlay.llm.words import WORD_PATTERN, extract_words

REPEAT_WINDOW = 5
_POSITION_BITS = 31

# Ratio features available to rules in addition to `n_words`, as (numerator, denominator).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "sentence_ends_per_word": ("n_sentence_ends", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = ("n_words", *RATIOS)


def compute_text_statistics(
    df: DataFrame, text: Column, *passthrough: Column | str
) -> DataFrame:
    """Return the `passthrough` columns plus the counts and `RATIOS` computed from `text`.

    All statistics are 0 for null or empty text. Words are split on ASCII whitespace. Only lines
    containing a word are counted, and a line is a duplicate if it equals an earlier one.
    `n_repeat_words` counts words covered by a five-word window that occurs more than once.
    """
    texts = df.select(*passthrough, coalesce(text, lit("")).alias("text"))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    words, hashes = col("words"), col("hashes")
    tokenized = (
        texts.withColumns({"words": extract_words(col("text")), "lines": lines})
        .withColumn("hashes", transform(words, lambda word: xxhash64(word)))
        .withColumn("windows", _window_hashes(hashes))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit("[#*$%&|<>]")),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(
            words, _find_candidate_windows(col("windows"))
        ),
        "n_distinct_words": size(array_distinct(hashes)),
        "n_digits": regexp_count("text", lit("[0-9]")),
        "n_sentence_ends": regexp_count("text", lit("[.!?]")),
        "n_lines": size("lines"),
    }
    counts_struct = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    ratios = {
        name: coalesce(try_divide(*pair), lit(0.0)) for name, pair in RATIOS.items()
    }
    passthrough_names = texts.columns[:-1]
    # Pass the counts through a generator so Spark does not inline them into downstream filters.
    with_counts = tokenized.select(
        *passthrough_names, array(counts_struct).alias("counts")
    )
    return with_counts.select(*passthrough_names, inline_outer("counts")).withColumns(
        ratios
    )


def _window_hashes(hashes: Column) -> Column:
    """Hash each sliding window by XORing its word hashes, each shifted according to position."""
    n_windows = greatest(size(hashes) - REPEAT_WINDOW + 1, lit(0))
    return reduce(
        lambda left, right: zip_with(
            left, right, lambda a, b: shiftleft(a, 1).bitwiseXOR(b)
        ),
        (F.slice(hashes, start + 1, n_windows) for start in range(REPEAT_WINDOW)),
    )


def _find_candidate_windows(windows: Column) -> Column:
    """Return the start positions of windows with duplicate hashes; may include false positives.

    Each window is packed into one integer with its start in the low bits, so duplicates sort
    next to each other.
    """
    pos_mask = 2**_POSITION_BITS - 1

    def starts_if_match(a: Column, b: Column) -> Column:
        same_prefix = shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
        return when(same_prefix, array(a.bitwiseAND(pos_mask), b.bitwiseAND(pos_mask)))

    def find_starts(keys: Column) -> Column:
        pairs = zip_with(keys, F.slice(keys, 2, size(keys)), starts_if_match)
        return array_distinct(flatten(array_compact(pairs))).cast("array<int>")

    keys = transform(
        windows, lambda value, start: value.bitwiseAND(~pos_mask).bitwiseOR(start)
    )
    has_duplicates = size(array_distinct(windows)) < size(windows)
    return when(has_duplicates, _let(sort_array(keys), find_starts)).otherwise(array())


def _count_repeated_words(words: Column, candidates: Column) -> Column:
    """Count words covered by candidate windows that an exact comparison confirms as duplicates."""

    def to_window(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def find_repeats(windows: Column) -> Column:
        def is_duplicate(window: Column, idx: Column) -> Column:
            prev_text, next_text = (
                get(windows, idx + offset)["text"] for offset in (-1, 1)
            )
            return (window["text"] == prev_text) | (window["text"] == next_text)

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        def count_new_words(start: Column, idx: Column) -> Column:
            return least(lit(REPEAT_WINDOW), start - get(starts, idx - 1))

        return aggregate(
            transform(starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    return _let(
        _let(sort_array(transform(candidates, to_window)), find_repeats), count_covered
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if `body` references it in a loop."""
    return transform(array(value), body)[0]
