"""Quality filtering with a decision list: two fixed rules, then rules learned from labels.

Statistics and rules are Spark expressions, so evaluating a corpus takes one scan in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, when, xxhash64

from outlay.llm.decision_lists import Rule, first_matching_rule, learn_rules
from outlay.llm.text_statistics import FEATURES, compute_text_statistics

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_precision: float = 0.9,
    min_support: float = 0.002,
) -> list[Rule]:
    """Learn rules to reject low-quality documents that pass the fixed rules.

    Low quality means a rating of 0 in `labels` (`doc_id`, `quality`). Rules are fitted on the
    statistics of at most `max_examples` labelled rows of `docs`, sampled by a hash of the id. A
    rule must reach `min_precision` on the examples it rejects, and correctly reject a `min_support`
    fraction of all examples, with a minimum of two.

    Labels with a null id, null quality or no matching document are ignored, and conflicting labels
    resolve to the highest quality. Rows are deduplicated. No rules are returned unless both classes
    have examples.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    rows = (
        _apply_quality_rules(labelled_docs, [], "doc_id", "bad")
        .filter("kept")
        .select(xxhash64("doc_id").alias("draw"), "bad", *FEATURES)
        .distinct()
        .orderBy("draw", *FEATURES)
        .limit(max_examples)
        .collect()
    )
    examples = {name: np.array([row[name] for row in rows], float) for name in FEATURES}
    is_bad = np.array([row["bad"] for row in rows], bool)
    return learn_rules(
        examples, is_bad, min_precision, max(2, round(min_support * len(rows)))
    )


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute statistics, `base_failed`, `reason` and `kept` per row of `docs` (`doc_id`, `text`).

    `base_failed` means fewer than ten words, or over 20% of them in repeated windows, so null and
    empty texts fail. `reason` is the first rule that rejects the row. Long texts are not truncated.
    Duplicate rows and rows with a null id each produce an output row. Other columns are ignored.
    """
    return _apply_quality_rules(docs, rules, "doc_id")


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with all columns unchanged."""
    return (
        _apply_quality_rules(docs, rules, struct("*").alias("row"))
        .filter("kept")
        .select("row.*")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], *passthrough_columns: Column | str
) -> DataFrame:
    is_too_short = col("n_words") < MIN_WORDS
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    reason = (
        when(is_too_short, f"n_words < {MIN_WORDS}")
        .when(is_repetitive, f"repeat_word_share > {MAX_REPEAT_PERCENT / 100}")
        .otherwise(first_matching_rule(rules))
    )
    return compute_text_statistics(docs, col("text"), *passthrough_columns).withColumns(
        {
            "base_failed": is_too_short | is_repetitive,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )
