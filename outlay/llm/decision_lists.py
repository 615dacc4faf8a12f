"""Learn an ordered list of threshold rules by sequential covering.

As in IREP (Fürnkranz and Widmer, 1994), a rule is grown by FOIL gain on two thirds of the examples
and pruned on the rest. The examples that it covers are then removed, and the next rule is learned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    above: bool
    value: float

    def holds(self, values: Column | np.ndarray) -> Column | np.ndarray:
        return values > self.value if self.above else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds.

    `right` and `wrong` count its true and false positives among examples no earlier rule covers.
    """

    thresholds: tuple[Threshold, ...]
    right: int = 0
    wrong: int = 0

    def condition(self) -> Column:
        return reduce(
            and_,
            (threshold.holds(col(threshold.feature)) for threshold in self.thresholds),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the text of the first rule that matches each row, or null if none does."""
    case_expr = when(lit(False), "")
    for rule in rules:
        case_expr = case_expr.when(rule.condition(), str(rule))
    return case_expr


def learn_rules(
    examples: Examples, labels: np.ndarray, min_precision: float, min_support: int
) -> list[Rule]:
    """Learn rules that predict the positive `labels`. The examples must be in random order.

    Learning stops at the first rule with precision below `min_precision` or fewer than
    `min_support` true positives.
    """
    rules, uncovered = [], np.ones(len(labels), bool)
    prune_mask = np.arange(len(labels)) % 3 == 2
    while unpruned := _grow_rule(examples, labels, uncovered & ~prune_mask):
        thresholds = _prune_rule(unpruned, examples, labels, uncovered & prune_mask)
        covered = _coverage_mask(thresholds, examples, uncovered)
        rule = Rule(
            thresholds, int(labels[covered].sum()), int((~labels[covered]).sum())
        )
        if rule.right < max(min_support, min_precision * (rule.right + rule.wrong)):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _coverage_mask(
    thresholds: Sequence[Threshold], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    return reduce(
        and_,
        (threshold.holds(examples[threshold.feature]) for threshold in thresholds),
        mask,
    )


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> tuple[Threshold, ...]:
    """Add the highest-gain threshold until the rule is pure or no split has positive gain."""
    thresholds = []
    while labels[covered].any() and not labels[covered].all():
        candidates = [
            candidate
            for feature, values in examples.items()
            for candidate in _find_best_splits(
                feature, values[covered], labels[covered]
            )
        ]
        if not candidates:
            break
        thresholds.append(max(candidates, key=lambda candidate: candidate[0])[1])
        covered = _coverage_mask(thresholds[-1:], examples, covered)
    return tuple(thresholds)


def _find_best_splits(feature: str, values: np.ndarray, labels: np.ndarray):
    """Yield `((gain, margin), threshold)` for the best positive-gain split in each direction."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return
    counts_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, labels))[:-1]
    for above in (False, True):
        counts = len(values) - counts_below if above else counts_below
        positives = labels.sum() - positives_below if above else positives_below
        gains = positives * np.log2(np.maximum(positives, 1) / counts / labels.mean())
        best_index = int(np.argmax(gains))
        if gains[best_index] > 0:
            low, high = unique_values[best_index : best_index + 2]
            margin = (high - low) / (abs(high) + abs(low))
            yield (gains[best_index], margin), Threshold(
                feature, above, float(low + high) / 2
            )


def _prune_rule(
    thresholds: tuple[Threshold, ...],
    examples: Examples,
    labels: np.ndarray,
    held_out: np.ndarray,
) -> tuple[Threshold, ...]:
    """Return the shortest rule prefix that maximises true minus false positives on `held_out`."""

    def score_prefix(prefix: tuple[Threshold, ...]) -> int:
        covered_labels = labels[_coverage_mask(prefix, examples, held_out)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (thresholds[:length] for length in range(1, len(thresholds) + 1)),
        key=score_prefix,
    )
