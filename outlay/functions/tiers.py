"""Threshold-based tier labels for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


def assign_tier(
    column: str,
    tiers: Sequence[tuple[int | Decimal, str]],
    default_label: str,
    *,
    inclusive: bool = False,
) -> Column:
    """Return the label of the first threshold the value exceeds (or meets, if `inclusive`).

    `tiers` must be sorted by descending threshold. Nulls and values that match no tier get
    `default_label`.
    """
    value = col(column)
    labels = (
        when(value >= threshold if inclusive else value > threshold, label)
        for threshold, label in tiers
    )
    return coalesce(*labels, lit(default_label))
