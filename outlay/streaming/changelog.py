"""Changelog-backed tables for frequent small upserts, stored as row inserts and retractions."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from outlay.sources.store import Month, StoredTable

COMPACT_AFTER_APPENDS = 32

_SIGN_COLUMN = "sign"


class ChangeLog:
    """A merge-on-read table that reads and upserts like `StoredTable` but writes only deltas.

    A row is logged with sign +1 on insert and with sign -1 on update or delete. Rows with a
    positive net sign form the current snapshot. A retraction is a full copy of the original row,
    so it lands in the same month partition and passes the same filters. A partition is compacted
    only after many appends.
    """

    def __init__(self, log: StoredTable, compact_after: int = COMPACT_AFTER_APPENDS):
        self.log = log
        self._compact_after = compact_after

    def exists(self) -> bool:
        return self.log.exists()

    def create_like(self, df: DataFrame) -> None:
        self.log.create_like(_with_sign(df, 1))

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        return _compute_snapshot(self.log.read(months))

    def matching(
        self, keys: DataFrame, months: Collection[Month] | None = None
    ) -> DataFrame:
        """Return the current rows in `months` that match `keys`, which must be distinct."""
        return _compute_snapshot(self.log.matching(keys, months))

    def selected(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        months: Collection[Month] | None = None,
    ) -> DataFrame:
        """Return the current rows in `months` that pass `filter_fn`, which must be row-wise."""
        return _compute_snapshot(self.log.selected(filter_fn, months))

    def upsert(
        self, df: DataFrame, keys: DataFrame, months: Collection[Month] | None = None
    ) -> None:
        """Retract the rows in `months` that match `keys` and insert `df`. Idempotent."""
        self.create_like(df)
        self.exchange(self.matching(keys, months), df)

    def exchange(self, retractions: DataFrame, inserts: DataFrame) -> None:
        """Retract the current rows in `retractions` and add `inserts` in a single commit."""
        self.log.append(_with_sign(inserts, 1).unionByName(_with_sign(retractions, -1)))
        if to_compact := self._crowded_months():
            self.log.append(_with_sign(self.read(to_compact), 1), replacing=to_compact)

    def _crowded_months(self) -> list[Month]:
        commit = self.log.latest_commit()
        # Lower the limit when scattered updates to old months leave too many folders in use.
        limit = (
            1 if len(commit.folders) > 4 * self._compact_after else self._compact_after
        )
        return [
            month
            for month, count in commit.folders_per_month().items()
            if count > limit
        ]


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn(_SIGN_COLUMN, lit(sign))


def _compute_snapshot(log: DataFrame) -> DataFrame:
    columns = [name for name in log.columns if name != _SIGN_COLUMN]
    return (
        log.groupBy(*columns)
        .agg(F.sum(_SIGN_COLUMN).alias(_SIGN_COLUMN))
        .filter(f"{_SIGN_COLUMN} > 0")
        .drop(_SIGN_COLUMN)
    )
