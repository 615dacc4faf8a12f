"""Parquet tables with atomic commits.

Overwriting Parquet in place removes the old files before the new ones are complete, so a failure
mid-write loses data. Instead, every write goes to a new folder, and a small versioned commit
file then records which folders hold each month partition::

    fact_invoices/_commits/2.json
    fact_invoices/5f0c.../periodo=202501/part-....parquet
    fact_invoices/a31e.../periodo=202502/part-....parquet

Readers use the latest commit. Superseded files are retained for in-flight readers;
`StoredTable.superseded_folders` lists them for a retention job. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, isnull
from pyspark.sql.types import StructType

from outlay.functions.dates import date_to_period
from outlay.operators.frames import empty_table, union_all
from outlay.operators.joins import lookup
from outlay.operators.sieve import filter_by_keys, sift_by_keys
from outlay.sources.files import HadoopPath

MONTH_COLUMN = "periodo"
COMPRESSION = "zstd"
Month = int | None
MonthsByFolder = dict[str, list[Month]]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """The physical storage layout of a table.

    by_month: partition by `periodo`; null values get their own partition.
    month_from: date column to derive `periodo` from, if the input has no `periodo` column.
    sort_by: sort order within each file of a partitioned table, for min/max data skipping.
    stamp: name of an added column that holds the write timestamp.
    """

    by_month: bool = False
    month_from: str | None = None
    sort_by: tuple[str, ...] = ()
    stamp: str | None = None


@dataclass(frozen=True)
class Commit:
    """A table snapshot. `folders` maps each active data folder to its active month partitions."""

    version: int
    run_id: str | None
    schema: dict
    columns: list[str]
    folders: MonthsByFolder

    def folders_per_month(self) -> Counter[Month]:
        return Counter(month for months in self.folders.values() for month in months)


def build_month_filter(months: Collection[Month]) -> Column:
    """Build a partition-pruning filter on `periodo`; None selects the null partition."""
    in_months = col(MONTH_COLUMN).isin([month for month in months if month is not None])
    return in_months | isnull(MONTH_COLUMN) if None in months else in_months


def collect_distinct_months(rows: DataFrame) -> list[Month]:
    """Collect the distinct `periodo` values of `rows`; at one per month, the result stays small."""
    return [row[MONTH_COLUMN] for row in rows.select(MONTH_COLUMN).distinct().collect()]


class StoredTable:
    """A Parquet table under `path`. Partial updates require a `by_month` layout.

    Writing with `rebalance=False` skips the shuffle by month: each task writes one file per month
    that it holds. Use it when rows are already evenly distributed across tasks.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout = Layout()):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._whole: dict[int, DataFrame] = {}

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def latest_commit(self) -> Commit:
        """Return the latest commit, or raise FileNotFoundError if the table was never written."""
        version = self._latest_version()
        if not version:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._commit_at(version)

    def months_changed_since(self, version: int) -> set[Month]:
        """Return the months whose files have changed since commit `version`."""
        old_partitions, new_partitions = (
            {
                (folder, month)
                for folder, months in commit.folders.items()
                for month in months
            }
            for commit in (self._commit_at(version), self.latest_commit())
        )
        return {month for _, month in old_partitions ^ new_partitions}

    def written_by(self, run_id: str) -> bool:
        """Return whether the table was last replaced by the run `run_id`."""
        return self.exists() and self.latest_commit().run_id == run_id

    def read(
        self, months: Collection[Month] | None = None, *, added_columns: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to `months`. Later writes do not affect it.

        With `added_columns`, also return the write timestamp and derived month columns.
        """
        commit = self.latest_commit()
        if months is not None:
            rows = self._scan(commit, months)
        elif (rows := self._whole.get(commit.version)) is None:
            # A commit's files are immutable, so reuse the scan to avoid listing them again.
            rows = self._scan(commit, commit.folders_per_month())
            self._whole = {commit.version: rows}
        return rows if added_columns else rows.selectExpr(*commit.columns)

    def matching(
        self, keys_df: DataFrame, months: Collection[Month] | None = None
    ) -> DataFrame:
        """Semi-join the current rows to `keys_df` on all of its columns. Keys must be distinct."""
        return lookup(self.read(months), keys_df, keys_df.columns, "left_semi")

    def selected(
        self,
        row_filter: Callable[[DataFrame], DataFrame],
        months: Collection[Month] | None = None,
    ) -> DataFrame:
        """Read `months` and apply `row_filter`, which must evaluate each row independently."""
        return row_filter(self.read(months))

    def create_like(self, rows: DataFrame) -> None:
        """Create an empty table with the schema of `rows`, unless the table already exists."""
        if not self.exists():
            self._commit(1, None, rows, {})

    def replace(
        self, rows: DataFrame, run_id: str | None = None, *, rebalance: bool = True
    ) -> None:
        """Overwrite the table with `rows` and record `run_id` in the commit."""
        self._commit(
            self._latest_version() + 1, run_id, rows, self._write(rows, rebalance)
        )

    def append(
        self,
        rows: DataFrame,
        replacing: Collection[Month] = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Append `rows` and drop the existing data for the months in `replacing`, in one commit."""
        commit = self.latest_commit()
        retained_folders = {
            folder: remaining_months
            for folder, months in commit.folders.items()
            if (
                remaining_months := [
                    month for month in months if month not in replacing
                ]
            )
        }
        self._commit(
            commit.version + 1,
            commit.run_id,
            rows,
            retained_folders | self._write(rows, rebalance),
        )

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        months: Collection[Month] | None = None,
    ) -> list[Month]:
        """Delete the rows matching `keys_df`, insert `rows`, and return the rewritten months.

        Keys are matched within `months`, or in all months by default. `keys_df` must include every
        key in `rows`, which makes the upsert idempotent. New columns are null in existing rows.
        """
        to_delete_df = filter_by_keys(self.read(months, added_columns=True), keys_df)
        months = collect_distinct_months(
            to_delete_df.select(MONTH_COLUMN).union(
                self._with_month(rows).select(MONTH_COLUMN)
            )
        )
        candidates_df, unaffected_df = sift_by_keys(self.read(months), keys_df)
        unmatched_df = lookup(candidates_df, keys_df, keys_df.columns, "left_anti")
        merged_df = rows.unionByName(unmatched_df, allowMissingColumns=True)
        # Unaffected rows are already read by month partition, so only the rest need rebalancing.
        rebalanced_df = (
            self._with_month(merged_df)
            .hint("rebalance", MONTH_COLUMN)
            .select(*merged_df.columns)
        )
        rewritten_df = rebalanced_df.unionByName(
            unaffected_df, allowMissingColumns=True
        )
        self.append(rewritten_df, replacing=months, rebalance=False)
        return months

    def superseded_folders(self) -> list[str]:
        """List the folders not referenced by the latest commit. Do not call during a write."""
        active_folders = self.latest_commit().folders
        unused_paths = []
        for folder in HadoopPath(self.spark, self.path).entries():
            base_path = f"{self.path}/{folder}"
            if folder in active_folders:
                dropped_months = (
                    month
                    for month in self._months_in(base_path)
                    if month not in active_folders[folder]
                )
                unused_paths += [
                    _get_partition_path(base_path, month) for month in dropped_months
                ]
            else:
                unused_paths.append(base_path)
        return unused_paths

    def _with_month(self, rows: DataFrame) -> DataFrame:
        if self.layout.month_from:
            return rows.withColumn(MONTH_COLUMN, date_to_period(self.layout.month_from))
        return rows

    def _with_stamp(self, rows: DataFrame) -> DataFrame:
        if self.layout.stamp:
            return rows.withColumn(self.layout.stamp, current_timestamp())
        return rows

    def _scan(self, commit: Commit, months: Collection[Month]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        scans = []
        for folder, active_months in commit.folders.items():
            base_path = f"{self.path}/{folder}"
            partition_paths = [
                _get_partition_path(base_path, month)
                for month in active_months
                if month in months
            ]
            paths = partition_paths if self.layout.by_month else [base_path]
            if paths:
                reader = self.spark.read.schema(schema).option("basePath", base_path)
                scans.append(reader.parquet(*paths))
        return union_all(scans) if scans else empty_table(self.spark, schema)

    def _write(self, rows: DataFrame, rebalance: bool) -> MonthsByFolder:
        """Write `rows` to a new, uncommitted folder and return it with its month partitions."""
        folder = uuid.uuid4().hex
        base_path = f"{self.path}/{folder}"
        if self.layout.by_month:
            with_month_df = self._with_month(rows)
            # Rebalancing splits large months across tasks and coalesces small ones.
            output_df = self._with_stamp(
                with_month_df.hint("rebalance", MONTH_COLUMN)
                if rebalance
                else with_month_df
            )
            sorted_df = output_df.sortWithinPartitions(
                MONTH_COLUMN, *self.layout.sort_by
            )
            sorted_df.write.partitionBy(MONTH_COLUMN).parquet(
                base_path, compression=COMPRESSION
            )
            return {folder: self._months_in(base_path)}
        self._with_stamp(rows).write.parquet(base_path, compression=COMPRESSION)
        return {folder: []}

    def _months_in(self, base_path: str) -> list[Month]:
        names = HadoopPath(self.spark, base_path).entries()
        prefix = f"{MONTH_COLUMN}="
        values = (
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )
        return [None if value == _NULL_PARTITION else int(value) for value in values]

    def _commit(
        self, version: int, run_id: str | None, rows: DataFrame, folders: MonthsByFolder
    ) -> None:
        schema = self._with_stamp(self._with_month(rows)).schema.jsonValue()
        commit = Commit(version, run_id, schema, rows.columns, folders)
        self._commit_file(version).create(json.dumps(asdict(commit)).encode())

    def _commit_at(self, version: int) -> Commit:
        return Commit(**json.loads(self._commit_file(version).read()))

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/_commits/{version}.json")

    def _latest_version(self) -> int:
        # Versions are contiguous, so exponential search avoids listing a long-running stream's commits.
        def is_missing(version: int) -> bool:
            return not self._commit_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def find_tables(spark: SparkSession, pattern: str) -> list[StoredTable]:
    """Find stored tables whose path matches a glob, for maintenance; their layout is unknown."""
    commit_dirs = HadoopPath(spark, f"{pattern}/_commits").matches()
    return [StoredTable(spark, path.removesuffix("/_commits")) for path in commit_dirs]


def _get_partition_path(base_path: str, month: Month) -> str:
    return f"{base_path}/{MONTH_COLUMN}={_NULL_PARTITION if month is None else month}"
