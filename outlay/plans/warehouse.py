"""Look up catalog tables by name, either stored in a warehouse or derived from source tables."""

from __future__ import annotations

import json
from collections.abc import Mapping
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from outlay.plans.catalog import TABLES
from outlay.plans.parallel import JobPool
from outlay.session import warn_if_skew_join_disabled
from outlay.sources.parquet import read_source
from outlay.sources.schemas import SCHEMAS
from outlay.sources.scratch import ScratchDir, materialize
from outlay.sources.store import StoredTable

WAREHOUSE_SETTING = "spark.outlay.warehouse.dir"
REUSE_SETTING = "spark.outlay.warehouse.reuse"

_INPUT_VERSIONS_MARKER = " from input versions "


class Warehouse:
    """Tables stored under `<root>/<layer>/<table>`. Use `warehouse[name]` to read a table."""

    def __init__(self, spark: SparkSession, root: str):
        warn_if_skew_join_disabled(spark)
        self.spark = spark
        self.root = root
        self._storage = {
            name: StoredTable(spark, f"{root}/{table.layer}/{name}", table.layout)
            for name, table in TABLES.items()
        }

    def __getitem__(self, name: str) -> DataFrame:
        return self.derive(name) if TABLES[name].view else self.storage(name).read()

    def storage(self, name: str) -> StoredTable:
        return self._storage[name]

    def with_partitions(self, name: str) -> DataFrame:
        """Read a table with the columns added on write, so month filters can prune partitions."""
        return self.storage(name).read(added_columns=True)

    def origin(self, name: str, run_id: str) -> str:
        """Return the lineage string for a commit: `run_id` and the current input versions."""
        return f"{run_id}{_INPUT_VERSIONS_MARKER}{self._input_versions(name)}"

    def built_from(self, name: str) -> list[int] | None:
        """Return the input versions recorded in the table's latest commit, or None if absent."""
        origin = self.storage(name).latest_commit().run_id or ""
        _, marker, versions = origin.rpartition(_INPUT_VERSIONS_MARKER)
        return json.loads(versions) if marker else None

    def is_current(self, name: str) -> bool:
        """Return whether the table exists and its inputs are unchanged since it was built."""
        return self.storage(name).exists() and self.built_from(
            name
        ) == self._input_versions(name)

    def derive(self, name: str) -> DataFrame:
        """Build a table's DataFrame from its current inputs without publishing it."""
        table = TABLES[name]
        return table.build(*(self[source] for source in table.inputs))

    def derive_for_writing(self, name: str) -> DataFrame:
        """Like `derive`, but multi-pass where that saves shuffles. Some passes may run eagerly."""
        table = TABLES[name]
        if not self._builds_in_passes(name):
            return self.derive(name)
        return table.build(*(self[source] for source in table.inputs), in_passes=True)

    def rebuild(self, name: str, origin: str | None = None) -> None:
        """Recompute a stored table from its inputs and overwrite it."""
        is_balanced = TABLES[name].evenly_spread and self._builds_in_passes(name)
        self.storage(name).replace(
            self.derive_for_writing(name), origin, rebalance=not is_balanced
        )

    def publish(self, name: str, df: DataFrame | None = None) -> DataFrame:
        """Overwrite a table with `df`, or rebuild it if `df` is None, and return the stored table.

        A view is registered as a temporary view instead of being written.
        """
        if TABLES[name].view:
            df = self.derive(name) if df is None else df
            df.createOrReplaceTempView(name)
            return df
        if df is None:
            self.rebuild(name)
        else:
            self.storage(name).replace(df)
        return self.storage(name).read()

    def publish_together(self, tables: Mapping[str, DataFrame | None]) -> None:
        """Publish independent tables concurrently."""
        with JobPool(self.spark) as pool:
            futures = [
                pool.submit(self.publish, name, df) for name, df in tables.items()
            ]
        for future in futures:
            future.result()

    def register_views(self) -> None:
        """Make every stored table, and every view on stored tables, available to `spark.sql`."""
        for name, table in TABLES.items():
            dependencies = table.inputs if table.view else [name]
            if all(self.storage(dependency).exists() for dependency in dependencies):
                self[name].createOrReplaceTempView(name)

    def _builds_in_passes(self, name: str) -> bool:
        table = TABLES[name]
        supports_passes = (
            table.in_passes and "in_passes" in signature(table.build).parameters
        )
        return supports_passes and self._is_in_files(table.inputs[0])

    def _is_in_files(self, name: str) -> bool:
        return not TABLES[name].view

    def _input_versions(self, name: str) -> list[int]:
        return [
            self.storage(source).latest_commit().version
            for source in TABLES[name].inputs
        ]


class Workspace(Warehouse):
    """A warehouse scoped to a single job over a directory of Parquet sources.

    `workspace[name]` returns a source table or a table stored by this job. Any other table is
    derived lazily from the sources, so the job controls what is materialized. Published tables are
    written to `root`, falling back to `spark.outlay.warehouse.dir` and then to a scratch directory
    that exists for the lifetime of the application.

    When `spark.outlay.warehouse.reuse` is true, tables written to that directory by earlier runs
    are reused, so multiple jobs can share the same staged tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        root = root or spark.conf.get(WAREHOUSE_SETTING, None) or ScratchDir(spark).path
        super().__init__(spark, root)
        self.data_dir = data_dir
        self._reuse = spark.conf.get(REUSE_SETTING, "false") == "true"
        self._stored: dict[str, DataFrame] = {}
        self._derived: dict[str, DataFrame] = {}
        self._unpublished: set[str] = set()

    def __getitem__(self, name: str) -> DataFrame:
        if self._holds(name):
            return self._stored[name]
        if name in SCHEMAS:
            return read_source(self.spark, self.data_dir, name)
        df = self._derived.get(name)
        if df is None:
            df = self._derived[name] = self.derive(name)
        return df

    def with_partitions(self, name: str) -> DataFrame:
        is_published = self._holds(name) and name not in self._unpublished
        return super().with_partitions(name) if is_published else self[name]

    def publish(self, name: str, df: DataFrame | None = None) -> DataFrame:
        self._unpublished.discard(name)
        return self._remember(name, super().publish(name, df))

    def require(self, *names: str) -> None:
        """Publish any of the given tables not yet stored. They must not depend on each other."""
        self.publish_together({name: None for name in names if not self._holds(name)})

    def keep(self, *names: str) -> None:
        """Materialize tables in order for reuse within the job, without publishing them."""
        for name in names:
            if not self._holds(name):
                self._unpublished.add(name)
                self._remember(name, materialize(self.derive_for_writing(name)))

    def derive_with(self, name: str, **options: object) -> None:
        """Derive a table with builder `options` unless stored. Storing any table resets this."""
        if not self._holds(name):
            table = TABLES[name]
            df = table.build(*(self[source] for source in table.inputs), **options)
            self._derived = {name: df}

    def _is_in_files(self, name: str) -> bool:
        return name in SCHEMAS or self._holds(name)

    def _holds(self, name: str) -> bool:
        is_reusable = self._reuse and name in TABLES and name not in self._stored
        if is_reusable and self.storage(name).exists():
            self._stored[name] = self.storage(name).read()
        return name in self._stored

    def _remember(self, name: str, df: DataFrame) -> DataFrame:
        self._stored[name] = df
        self._derived = {}
        return df
