"""Run a streaming query that keeps a stored table up to date.

Late events are never dropped, so the queries use no watermark and their state is unbounded; it is
stored off-heap in RocksDB. Spark replays the last micro-batch on restart, so each update must
either be idempotent or commit its batch ID atomically with its rows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from outlay.operators.frames import empty_table
from outlay.session import SHUFFLE_PARTITIONS, is_local
from outlay.sources.scratch import ScratchDir
from outlay.sources.store import StoredTable
from outlay.streaming.changelog import ChangeLog

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MIN_CLUSTER_STATE_PARTITIONS = 200

_stream_start_lock = threading.Lock()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, its ID (stable across replays) and its own scratch directory."""

    rows: DataFrame
    run_id: str
    scratch: ScratchDir


class LiveTable:
    """A streaming query that maintains `table` by running `process_batch` on batches of `updates`.

    `every` is the trigger interval, such as '1 minute'. If it is None, the query processes all
    available data and stops. Restarting with the same `folder` resumes from the checkpoint.
    """

    def __init__(
        self,
        table: StoredTable | ChangeLog,
        updates: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        folder: str,
        every: str | None,
    ):
        self.table = table
        self._updates = updates
        self._apply = process_batch
        writer = (
            updates.writeStream.outputMode("update")
            .option("checkpointLocation", f"{folder}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        spark = updates.sparkSession
        partition_conf = {SHUFFLE_PARTITIONS: str(_get_state_partition_count(spark))}
        with _stream_start_lock, _apply_default_settings(
            spark, STATE_STORE_DEFAULTS | partition_conf
        ):
            self.query: StreamingQuery = writer.start()

    def final_rows(self) -> DataFrame:
        """Wait for the query to terminate and read the table, which is empty if no file arrived."""
        self.query.awaitTermination()
        if not self.table.exists():
            self._on_batch(
                empty_table(self._updates.sparkSession, self._updates.schema), -1
            )
        return self.table.read()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so it can be read repeatedly and with adaptive query execution,
        # which is disabled in a stateful streaming query's own session.
        with ScratchDir(self._updates.sparkSession) as scratch:
            self._apply(
                MicroBatch(scratch.keep(batch_df), f"micro-batch {batch_id}", scratch)
            )


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the number of state partitions: one per core, with a minimum on clusters.

    The count cannot be changed later, and a cluster may not have scaled up yet.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, MIN_CLUSTER_STATE_PARTITIONS)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` not set in the session; a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
