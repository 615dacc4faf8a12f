"""Tests that live tables converge regardless of batching, event order, redelivery or crashes."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from outlay import Workspace
from outlay.plans.parallel import JobPool
from outlay.sources.files import HadoopPath
from outlay.sources.schemas import SCHEMAS
from outlay.sources.store import Layout, StoredTable
from outlay.streaming.changelog import ChangeLog
from outlay.streaming.sources import start_live_table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    ReferenceDatabase,
    make_arrow_table,
    assert_matches,
    make_df,
    collect_sorted_rows,
    settings,
)

STATEMENTS = {
    "current_invoices": "stream_invoice_ingest",
    "split_alerts": "stream_split_alerts",
    "monthly_spend": "stream_monthly_spend",
    "quality_monitor": "stream_quality_monitor",
    "preauthorization": "stream_preauthorization",
}
STREAMED_TABLES = ("facturas_erp", "autorizaciones")
# Inject a crash after each commit in a micro-batch. Three of the streams commit twice per batch.
CRASH_CASES = [(name, 1) for name in STATEMENTS]
CRASH_CASES += [
    (name, 2) for name in ("split_alerts", "monthly_spend", "preauthorization")
]


class StreamingSourceDir:
    """A source directory preloaded with static tables that receives streamed rows as new files."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.tables = Workspace(spark, str(folder), str(folder / "warehouse"))
        for name, rows in generate_edge_case_tables().items():
            if name in STREAMED_TABLES:
                (folder / f"{name}.parquet").mkdir()
            else:
                pq.write_table(
                    make_arrow_table(rows, SCHEMAS[name]), folder / f"{name}.parquet"
                )

    def deliver(self, name: str, rows) -> None:
        folder = self.folder / f"{name}.parquet"
        file = folder / f"{len(list(folder.iterdir()))}.parquet"
        # Write to a temporary file and rename it so a running stream never reads a partial file.
        temp_file = folder / "_draft"
        pq.write_table(make_arrow_table(rows, SCHEMAS[name]), temp_file)
        temp_file.rename(file)

    def catch_up(self, table_name: str):
        return start_live_table(self.tables, table_name, files_per_batch=1).final_rows()


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run all live tables concurrently on three shuffled batches, with a restart and a crash."""
    commits_until_crash = {}
    original_create = HadoopPath.create

    def create_and_maybe_crash(file, content):
        original_create(file, content)
        root = file.path.partition("/live/")[0]
        if root in commits_until_crash:
            commits_until_crash[root] -= 1
            if commits_until_crash[root] == 0:
                raise RuntimeError("power cut")

    def run_case(folder, table_name, crash_after):
        source = StreamingSourceDir(spark, folder)
        rng = random.Random(crash_after)
        tables = generate_edge_case_tables()
        shuffled = {
            name: rng.sample(tables[name], len(tables[name]))
            for name in STREAMED_TABLES
        }
        for name, rows in shuffled.items():
            source.deliver(name, rows[0::3])
        assert not source.catch_up(table_name).isEmpty()

        for name, rows in shuffled.items():
            source.deliver(name, rows[1::3])
        commits_until_crash[source.tables.root] = crash_after
        with pytest.raises(Exception, match="power cut"):
            source.catch_up(table_name)

        for name, rows in shuffled.items():
            source.deliver(name, rows[2::3] + rows[:90])
        return source.catch_up(table_name)

    few_state_stores = settings(spark, {"spark.sql.shuffle.partitions": "2"})
    with few_state_stores, pytest.MonkeyPatch.context() as patch, JobPool(
        spark
    ) as pool:
        patch.setattr(HadoopPath, "create", create_and_maybe_crash)
        return {
            case: pool.submit(run_case, tmp_path_factory.mktemp("inbox"), *case)
            for case in CRASH_CASES
        }


def test_late_invoice_raises_alert_and_its_deletion_retracts_it(spark, tmp_path):
    def make_event(event_id, operation, invoice_id, invoice_date):
        emitted_at = datetime(2026, 3, event_id)
        return (
            event_id,
            emitted_at,
            operation,
            invoice_id,
            "P00",
            "8000",
            "Obras",
            invoice_date,
            "A",
        )

    def collect_alerts():
        alerts_df = source.catch_up("split_alerts")
        return collect_sorted_rows(
            alerts_df.select("anchor_invoice", "window_invoice_count")
        )

    source = StreamingSourceDir(spark, tmp_path)
    assert collect_alerts() == []
    source.deliver("facturas_erp", [make_event(2, "ALTA", "february", "3/2/2026")])
    source.deliver("facturas_erp", [make_event(1, "ALTA", "january", "28/1/2026")])
    assert collect_alerts() == [("february", 2)]
    source.deliver("facturas_erp", [make_event(4, "BAJA", "january", None)])
    source.deliver("facturas_erp", [make_event(3, "CAMBIO", "january", "29/1/2026")])
    assert collect_alerts() == []


def test_running_stream_updates_table_as_files_arrive(spark, awkward_dir, tmp_path):
    source = StreamingSourceDir(spark, tmp_path)
    events = generate_edge_case_tables()["facturas_erp"]
    live_table = start_live_table(
        source.tables, "quality_monitor", every="200 milliseconds"
    )
    event_counts = []
    try:
        for batch in (events[:300], events[200:]):
            source.deliver("facturas_erp", batch)
            live_table.query.processAllAvailable()
            event_counts.append(
                sum(row.event_count for row in live_table.table.read().collect())
            )
    finally:
        live_table.query.stop()
    assert 0 < event_counts[0] < event_counts[1]
    assert_matches(
        live_table.final_rows(),
        ReferenceDatabase(awkward_dir)["stream_quality_monitor"],
    )


def test_change_log_writes_only_changes_and_compacts_partitions_over_threshold(
    spark, tmp_path
):
    table = ChangeLog(
        StoredTable(spark, str(tmp_path), Layout(by_month=True)), compact_after=2
    )

    def upsert(rows, deleted=()):
        keys_df = make_df(spark, [row[:1] for row in (*rows, *deleted)], "id int")
        table.upsert(
            make_df(spark, rows, "id int, periodo bigint, note string"), keys_df
        )

    unchanged_rows = [(key, 202501, None) for key in range(10, 20)]
    upsert([*unchanged_rows, (1, 202501, "a"), (2, None, "b")])
    upsert([(1, 202502, "moved")], deleted=[(2,)])
    assert table.log.read().count() == 12 + 3
    assert collect_sorted_rows(table.read([202501, None])) == unchanged_rows

    upsert([(3, 202501, "c")])
    assert table.log.read([202501]).count() == 11
    assert sorted(collect_sorted_rows(table.read())) == [
        (1, 202502, "moved"),
        (3, 202501, "c"),
        *unchanged_rows,
    ]
