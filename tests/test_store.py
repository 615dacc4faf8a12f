"""Tests for atomic table commits and session-configured scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from outlay.sources.files import HadoopPath
from outlay.sources.scratch import ScratchDir, get_shared_dir
from outlay.sources.store import Layout, StoredTable
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id string, periodo bigint, amount int"
ROWS = [
    ("a", 202501, 3),
    ("b", 202501, 1),
    ("c", 202502, 2),
    ("d", 202503, 4),
    ("e", None, 5),
]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(
        spark, str(tmp_path), Layout(True, sort_by=("amount",), stamp="etl_ts")
    )
    stored_table.replace(make_df(spark, ROWS, SCHEMA))
    return stored_table


def test_rows_are_partitioned_by_month_sorted_and_timestamped(table):
    assert collect_sorted_rows(table.read()) == ROWS
    assert collect_sorted_rows(table.read([None, 202502])) == [ROWS[2], ROWS[4]]
    (january_file,) = Path(table.path).glob("*/periodo=202501/*.parquet")
    arrow_table = pq.ParquetFile(january_file).read()
    assert arrow_table["id"].to_pylist() == ["b", "a"]
    assert arrow_table["etl_ts"].null_count == 0


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "amount", expr("IF(id = 'd', raise_error('lost'), amount)")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == ROWS


def test_reader_keeps_snapshot_when_table_is_replaced(table):
    snapshot_df = table.read()
    table.replace(snapshot_df.limit(0))
    assert collect_sorted_rows(table.read()) == []
    assert collect_sorted_rows(snapshot_df) == ROWS


def test_upsert_rewrites_only_affected_partitions(spark, table):
    original_files = set(table.read().inputFiles())
    updates_df = make_df(spark, [("c", 202504, 9, 77)], f"{SCHEMA}, event int")
    keys_df = make_df(spark, [("c",), ("e",), ("absent",)], "id string")

    assert set(table.upsert(updates_df, keys_df)) == {202502, 202504, None}
    expected = [
        (*ROWS[0], None),
        (*ROWS[1], None),
        ("c", 202504, 9, 77),
        (*ROWS[3], None),
    ]
    assert collect_sorted_rows(table.read()) == expected
    unchanged = {
        Path(file).parent.name
        for file in original_files & set(table.read().inputFiles())
    }
    assert unchanged == {"periodo=202501", "periodo=202503"}
    superseded = {Path(folder).name for folder in table.superseded_folders()}
    assert superseded == {"periodo=202502", "periodo=__HIVE_DEFAULT_PARTITION__"}

    table.upsert(updates_df, keys_df)
    assert collect_sorted_rows(table.read()) == expected


def test_latest_commit_returns_highest_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    for version in range(1, 10):
        table.replace(spark.range(version, version + 1))
        assert table.latest_commit().version == version
    assert collect_sorted_rows(table.read()) == [(9,)]
    assert len(table.superseded_folders()) == 8


def test_create_does_not_overwrite_existing_file(spark, tmp_path):
    file = HadoopPath(spark, str(tmp_path / "1.json"))
    file.create(b"first")
    with pytest.raises(FileExistsError):
        file.create(b"second")
    assert file.read() == b"first"


def test_scratch_dir_uses_checkpoint_dir_and_deletes_only_its_own_data(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    other_df = ScratchDir(spark).keep(spark.range(2))
    with ScratchDir(spark) as scratch:
        assert Path(scratch.path).parent == checkpoint_dir
        assert scratch.keep(spark.range(3)).count() == 3
    assert not Path(scratch.path).exists()
    assert other_df.count() == 2


def test_scratch_dir_deletes_only_its_own_superseded_checkpoints(spark):
    scratch = ScratchDir(spark)
    other_df = ScratchDir(spark).keep(spark.range(3))
    df = other_df
    for _ in range(3):
        df = scratch.keep(df.selectExpr("id + 1 AS id"), instead_of=df)
    assert len(list(Path(scratch.path).iterdir())) == 1
    assert collect_sorted_rows(df) == [(3,), (4,), (5,)] and other_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
