"""Tests for the query plan properties that jobs need in order to scale."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from outlay import Workspace
from outlay.audit import concentration
from outlay.operators.joins import lookup
from outlay.operators.ordered import with_running_totals
from outlay.registry import get_all_jobs
from outlay.session import (
    DEFAULT_SETTINGS,
    SHUFFLE_PARTITIONS,
    tune_shuffle_partitions,
    warn_if_skew_join_disabled,
)
from outlay.sources.store import Layout, StoredTable
from tests.support import assert_same_rows, get_executed_plan, settings

ROW_COUNT = 60_000


@pytest.fixture
def as_on_a_cluster(spark):
    """Simulate cluster scale: disable auto-broadcast and lower AQE size thresholds to a few KB."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_largest_task_share(df) -> float:
    stats_df = df.groupBy(spark_partition_id()).agg(count("*"), *map(F.max, df.columns))
    return max(partition[1] for partition in stats_df.collect()) / ROW_COUNT


def test_lookup_splits_skewed_key_unlike_plain_join(as_on_a_cluster, skewed):
    counts_df = skewed.groupBy("key").count()
    assert get_largest_task_share(skewed.join(counts_df, "key", "left")) > 1 / 3
    assert get_largest_task_share(lookup(skewed, counts_df, ["key"])) < 0.1


def test_skew_is_detected_with_thousands_of_partitions(spark, as_on_a_cluster, skewed):
    keys_df = spark.range(0, ROW_COUNT, 1, 1).toDF("key")
    overrides = {
        SHUFFLE_PARTITIONS: "2001",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
    }
    with settings(spark, overrides):
        assert "skew=true" in get_executed_plan(lookup(skewed, keys_df, ["key"]))


def test_warns_when_session_cannot_handle_skewed_joins(spark, empty_dir, caplog):
    Workspace(spark, empty_dir)
    assert "join keys" not in caplog.text
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        Workspace(spark, empty_dir)
    assert "skewJoin.enabled is off" in caplog.text
    aqe_conf = {
        key: value for key, value in DEFAULT_SETTINGS.items() if "adaptive" in key
    }
    warn_if_skew_join_disabled(
        SimpleNamespace(conf=aqe_conf | {SHUFFLE_PARTITIONS: "2001"})
    )
    assert "accurateBlockSkewedFactor" in caplog.text


def test_global_ranking_is_distributed_across_tasks(as_on_a_cluster, skewed):
    ranked_df = with_running_totals(skewed, [], ["key", "id"], {"place": lit(1)})
    assert get_largest_task_share(ranked_df) < 0.2


def test_skewed_month_partition_is_written_by_multiple_tasks(
    spark, as_on_a_cluster, skewed, tmp_path
):
    table = StoredTable(spark, str(tmp_path), Layout(by_month=True))
    table.replace(skewed.selectExpr("id", "IF(id < 10, 202501L, 202502L) AS periodo"))
    assert len(table.read([202501]).inputFiles()) == 1
    assert len(table.read([202502]).inputFiles()) >= 8


def test_fact_table_joins_suppliers_once_and_broadcasts_only_months(
    spark, as_on_a_cluster, sample_dir
):
    fact_df = Workspace(spark, sample_dir)["fact_invoices"]
    plan = get_executed_plan(fact_df)
    assert plan.count("SortMergeJoin [id_proveedor") == 1
    assert (
        plan.count("BroadcastHashJoin [")
        == plan.count("BroadcastHashJoin [periodo")
        == 1
    )
    assert "proveedores" not in get_executed_plan(
        fact_df.select("periodo", "monto_homogeneo_usd")
    )


def test_invoice_deduplication_uses_single_scan_and_partial_aggregation(
    spark, sample_dir
):
    plan = get_executed_plan(Workspace(spark, sample_dir)["split_purchase_alerts"])
    assert plan.count("FileScan parquet [id_factura") == 1
    assert "partial_min(struct(no_id_proveedor" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    fact_df = Workspace(spark, sample_dir)["fact_invoices"]
    assert "row_number(), 1, Partial" in get_executed_plan(
        concentration.repeat_favoritism(fact_df)
    )
    hhi_df = concentration.hhi_by_area(concentration.audited_supplier_spend(fact_df))
    assert "row_number(), 5, Partial" in get_executed_plan(hhi_df)


def test_marts_push_down_filters_and_prune_fact_columns(spark, sample_dir):
    workspace = Workspace(spark, sample_dir)
    workspace.publish("fact_invoices")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(workspace["spend_by_category_period"])
    assert "EqualTo(monto_positivo,true)" in plan and "EqualTo(fecha_ok,true)" in plan
    assert "articulos" not in plan and "Join" not in plan


def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("outlay.session.INPUT_BYTES_PER_PARTITION", 10)
    (tmp_path / "table.parquet").write_bytes(bytes(10_000))
    with settings(spark, {SHUFFLE_PARTITIONS: "5"}):
        tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "5"
        spark.conf.unset(SHUFFLE_PARTITIONS)
        tune_shuffle_partitions(spark, str(tmp_path))
        assert spark.conf.get(SHUFFLE_PARTITIONS) == "1000"


@pytest.mark.parametrize("job", ["supplier_pareto", "supplier_identity_groups"])
def test_results_survive_executor_loss(spark, sample_dir, job):
    result_df = get_all_jobs()[job](spark, sample_dir)
    expected = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert spark._jsc.getPersistentRDDs().isEmpty()
    assert_same_rows(result_df.collect(), expected)
