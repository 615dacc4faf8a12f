"""Tests for the CSV-to-warehouse batch, its restarts, and jobs that run on a built warehouse."""

import shutil
from dataclasses import replace

import pytest
from outlay.plans import inventory, jobs
from outlay.plans.catalog import BATCH_TABLES
from outlay.plans.parallel import JobPool
from outlay.quality import jobs as quality_jobs
from tests.support import (
    ReferenceDatabase,
    assert_matches,
    assert_same_rows,
    get_spark_types,
)


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return ReferenceDatabase(awkward_dir)


def get_step_outcomes(run):
    return {step.table: step.outcome for step in run.steps}


@pytest.mark.parametrize("tables", ["sample_dir", "empty_dir"])
def test_quality_report_counts_failures_per_check(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    report_df = quality_jobs.quality_report(spark, data_dir).drop("check_name")
    assert_matches(report_df, ReferenceDatabase(data_dir)["quality_failure_counts"])


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_refresh_and_catalog_jobs_report_merged_tables(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    with JobPool(spark) as pool:
        refresh_rows, catalog_rows = pool.map(
            lambda job: job(spark, data_dir).collect(),
            (jobs.warehouse_feed_refresh, jobs.warehouse_catalog_publish),
        )
    before = ReferenceDatabase(data_dir)
    after = ReferenceDatabase(data_dir)
    merge_query = "SELECT * EXCLUDE last_event FROM invoice_feed_merge"
    after.sql(
        f"CREATE OR REPLACE TABLE stage_invoices AS {merge_query}", "invoice_feed_merge"
    )
    ((run_ok,),) = after["post_run_validation"].project("run_ok").distinct().fetchall()
    expected_totals, expected_columns = [], []
    for name, table in BATCH_TABLES.items():
        rows, control_column = after[name], inventory.CONTROL_TOTAL_COLUMNS.get(
            name, "NULL"
        )
        ((total,),) = rows.aggregate(f"sum({control_column})::DOUBLE").fetchall()
        expected_totals.append(
            (table.layer, name, len(before[name]), len(rows), total, run_ok)
        )
        expected_columns += [
            (
                table.layer,
                name,
                column,
                dtype,
                len(rows),
                len(rows.filter(f"{column} IS NULL")),
            )
            for column, dtype in get_spark_types(rows)
        ]
    assert_same_rows(refresh_rows, expected_totals)
    assert_same_rows((row[:6] for row in catalog_rows), expected_columns)
    assert len({row.published_name for row in catalog_rows if row.description}) == 26
