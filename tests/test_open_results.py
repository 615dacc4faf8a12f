"""Tests for jobs validated by invariants and error tolerances rather than exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest

from outlay import Warehouse, Workspace
from outlay.audit.supplier_risk import risk_score
from outlay.marts import extracts, sketches
from outlay.marts import jobs as marts
from outlay.plans.retention import superseded_folders
from outlay.sourcing import jobs as sourcing
from tests.support import (
    ReferenceDatabase,
    assert_matches,
    assert_same_rows,
    make_df,
    greedy_cover_size,
    collect_sorted_rows,
    settings,
)


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir", "empty_dir"])
def test_supplier_estimates_are_within_tolerance_at_every_grain(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = ReferenceDatabase(data_dir).sql(
        """SELECT area_interna, grain, date_trunc(grain, fecha_parsed)::DATE,
                  count(*), count(DISTINCT id_proveedor)
           FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM stage_invoices)
           WHERE monto_positivo AND fecha_ok GROUP BY ALL""",
        "stage_invoices",
    )
    estimates = {
        row[:3]: row for row in marts.approx_distinct_rollup(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for *key, invoice_count, supplier_count in exact.fetchall():
        row = estimates[tuple(key)]
        assert row.invoice_count == invoice_count
        assert abs(row.supplier_estimate - supplier_count) <= 0.04 * supplier_count


def test_monthly_sketches_merge_over_month_range(spark, awkward_dir):
    sketches_df = Workspace(spark, awkward_dir).publish("supplier_sketches")
    exact = ReferenceDatabase(awkward_dir).sql(
        """SELECT area_interna, count(*), count(DISTINCT id_proveedor) FROM spend_facts
           WHERE periodo BETWEEN 202412 AND 202509 GROUP BY ALL""",
        "spend_facts",
    )
    estimates_df = sketches.estimate_suppliers_between(sketches_df, 202412, 202509)
    assert_same_rows(estimates_df.collect(), exact.fetchall())


def test_supplier_estimate_counts_empty_id_but_not_null(spark):
    invoices_df = make_df(
        spark,
        [(None, "missing", 202501, True, True), ("", "empty", 202501, True, True)],
        "id_proveedor string, area_interna string, periodo bigint, "
        "monto_positivo boolean, fecha_ok boolean",
    )
    estimates_df = sketches.estimate_suppliers_between(
        sketches.monthly_supplier_sketches(invoices_df), 0, 202512
    )
    assert collect_sorted_rows(estimates_df) == [("empty", 1, 1), ("missing", 1, 0)]


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir", "empty_dir"])
def test_percentiles_are_observed_amounts_within_rank_tolerance(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = ReferenceDatabase(data_dir).sql(
        """SELECT area_interna, category, list(monto_usd ORDER BY monto_usd)
           FROM spend_facts GROUP BY ALL""",
        "spend_facts",
    )
    estimates = {
        row[:2]: row
        for row in marts.approx_amount_percentiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for area, category, amounts in exact.fetchall():
        row, tolerance = estimates[area, category], 1 + 0.005 * len(amounts)
        assert row.invoice_count == len(amounts)
        assert row.p50_usd <= row.p90_usd <= row.p99_usd
        for column, quantile in sketches.PERCENTILES.items():
            min_rank = bisect_left(amounts, row[column]) + 1
            max_rank = bisect_right(amounts, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )


def test_percentiles_preserve_max_decimal_value(spark):
    max_amount = Decimal("99999999999999.9999")
    invoices_df = make_df(
        spark,
        [("P", "Obras", max_amount, True, True)],
        "id_proveedor string, area_interna string, monto_usd decimal(18,4), "
        "monto_positivo boolean, fecha_ok boolean",
    )
    suppliers_df = make_df(spark, [], "id_proveedor string, category string")
    assert (
        sketches.estimate_amount_percentiles(invoices_df, suppliers_df).first()[3:]
        == (max_amount,) * 3
    )


def test_extracts_write_each_area_to_separate_folder(spark, awkward_dir):
    reference_db = ReferenceDatabase(awkward_dir)
    index = marts.area_extracts(spark, awkward_dir).collect()
    assert sorted(row.area_interna for row in index) == sorted(
        area for area, _ in reference_db["dim_areas"].fetchall()
    )
    assert len({row.folder.lower() for row in index}) == len(index)
    datasets = {
        "invoices": ("fact_invoices", "invoice_rows"),
        "alerts": ("split_purchase_alerts", "alert_rows"),
        "suppliers": ("concentration_by_area", "supplier_rows"),
    }
    for row, (dataset, (table, count_column)) in product(index, datasets.items()):
        expected = reference_db[table].filter(f"area_interna = '{row.area_interna}'")
        assert row[count_column] == len(expected)
        assert_matches(extracts.read_extract(spark, row.folder, dataset), expected)
        if dataset == "invoices":
            assert [(row.total_usd,)] == expected.sum("monto_usd").fetchall()


def test_rerun_replaces_extracts(spark, tmp_path):
    def publish(*areas):
        rows = [(area, Decimal(1)) for area in areas]
        fact_df = make_df(spark, rows, "area_interna string, monto_usd decimal(18,4)")
        empty_df = fact_df.select("area_interna").limit(0)
        return extracts.publish_area_extracts(
            fact_df, empty_df, empty_df, f"{tmp_path}/extracts"
        ).collect()

    def count_invoices(folder):
        return extracts.read_extract(spark, folder, "invoices").count()

    folders = {
        row.area_interna: row.folder for row in publish("open", "../x" * 200, None)
    }
    (row,) = publish("open", "open")
    assert row == ("open", folders["open"], 2, 0, 0, 2)
    assert sorted(Path(row.folder).parent.glob("area=*")) == sorted(
        map(Path, folders.values())
    )
    assert (count_invoices(row.folder), count_invoices(folders["../x" * 200])) == (2, 0)

    old_index, *old_versions = superseded_folders(Warehouse(spark, str(tmp_path)))
    assert "/extracts/index/" in old_index and len(old_versions) == 2
    (current_file,) = extracts.read_extract(spark, row.folder, "invoices").inputFiles()
    assert all(Path(version).name not in current_file for version in old_versions)
    assert publish() == [] and count_invoices(row.folder) == 0


@pytest.mark.parametrize("tables", ["awkward_dir", "large_sample_dir", "empty_dir"])
def test_consolidation_covers_all_items_without_redundant_suppliers(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    supplier_items = (
        ReferenceDatabase(data_dir)
        .sql(
            """SELECT DISTINCT id_proveedor, (category, sku) FROM invoice_items
               JOIN dim_suppliers USING (id_proveedor)
               WHERE fecha IS NOT NULL AND item_usd > 0 AND category <> ''""",
            "invoice_items",
            "dim_suppliers",
        )
        .fetchall()
    )
    plan = sourcing.supplier_consolidation_plan(spark, data_dir).collect()
    item_counts = Counter(
        (supplier, category) for supplier, (category, _) in supplier_items
    )
    assert_same_rows(
        [row[:3] for row in plan], [(*key, n) for key, n in item_counts.items()]
    )
    retained_ids = {row.id_proveedor for row in plan if row.keep}
    coverage = Counter(
        item for supplier, item in supplier_items if supplier in retained_ids
    )
    assert set(coverage) == {item for _, item in supplier_items}
    assert retained_ids <= {
        supplier for supplier, item in supplier_items if coverage[item] == 1
    }
    assert len(retained_ids) <= 1.25 * greedy_cover_size(supplier_items)


def test_consolidation_plan_is_independent_of_partitioning(spark, awkward_dir):
    plan = collect_sorted_rows(sourcing.supplier_consolidation_plan(spark, awkward_dir))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_rows(
                sourcing.supplier_consolidation_plan(spark, awkward_dir)
            )
            == plan
        )


def test_risk_score_increases_with_each_signal_and_decreases_with_feasibility(spark):
    signal_values = [
        [0, 1, 9, 10**12],
        [0, 1, 10**12],
        [0.0, 0.4, 1.0],
        [0, 2500, 10_000],
        [4.0, 1.0, 0.3, -2.0],
    ]
    signals_df = make_df(
        spark,
        [*product(*signal_values), (0, 0, 0.0, 0, None)],
        "alert_count long, critical_alerts long, max_share double, "
        "led_area_hhi long, factibilidad double",
    )
    scores = {
        row[:5]: row.risk_score
        for row in signals_df.select("*", risk_score()).collect()
    }
    assert all(0 <= score <= 100 for score in scores.values())
    for signals, (i, values) in product(
        product(*signal_values), enumerate(signal_values)
    ):
        sweep_scores = [
            scores[(*signals[:i], value, *signals[i + 1 :])] for value in values
        ]
        assert sweep_scores == sorted(sweep_scores)
        assert i > 0 or sweep_scores[0] < sweep_scores[1]
