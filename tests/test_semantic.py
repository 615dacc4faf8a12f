"""Tests for ad hoc dashboard requests against the semantic layer."""

import json
import re
from datetime import date

import pytest

from outlay import Warehouse, Workspace
from outlay.semantic import jobs
from outlay.semantic.model import EXPLORES
from outlay.semantic.requests import Between, Request, answer, query_dashboard
from tests.support import ReferenceDatabase, assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def workspace(spark, awkward_dir):
    return Workspace(spark, awkward_dir)


@pytest.fixture(scope="module")
def tables(workspace):
    return {
        name: workspace.publish(name)
        for name in (*EXPLORES["fact_invoices"].joins, *EXPLORES)
    }


@pytest.fixture(scope="module")
def expected(awkward_dir):
    return ReferenceDatabase(awkward_dir)


@pytest.mark.parametrize("name", EXPLORES)
def test_all_fields_resolve_and_joins_preserve_row_count(tables, name):
    explore = EXPLORES[name]
    result_df = answer(
        tables, Request(name, list(explore.dimensions), list(explore.measures))
    )
    assert result_df.columns == [*explore.dimensions, *explore.measures]
    assert len(result_df.collect()) == tables[name].count() > 0


def test_filters_on_base_joined_and_aggregated_fields(tables, expected):
    filters = {
        "provincia": ["Río Alto", None],
        "fecha_date": Between(date(2024, 12, 28), "2025-10-02"),
        "monto_usd": Between(high=20_000),
        "monto_positivo": True,
        "invoice_count": Between(low=25),
    }
    measures = ["supplier_count", "avg_invoice_usd"]
    request = Request("fact_invoices", ["area_interna"], measures, filters)
    expected_rows = expected.sql(
        """SELECT area_interna, count(DISTINCT id_proveedor), avg(monto_usd) FROM spend_facts
           WHERE coalesce(provincia, 'Río Alto') = 'Río Alto' AND monto_usd <= 20000
             AND fecha BETWEEN '2024-12-28' AND '2025-10-02'
           GROUP BY ALL HAVING count(*) >= 25""",
        "spend_facts",
    ).fetchall()
    assert 0 < len(expected_rows) < 7
    assert_same_rows(answer(tables, request).collect(), expected_rows)


def test_totals_when_no_rows_match(tables):
    measures = ["invoice_count", "supplier_count", "raw_usd_spend", "pct_sobre_15k"]
    request = Request("fact_invoices", [], measures, {"area_interna": "nowhere"})
    assert answer(tables, request).collect() == [(0, 0, None, None)]


def test_request_reads_only_required_tables_and_partitions(tables):
    filters = {"fecha_date": Between(date(2025, 3, 30), date(2025, 4, 2))}
    request = Request("fact_invoices", ["category"], ["raw_usd_spend"], filters)
    plan = get_executed_plan(
        answer({"fact_invoices": tables["fact_invoices"]}, request)
    )
    assert re.search(r"PartitionFilters: \[[^]]*>= 202503[^]]*<= 202504", plan)


@pytest.mark.parametrize(
    ("explore", "prefix", "day"),
    [
        ("fact_invoices", "fecha", "fecha"),
        ("split_purchase_alerts", "anchor", "anchor_date"),
    ],
)
@pytest.mark.parametrize(
    ("grain", "wanted", "first", "last"),
    [
        ("date", date(2025, 4, 1), "2025-04-01", "2025-04-01"),
        ("date", Between("2025-01", 202503), "2025-01-01", "2025-03-31"),
        ("week", "2025-04-02", "2025-03-31", "2025-04-06"),
        ("month", ["2025-03"], "2025-03-01", "2025-03-31"),
        ("quarter", "2025-Q2", "2025-04-01", "2025-06-30"),
        ("year", 2025, "2025-01-01", "2025-12-31"),
        ("year", Between("2024", date(2024, 2, 2)), "2024-01-01", "2024-12-31"),
    ],
)
def test_every_date_grain_filters_rows_and_prunes_partitions(
    spark, workspace, tables, expected, explore, prefix, day, grain, wanted, first, last
):
    request = Request(
        explore, [f"{prefix}_date"], filters={f"{prefix}_{grain}": wanted}
    )
    result_df = answer(Warehouse(spark, workspace.root), request)
    low, high = (bound[:7].replace("-", "") for bound in (first, last))
    assert re.search(
        rf"PartitionFilters: \[[^]]*>= {low}[^]]*<= {high}",
        get_executed_plan(result_df),
    )
    expected_rows = (
        expected[explore]
        .filter(f"{day} BETWEEN '{first}' AND '{last}'")
        .project(day)
        .fetchall()
    )
    assert expected_rows
    assert_same_rows(result_df.collect(), expected_rows)


def test_month_number_and_null_date_filters_prune_partitions(tables, expected):
    for filters, condition in (
        ({"fecha_month_num": [3, "12"]}, "month(fecha) IN (3, 12)"),
        ({"fecha_year": [None, 2024]}, "coalesce(year(fecha), 2024) = 2024"),
    ):
        result_df = answer(
            tables, Request("fact_invoices", ["id_factura"], filters=filters)
        )
        assert "PartitionFilters: []" not in get_executed_plan(result_df)
        assert result_df.count() == len(expected["fact_invoices"].filter(condition)) > 0


def test_rows_follow_requested_sort_order(tables, expected):
    sort = ["invoice_count:desc", "category:desc"]
    request = Request(
        "fact_invoices", ["area_interna", "category"], ["invoice_count"], sort=sort
    )
    counts = expected["fact_invoices"].aggregate(
        "area_interna, category, count(*) AS n"
    )
    expected_rows = counts.order(
        "n DESC, category DESC NULLS LAST, area_interna NULLS LAST"
    ).fetchall()
    assert answer(tables, request).collect() == expected_rows


def test_tiles_support_empty_measures_and_preserve_decimal_precision(tables, expected):
    tiles = {
        "areas": Request("hhi_by_area", ["area_interna"], sort=["area_interna:desc"]),
        "spend": Request("fact_invoices", [], ["raw_usd_spend", "avg_invoice_usd"]),
    }
    cells = query_dashboard(tables, tiles).orderBy("sort_position", "measure").collect()
    ((total,),) = expected["fact_invoices"].sum("monto_usd").fetchall()
    assert [cell.exact_value for cell in cells[:2]] == [None, total]
    areas = expected["hhi_by_area"].project("area_interna").order("1 DESC").fetchall()
    assert [tuple(json.loads(cell.dimensions).values()) for cell in cells[2:]] == areas
    assert {(cell.measure, cell.value) for cell in cells[2:]} == {(None, None)}


def test_request_raises_on_duplicate_dimension_key(tables):
    invalid_tables = {
        **tables,
        "dim_time": tables["dim_time"].union(tables["dim_time"].limit(1)),
    }
    with pytest.raises(Exception, match="dim_time.periodo is not unique"):
        answer(
            invalid_tables,
            Request("fact_invoices", ["quarter_label"], ["invoice_count"]),
        ).collect()


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        (Request("invoices", ["category"]), "Unknown explore"),
        (Request("hhi_by_area", ["provincia"]), "Unknown dimension"),
        (Request("hhi_by_area", [], ["alert_count"]), "Unknown measure"),
        (
            Request("hhi_by_area", ["hhi_label"], filters={"cuit": "1"}),
            "Unknown filter field",
        ),
        (
            Request("hhi_by_area", [], ["avg_hhi"], groupings=[["hhi_label"]]),
            "Unknown grouping",
        ),
        (
            Request("hhi_by_area", ["hhi_label"], sort=["avg_hhi:desc"]),
            "Unknown sort field",
        ),
        (Request("hhi_by_area"), "at least one measure"),
    ],
)
def test_invalid_request_raises_descriptive_error(request_, complaint):
    with pytest.raises(ValueError, match=complaint):
        answer({}, request_)


def test_overview_has_tile_for_every_explore(spark, awkward_dir, expected):
    cells = jobs.explore_any_request(spark, awkward_dir).collect()
    assert {cell.explore for cell in cells} == set(EXPLORES)
    alert_counts = [
        (*json.loads(cell.dimensions).values(), int(cell.value))
        for cell in cells
        if cell.measure == "alert_count"
    ]
    expected_counts = expected["split_purchase_alerts"].aggregate(
        "area_interna, severity, count(*)"
    )
    assert_same_rows(alert_counts, expected_counts.fetchall())
