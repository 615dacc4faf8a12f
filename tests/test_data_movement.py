"""Tests that large steps shuffle only the rows they need to. All test data is synthetic."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count_distinct, expr, grouping_id

from outlay import Workspace
from outlay.audit import concentration, split_purchases
from outlay.feed import trail
from outlay.marts import extracts, fact, spend
from outlay.operators import sieve
from outlay.plans.parallel import run_in_dependency_order
from outlay.registry import get_all_jobs
from outlay.semantic.jobs import TIME_GRAINS
from outlay.semantic.model import SPEND
from outlay.semantic.requests import Request, answer
from outlay.session import SHUFFLE_CLEANUP
from outlay.sources import store
from outlay.sourcing import agreements
from outlay.staging import invoices
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    settings,
    write_sources,
)


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a module's function and record the row count of one argument on each call."""

    def spy(module, name: str, arg_index: int = 0) -> list[int]:
        original, row_counts = getattr(module, name), []

        def wrapper(*args, **kwargs):
            row_counts.append(args[arg_index].count())
            return original(*args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy


@pytest.mark.parametrize("words", [1, sieve.FILTER_WORDS])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "FILTER_WORDS", words)
    df = spark.range(1000)
    keys = spark.range(0, 1000, 25)
    candidates, unmatched = sieve.sift_by_keys(df, keys)
    assert collect_sorted_rows(candidates.union(unmatched)) == collect_sorted_rows(df)
    assert collect_sorted_rows(sieve.filter_by_keys(df, keys)) == collect_sorted_rows(
        keys
    )


def test_upsert_joins_only_candidate_rows(spark, tmp_path, rows_given_to):
    table = store.StoredTable(spark, str(tmp_path), store.Layout(by_month=True))
    table.replace(spark.range(1000).selectExpr("id", "202501L AS periodo"))
    join_counts = rows_given_to(store, "lookup")
    table.upsert(spark.range(2).selectExpr("id", "202502L AS periodo"), spark.range(3))
    assert join_counts == [3]
    unchanged_rows = [(row_id, 202501) for row_id in range(3, 1000)]
    assert_same_rows(
        table.read().collect(), [(0, 202502), (1, 202502), *unchanged_rows]
    )


def test_steps_enable_shuffle_cleanup_unless_disabled_in_session(spark):
    def get_conf_in_step():
        return run_in_dependency_order(
            spark, {"a": ()}, lambda _: spark.conf.get(SHUFFLE_CLEANUP)
        )["a"]

    assert get_conf_in_step() == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP, None) is None
    with settings(spark, {SHUFFLE_CLEANUP: "false"}):
        assert get_conf_in_step() == "false"


@pytest.mark.parametrize(
    "per_pair", [spend.spend_by_area_supplier, concentration.audited_supplier_spend]
)
def test_active_months_are_counted_without_shuffling_by_period(spark, per_pair):
    df = spark.range(0, 400, 1, 2).selectExpr(
        *(f"'x' AS {name}" for name in ("area_interna", "supplier_name", "category")),
        *(f"true AS {name}" for name in ("monto_positivo", "fecha_ok", "fk_valido")),
        "string(id div 400) AS id_proveedor",
        "add_months(DATE '2010-01-01', int(id % 200)) AS fecha",
        "year(fecha) * 100L + month(fecha) AS periodo",
        "cast(1 AS decimal(18,4)) AS monto_usd",
        "1D AS monto_homogeneo_usd",
    )
    result = per_pair(df).select("invoice_count", "periodos_activos")
    assert collect_sorted_rows(result) == [(400, 200)]
    exchanges = [
        line for line in get_executed_plan(result).splitlines() if "Exchange" in line
    ]
    assert exchanges and not any("periodo" in line for line in exchanges)


def test_stored_tables_are_compressed_with_zstd(spark, tmp_path):
    store.StoredTable(spark, str(tmp_path)).replace(spark.range(0, 5, 1, 1))
    (file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


@pytest.fixture(scope="module")
def books_dir(tmp_path_factory) -> str:
    """Write 200 valid invoices, one with a duplicate ID, and two with no matching supplier."""
    invoice_rows = [
        (f"F{n}", f"P{n % 20}", "10", "Obras", "5/1/2025", "SKU-1") for n in range(200)
    ]
    invoice_rows += [
        (" F7", "P1", "20", "Obras", "5/1/2025", "SKU-1"),
        ("G1", "absent", "10", "Obras", "5/1/2025", "SKU-1"),
        ("G2", None, "10", "Obras", None, None),
    ]
    supplier_rows = [(f"P{n}", None, f"Firm {n}", None, "Hardware") for n in range(20)]
    data_dir = tmp_path_factory.mktemp("books")
    return write_sources(
        data_dir, {"facturas": invoice_rows, "proveedores": supplier_rows}
    )


def test_publishing_invoices_sorts_only_duplicates_and_orphans(
    spark, books_dir, rows_given_to
):
    workspace = Workspace(spark, books_dir)
    expected = collect_sorted_rows(workspace["stage_invoices"])
    dedup_counts = rows_given_to(invoices, "keep_first")
    assert collect_sorted_rows(workspace.publish("stage_invoices")) == expected
    assert dedup_counts == [4]


def test_publishing_fact_table_shuffles_at_most_once(
    spark, books_dir, rows_given_to, monkeypatch
):
    monkeypatch.setattr("outlay.operators.joins.BUSIEST_KEYS", 3)
    workspace = Workspace(spark, books_dir)
    expected = collect_sorted_rows(workspace["fact_invoices"])
    workspace.keep("stage_invoices")
    join_counts = rows_given_to(fact, "lookup_busiest_apart")
    rebalance_counts = rows_given_to(type(spark.range(0)), "hint")
    assert collect_sorted_rows(workspace.publish("fact_invoices")) == expected
    assert join_counts == [202] and 202 not in rebalance_counts


def test_extracts_are_written_without_repartitioning(spark, tmp_path):
    df = spark.range(0, 90, 1, 3).selectExpr(
        "IF(id % 2 = 0, 'Obras', 'Calidad') AS area_interna",
        "cast(1 AS decimal(18,4)) monto_usd",
    )
    index = extracts.publish_area_extracts(df, df.limit(0), df.limit(0), str(tmp_path))
    assert collect_sorted_rows(index.select("area_interna", "invoice_rows")) == [
        ("Calidad", 45),
        ("Obras", 45),
    ]
    assert (
        len(extracts.read_extract(spark, index.first().folder, "invoices").inputFiles())
        == 3
    )


@pytest.mark.parametrize("year", [1969, 2025])
def test_prefilter_preserves_alerts_for_any_window_start(spark, rows_given_to, year):
    base_date = date(year, 12, 10)
    cases = {"over": (6, "7500.0001"), "at": (6, "7500"), "late": (7, "7500.0001")}
    invoice_rows = [
        (
            f"{case}{start}-{day}",
            f"{case}{start}",
            base_date + timedelta(start + day),
            Decimal(usd),
        )
        for case, (gap, usd) in cases.items()
        for start in range(40)
        for day in (0, gap)
    ]
    schema = "id_factura string, id_proveedor string, fecha_parsed date, monto_usd decimal(18,4)"
    flags = (f"true AS {name}" for name in ("monto_positivo", "fecha_ok", "fk_valido"))
    staged = make_df(spark, invoice_rows, schema).selectExpr(
        "*", "'Obras' AS area_interna", *flags
    )
    suppliers = staged.selectExpr(
        "id_proveedor", "'x' AS supplier_name", "'x' AS category"
    ).distinct()
    aggregation_counts = rows_given_to(split_purchases, "daily_totals")

    alerts = split_purchases.split_purchase_alerts(staged, suppliers, in_passes=True)
    assert collect_sorted_rows(alerts.select("anchor_invoice")) == sorted(
        (f"over{n}-6",) for n in range(40)
    )
    evidence = split_purchases.split_purchase_evidence(staged, in_passes=True)
    assert max(aggregation_counts) <= 160
    assert collect_sorted_rows(evidence) == collect_sorted_rows(
        split_purchases.split_purchase_evidence(staged)
    )


def test_trailing_year_hhi_does_not_explode_suppliers_per_window(spark):
    rows = [
        ("A", 202401, 30.0),
        ("A", 202412, 10.0),
        ("B", 202412, 40.0),
        ("B", 202501, 50.0),
    ]
    rows += [("A", 202701, 5.0)]
    flags = (f"true AS {name}" for name in ("monto_positivo", "fecha_ok", "fk_valido"))
    df = make_df(
        spark, rows, "id_proveedor string, periodo bigint, monto_homogeneo_usd double"
    )
    hhi = concentration.compute_trailing_year_hhi(
        df.selectExpr("*", "'x' AS area_interna", *flags)
    )
    assert collect_sorted_rows(
        hhi.select("periodo", "supplier_count", "spend_homogeneo", "hhi_score")
    ) == [
        (202401, 1, 30.0, 10000),
        (202412, 2, 80.0, 5000),
        (202501, 2, 100.0, 8200),
        (202701, 1, 5.0, 10000),
    ]
    plan_after_explode = get_executed_plan(hhi).partition("Generate")[0]
    assert "id_proveedor" not in plan_after_explode


def test_fact_refresh_sorts_only_duplicates_and_orphans(
    spark, books_dir, rows_given_to
):
    dedup_counts = rows_given_to(invoices, "keep_first")
    report = get_all_jobs()["fact_incremental_refresh"](spark, books_dir)
    assert_same_rows(
        report.select("periodo", "rows_after").collect(), [(202501, 201), (None, 1)]
    )
    assert dedup_counts == [4]


@pytest.mark.parametrize(
    "measures", [["supplier_count"], ["supplier_count", "invoice_count"]]
)
def test_subtotals_do_not_expand_distinct_count_values(spark, measures):
    rows = [("a", "x", "P1"), ("a", None, "P1"), (None, "x", "P2"), (None, None, None)]
    df = make_df(
        spark, rows, "area_interna string, category string, id_proveedor string"
    )
    groupings = [["area_interna"], ["category"], []]
    request = Request(
        "fact_invoices", ["area_interna", "category"], measures, groupings=groupings
    )
    cube = answer({"fact_invoices": df}, request)
    expected = [(1, "a", None, 1, 2), (1, None, None, 1, 2), (2, None, "x", 2, 2)]
    expected += [(2, None, None, 1, 2), (3, None, None, 2, 4)]
    assert_same_rows(cube.collect(), [row[: len(cube.columns)] for row in expected])
    expand_nodes = [
        line for line in get_executed_plan(cube).splitlines() if "Expand" in line
    ]
    supplier_column = f"part_{len(measures) - 1}"
    assert expand_nodes and not any(supplier_column in line for line in expand_nodes)


def test_dashboard_sorts_only_duplicates_and_orphans(spark, books_dir, rows_given_to):
    dedup_counts = rows_given_to(invoices, "keep_first")
    tiles = {"all": Request("fact_invoices", ["fk_valido"], ["invoice_count"])}
    cells = get_all_jobs()["explore_any_request"](spark, books_dir, tiles)
    assert collect_sorted_rows(cells.select("value")) == [(2.0,), (200.0,)]
    assert dedup_counts == [4]


def test_time_grains_do_not_expand_suppliers_per_grain(spark, books_dir):
    grains = get_all_jobs()["explore_spend_time_grains"](spark, books_dir)
    counts = [(row.invoice_count, row.supplier_count) for row in grains.collect()]
    assert sorted(counts) == [(1, 0)] * 6 + [(201, 21)] * 6
    expand_nodes = [
        line for line in get_executed_plan(grains).splitlines() if "Expand" in line
    ]
    assert expand_nodes and not any("part_1" in line for line in expand_nodes)


def test_audit_trail_prefilters_single_version_invoices(
    spark, books_dir, rows_given_to
):
    dedup_counts = rows_given_to(invoices, "keep_first")
    prefilter_counts = rows_given_to(trail, "sift_by_keys")
    versions = get_all_jobs()["invoice_audit_trail"](spark, books_dir)
    assert collect_sorted_rows(versions.groupBy("change", "version_no").count()) == [
        ("LOADED", 1, 202)
    ]
    assert dedup_counts == [4] and prefilter_counts == [202]


def test_overlapping_offers_are_merged_before_line_item_lookup(spark, rows_given_to):
    offers = spark.range(9).selectExpr(
        "'P1' AS id_proveedor",
        "DATE '2025-01-01' + IF(id = 8, 130, 0) AS valid_from",
        "DATE '2025-01-01' + shiftleft(1, int(id)) AS valid_to",
        "array(struct('SKU-1' AS sku, '5' AS precio_usd)) AS precios",
    )
    line_items = spark.range(6).selectExpr(
        "'Obras' AS area_interna",
        "DATE '2025-01-01' + int(128 + id div 2) AS fecha",
        "IF(id % 2 = 0, 'P1', 'P2') AS id_proveedor",
        "'SKU-1' AS sku",
        "cast(shiftleft(1, int(id)) AS decimal(18,4)) AS item_usd",
    )
    interval_counts = rows_given_to(agreements, "with_best_in_force", arg_index=2)
    leakage = agreements.agreement_leakage(line_items, offers)
    assert collect_sorted_rows(leakage) == [
        ("Obras", 202505, 6, 2, 17, 34, 12, "SKU-1")
    ]
    assert interval_counts == [2, 2]


@pytest.mark.parametrize("job", ["explore_spend_time_grains", "explore_spend_cube"])
def test_subtotals_sort_only_duplicate_invoices(spark, books_dir, rows_given_to, job):
    dedup_counts = rows_given_to(invoices, "keep_first")
    get_all_jobs()[job](spark, books_dir)
    assert dedup_counts == [2]


def test_ids_first_staging_matches_default_staging(spark, awkward_dir):
    workspace = Workspace(spark, awkward_dir)
    expected = collect_sorted_rows(workspace["stage_invoices"])
    workspace.derive_with("stage_invoices", ids_first=True)
    assert collect_sorted_rows(workspace["stage_invoices"]) == expected


def test_time_grains_shuffle_suppliers_once(spark, books_dir):
    plan = get_executed_plan(
        get_all_jobs()["explore_spend_time_grains"](spark, books_dir)
    )
    exchanges = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert sum("part_1" in line for line in exchanges) == 1


@pytest.mark.parametrize("grains", [TIME_GRAINS, ("month_num", "week")])
def test_single_pass_distinct_counts_match_grouping_sets(spark, grains):
    fact_df = spark.range(0, 600, 1, 3).selectExpr(
        "nullif(string(id % 3), '0') AS area_interna",
        "nullif(string(id * id % 47), '1') AS id_proveedor",
        "IF(id % 13 = 0, NULL, DATE '1969-12-20' + int(id % 4 * 365 + id * id % 59)) AS fecha",
    )
    tables = {
        "fact_invoices": fact_df,
        "dim_areas": fact_df.select("area_interna").distinct(),
    }
    time_dims = [f"fecha_{grain}" for grain in grains]
    dims = ["area_interna", *time_dims]
    groupings = [
        [*other_dims, dim] for other_dims in ([], ["area_interna"]) for dim in time_dims
    ]
    groupings += [time_dims[:2], []]
    request = Request(
        "fact_invoices", dims, ["supplier_count", "area_count"], groupings=groupings
    )
    grains_df = fact_df.withColumns(
        {dim: expr(SPEND.dimensions[dim].sql) for dim in time_dims}
    )
    expected = grains_df.groupingSets(groupings, *dims).agg(
        grouping_id().alias("rolled_up"),
        count_distinct("id_proveedor").alias("supplier_count"),
        count_distinct("area_interna").alias("area_count"),
    )
    actual = answer(tables, request)
    assert collect_sorted_rows(actual) == collect_sorted_rows(
        expected.select(actual.columns)
    )
