"""Jobs that run the standard dashboard queries on a directory of source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, element_at, instr, lit, lpad, year

from outlay.audit.concentration import audited_supplier_spend, hhi_by_area
from outlay.plans.warehouse import Workspace
from outlay.semantic.model import ALERTS, CONCENTRATION, HHI, SOURCING
from outlay.semantic.requests import (
    ROLLED_UP,
    SORT_POSITION,
    Between,
    Request,
    answer,
    query_dashboard,
)
from outlay.sources.scratch import materialize

SPEND_MEASURES = ("raw_usd_spend", "homogeneous_usd_spend")
INVOICE_MEASURES = (
    "invoice_count",
    "supplier_count",
    *SPEND_MEASURES,
    "avg_invoice_usd",
    "avg_invoice_homogeneo",
    "max_invoice_usd",
    "invoices_sobre_15k",
    "pct_sobre_15k",
    "gap_nominal_vs_homogeneo",
)
TIME_GRAINS = ("date", "week", "month", "quarter", "year", "month_num")

OVERVIEW_DASHBOARD = {
    "spend_by_quarter": Request(
        "fact_invoices",
        ["fecha_quarter", "category"],
        ["invoice_count", "supplier_count", "raw_usd_spend"],
        {"monto_positivo": True, "fecha_ok": True},
    ),
    "alerts_by_area": Request(
        "split_purchase_alerts",
        ["area_interna", "severity"],
        ["alert_count", "total_alerted_usd"],
    ),
    "top_suppliers_by_province": Request(
        "concentration_by_area",
        ["provincia"],
        ["pair_count", "count_favoritism"],
        {"is_top5": True},
    ),
    "areas_by_risk": Request(
        "hhi_by_area", ["concentration_risk"], ["area_count", "avg_hhi"]
    ),
    "savings_range": Request("sourcing_candidates", [], list(SOURCING.measures)),
}


def explore_spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube all ten invoice measures by area, category and year, with subtotals and grand total."""
    dimensions = ["area_interna", "category", "fecha_year"]
    grouping_sets = [
        subset for size in range(4) for subset in combinations(dimensions, size)
    ]
    request = Request(
        "fact_invoices", dimensions, INVOICE_MEASURES, groupings=grouping_sets
    )
    tables = Workspace(spark, data_dir)
    tables.derive_with("stage_invoices", ids_first=True)
    cube = answer(tables, request)
    return cube.withColumn("fecha_year", year("fecha_year"))


def explore_spend_time_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend per area at each invoice date grain, with the period as a string `bucket`."""
    grain_cols = [f"fecha_{grain}" for grain in TIME_GRAINS]
    request = Request(
        "fact_invoices",
        ["area_interna", *grain_cols],
        ["invoice_count", "supplier_count", *SPEND_MEASURES],
        groupings=[["area_interna", grain_col] for grain_col in grain_cols],
    )
    # The only zero bit in the grouping bitmask identifies the grain that is not rolled up.
    grain_index = instr(lpad(F.bin(ROLLED_UP), len(grain_cols), "0"), "0")
    bucket = coalesce(
        coalesce(*grain_cols[:-1]).cast("string"),
        lpad(col(grain_cols[-1]).cast("string"), 2, "0"),
    )
    tables = Workspace(spark, data_dir)
    tables.derive_with("stage_invoices", ids_first=True)
    return answer(tables, request).select(
        element_at(lit(list(TIME_GRAINS)), grain_index).alias("grain"),
        bucket.alias("bucket"),
        "area_interna",
        *request.measures,
    )


def explore_spend_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoices by attributes of all four dimension tables, validating their join keys."""
    request = Request(
        "fact_invoices",
        [
            "provincia",
            "cuit_valido",
            "factibilidad_tier",
            "quarter_label",
            "sobre_umbral_15k",
        ],
        ["invoice_count", "known_suppliers", "area_count", *SPEND_MEASURES],
    )
    return answer(Workspace(spark, data_dir), request)


def explore_invoice_drill(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 10, 1),
    end_date: date = date(2025, 12, 31),
) -> DataFrame:
    """Return invoices above the direct-purchase limit in a date range, pruning month partitions."""
    tables = Workspace(spark, data_dir)
    tables.require("fact_invoices")
    detail_cols = ["id_factura", "supplier_name", "cuit", "category", "area_interna"]
    request = Request(
        "fact_invoices",
        [*detail_cols, "fecha_date", "monto_usd", "monto_homogeneo_usd"],
        filters={"fecha_date": Between(start_date, end_date), "sobre_umbral_15k": True},
    )
    return answer(tables, request).withColumnRenamed("fecha_date", "fecha")


def explore_purchase_type(
    spark: SparkSession,
    data_dir: str,
    sort: Sequence[str] = (
        "fecha_year:desc",
        "raw_usd_spend:desc",
        "area_interna",
        "tipo_compra",
    ),
) -> DataFrame:
    """Compare spot and framework-agreement spend by area and year, sorted with row numbers."""
    dimensions = ["tipo_compra", "area_interna", "fecha_year"]
    measures = ["invoice_count", "supplier_count", *SPEND_MEASURES]
    measures += ["avg_invoice_usd", "invoices_sobre_15k", "pct_sobre_15k"]
    request = Request("fact_invoices", dimensions, measures, sort=sort, numbered=True)
    df = answer(Workspace(spark, data_dir), request).select(
        *dimensions, SORT_POSITION, *measures
    )
    return df.withColumn("fecha_year", year("fecha_year"))


def explore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five alert measures by month, severity and supplier province."""
    dimensions = ["anchor_month", "severity", "provincia"]
    request = Request("split_purchase_alerts", dimensions, list(ALERTS.measures))
    return answer(Workspace(spark, data_dir), request)


def explore_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute concentration and favouritism measures by province, category and top-five flag."""
    dimensions = ["provincia", "category", "is_top5"]
    request = Request("concentration_by_area", dimensions, list(CONCENTRATION.measures))
    return answer(Workspace(spark, data_dir), request)


def explore_hhi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean HHI and high-risk area count per label, plus a TOTAL row."""
    supplier_spend = audited_supplier_spend(Workspace(spark, data_dir)["fact_invoices"])
    tables = {"hhi_by_area": materialize(hhi_by_area(supplier_spend))}
    by_label = answer(tables, Request("hhi_by_area", ["hhi_label"], list(HHI.measures)))
    overall = answer(tables, Request("hhi_by_area", [], list(HHI.measures)))
    return by_label.unionByName(overall.withColumn("hhi_label", lit("TOTAL")))


def explore_sourcing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and savings range of top candidates by feasibility tier and eligibility."""
    dimensions = ["factibilidad_tier", "eligible"]
    request = Request("sourcing_candidates", dimensions, list(SOURCING.measures))
    return answer(Workspace(spark, data_dir), request)


def explore_any_request(
    spark: SparkSession,
    data_dir: str,
    tiles: Mapping[str, Request] = OVERVIEW_DASHBOARD,
) -> DataFrame:
    """Return request results in long format. Defaults to an overview with one tile per explore."""
    tables = Workspace(spark, data_dir)
    tables.keep("stage_suppliers", "stage_invoices")
    if any(request.explore == "split_purchase_alerts" for request in tiles.values()):
        tables.keep("split_purchase_alerts")
    return query_dashboard(tables, tiles)
