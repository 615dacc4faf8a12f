"""Reports on what a warehouse holds, all read back from storage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, inline, lit

from outlay.functions.dates import date_to_period
from outlay.operators.frames import union_all
from outlay.plans.catalog import BATCH_TABLES
from outlay.plans.names import published_name
from outlay.plans.parallel import JobPool
from outlay.plans.warehouse import Warehouse
from outlay.sources.schemas import CSV_COLUMNS

# The column whose sum vouches for each table that follows the invoices.
CONTROL_TOTAL_COLUMNS = {
    "stage_invoices": "monto_usd",
    "fact_invoices": "monto_homogeneo_usd",
    "spend_by_category_period": "total_usd_nominal",
    "spend_by_area_supplier": "total_usd_nominal",
    "executive_kpi_summary": "raw_usd_spend",
    "sourcing_candidates": "total_usd",
    "executive_savings_summary": "total_addressable_spend",
    "split_purchase_alerts": "window_total_usd",
    "split_purchase_evidence": "window_total_usd",
    "split_purchase_summary": "total_alerted_usd",
    "concentration_by_area": "spend_usd",
    "hhi_by_area": "top1_spend",
    "repeat_favoritism": "gasto_total_como_top",
}


def build_table_inventory(
    warehouse: Warehouse, names: Iterable[str] = BATCH_TABLES
) -> DataFrame:
    """Each table or view with its layer and its row count as read back from storage."""
    return union_all(
        warehouse[name].selectExpr(
            f"'{BATCH_TABLES[name].layer}' AS layer",
            f"'{name}' AS table_name",
            "count(*) AS row_count",
        )
        for name in names
    )


def build_refresh_inventory(
    warehouse: Warehouse, before: Mapping[str, DataFrame]
) -> DataFrame:
    """Each table's rows as read `before` a refresh and now, and its control total now."""

    def measured(name: str) -> DataFrame:
        control = CONTROL_TOTAL_COLUMNS.get(name, "NULL")
        now = warehouse[name].selectExpr("true AS fresh", f"{control} AS control")
        return now.union(before[name].selectExpr("false", "NULL")).selectExpr(
            f"'{BATCH_TABLES[name].layer}' AS layer",
            f"'{name}' AS table_name",
            "count_if(NOT fresh) AS rows_before",
            "count_if(fresh) AS rows_after",
            "double(sum(control)) AS control_total",
        )

    return union_all(map(measured, before))


def build_published_inventory(reader: SparkSession, namespace: str) -> DataFrame:
    """The columns of every published table, as a session sees them that knows only the names.

    Columns that storing adds, such as run stamps, are left out.
    """

    def profile(table: str) -> DataFrame:
        name = published_name(namespace, table)
        layout = BATCH_TABLES[table].layout
        added = (layout.stamp, layout.month_from and "periodo")
        rows = reader.table(name)
        columns = ", ".join(
            f"""struct('{column}' AS column_name, '{kind}' AS data_type, count(*) AS row_count,
                       count(*) - count({column}) AS null_count)"""
            for column, kind in rows.dtypes
            if column not in added
        )
        return rows.selectExpr(f"array({columns}) AS columns").select(
            lit(BATCH_TABLES[table].layer).alias("layer"),
            lit(table).alias("table_name"),
            inline("columns"),
            lit(name).alias("published_name"),
            lit(reader.catalog.getTable(name).description).alias("description"),
        )

    with JobPool(reader) as pool:
        return union_all(pool.map(profile, BATCH_TABLES))


def profile_raw_layer(warehouse: Warehouse) -> DataFrame:
    """Rows, nulls, empty texts and characters per column of the stored raw tables."""

    def profile(table: str) -> DataFrame:
        columns = ", ".join(
            f"""struct('{column}' AS column_name, count(*) AS row_count,
                       count_if({column} IS NULL) AS null_count,
                       count_if({column} = '') AS empty_count,
                       coalesce(sum(length({column})), 0) AS char_count)"""
            for column in CSV_COLUMNS[table]
        )
        measured = warehouse[table].selectExpr(f"array({columns}) AS columns")
        return measured.selectExpr(f"'{table}' AS table_name", "inline(columns)")

    return union_all(map(profile, CSV_COLUMNS))


def compute_monthly_control_totals(warehouse: Warehouse) -> DataFrame:
    """Invoices, spend and alerts per month, flagged invoices included, for comparing two runs."""
    invoices = warehouse["fact_invoices"].select(
        "periodo", "invoice_key", "monto_usd", "monto_homogeneo_usd"
    )
    alerts = warehouse["split_purchase_alerts"].select(
        date_to_period("anchor_date").alias("periodo"), "anchor_date"
    )
    return (
        invoices.unionByName(alerts, allowMissingColumns=True)
        .groupBy("periodo")
        .agg(
            count("invoice_key").alias("invoice_count"),
            F.sum("monto_usd").alias("total_usd"),
            F.sum("monto_homogeneo_usd").alias("total_homogeneo"),
            count("anchor_date").alias("alert_count"),
        )
    )
