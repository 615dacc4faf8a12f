"""The four dimension tables of the star schema, each with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, upper

from outlay.operators.dedup import deduplicate_by_max
from outlay.operators.ordered import with_running_totals


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Build the supplier dimension from all staged suppliers, including those with no invoices."""
    return suppliers.selectExpr(
        "id_proveedor AS supplier_key",
        "id_proveedor",
        "cuit",
        "nombre AS supplier_name",
        "provincia",
        "rubro AS category",
        "rubro_raw AS category_raw",
        "cuit_valido",
    )


def dim_categories(suppliers: DataFrame, savings: DataFrame) -> DataFrame:
    """Build the category dimension with supplier counts and the most feasible savings projection."""
    categories_df = suppliers.groupBy(col("rubro").alias("category")).agg(
        count("*").alias("supplier_count")
    )
    projections_df = deduplicate_by_max(
        savings.withColumn("rubros", upper("rubros")),
        ["rubros"],
        ["factibilidad", "kpi_min", "kpi_max", "variacion"],
    )
    return categories_df.join(
        projections_df, expr("upper(category) = rubros"), "left"
    ).selectExpr(
        "category",
        "supplier_count",
        "factibilidad",
        "factibilidad_tier",
        "kpi_min",
        "kpi_max",
        "variacion",
        "rubros IS NOT NULL AS tiene_savings_proy",
    )


def dim_areas(invoices: DataFrame) -> DataFrame:
    """Build the buying area dimension, assigning sequential IDs from 1 in code point order."""
    areas_df = invoices.select("area_interna").dropna().distinct()
    return with_running_totals(areas_df, [], ["area_interna"], {"area_id": lit(1)})


def dim_time(cpi: DataFrame, fx: DataFrame) -> DataFrame:
    """Build the time dimension: calendar labels, deflator and exchange rate for each CPI month.

    Duplicate months resolve to the CPI row with the latest base and to the highest exchange rate.
    The latest month is the base period for all adjusted amounts.
    """
    # Union and aggregate to deduplicate both tables and join them by month in a single shuffle.
    combined_df = cpi.selectExpr(
        "periodo_ipc AS periodo",
        "struct(ipc_fecha_max, ipc, fecha_ipc, coeficiente) AS index",
    ).unionByName(fx, allowMissingColumns=True)
    months_df = (
        combined_df.groupBy("periodo")
        .agg(F.max("index").alias("index"), F.max("tipo_cambio").alias("tc_periodo"))
        .filter("periodo IS NOT NULL AND index IS NOT NULL")
        .selectExpr(
            "*", "index.*", "trunc(date(index.fecha_ipc), 'month') AS month_date"
        )
    )
    return months_df.selectExpr(
        "periodo",
        "month_date",
        "year(month_date) AS year",
        "month(month_date) AS month_num",
        "date_format(month_date, 'MMMM') AS month_name",
        "date_format(month_date, 'yyyy-MM') AS year_month_label",
        "quarter(month_date) AS quarter_num",
        "concat('Q', quarter(month_date), ' ', year(month_date)) AS quarter_label",
        "ipc",
        "ipc_fecha_max",
        "coeficiente AS deflation_coeff",
        "tc_periodo",
    )
