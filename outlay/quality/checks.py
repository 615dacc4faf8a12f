"""Data-quality checks. Each returns the detail rows needed to investigate a finding."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    upper,
)

from outlay import policy
from outlay.audit.identity import get_tax_numbers
from outlay.functions.numbers import percentage, ratio
from outlay.functions.text import trim_text
from outlay.operators.frames import union_all


class StagingSpec(NamedTuple):
    """Staging settings for a source: target table, primary key and whether it is deduplicated."""

    table: str
    key: str
    deduplicated: bool


STAGING_SPECS = {
    "proveedores": StagingSpec("stage_suppliers", "id_proveedor", True),
    "facturas": StagingSpec("stage_invoices", "id_factura", True),
    "ipc": StagingSpec("stage_cpi", "periodo_ipc", False),
    "tc": StagingSpec("stage_fx", "periodo", False),
    "savings_proy": StagingSpec("stage_savings", "rubros", False),
}
CRITICAL_FIELDS = (
    "id_factura",
    "id_proveedor",
    "monto_usd",
    "fecha_parsed",
    "area_interna",
)

# Sanity-check thresholds: deflator, adjusted-to-nominal spend ratio and rate spread tolerance.
MAX_DEFLATOR = Decimal("2.5")
MAX_ADJUSTED_RATIO = 2
SPREAD_TOLERANCE = Decimal("0.0001")


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate key values, including null, in each of the five staged `tables`."""
    return union_all(
        tables[table]
        .groupBy(key)
        .count()
        .filter("count > 1")
        .selectExpr(
            f"'{table}' AS table_name",
            f"'{key}' AS column_name",
            f"string({key}) AS failing_value",
            "count AS row_count",
        )
        for table, key, _ in STAGING_SPECS.values()
    )


def reconcile_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return raw, staged, missing-key and duplicate row counts per source.

    Expected drops are counted on the raw table, so the counts reconcile only if no rows were lost.
    """
    count_cols = ["raw_count", "stg_count", "missing_key", "repeats"]
    counts = union_all(
        _count_raw_rows(tables[source], spec)
        .unionByName(
            tables[spec.table].selectExpr("count(*) AS stg_count"),
            allowMissingColumns=True,
        )
        .withColumn("table_name", lit(source))
        for source, spec in STAGING_SPECS.items()
    )
    return counts.groupBy("table_name").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _count_raw_rows(raw_df: DataFrame, spec: StagingSpec) -> DataFrame:
    keys = raw_df.selectExpr(f"{spec.key} AS key")
    duplicate_count_sql = "0L"
    if spec.deduplicated:
        keys = trim_text(keys).selectExpr("nullif(key, '') AS key")
        duplicate_count_sql = "count(key) - count(DISTINCT key)"
    return keys.selectExpr(
        "count(*) AS raw_count",
        "count(*) - count(key) AS missing_key",
        f"{duplicate_count_sql} AS repeats",
    )


def find_orphan_suppliers(invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return invoice supplier ids missing from the supplier master, with their invoice counts."""
    invoice_counts = (
        invoices.filter("id_proveedor IS NOT NULL").groupBy("id_proveedor").count()
    )
    return invoice_counts.join(suppliers, "id_proveedor", "left_anti").selectExpr(
        "id_proveedor AS failing_value", "count AS orphaned_invoice_count"
    )


def count_critical_nulls(invoices: DataFrame) -> DataFrame:
    """Return nonzero null counts (parse failures included) per critical field, in a single pass."""
    fields = list(CRITICAL_FIELDS)
    counts = invoices.selectExpr(
        *(f"count_if({name} IS NULL) AS {name}" for name in fields)
    )
    return counts.unpivot([], fields, "field_name", "null_count").filter(
        "null_count > 0"
    )


def count_amount_and_date_failures(invoices: DataFrame) -> DataFrame:
    """Return a one-row summary of null or non-positive amounts and the date-parse failure rate."""
    return invoices.selectExpr(
        "count(*) AS total_rows",
        "count_if(monto_usd IS NULL OR monto_usd <= 0) AS bad_amounts",
        "count_if(fecha_parsed IS NULL) AS failed_parses",
    ).withColumn("pct_failed", percentage(col("failed_parses"), col("total_rows")))


def check_period_coverage(
    invoices: DataFrame, cpi: DataFrame, fx: DataFrame
) -> DataFrame:
    """Return invoice months missing from the exchange rates (`tc`) or the price index (`ipc`)."""
    monthly_counts = invoices.filter("periodo IS NOT NULL").groupBy("periodo").count()
    required_periods = monthly_counts.selectExpr(
        "explode(array('tc', 'ipc')) AS missing_in", "periodo", "count AS invoice_count"
    )
    available_periods = fx.selectExpr("'tc' AS missing_in", "periodo").union(
        cpi.selectExpr("'ipc'", "periodo_ipc")
    )
    return required_periods.join(
        available_periods, ["missing_in", "periodo"], "left_anti"
    )


def check_adjusted_ratio(fact: DataFrame) -> DataFrame:
    """Return the monthly adjusted-to-nominal ratio of means, with WARN if null or out of range."""
    monthly_stats = (
        fact.filter("monto_positivo")
        .groupBy("periodo")
        .agg(
            count("*").alias("invoice_count"),
            (F.sum("monto_usd") / count("*")).alias("nominal"),
            avg("monto_homogeneo_usd").alias("adjusted"),
        )
    )
    return monthly_stats.select(
        "periodo",
        "invoice_count",
        col("nominal").cast("decimal(18,2)").alias("avg_raw_usd"),
        F.round("adjusted", 2).alias("avg_homogeneo_usd"),
        F.round(ratio("adjusted", "nominal"), 4).alias("ratio"),
    ).selectExpr(
        "*", f"IF(ratio > 0 AND ratio < {MAX_ADJUSTED_RATIO}, 'OK', 'WARN') AS status"
    )


def check_deflator_range(cpi: DataFrame) -> DataFrame:
    """Label each CPI row by its deflator: FAIL below 1, WARN above `MAX_DEFLATOR`, otherwise OK."""
    return cpi.selectExpr(
        "periodo_ipc",
        "ipc",
        "ipc_fecha_max",
        "coeficiente",
        f"""CASE WHEN coeficiente < 1 THEN 'FAIL'
                 WHEN coeficiente > {MAX_DEFLATOR} THEN 'WARN' ELSE 'OK' END AS status""",
    )


def check_tax_id_format(suppliers: DataFrame) -> DataFrame:
    """Return the count and share of suppliers with a well-formed, malformed or missing tax id."""
    counts = suppliers.groupBy("cuit_valido").agg(count("*").alias("supplier_count"))
    total = counts.agg(F.sum("supplier_count")).scalar()
    return counts.withColumn("pct", percentage(col("supplier_count"), total))


def find_duplicate_tax_ids(suppliers: DataFrame) -> DataFrame:
    """Return tax numbers shared by multiple suppliers, with an array of their supplier ids.

    If the array is too large for one row, use `identity.find_shared_tax_numbers` for flat output.
    """
    return (
        get_tax_numbers(suppliers)
        .groupBy("tax_number")
        .agg(
            count("*").alias("supplier_count"),
            sort_array(collect_list("id_proveedor")).alias("supplier_ids"),
        )
        .filter("supplier_count > 1")
    )


def compute_category_distribution(suppliers: DataFrame) -> DataFrame:
    """Count suppliers per category and flag whether each category is canonical."""
    is_canonical = col("category").isin(*policy.CANONICAL_CATEGORIES)
    return (
        suppliers.groupBy(col("rubro").alias("category"))
        .agg(count("*").alias("supplier_count"))
        .withColumn("canonical", is_canonical.eqNullSafe(True))
    )


def find_unmatched_savings(savings: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return savings categories with no matching supplier (case-insensitive, accent-sensitive)."""
    categories = suppliers.select(upper("rubro").alias("category")).distinct()
    return savings.join(
        categories, expr("upper(rubros) = category"), "left_anti"
    ).selectExpr("rubros AS failing_value")


def check_savings_rules(savings: DataFrame) -> DataFrame:
    """Return each savings projection with flags for invalid feasibility, rate range and spread."""
    spread_sql = "(kpi_max - kpi_min)"
    return savings.selectExpr(
        "rubros",
        "factibilidad",
        "kpi_min",
        "kpi_max",
        "variacion",
        f"cast({spread_sql} AS decimal(20,4)) AS expected_variacion",
        "coalesce(factibilidad NOT BETWEEN 0 AND 1, true) AS bad_feasibility",
        "coalesce(kpi_min > kpi_max, false) AS bad_range",
        f"coalesce(abs(variacion - {spread_sql}) > {SPREAD_TOLERANCE}, false) AS bad_spread",
    )
