"""Supplier base analysis and consolidation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, count_distinct, expr, lit

from outlay import policy
from outlay.audit.concentration import spend_sort_order
from outlay.functions.dates import period_start
from outlay.functions.numbers import ratio
from outlay.marts.fact import join_supplier_attributes
from outlay.operators.ordered import with_running_totals
from outlay.operators.set_cover import find_minimal_cover
from outlay.sources.scratch import materialize
from outlay.sourcing.items import IS_BILLED
from outlay.staging.invoices import IS_AUDITABLE, IS_VALID_SPEND


def supplier_pareto(fact: DataFrame) -> DataFrame:
    """Rank suppliers by adjusted spend; flag as core up to and including the one crossing 80%."""
    supplier_spend = (
        fact.filter(f"{IS_AUDITABLE} AND monto_homogeneo_usd IS NOT NULL")
        .groupBy("id_proveedor", "category")
        .agg(
            count("*").alias("invoice_count"),
            F.sum("monto_homogeneo_usd").alias("spend_homogeneo"),
        )
        # Use decimals so the final running total equals the grand total in any summation order.
        .withColumn("exact", col("spend_homogeneo").cast("decimal(38,10)"))
    )
    running_totals = {"spend_rank": lit(1), "cumulative": col("exact")}
    ranked = with_running_totals(supplier_spend, [], spend_sort_order(), running_totals)
    return (
        ranked.withColumn("total", ranked.agg(F.sum("exact")).scalar())
        .withColumns(
            {
                "cumulative_share": ratio("cumulative", "total"),
                "is_core": expr(
                    f"cumulative - exact < total * {policy.CORE_SPEND_SHARE}"
                ),
            }
        )
        .drop("exact", "cumulative", "total")
    )


def find_phaseout_candidates(
    invoices: DataFrame, suppliers: DataFrame, cpi: DataFrame, agreements: DataFrame
) -> DataFrame:
    """Find suppliers with low spend in the review year and no active agreement on its last day.

    The review year is the twelve months ending with the latest CPI period.
    """
    last_month = (
        cpi.agg(F.max("periodo_ipc").alias("base"))
        .select(period_start("base"))
        .scalar()
    )
    first_day = add_months(last_month, -11)
    last_day = F.last_day(last_month)
    small_suppliers = (
        invoices.filter(IS_VALID_SPEND)
        .filter(col("fecha_parsed").between(first_day, last_day))
        .groupBy("id_proveedor")
        .agg(
            F.sum("monto_usd").alias("annual_usd"),
            count("*").alias("invoice_count"),
            count_distinct("area_interna").alias("area_count"),
            F.max("fecha_parsed").alias("last_invoice"),
        )
        .filter(col("annual_usd") < policy.SMALL_SUPPLIER_USD)
    )
    active_agreements = agreements.filter(
        last_day.between(col("valid_from"), col("valid_to"))
    )
    candidates = small_suppliers.join(
        active_agreements.select("id_proveedor").distinct(), "id_proveedor", "left_anti"
    )
    return join_supplier_attributes(
        candidates, suppliers, "supplier_name", "category", how="inner"
    ).select("id_proveedor", "supplier_name", "category", *small_suppliers.columns[1:])


def plan_supplier_consolidation(items: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Set `keep` for the suppliers that form a minimal set cover of each category's items.

    A supplier covers the items it has billed. Every selected supplier is the only selected source
    of at least one item in its category.
    """
    supplier_items = items.filter(IS_BILLED).select("id_proveedor", "sku").distinct()
    offers = materialize(
        join_supplier_attributes(supplier_items, suppliers, "category").filter(
            "category != ''"
        )
    )
    selected_suppliers = find_minimal_cover(offers, "id_proveedor", ["category", "sku"])
    return (
        offers.groupBy("id_proveedor", "category")
        .agg(count("*").alias("item_count"))
        .join(selected_suppliers.withColumn("keep", lit(True)), "id_proveedor", "left")
        .fillna({"keep": False})
    )
