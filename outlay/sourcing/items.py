"""Item-level spend analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, size, struct, when

from outlay import policy
from outlay.functions.numbers import AMOUNT_TYPE, ratio, sum_of_totals
from outlay.functions.text import distinct_items
from outlay.operators.frames import with_columns_once

# Filters for item rows: valid spend, and valid spend with a known supplier.
IS_BILLED = "fecha IS NOT NULL AND item_usd > 0"
IS_VALID_PURCHASE = f"fk_valido AND {IS_BILLED}"


def invoice_items(invoices: DataFrame) -> DataFrame:
    """Explode each staged invoice into one row per distinct item, splitting its amount equally."""
    # Drop the array in the same projection as the explode to avoid copying it to every row.
    return (
        with_columns_once(invoices, {"skus": distinct_items("articulos")})
        .withColumn("item_count", size("skus"))
        .selectExpr(
            "id_factura",
            "explode(skus) AS sku",
            "item_count",
            f"IF(item_count > 1, cast(monto_usd / item_count AS {AMOUNT_TYPE}), monto_usd) AS item_usd",
            "id_proveedor",
            "area_interna",
            "fecha_parsed AS fecha",
            "fk_valido",
        )
    )


def compute_item_fragmentation(items: DataFrame) -> DataFrame:
    """Count the suppliers and areas for each item and find its top supplier by spend."""
    purchases = (
        items.filter(IS_VALID_PURCHASE)
        .groupBy("sku", "id_proveedor", "area_interna")
        .agg(count("*").alias("invoices"), F.sum("item_usd").alias("usd"))
    )
    # Each row is an item's subtotal for either one supplier or one area.
    subtotals = purchases.groupingSets(
        [["sku", "id_proveedor"], ["sku", "area_interna"]],
        "sku",
        "id_proveedor",
        "area_interna",
    ).agg(F.sum("invoices").alias("invoices"), sum_of_totals("usd").alias("usd"))
    is_supplier_row = isnotnull("id_proveedor")
    supplier_sort_key = struct(-col("usd"), "id_proveedor", "usd")
    return (
        subtotals.groupBy("sku")
        .agg(
            F.sum(when(is_supplier_row, col("invoices"))).alias("invoice_count"),
            count("id_proveedor").alias("supplier_count"),
            count("area_interna").alias("area_count"),
            sum_of_totals(when(is_supplier_row, col("usd"))).alias("total_usd"),
            F.min(when(is_supplier_row, supplier_sort_key)).alias("lead"),
        )
        .withColumns(
            {
                "lead_supplier": col("lead.id_proveedor"),
                "lead_share": ratio("lead.usd", "total_usd"),
                "fragmented": col("supplier_count")
                > policy.FRAGMENTATION_SUPPLIER_THRESHOLD,
            }
        )
        .drop("lead")
    )
