"""Supplier entity resolution: group supplier ids that belong to the same firm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, posexplode

from outlay.functions.numbers import TOTAL
from outlay.functions.text import name_key, tax_number
from outlay.operators.components import connected_components
from outlay.operators.frames import with_columns_once
from outlay.operators.joins import lookup
from outlay.staging.invoices import IS_VALID_SPEND


def get_tax_numbers(suppliers: DataFrame) -> DataFrame:
    """Return the id and `tax_number` of each staged supplier that has a tax number."""
    with_tax_number = with_columns_once(suppliers, {"tax_number": tax_number("cuit")})
    return with_tax_number.select("id_proveedor", "tax_number").dropna()


def find_shared_tax_numbers(suppliers: DataFrame) -> DataFrame:
    """Return each staged supplier that shares a tax number, with that number's supplier count."""
    tax_numbers = get_tax_numbers(suppliers)
    supplier_counts = tax_numbers.groupBy("tax_number").agg(
        count("*").alias("supplier_count")
    )
    return lookup(
        tax_numbers,
        supplier_counts.filter("supplier_count > 1"),
        ["tax_number"],
        "inner",
    )


def resolve_supplier_entities(suppliers: DataFrame) -> DataFrame:
    """Map each staged supplier to a firm `group_id`, the smallest id in its connected component.

    Suppliers are linked transitively by a shared tax number or name.
    """
    match_keys = suppliers.select(
        "id_proveedor",
        posexplode(array(tax_number("cuit"), name_key("nombre"))).alias(
            "kind", "trait"
        ),
    ).dropna()
    # Link each supplier to the smallest id with the same match key to avoid generating all pairs.
    min_ids = match_keys.groupBy("kind", "trait").agg(
        F.min("id_proveedor").alias("first_holder")
    )
    edges = lookup(match_keys, min_ids, ["kind", "trait"], "inner")
    components = connected_components(edges.select("id_proveedor", "first_holder"))
    return lookup(
        suppliers,
        components.withColumnRenamed("node", "id_proveedor"),
        ["id_proveedor"],
    ).selectExpr("id_proveedor", "coalesce(root, id_proveedor) AS group_id")


def supplier_identity_groups(suppliers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each staged supplier with its firm's id, supplier count and total nominal spend."""
    supplier_groups = resolve_supplier_entities(suppliers)
    supplier_spend = (
        invoices.filter(IS_VALID_SPEND)
        .groupBy("id_proveedor")
        .agg(F.sum("monto_usd").alias("usd"))
    )
    group_totals = (
        supplier_groups.join(supplier_spend, "id_proveedor", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("group_size"),
            expr(f"cast(coalesce(sum(usd), 0) AS {TOTAL}) AS group_usd"),
        )
    )
    return lookup(supplier_groups, group_totals, ["group_id"]).select(
        "id_proveedor", "group_id", "group_size", "group_usd"
    )
