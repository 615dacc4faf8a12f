"""The invoice fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.marts.currency import with_adjusted_amount
from outlay.operators.joins import lookup, lookup_busiest_apart


def fact_invoices(
    invoices: DataFrame,
    suppliers: DataFrame,
    time: DataFrame,
    *,
    in_passes: bool = False,
) -> DataFrame:
    """Enrich all staged invoices, including flagged ones, with supplier, month and adjusted amount.

    `monto_homogeneo_usd` is the amount in constant dollars of the latest month in `time`. It is
    null if the invoice's month has no price index or exchange rate. `in_passes` handles skew by
    finding the hot supplier keys first and joining their invoices without a shuffle.
    """
    attributes = (
        "supplier_key",
        "supplier_name",
        "category",
        "category_raw",
        "provincia",
    )
    if in_passes:
        supplier_lookup_df = suppliers.select("id_proveedor", *attributes)
        enriched_df = lookup_busiest_apart(invoices, supplier_lookup_df, "id_proveedor")
    else:
        enriched_df = join_supplier_attributes(invoices, suppliers, *attributes)
    return with_adjusted_amount(enriched_df, time).selectExpr(
        "id_factura AS invoice_key",
        "id_factura",
        "id_proveedor",
        "supplier_name",
        "category",
        "category_raw",
        "provincia",
        "area_interna",
        "fecha_parsed AS fecha",
        "articulos",
        "periodo",
        "year",
        "month_num",
        "quarter_label",
        "year_month_label",
        "monto_usd",
        "tc_periodo",
        "ipc",
        "ipc_fecha_max AS ipc_max",
        "deflation_coeff",
        "tc_base",
        "monto_ars_nominal",
        "monto_homogeneo_usd",
        # Same as the staged flag, but deriving it here lets Spark eliminate the staging join.
        "supplier_key IS NOT NULL AS fk_valido",
        "monto_positivo",
        "fecha_ok",
    )


def join_supplier_attributes(
    rows: DataFrame, suppliers: DataFrame, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join supplier `attributes` on `id_proveedor`.

    Unmatched rows get null attributes, or are dropped if `how` is 'inner'.
    """
    return lookup(
        rows, suppliers.select("id_proveedor", *attributes), ["id_proveedor"], how
    )
