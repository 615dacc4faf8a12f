"""Parse, deduplicate and validate invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, xxhash64

from outlay.functions.dates import parse_dmy_date, date_to_period
from outlay.functions.numbers import parse_locale_number
from outlay.functions.text import trim_text
from outlay.operators.dedup import keep_first
from outlay.operators.frames import with_columns_once
from outlay.operators.joins import lookup
from outlay.operators.sieve import split_by_bloom_filter

STAGED_COLUMNS = (
    "id_factura",
    "id_proveedor",
    "monto_usd",
    "area_interna",
    "fecha_parsed",
    "fecha_raw",
    "articulos",
    "fk_valido",
    "monto_positivo",
    "fecha_ok",
    "periodo",
)

# Data quality filters for both staged and fact rows. Invoices from an unknown supplier still count
# as spend, but audit findings cannot be attributed to that supplier.
IS_VALID_SPEND = "monto_positivo AND fecha_ok"
IS_AUDITABLE = "monto_positivo AND fecha_ok AND fk_valido"


def stage_invoices(
    raw_invoices: DataFrame,
    suppliers: DataFrame,
    *,
    in_passes: bool = False,
    ids_first: bool = False,
) -> DataFrame:
    """Return one typed row per invoice id, with validity flags for supplier, amount and date.

    Invalid rows are kept, but rows without an id are dropped. Deduplication keeps the row whose
    string values sort first. `in_passes` scans invoice and supplier ids first, then shuffles only
    rows that may have a duplicate id or an unknown supplier. `ids_first` pre-scans only the invoice
    ids, for consumers that do not use `fk_valido`.
    """

    def parse_and_flag(df: DataFrame) -> DataFrame:
        return flag_known_supplier(parse_invoices(df), suppliers).selectExpr(
            *STAGED_COLUMNS
        )

    def deduplicate_and_flag(df: DataFrame) -> DataFrame:
        return parse_and_flag(keep_first(df, "id_factura"))

    trimmed = trim_text(raw_invoices).filter("id_factura != ''")
    if not (in_passes or ids_first):
        return deduplicate_and_flag(trimmed)
    invoice_hash = xxhash64("id_factura")
    supplier_hash = xxhash64("id_proveedor")
    duplicate_hashes = (
        trimmed.groupBy(invoice_hash).count().filter("count > 1").drop("count")
    )
    if not in_passes:
        rows_to_check, unique_rows = split_by_bloom_filter(
            trimmed, (invoice_hash, duplicate_hashes)
        )
        return parse_and_flag(
            keep_first(rows_to_check, "id_factura").unionByName(unique_rows)
        )
    referenced_suppliers = flag_known_supplier(
        trimmed.select("id_proveedor").distinct(), suppliers
    )
    unknown_hashes = referenced_suppliers.filter("NOT fk_valido").select(supplier_hash)
    rows_to_check, valid_key_rows = split_by_bloom_filter(
        trimmed, (invoice_hash, duplicate_hashes), (supplier_hash, unknown_hashes)
    )
    staged = parse_invoices(valid_key_rows).withColumn("fk_valido", lit(True))
    return deduplicate_and_flag(rows_to_check).union(staged.selectExpr(*STAGED_COLUMNS))


def parse_invoices(trimmed_invoices: DataFrame) -> DataFrame:
    """Parse the amount and date of trimmed invoices and add validity flags; keep other columns."""
    renamed = trimmed_invoices.withColumnsRenamed(
        {"monto_usd": "monto_raw", "fecha": "fecha_raw"}
    )
    parsed_columns = {
        "monto_usd": parse_locale_number("monto_raw"),
        "fecha_parsed": parse_dmy_date("fecha_raw"),
    }
    derived_columns = {
        "monto_positivo": expr("coalesce(monto_usd > 0, false)"),
        "fecha_ok": isnotnull("fecha_parsed"),
        "periodo": date_to_period("fecha_parsed"),
    }
    return (
        with_columns_once(renamed, parsed_columns)
        .drop("monto_raw")
        .withColumns(derived_columns)
    )


def flag_known_supplier(invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add `fk_valido`, true when the invoice's supplier exists in the staged `suppliers`."""
    known_suppliers = suppliers.selectExpr("id_proveedor", "true AS fk_valido")
    return lookup(invoices, known_suppliers, ["id_proveedor"]).fillna(
        {"fk_valido": False}
    )
