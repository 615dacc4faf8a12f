"""Clean and deduplicate the supplier master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, upper, when

from outlay import policy
from outlay.functions.text import TAX_ID_FORMAT, title_case, trim_text
from outlay.operators.dedup import keep_first


def stage_suppliers(raw_suppliers: DataFrame) -> DataFrame:
    """Return one row per supplier id, with a canonical category and a tax-id format flag.

    Rows without an id are dropped. Deduplication keeps the row whose string values sort first.
    """
    suppliers = keep_first(
        trim_text(raw_suppliers).filter("id_proveedor != ''"), "id_proveedor"
    )
    return suppliers.select(
        "id_proveedor",
        "cuit",
        "nombre",
        title_case("provincia").alias("provincia"),
        _normalize_category("rubro").alias("rubro"),
        col("rubro").alias("rubro_raw"),
        col("cuit").rlike(TAX_ID_FORMAT).alias("cuit_valido"),
    )


def _normalize_category(column: str) -> Column:
    spelling_corrections = (
        when(upper(column) == spelling, category)
        for spelling, category in policy.CATEGORY_SPELLINGS.items()
    )
    return coalesce(*spelling_corrections, title_case(column))
