"""Quarantine raw invoice rows that need correcting at the source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from outlay.functions.text import trim_text
from outlay.operators.dedup import keep_first
from outlay.operators.joins import lookup
from outlay.sources.schemas import CSV_COLUMNS
from outlay.sources.scratch import materialize
from outlay.staging.invoices import flag_known_supplier, parse_invoices

_COLUMNS = CSV_COLUMNS["facturas"]
_REASON_BY_FLAG = {
    "monto_positivo": "BAD_AMOUNT",
    "fecha_ok": "BAD_DATE",
    "fk_valido": "UNKNOWN_SUPPLIER",
}


def invoice_quarantine(raw_invoices: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Return every raw row that staging drops or flags, as trimmed strings with its `reasons`.

    Dropped rows are marked NO_ID, REPEAT (an exact duplicate of the surviving row for that id) or
    CONFLICT (same id, different values). Surviving rows list whichever of BAD_AMOUNT, BAD_DATE and
    UNKNOWN_SUPPLIER apply.
    """
    trimmed = trim_text(raw_invoices)
    survivors = materialize(_get_flagged_or_duplicated_survivors(trimmed, suppliers))
    without_id = trimmed.filter("coalesce(id_factura, '') = ''").withColumn(
        "reasons", lit("NO_ID")
    )
    flagged = survivors.filter("reasons != ''").select("text.*", "reasons")
    return without_id.unionByName(flagged).unionByName(
        _get_dropped_duplicates(trimmed, survivors)
    )


def _get_flagged_or_duplicated_survivors(
    invoices: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return the rows kept by deduplication that fail validation or had duplicates."""
    survivors = keep_first(
        invoices.filter("id_factura != ''"), "id_factura", copies=count("*")
    )
    validated = flag_known_supplier(
        parse_invoices(survivors.withColumn("text", struct(*_COLUMNS))), suppliers
    )
    failure_reasons = (
        when(~col(flag), reason) for flag, reason in _REASON_BY_FLAG.items()
    )
    return validated.select(
        "id_factura",
        "text",
        "copies",
        concat_ws(",", *failure_reasons).alias("reasons"),
    ).filter("copies > 1 OR reasons != ''")


def _get_dropped_duplicates(invoices: DataFrame, survivors: DataFrame) -> DataFrame:
    """Return all rows with a duplicate id, excluding one copy of each surviving row."""
    duplicated_survivors = survivors.filter("copies > 1").select("id_factura", "text")
    # Materialize a unique row id to distinguish identical rows, so that no single task has to
    # number every copy of a row.
    with_row_ids = materialize(
        lookup(invoices, duplicated_survivors, ["id_factura"], "inner").select(
            *_COLUMNS,
            struct(*_COLUMNS).eqNullSafe(col("text")).alias("equals_kept"),
            monotonically_increasing_id().alias("tag"),
        )
    )
    survivor_row_ids = (
        with_row_ids.filter("equals_kept")
        .groupBy("id_factura")
        .agg(F.min("tag").alias("tag"))
    )
    return with_row_ids.join(survivor_row_ids, "tag", "left_anti").selectExpr(
        *_COLUMNS, "IF(equals_kept, 'REPEAT', 'CONFLICT') AS reasons"
    )
