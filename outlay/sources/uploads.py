"""Parse manually uploaded CSV files, stored one per row. Each file loads in full or not at all.

Spark's CSV reader silently repairs malformed quoting and cannot report which file or record was
invalid, so uploads are validated against a strict grammar instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    posexplode_outer,
    regexp_replace,
    size,
    transform,
    when,
)

from outlay.functions.csv_text import (
    is_well_quoted,
    split_fields,
    split_records,
    unquote,
)
from outlay.operators.frames import with_columns_once
from outlay.sources.schemas import CSV_COLUMNS

_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def inspect_uploads(uploads_df: DataFrame) -> DataFrame:
    """Validate uploads, returning each file's `status`, `reason` if not loaded, and data `records`.

    A file is SKIPPED if its content is null or its target table is unknown, and REJECTED if its
    quoting is malformed or a data record has the wrong number of fields. For a LOADED file,
    `records` holds each record's fields, still quoted, and `row_count` is the number of records.
    """
    column_counts_sql = ", ".join(
        f"'{table}', {len(columns)}" for table, columns in CSV_COLUMNS.items()
    )
    files_df = uploads_df.select(
        "archivo",
        "tabla",
        expr(f"try_element_at(map({column_counts_sql}), tabla) AS width"),
        regexp_replace("contenido", _BYTE_ORDER_MARK, "").alias("text"),
    )
    parsed_columns = {
        "lines": transform(split_records(col("text")), split_fields),
        "well_quoted": is_well_quoted(col("text")),
    }
    parsed_df = with_columns_once(files_df, parsed_columns).selectExpr(
        "*",
        "slice(lines, 2, size(lines)) AS records",
        "array_position(transform(records, fields -> size(fields) = width), false) AS misfit",
    )
    validated_df = parsed_df.selectExpr(
        "archivo",
        "tabla",
        """CASE WHEN text IS NULL OR width IS NULL THEN 'SKIPPED'
                WHEN NOT well_quoted OR misfit > 0 THEN 'REJECTED'
                ELSE 'LOADED' END AS status""",
        """CASE WHEN text IS NULL THEN 'no content'
                WHEN width IS NULL THEN 'unknown target table'
                WHEN NOT well_quoted THEN concat(
                    IF(size(lines) = 0, 'the header', concat('record ', size(lines))),
                    ' has an unclosed quote or text after a closing quote')
                WHEN misfit > 0 THEN format_string(
                    'record %d has %d fields, not %d', misfit, size(records[misfit - 1]), width)
           END AS reason""",
        "records",
    )
    is_loaded = col("status") == "LOADED"
    return validated_df.withColumns(
        {
            "records": when(is_loaded, col("records")),
            "row_count": when(is_loaded, size("records")).otherwise(0).cast("bigint"),
        }
    )


def extract_uploaded_rows(inspected_df: DataFrame, table: str) -> DataFrame:
    """Return the raw rows of the loaded files for `table`, with file name and record number."""
    # posexplode_outer stops Spark from inferring a non-empty filter that repeats all the validation.
    records_df = (
        inspected_df.filter(col("tabla") == table)
        .select("archivo", posexplode_outer("records").alias("position", "fields"))
        .filter("position IS NOT NULL")
    )
    return records_df.select(
        "archivo",
        expr("position + 1L AS record_no"),
        *(
            unquote(col("fields")[index]).alias(name)
            for index, name in enumerate(CSV_COLUMNS[table])
        ),
    )
