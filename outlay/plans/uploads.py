"""Load manually uploaded CSV files into the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from outlay.plans.warehouse import Warehouse
from outlay.sources.schemas import CSV_COLUMNS
from outlay.sources.scratch import ScratchDir
from outlay.sources.uploads import inspect_uploads, extract_uploaded_rows


def load_uploads(warehouse: Warehouse, uploads_df: DataFrame) -> DataFrame:
    """Overwrite each `uploaded_<table>` with the records from its valid files.

    Writes and returns `upload_report`, which has each file's status, row count and, if the file
    was not loaded, the reason.
    """
    with ScratchDir(warehouse.spark) as scratch:
        inspected_df = scratch.keep(inspect_uploads(uploads_df))
        warehouse.publish_together(
            {
                f"uploaded_{table}": extract_uploaded_rows(inspected_df, table)
                for table in CSV_COLUMNS
            }
        )
        return warehouse.publish("upload_report", inspected_df.drop("records"))
