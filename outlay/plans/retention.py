"""Find warehouse directories that a retention job can delete. The library never deletes them."""

from __future__ import annotations

from outlay.marts.extracts import list_superseded_versions
from outlay.plans.warehouse import Warehouse
from outlay.sources.store import find_tables


def superseded_folders(warehouse: Warehouse) -> list[str]:
    """List directories not referenced by any table, live table or extract.

    Call this only when no writes are in progress.
    """
    spark, root = warehouse.spark, warehouse.root
    tables = [
        *find_tables(spark, f"{root}/*/*"),
        *find_tables(spark, f"{root}/live/*/*"),
    ]
    superseded_table_dirs = [
        directory for table in tables for directory in table.superseded_folders()
    ]
    return superseded_table_dirs + list_superseded_versions(spark, f"{root}/extracts")
