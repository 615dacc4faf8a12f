"""Jobs that load uploads, or build and refresh the warehouse, from a directory of source tables."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from outlay.plans.batch import run_batch
from outlay.plans.catalog import BATCH_TABLES
from outlay.plans.incremental import apply_feed
from outlay.plans.inventory import build_published_inventory, build_refresh_inventory
from outlay.plans.names import publish_names
from outlay.plans.uploads import load_uploads
from outlay.plans.warehouse import Warehouse, Workspace
from outlay.sources.parquet import read_source
from outlay.sources.scratch import ScratchDir
from outlay.sources.uploads import inspect_uploads, extract_uploaded_rows

# If unset, the namespace is derived from a checksum of the source directory path.
NAMESPACE_SETTING = "spark.outlay.warehouse.namespace"


def csv_upload_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid uploads into raw tables and return each file's status and row count."""
    workspace = Workspace(spark, data_dir)
    return load_uploads(workspace, workspace["archivos_csv"]).drop("reason")


def csv_upload_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the raw table of uploaded invoices, with lineage to the source file and record."""
    workspace = Workspace(spark, data_dir)
    inspected_df = inspect_uploads(workspace["archivos_csv"])
    return workspace.publish(
        "uploaded_facturas", extract_uploaded_rows(inspected_df, "facturas")
    )


def warehouse_feed_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, apply the change feed, and report table stats and validation status."""
    warehouse = _build_warehouse(spark, data_dir)
    pre_refresh_dfs = {name: warehouse[name] for name in BATCH_TABLES}
    report = apply_feed(warehouse, read_source(spark, data_dir, "facturas_erp"))
    run_ok = lit(report.validation[0].run_ok)
    return build_refresh_inventory(warehouse, pre_refresh_dfs).withColumn(
        "run_ok", run_ok
    )


def warehouse_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, publish and refresh the warehouse, then list the columns visible to a new session."""
    default_namespace = f"outlay_{zlib.crc32(data_dir.encode()):08x}"
    namespace = spark.conf.get(NAMESPACE_SETTING, default_namespace)
    warehouse = _build_warehouse(spark, data_dir, namespace)
    apply_feed(warehouse, read_source(spark, data_dir, "facturas_erp"))
    return ScratchDir(spark).keep(
        build_published_inventory(spark.newSession(), namespace)
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> Warehouse:
    warehouse = Warehouse(spark, Workspace(spark, data_dir).root)
    if namespace:
        publish_names(warehouse, namespace)
    run_batch(warehouse, data_dir, source_format="parquet")
    return warehouse
