"""Self-service extracts: one stable directory per buying area, containing only that area's rows.

Each run writes a new version (an `edition` partition) to the area directories. A single commit to
the index then makes that version current for all areas::

    <root>/areas/area=<name>-<digest>/dataset=invoices/edition=<id>/part-....parquet
    <root>/index/_commits/2.json

Area managers need access to their area's directory and to the commit log, which is metadata only.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    regexp_replace,
    sha2,
    substring,
)
from pyspark.sql.types import StructType

from outlay.operators.frames import empty_table
from outlay.sources.files import HadoopPath
from outlay.sources.store import COMPRESSION, StoredTable

_ROW_COUNT_COLUMNS = {
    "invoices": "invoice_rows",
    "alerts": "alert_rows",
    "suppliers": "supplier_rows",
}
_METRICS_INPUT_SCHEMA = (
    "area_interna string, monto_usd decimal(18,4), area string, dataset string"
)


def publish_area_extracts(
    fact_df: DataFrame, alerts_df: DataFrame, concentration_df: DataFrame, root: str
) -> DataFrame:
    """Replace every area's invoice, alert and supplier extracts, and return the extract index.

    The index has one row per area with its directory, plus row counts and spend computed from the
    written files. Rows are not shuffled: each task writes one file per area in its partition.
    """
    spark = fact_df.sparkSession
    areas_dir = f"{root}/areas"
    version = f"e{uuid.uuid4().hex}"
    datasets = {"invoices": fact_df, "alerts": alerts_df, "suppliers": concentration_df}
    for name, df in datasets.items():
        _write_dataset(df, areas_dir, name, version)

    paths = HadoopPath(
        spark, f"{areas_dir}/area=*/dataset=*/edition={version}"
    ).matches()
    written_df = empty_table(spark, StructType.fromDDL(_METRICS_INPUT_SCHEMA))
    if paths:
        written_df = (
            spark.read.schema(_METRICS_INPUT_SCHEMA)
            .option("basePath", areas_dir)
            .parquet(*paths)
        )
    folder_col = concat(lit(f"{areas_dir}/area="), "area").alias("folder")
    metrics_df = written_df.groupBy("area_interna", folder_col).agg(
        *(
            count_if(col("dataset") == name).alias(alias)
            for name, alias in _ROW_COUNT_COLUMNS.items()
        ),
        F.sum("monto_usd").alias("total_usd"),
    )
    schemas = {name: df.schema.toDDL() for name, df in datasets.items()}
    index_table = StoredTable(spark, f"{root}/index")
    index_table.replace(
        metrics_df, json.dumps({"edition": version, "columns": schemas})
    )
    return index_table.read()


def read_extract(spark: SparkSession, area_dir: str, dataset: str) -> DataFrame:
    """Read an area's current 'invoices', 'alerts' or 'suppliers'; empty if the area was removed."""
    manifest = _read_current_manifest(spark, area_dir.rstrip("/").rsplit("/", 2)[0])
    schema = StructType.fromDDL(manifest["columns"][dataset])
    path = f"{area_dir}/dataset={dataset}/edition={manifest['edition']}"
    if HadoopPath(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return empty_table(spark, schema)


def list_superseded_versions(spark: SparkSession, root: str) -> list[str]:
    """List the directories of non-current versions. Do not call while a run is in progress."""
    version_dirs = HadoopPath(
        spark, f"{root}/areas/area=*/dataset=*/edition=*"
    ).matches()
    if not StoredTable(spark, f"{root}/index").exists():
        return version_dirs
    current_version = _read_current_manifest(spark, root)["edition"]
    return [path for path in version_dirs if not path.endswith(current_version)]


def _read_current_manifest(spark: SparkSession, root: str) -> dict:
    return json.loads(StoredTable(spark, f"{root}/index").latest_commit().run_id)


def _write_dataset(df: DataFrame, areas_dir: str, dataset: str, version: str) -> None:
    area_slug = _folder_name("area_interna")
    partition_cols = {
        "area": area_slug,
        "dataset": lit(dataset),
        "edition": lit(version),
    }
    if df.isLocal():
        # Local DataFrames are small, so rebalance by area to avoid writing many tiny files.
        df = df.hint("rebalance", "area_interna")
    output_df = df.filter("area_interna IS NOT NULL").withColumns(partition_cols)
    output_df.write.mode("append").partitionBy(*partition_cols).parquet(
        areas_dir, compression=COMPRESSION
    )


def _folder_name(area_col: str) -> Column:
    """Build a short, portable name that is unique on case- or accent-insensitive file systems."""
    slug = substring(regexp_replace(area_col, "[^A-Za-z0-9]+", "_"), 1, 40)
    return concat_ws("-", slug, substring(sha2(area_col, 256), 1, 32))
