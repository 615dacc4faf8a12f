"""Readers for source tables stored at `<data_dir>/<table>.parquet`, as a file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outlay.sources.schemas import SCHEMAS

DEFAULT_FILES_PER_BATCH = 1000


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_source(
    spark: SparkSession,
    data_dir: str,
    table: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Stream a source table as its files arrive, at most `files_per_batch` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The streaming file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")
