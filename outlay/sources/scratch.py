"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from outlay.session import is_local
from outlay.sources.files import ManagedTempDir

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured outside local mode."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_DIR_SETTING} to a folder that all executors share."
    )


class ScratchDir:
    """A private directory in shared storage, deleted when a `with` block or the application ends."""

    def __init__(self, spark: SparkSession):
        self._folder = ManagedTempDir(spark, get_shared_dir(spark))
        self._spark = spark
        self._kept: dict[DataFrame, ManagedTempDir] = {}
        self.path = self._folder.path

    def keep(self, df: DataFrame, instead_of: DataFrame | None = None) -> DataFrame:
        """Write `df` to Parquet and read it back, truncating lineage and giving it a known size.

        If `instead_of` was materialized here, its files are then deleted; it must not be read again.
        """
        temp_dir = ManagedTempDir(self._spark, self.path)
        df.write.mode("append").parquet(temp_dir.path)
        materialized_df = self._spark.read.schema(df.schema).parquet(temp_dir.path)
        self._kept[materialized_df] = temp_dir
        if instead_of in self._kept:
            self._kept.pop(instead_of).remove()
        return materialized_df

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and store the result until the application exits."""
    return ScratchDir(df.sparkSession).keep(df)
