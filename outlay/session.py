"""Spark session with the settings the jobs are tuned for."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from outlay.sources.files import HadoopPath

log = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet data expands about 8x when shuffled as rows, giving partitions of roughly 256 MB.
INPUT_BYTES_PER_PARTITION = 32 * 1024**2
# Above this limit, tracking the shuffle blocks costs more than letting larger partitions spill.
MAX_SHUFFLE_PARTITIONS = 200_000

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits partitions for skewed join keys and months at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2,000 partitions Spark reports only average block sizes, which would hide that skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Most jobs share their first stages; these settings let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("outlay")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def tune_shuffle_partitions(spark: SparkSession, input_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    input_path = HadoopPath(spark, input_dir)
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and input_path.exists():
        num_partitions = min(
            input_path.total_size() // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action, unless it is already configured.

    By default the files remain until garbage collection, so they accumulate over a long run.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def warn_if_skew_join_disabled(spark: SparkSession) -> None:
    """Log a warning for each session setting that prevents skew join optimization."""
    for config_key in (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    ):
        if spark.conf.get(config_key).lower() != "true":
            log.warning(
                "Hot join keys will not be split, because %s is off.", config_key
            )
    skew_factor_key = "spark.shuffle.accurateBlockSkewedFactor"
    partition_threshold = int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    uses_average_sizes = int(spark.conf.get(SHUFFLE_PARTITIONS)) > partition_threshold
    if uses_average_sizes and float(spark.conf.get(skew_factor_key, "-1")) <= 0:
        log.warning(
            "Above %d partitions, hot join keys show only with %s.",
            partition_threshold,
            skew_factor_key,
        )
