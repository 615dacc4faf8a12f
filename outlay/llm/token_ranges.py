"""Random access to arbitrary token ranges, such as training windows, in a folder of token files.

Ranges are matched to the manifest with a binned equi-join, using about one bin per file. They are
then range-partitioned by offset, so token ids are never shuffled and reads of a hot file are spread
across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from outlay.llm.arrays import run_offsets
from outlay.llm.bit_packing import PackedReader
from outlay.llm.workers import open_shared, ship_library
from outlay.sources.files import HadoopPath

_IDS_PER_BATCH = 2**21
_MAX_OPEN_FILES = 4


def read_token_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return `n_tokens` and `ids` (little-endian uint32) for each distinct (`start`, `stop`) range.

    Offsets are global across `folder`, like `start` in `read_token_files`. A range may span
    documents and files, and only the packed groups of ids that overlap it are read. Ranges are
    clipped to the stored tokens. Empty or reversed ranges, and those with a null bound, return no
    ids. Other columns are ignored.
    """
    spark = ranges.sparkSession
    ship_library(spark)
    read_partition = partial(
        _read_range_batches, HadoopPath(spark, folder).uri().rstrip("/")
    )
    unique_ranges = ranges.selectExpr(
        "bigint(start) AS start", "bigint(stop) AS stop"
    ).distinct()
    return (
        _with_parts(unique_ranges, spark.read.parquet(f"{folder}/manifest"))
        .orderBy("start", "stop")
        .mapInArrow(read_partition, "start long, stop long, n_tokens long, ids binary")
    )


def _with_parts(ranges: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `parts` to each range: the [`first`, `end`) slice of each `file` it spans, in order."""
    n_tokens, n_files = manifest.agg(
        coalesce(F.sum("n_tokens"), lit(0)), count("*")
    ).first()
    bin_size = n_tokens // max(n_files, 1) + 1

    def explode_bins(first: str, end: str) -> str:
        bins_sql = f"sequence({first} DIV {bin_size}, ({end} - 1) DIV {bin_size})"
        return f"explode_outer(IF({first} < {end}, {bins_sql}, NULL)) AS cell"

    files = manifest.selectExpr(
        "file",
        "start AS origin",
        "n_tokens AS size",
        explode_bins("start", "start + n_tokens"),
    )
    range_bins = explode_bins(
        "IF(start < 0, 0, start)", f"IF(stop > {n_tokens}, {n_tokens}, stop)"
    )
    first = (greatest("start", "origin") - col("origin")).alias("first")
    end = least(col("stop") - col("origin"), "size").alias("end")
    # A range and a file may share several bins. Deduplicate on the bin where their overlap starts.
    is_first_bin = (first < end) & expr(
        f"greatest(start, origin) DIV {bin_size} = cell"
    )
    return (
        ranges.selectExpr("*", range_bins)
        .join(files, "cell", "left")
        .withColumn("part", when(is_first_bin, struct("origin", "file", first, end)))
        .groupBy("start", "stop")
        .agg(
            expr("coalesce(sum(part.end - part.first), 0) AS n_tokens"),
            sort_array(collect_list("part")).alias("parts"),
        )
    )


def _read_range_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    @lru_cache(_MAX_OPEN_FILES)
    def get_reader(file: str) -> PackedReader:
        return PackedReader(open_shared(f"{uri}/{file}"))

    def read_part(part: dict) -> bytes:
        return (
            get_reader(part["file"])
            .ids(part["first"], part["end"])
            .astype("<u4")
            .tobytes()
        )

    for batch in batches:
        end_offsets = np.cumsum(batch["n_tokens"].to_numpy())
        for first, end in pairwise(run_offsets(end_offsets // _IDS_PER_BATCH)):
            rows = batch[first:end]
            ids = [
                b"".join(map(read_part, parts)) for parts in rows["parts"].to_pylist()
            ]
            yield rows.drop_columns("parts").append_column(
                "ids", pa.array(ids, pa.binary())
            )
