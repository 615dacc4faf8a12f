"""Encode a corpus into bit-packed token files and read them back.

Documents are range-partitioned by id, and each task streams one file. Each task attempt uses a
random file name and records it in the `manifest` table, so only committed tasks' files are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from outlay.llm.arrays import run_offsets
from outlay.llm.bit_packing import PackedReader, PackedWriter
from outlay.llm.encoder import Encoder
from outlay.llm.workers import (
    as_bytes,
    bounded_slices,
    create_shared,
    create_empty_folder,
    open_shared,
    ship_library,
)
from outlay.sources.files import HadoopPath

_IDS_PER_BATCH = 2**21


def write_token_files(
    docs: DataFrame, folder: str, encoder: Encoder, eos_id: int
) -> DataFrame:
    """Encode `docs` (`doc_id`, `text`) into the empty `folder`, in ascending `doc_id` order.

    `eos_id` is appended to every document and is the only token for null or empty text. Long texts
    are not truncated. Null ids sort last, and rows with duplicate ids are all written, ordered by
    text hash. Other columns are ignored. Empty input produces no token files.

    Returns the manifest: `part`, `file`, `n_docs`, `n_tokens` and `start` (global token offset).
    """
    spark = docs.sparkSession
    ship_library(spark)
    uri = create_empty_folder(spark, folder)
    bit_width = max(encoder.largest_id, eos_id, 1).bit_length()
    # The broadcast size is bounded by the vocabulary size. Each worker reuses the encoder and its
    # cache across this job's tasks.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.bin"
        with create_shared(f"{uri}/{file_name}") as stream:
            writer = PackedWriter(stream, bit_width)
            for batch in chain([first_batch], batches):
                texts = as_bytes(batch["text"])
                for row_slice in bounded_slices(texts):
                    ids, lengths = broadcast_encoder.value.encode(texts[row_slice])
                    ids_with_eos = np.insert(ids, np.cumsum(lengths), eos_id)
                    writer.append(batch["doc_id"][row_slice], lengths + 1, ids_with_eos)
            n_docs, n_tokens = writer.finish()
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "part": partition_id,
                    "file": file_name,
                    "n_docs": n_docs,
                    "n_tokens": n_tokens,
                }
            ]
        )

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    files = (
        docs.select(
            col("doc_id").cast("long").alias("doc_id"), col("text").alias("text")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "part long, file string, n_docs long, n_tokens long"
        )
    )
    start = F.sum("n_tokens").over(Window.orderBy("part")) - col("n_tokens")
    files.withColumn("start", start).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""
    ship_library(spark)
    uri = HadoopPath(spark, folder).uri().rstrip("/")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_shared(f"{uri}/{entry['file']}") as file:
                yield from _iter_document_batches(PackedReader(file), entry["start"])

    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    reader: PackedReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    for first, end in pairwise(run_offsets(reader.doc_starts[:-1] // _IDS_PER_BATCH)):
        starts = reader.doc_starts[first : end + 1]
        ids = reader.ids(starts[0], starts[-1]).astype("<u4", copy=False)
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[first:end],
                "start": file_start + starts[:-1],
                "n_tokens": np.diff(starts),
                "ids": [
                    tokens.tobytes()
                    for tokens in np.split(ids, starts[1:-1] - starts[0])
                ],
            }
        )
