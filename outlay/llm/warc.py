"""Read and write WARC archives of web pages, deduplicating payloads with revisit records."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from outlay.llm.warc_records import (
    CorruptArchiveError,
    Record,
    digest_label,
    gzip_record,
    parse_digest,
    read_records,
)
from outlay.llm.workers import (
    SLICE_BYTES,
    as_bytes,
    bounded_slices,
    create_shared,
    create_empty_folder,
    open_shared,
    ship_library,
)
from outlay.operators.joins import lookup
from outlay.sources.scratch import ScratchDir

# WARC 1.1 profile URI for a revisit record whose payload is identical to an earlier one.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
        "offset": pa.int64(),
    }
)
_ROWS_PER_BATCH = 4096


def write_archives(
    pages_df: DataFrame, output_dir: str, revisit_bytes: int = 1000
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to the empty `output_dir`.

    Identical payloads of at least `revisit_bytes` are deduplicated: the page with the highest ID
    becomes a response record and the rest become revisit records. Null IDs rank lowest. Rows tied
    for the highest ID are all written as responses and share the record ID that their revisits
    reference; all other record IDs are unique.
    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and characters not
    allowed in a header are percent-encoded. Other columns are ignored. Empty input writes no files.

    Grouping uses digests only, so payloads are shuffled only if the table of duplicate digests is
    too large to broadcast. Returns the manifest (`file`, `n_records`) from committed tasks.
    """
    spark = pages_df.sparkSession
    ship_library(spark)
    uri = create_empty_folder(spark, output_dir)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    crawl_id = uuid.uuid4()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_uri = f"{uri}/pages-{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        with create_shared(file_uri) as stream:
            for batch in chain([first_batch], batches):
                n_records += len(batch)
                for row_slice in bounded_slices(as_bytes(batch["payload"])):
                    for page in batch[row_slice].to_pylist():
                        stream.write(_build_page_record(crawl_id, date, **page))
        yield pa.record_batch({"file": [file_uri], "n_records": [n_records]})

    payload = coalesce("html", lit("")).cast("binary")
    hashed_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("binary").alias("url"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    with ScratchDir(spark) as scratch:
        duplicates_df = scratch.keep(
            hashed_df.where(length("payload") >= revisit_bytes)
            .groupBy("content")
            .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
            .where("copies > 1")
        )
        records_df = lookup(hashed_df, duplicates_df, ["content"]).select(
            "page_id", "url", "payload", "original"
        )
        records_df.mapInArrow(
            write_partition, "file string, n_records long"
        ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List `.warc.gz` paths under `input_dir` as column `file`, for archives with no manifest."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return reader.load(input_dir).selectExpr("_metadata.file_path AS file")


def read_archives(files_df: DataFrame, payloads: bool = True) -> DataFrame:
    """Read each `file` into one `RECORD_SCHEMA` row per record. A corrupt record fails the job.

    Each file is streamed by a single task, and every digest is verified. For revisit records, the
    size and hex digest describe the referenced payload. If `payloads` is False, `payload` is null.
    """
    ship_library(files_df.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_uri in chain.from_iterable(
            batch["file"].to_pylist() for batch in batches
        ):
            try:
                yield from _iter_record_batches(file_uri, payloads)
            except CorruptArchiveError as error:
                raise CorruptArchiveError(f"{file_uri}: {error}") from error

    repartitioned_df = files_df.select("file").repartition(max(files_df.count(), 1))
    return repartitioned_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))


def _build_page_record(
    crawl_id: uuid.UUID,
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = digest_label(payload)
    record_id = uuid.uuid4()
    # The original's record ID is deterministic so that other tasks can reference it in revisits.
    original_id = (
        record_id if original is None else uuid.uuid5(crawl_id, f"{original} {digest}")
    )
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{original_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or b"about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page_id):
        return gzip_record(fields, http_header + payload)
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original_id.urn}>",
        "Refers-To-Page-ID": original,
    }
    return gzip_record(fields, http_header)


def _iter_record_batches(file_uri: str, payloads: bool) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    with open_shared(file_uri) as stream:
        for record in read_records(stream):
            payload = record.payload if payloads else None
            rows.append(
                {**_record_to_row(record), "payload": payload, "file": file_uri}
            )
            batch_bytes += len(payload or b"")
            if batch_bytes >= SLICE_BYTES or len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    fields = record.fields
    payload_size = len(record.payload)
    if fields.get("warc-type") == "revisit":
        payload_size = _parse_int(record.http_fields.get("content-length"))
    digest = fields.get("warc-payload-digest") or digest_label(record.payload)
    return {
        "page_id": _parse_int(fields.get("page-id")),
        "payload_bytes": payload_size,
        "payload_digest": parse_digest(digest)[1].hex(),
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
        "url": fields.get("warc-target-uri"),
        "offset": record.offset,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
