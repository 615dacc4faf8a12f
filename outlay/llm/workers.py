"""Python worker utilities: code distribution, size-bounded text slicing and shared file I/O."""

from __future__ import annotations

import io
import string
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path
from urllib.parse import quote
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from outlay.sources.files import HadoopPath
from outlay.sources.scratch import ScratchDir

# Approximate amount of text a task processes at a time. A single larger text is processed whole.
SLICE_BYTES = 2 * 1024**2
# Counting and table lookups benefit from larger slices, which contain more duplicate keys.
LARGE_SLICE_BYTES = 6 * 1024**2

_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        zip_path = HadoopPath(
            spark, f"{ScratchDir(spark).path}/{package_dir.name}-modules.zip"
        )
        zip_path.create(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri())
        _shipped_to.add(sc.applicationId)


def as_bytes(texts: pa.Array) -> pa.Array:
    """Cast `texts` to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def bounded_slices(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Return contiguous slices of about `size` bytes each. `texts` must not contain nulls."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // size)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    ]


def text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of `batches`, each with about `LARGE_SLICE_BYTES` of `text` data."""
    for batch in filter(len, batches):
        for row_slice in bounded_slices(as_bytes(batch["text"]), LARGE_SLICE_BYTES):
            yield batch[row_slice]


def map_texts(
    func: Callable[..., Mapping], schema_ddl: str, text: Column, *extra_cols: Column
) -> Column:
    """Apply `func` to slices of `as_bytes(text)` and `extra_cols`, returning one struct per row.

    `func` must return an array or list for each field in `schema_ddl`. Only its input columns are
    transferred from the JVM to Python.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, chunks = as_bytes(columns[0]), []
        for row_slice in bounded_slices(texts):
            result = func(
                texts[row_slice], *(column[row_slice] for column in columns[1:])
            )
            arrays = [pa.array(result[field.name], field.type) for field in arrow_type]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_type)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    return arrow_udf(apply, schema).asNondeterministic()(text, *extra_cols)


def open_shared(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads, memory-mapping it on locally mounted file systems."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create_shared(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically so that task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir, _, name = path.rpartition("/")
    temp_path = f"{parent_dir}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024**2
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    encoded_uri = quote(uri.replace("s3a://", "s3://", 1), safe=string.punctuation)
    filesystem, path = fs.FileSystem.from_uri(encoded_uri)
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), path


def create_empty_folder(spark: SparkSession, directory: str) -> str:
    """Create `directory`, which must be missing or empty, and return its URI for use in tasks."""
    path = HadoopPath(spark, directory)
    if path.exists() and path.entries():
        raise FileExistsError(f"{directory} is not empty")
    path.make_folder()
    return path.uri().rstrip("/")
