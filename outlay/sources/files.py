"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def full_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return `full_path` as a percent-encoded URI."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def entries(self) -> dict[str, int]:
        """Map directory entry names to sizes, skipping the hidden entries that Spark ignores."""
        statuses = self._fs.listStatus(self._path)
        sizes = sorted(
            (status.getPath().getName(), status.getLen()) for status in statuses
        )
        return {name: size for name, size in sizes if not name.startswith(("_", "."))}

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or []
        ]

    def total_size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._fs.getContentSummary(self._path).getLength()

    def read(self) -> bytes:
        """Read a small file fully into memory."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create(self, content: bytes) -> None:
        """Create this file atomically, raising FileExistsError if it already exists.

        The existence check and the rename are separate steps, so concurrent writes to the same
        path are unsafe.
        """
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(bytearray(content))
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class ManagedTempDir(HadoopPath):
    """A randomly named temporary directory, the only kind of path the library ever deletes.

    It is deleted on application exit, or earlier by calling `remove`.
    """

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/outlay-{uuid.uuid4().hex}")
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)
