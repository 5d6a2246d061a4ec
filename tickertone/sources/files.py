"""Completion markers and small-file I/O on the cluster's file system (local, HDFS or an object store)."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

DONE_MARKER = "_DONE"


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified_path(self) -> str:
        """Return the fully qualified URI, including the file system's scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the absolute local path, or ``None`` if the location is on a remote file system."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in the directory matches a glob pattern."""
        return bool(self._files.globStatus((self / pattern)._path))

    def create_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. It must be new, so no existing data is lost."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def short_lived_folder(self) -> Iterator[None]:
        """Like :meth:`create_temporary_folder`, but delete the directory as soon as the context exits."""
        self.create_temporary_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}.")

    def mark_done(self, metadata: bytes = b"") -> None:
        """Mark the directory as fully written. The marker and its ``metadata`` become visible atomically."""
        pending_marker = self / f"{DONE_MARKER}.pending"
        pending_marker.write_bytes(metadata)
        pending_marker.move_to(self / DONE_MARKER)

    def done_note(self) -> bytes:
        return (self / DONE_MARKER).read_bytes()

    def is_done(self) -> bool:
        return (self / DONE_MARKER).exists()

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_arrow(self, table: pa.Table) -> None:
        """Write small, fixed-size model state as a single Parquet file, avoiding the overhead of a Spark job."""
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer, compression="none", use_dictionary=False)
        self.write_bytes(buffer.getvalue().to_pybytes())

    def read_arrow(self) -> pa.Table:
        return pq.ParquetFile(pa.BufferReader(self.read_bytes())).read()
