"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def url(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def _entries(self) -> Iterable:
        return self._fs.listStatus(self._path) if self._fs.exists(self._path) else ()

    def names(self) -> list[str]:
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. If ``name`` already exists, leave it unchanged and return False."""
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.has(name) and self._fs.rename(
            temp_path, self._new_path(self._path, name)
        )

    @contextmanager
    def creating(self, name: str) -> Iterator[str]:
        """Yield a hidden staging path, which is renamed to the subdirectory ``name`` if the block succeeds.

        On failure the staged output is deleted, so the subdirectory is created atomically.
        """
        staging_path = self._new_path(self._path, f"_{name}.{uuid.uuid4().hex}")
        try:
            yield staging_path.toString()
            if self.has(name) or not self._fs.rename(
                staging_path, self._new_path(self._path, name)
            ):
                raise FileExistsError(f"{self.url}/{name}")
        finally:
            self._fs.delete(staging_path, True)
