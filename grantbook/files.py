"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a shared file system or object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches the glob ``pattern``, or None if nothing matches."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def children(self, pattern: str) -> list[str]:
        """Return the absolute paths that match the glob ``pattern``."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern))
        return [status.getPath().toString() for status in statuses or []]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f".{uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class TemporaryFolder(Folder):
    """A new, randomly named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        self._location = f"{parent_dir}/grantbook-{uuid4().hex}"
        super().__init__(spark, self._location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def reserve(self, exit_stack: ExitStack | None = None) -> str:
        """Return a unique path in this directory. If ``exit_stack`` is given, closing it deletes the path early."""
        path = f"{self._location}/{uuid4().hex}"
        if exit_stack:
            exit_stack.callback(lambda: self._fs.delete(self._new_path(path), True))
        return path
