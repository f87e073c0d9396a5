"""Storage-agnostic file system access for the driver and executor tasks."""

from __future__ import annotations

import posixpath
import uuid
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Lightweight metadata operations on the Hadoop file system that holds `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._claimed: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified URI of `path`, which resolves identically on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]

    def has_match(self, folder: str, pattern: str) -> bool:
        """Return whether any name in `folder` matches the glob `pattern`."""
        return (
            len(self._system.listStatus(self._path(folder), self._glob_filter(pattern)))
            > 0
        )

    def bytes_in(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new file atomically by renaming a temporary file."""
        temp_path = self._path(make_temp_path(path))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def claim_folder(self, folder: str) -> None:
        """Create a folder owned by this instance. Raise `FileExistsError` if it already exists."""
        if self.exists(folder):
            raise FileExistsError(folder)
        self.make_folder(folder)
        self._claimed.add(folder)

    def release_folder(self, folder: str) -> None:
        """Delete a folder created by `claim_folder`. Raise `PermissionError` for any other path."""
        if folder not in self._claimed:
            raise PermissionError(f"{folder} was not made by this run")
        self._system.delete(self._path(folder), True)
        self._claimed.remove(folder)


def resolve_task_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified URI to a PyArrow file system and path, for use inside a Python task."""
    if urlsplit(uri).scheme == "file":
        return pyarrow.fs.LocalFileSystem(), uri.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def make_temp_path(path: str) -> str:
    """Return a unique temporary path in the same folder as `path` that Spark readers ignore."""
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
