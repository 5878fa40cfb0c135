"""Utilities for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._path_class(str(path))
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        child = copy(self)
        child._path, child.uri = (
            self._path_class(self._path, name),
            f"{self.uri}/{name}",
        )
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def overlaps(self, other: HadoopPath) -> bool:
        """Return whether the paths are equal or one contains the other."""
        self_prefix = f"{self.uri}/"
        other_prefix = f"{other.uri}/"
        return self_prefix.startswith(other_prefix) or other_prefix.startswith(
            self_prefix
        )

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing from the JVM as a single string to avoid one Py4J call per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        listing = (
            getattr(self._jvm, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        return [path.rpartition("/")[2] for path in listing.split("\0") if path]

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._files.getFileStatus(self._path).getLen()

    def read(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create a file atomically without overwriting an existing one."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"another writer created {self.uri} first")

    def move_to(self, target: HadoopPath) -> None:
        """Rename a file or directory without overwriting an existing target."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths the caller created in the current run."""
        self._files.delete(self._path, True)
