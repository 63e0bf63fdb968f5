"""File operations for publishing tables on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# URIs allocated or written by this process. It never deletes any others.
_own: set[str] = set()


@dataclass(frozen=True)
class SharedPath:
    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way in every session."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries in this directory that match a glob pattern."""
        jvm = self.spark.sparkContext._jvm
        statuses = self._files.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Join the paths in the JVM, since fetching thousands one by one over Py4J takes seconds.
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in joined_paths.split("\n"))

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def new_child(self) -> SharedPath:
        """Return a unique child path to write to, and register it as owned by this process."""
        child = self / uuid.uuid4().hex
        _own.add(child.uri)
        return child

    def remove_if_own(self) -> None:
        """Delete this path only if this process created it via `new_child` or `publish_text`."""
        if self.uri in _own:
            self._files.delete(self._path, True)
            _own.discard(self.uri)

    def rename(self, target: SharedPath) -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(f"could not publish {self.uri} as {target.uri}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new file atomically via a temporary file. Never overwrite an existing file."""
        temp_path = SharedPath(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.rename(self)
        _own.add(self.uri)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self.uri
        )

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
