"""Folder listings and small marker files on any file system configured for the cluster."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._root).toString()

    def create(self, subfolder: str = "") -> None:
        """Create the folder, or a subfolder, if it does not exist."""
        self._fs.mkdirs(self._child(subfolder))

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._root)

    def contains(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def encloses(self, uri: str) -> bool:
        """Return whether an absolute path is under this folder."""
        return self._new_path(uri).toString().startswith(f"{self.uri()}/")

    def has_match(self, pattern: str) -> bool:
        """Return whether any top-level file name matches a glob."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return any(
            status.isFile() for status in self._fs.listStatus(self._root, glob_filter)
        )

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of the direct children of the folder or a subfolder."""
        statuses = self._fs.listStatus(self._child(subfolder))
        return sorted(status.getPath().getName() for status in statuses)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the direct subfolders."""
        statuses = self._fs.listStatus(self._root)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def read_marker(self, name: str) -> dict[str, Any] | None:
        """Read a JSON marker file, or return ``None`` if it does not exist."""
        if not self.contains(name):
            return None
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_marker(self, name: str, content: dict[str, Any]) -> None:
        """Create a marker file atomically by writing a temporary file and renaming it."""
        stream = self._fs.create(self._child(f"{name}.draft"), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.promote(f"{name}.draft", name)

    def promote(self, temp_name: str, name: str) -> None:
        """Rename a staged file or subfolder to its final name, which must not already exist."""
        if self.contains(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise OSError(f"could not create {self.path}/{name}")

    def _child(self, name: str) -> Any:
        return self._new_path(f"{self.path}/{name}")
