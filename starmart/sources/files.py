"""Helpers for folders and small JSON files on any file system Spark is configured to use."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with Spark's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of all paths matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last basename matching a glob, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> Any:
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raise FileExistsError rather than overwrite an existing file."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")

    def _matches(self, pattern: str):
        return self._file_system.globStatus(self._child(pattern)) or []

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder for intermediate results. The library never deletes any other folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")
        self._created = self._path_class(self.path)
        self._file_system.mkdirs(self._created)
        self._file_system.deleteOnExit(self._created)

    def remove(self) -> None:
        self._file_system.cancelDeleteOnExit(self._created)
        self._file_system.delete(self._created, True)
