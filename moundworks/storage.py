"""Utilities for small files and directories on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop file system path, resolved as Spark's readers resolve it, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return sorted entry names, or an empty list if the directory is missing. For small directories only."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size in bytes of the file or directory tree."""
        return self._files.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        """Atomically write a new JSON file, so readers never see partial content."""
        temp_file = SharedPath(
            self._spark, f"{self._path.getParent().toString()}/.{uuid.uuid4().hex}"
        )
        temp_file.write_bytes(json.dumps(value, indent=2).encode())
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} exists already.")

    def discard(self) -> None:
        """Recursively delete scratch data. Use only on a uniquely named directory the caller created in this run."""
        self._files.delete(self._path, True)

    def discard_on_exit(self) -> None:
        """Like `discard`, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)
