"""File operations that Spark's reader and writer do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, in the form Spark uses to report file paths."""
        return self._fs.makeQualified(self._resolve("")).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._resolve(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._resolve(name))

    def entries(self) -> list[str]:
        """List the names in the folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(""))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_folder(self, name: str) -> bool:
        return self._fs.getFileStatus(self._resolve(name)).isDirectory()

    def size(self) -> int:
        return self._fs.getContentSummary(self._resolve("")).getLength()

    def create_temporary(self) -> None:
        """Create the folder and mark it for deletion when the application exits. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._fs.deleteOnExit(self._resolve(""))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. An existing file is never overwritten."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"{self.path_of(name)} was written by someone else")

    def _resolve(self, name: str):
        return self._new_path(self.path_of(name))
