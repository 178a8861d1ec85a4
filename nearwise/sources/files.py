"""Read and write small files on any file system that Spark is configured to access."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._entry(name))

    def names(self) -> list[str]:
        entries = self._files.listStatus(self._hadoop_path(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it. The target must not exist."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.is_file(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"Another writer has created {self.path}/{name}.")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
