"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects renames onto an existing file; elsewhere this lock at least prevents in-process races.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._to_hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsc.hadoopConfiguration()
        self.file_system = self.hadoop_path().getFileSystem(hadoop_conf)

    @property
    def absolute_path(self) -> str:
        return self.file_system.makeQualified(self.hadoop_path()).toString()

    def hadoop_path(self, name: str = ""):
        return self._to_hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self.file_system.exists(self.hadoop_path(name))

    def list(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it doesn't exist."""
        if not self.has(name):
            return []
        entries = self.file_system.listStatus(self.hadoop_path(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self.file_system.getContentSummary(self.hadoop_path(name)).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target exists."""
        target = self.hadoop_path(new_name)
        self.file_system.mkdirs(target.getParent())
        with _RENAME_LOCK:
            if self.has(new_name) or not self.file_system.rename(
                self.hadoop_path(name), target
            ):
                raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self.file_system.open(self.hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self.file_system.create(self.hadoop_path(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)
