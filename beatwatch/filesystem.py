"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import math

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = sc._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def n_bytes(self, enough: float = math.inf) -> int:
        """Sum file sizes under this path recursively, stopping early once the total reaches ``enough`` bytes."""
        files = self._system.listFiles(self._path, True)
        total_bytes = 0
        while total_bytes < enough and files.hasNext():
            total_bytes += files.next().getLen()
        return total_bytes

    def names(self) -> list[str]:
        """What the folder holds directly; nothing if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def delete(self) -> None:
        self._system.delete(self._path, True)

    def delete_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
