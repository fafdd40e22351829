"""Small file-system operations on any Hadoop-supported path (local, HDFS, object stores).

Used only to publish finished tables by renaming folders, to record progress
markers and to list partition folders; all data is read and written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop file-system access bound to a session's configuration."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``; the target's parent is created first."""
        parent = target.rstrip("/").rsplit("/", 1)[0]
        self.mkdirs(parent)
        if not self._fs(source).rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def touch(self, path: str) -> None:
        """Create an empty marker file (replacing one that exists)."""
        self._fs(path).create(self._path(path), True).close()

    def children(self, path: str) -> list[str]:
        """Names of the entries directly inside a folder; empty when it does not exist."""
        if not self.exists(path):
            return []
        return [str(s.getPath().getName()) for s in self._fs(path).listStatus(self._path(path))]
