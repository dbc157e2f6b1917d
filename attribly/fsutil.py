"""Hadoop FileSystem access through the Spark JVM (local, HDFS and object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFs:
    """Minimal Hadoop FileSystem access (works for local, HDFS and object stores)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def is_file(self, p: str) -> bool:
        return self.exists(p) and bool(self._fs(p).getFileStatus(self._path(p)).isFile())

    def touch(self, p: str) -> None:
        self._fs(p).create(self._path(p), True).close()

    def stamp(self, p: str) -> tuple[str, int, int]:
        """(path, modification time, length): changes when the data is replaced."""
        st = self._fs(p).getFileStatus(self._path(p))
        return (p, int(st.getModificationTime()), int(st.getLen()))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def stamps(self, p: str) -> list[str]:
        """Name, modification time and length of the file, or of all files in the folder."""
        found = self._fs(p).listStatus(self._path(p))
        return sorted(f"{s.getPath().getName()} {s.getModificationTime()} {s.getLen()}" for s in found)
