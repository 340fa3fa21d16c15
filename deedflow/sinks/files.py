"""Small Hadoop FileSystem helpers for naming and replacing output files.

Spark writes folders of part files; publishing needs fixed file names and a
replacement that happens only after the new output is complete.  These
helpers rename within one file system (an atomic metadata operation on HDFS
and most object-store connectors with rename support) and only delete
folders the current run created.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystemOps:
    """Rename, list and create files through the session's Hadoop config."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._root = self.path(root)
        self.fs = self._root.getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def qualified(self, p: str) -> str:
        return self.fs.makeQualified(self.path(p)).toString()

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def mkdirs(self, p: str) -> None:
        self.fs.mkdirs(self.path(p))

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(folder))]

    def create_empty(self, p: str) -> None:
        self.fs.create(self.path(p), True).close()

    def create_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), False)
        out.write(bytearray(text.encode()))
        out.close()

    def rename(self, src: str, dst: str) -> None:
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete_own(self, p: str) -> None:
        """Recursively delete a folder this run created (staging only)."""
        self.fs.delete(self.path(p), True)
