"""Batch-keyed Parquet folders: exactly-once appends and versioned state."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.sinks.files import FileSystemOps
from deedflow.sinks.staged import new_staging

_BATCH = re.compile(r"^batch_id=(\d+)$")
_COMPACTED = re.compile(r"^compacted_upto=(\d+)$")
# Append-only tables fold their batch folders into one compacted folder
# once this many batches follow the last compaction, so a reader opens a
# bounded number of folders however long the stream has run.
COMPACT_AFTER = 32


class BatchFolders:
    """``<root>/batch_id=<n>/`` folders of one logical table."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.fs = FileSystemOps(spark, self.root)
        self.fs.mkdirs(self.root)

    def folder(self, batch_id: int) -> str:
        return f"{self.root}/batch_id={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.fs.exists(self.folder(batch_id))

    def batches(self) -> list[int]:
        return sorted(int(m.group(1)) for n in self.fs.list_names(self.root) if (m := _BATCH.match(n)))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write ``df`` as batch ``batch_id`` unless it is already there;
        the folder appears in one rename.  Returns whether it wrote."""
        if self.has(batch_id):
            return False
        staging = new_staging(self.root)
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("error").parquet(staging)
        self.fs.rename(staging, self.folder(batch_id))
        return True

    def compactions(self) -> list[int]:
        return sorted(int(m.group(1)) for n in self.fs.list_names(self.root) if (m := _COMPACTED.match(n)))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read_all(self, up_to: int | None = None) -> DataFrame:
        """Union of all batches (up to and including ``up_to``), read from
        the newest usable compaction plus the batches after it."""
        ids = [b for b in self.batches() if up_to is None or b <= up_to]
        base = [c for c in self.compactions() if up_to is None or c <= up_to]
        start = base[-1] if base else -1
        folders = ([f"{self.root}/compacted_upto={start}"] if base else []) + [
            self.folder(b) for b in ids if b > start
        ]
        rest = [b for b in ids if b > start]
        if len(rest) >= COMPACT_AFTER:
            target = f"{self.root}/compacted_upto={rest[-1]}"
            if not self.fs.exists(target):
                staging = new_staging(self.root)
                self._read(folders).write.mode("error").parquet(staging)
                self.fs.rename(staging, target)
            return self._read([target])
        return self._read(folders)

    def read_latest(self, before: int | None = None) -> DataFrame | None:
        """The newest batch folder (strictly before ``before``), or None."""
        ids = [b for b in self.batches() if before is None or b < before]
        if not ids:
            return None
        return self.spark.read.schema(self.schema).parquet(self.folder(ids[-1]))
