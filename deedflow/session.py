"""Session helpers: reliable checkpoints and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Size of its values under which a materialised dimension is broadcast; beyond
# it the join falls back to a shuffle join.  Stored files say little about it:
# repetitive text shrinks a hundredfold in Parquet.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` (or a directory already set on the context) is
    used as it is.  Only a local-mode session without one gets a fresh
    temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deedflow-checkpoint-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    read it back, cutting its lineage: a lost executor re-reads the files
    instead of recomputing the plan, and the plan runs exactly once."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under a folder, from file-system metadata (no job)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def value_bytes(df: DataFrame) -> int:
    """Bytes that the rows of ``df`` take as text, in one pass over it."""
    row = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    return int(df.agg(F.sum(row.cast("long"))).first()[0] or 0)


def bounded_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Materialise a derived dimension and hint a broadcast only when its
    values take at most ``max_bytes``; otherwise it is returned unhinted and
    Spark plans a shuffle join."""
    small = materialize(df, "dimension")
    return F.broadcast(small) if value_bytes(small) <= max_bytes else small


def broadcast_within(df: DataFrame, stored_paths: list[str], max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast of ``df`` when the stored tables it is derived from
    (and no larger than) total at most ``max_bytes``; no job is run."""
    spark = df.sparkSession
    total = sum(stored_bytes(spark, p) for p in stored_paths)
    return F.broadcast(df) if total <= max_bytes else df
