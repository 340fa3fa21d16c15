"""Ingest release archives as they land, each exactly once.

The landing folder (``.../release=<token>/<upload>.zip``) is read with the
``binaryFile`` streaming source, oldest modification time first.  Each
micro-batch is expanded and parsed like the batch ingest and appended to
the release-partitioned table as ``release=<r>/batch_id=<n>/``; a folder
appears in one rename and a replayed batch skips folders already there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.plans.ingest import INGESTED_COLUMNS, INGESTED_SCHEMA, typed_archive_rows
from deedflow.sinks.files import FileSystemOps
from deedflow.sinks.staged import new_staging


BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modificationTime", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1,
                   relative_to: str | None = None) -> DataFrame:
    """Archives landing under ``landing_dir`` as a stream of
    ``(path, release, modification_time, length, content)``.  With
    ``relative_to`` the recorded path is made relative to that folder."""
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_dir)
    )
    path = F.col("path")
    if relative_to is not None:
        prefix = relative_to.rstrip("/") + "/"
        path = F.regexp_replace(path, r"^.*?\Q" + prefix.split(":", 1)[-1].lstrip("/") + r"\E", "")
    return raw.select(
        path.alias("path"),
        F.regexp_extract(F.col("path"), r"release=([^/]+)/", 1).alias("release"),
        F.col("modificationTime").alias("modification_time"),
        "length",
        "content",
    )


def append_batch_by_release(rows: DataFrame, table_dir: str, batch_id: int) -> None:
    """Append one batch's rows under ``release=<r>/batch_id=<n>/``."""
    spark = rows.sparkSession
    fs = FileSystemOps(spark, table_dir)
    fs.mkdirs(table_dir)
    staging = new_staging(table_dir)
    rows.select(*[c for c in INGESTED_COLUMNS if c != "release"], "release").write.mode("error").partitionBy(
        "release"
    ).parquet(staging)
    for name in fs.list_names(staging):
        if not name.startswith("release="):
            continue
        target_dir = f"{table_dir.rstrip('/')}/{name}"
        fs.mkdirs(target_dir)
        target = f"{target_dir}/batch_id={batch_id}"
        if not fs.exists(target):
            fs.rename(f"{staging}/{name}", target)
    fs.delete_own(staging)


def run_ingest_stream(archives_stream: DataFrame, table_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start (or resume) the streaming ingest; returns the query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_batch_by_release(typed_archive_rows(batch), table_dir, batch_id)

    return (
        archives_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_stream_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = T.StructType([*INGESTED_SCHEMA.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(table_dir).select(*INGESTED_COLUMNS)
