"""Turn landed archives and raw files into query-ready tables.

* :func:`ingest_releases` expands release archives into typed sales rows
  with their city and stores them as Parquet partitioned by release.
* :func:`write_staged_csv` rewrites every landed sales file as a staged CSV
  (one header line, byte-order mark, city appended, ASCII commas removed
  from notes), the form the staged readers consume.

Both write into a staging folder first and move finished partitions into
place, so a failed run leaves earlier output as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.csvtext import BOM, clean_line, csv_fields, remove_ascii_commas
from deedflow.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from deedflow.session import materialize
from deedflow.sinks.files import FileSystemOps
from deedflow.sinks.staged import new_staging, swap_in
from deedflow.sources.archives import archive_data_lines
from deedflow.sources.feed import Feed
from deedflow.sources.lines import FILE_KEY, drop_header_lines, parsed_once, positional_columns

INGESTED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        *TRANSACTION_SCHEMA.fields,
        T.StructField("city", T.StringType()),
        T.StructField("release", T.StringType()),
    ]
)
INGESTED_COLUMNS = ["release", "path", "file_name", "line_no", *TRANSACTION_COLUMNS, "city"]


def typed_archive_rows(archives: DataFrame) -> DataFrame:
    """Typed sales rows of every archive: release, path, member as
    file_name, 0-based line_no, the 28 columns and the city."""
    lines = parsed_once(archive_data_lines(archives), csv_fields(F.col("clean")), "fields")
    return lines.select(
        "release", "path", F.col("member").alias("file_name"), "line_no", *positional_columns(), "city"
    )


def write_by_release(rows: DataFrame, output_dir: str) -> list[str]:
    """Write rows partitioned by release, replacing only the releases
    present in ``rows`` and only after the whole write succeeded."""
    spark = rows.sparkSession
    staging = new_staging(output_dir)
    rows.select(*[c for c in INGESTED_COLUMNS if c != "release"], "release").write.mode("error").partitionBy(
        "release"
    ).parquet(staging)
    return swap_in(spark, staging, output_dir)


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """The release-partitioned table, ``release`` read as text."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(output_dir).select(*INGESTED_COLUMNS)


def ingest_releases(archives: DataFrame, output_dir: str) -> DataFrame:
    """Expand, parse and store every archive; returns the stored table."""
    write_by_release(typed_archive_rows(archives), output_dir)
    return read_ingested(archives.sparkSession, output_dir)


STAGED_HEADER = [BOM + TRANSACTION_COLUMNS[0], *TRANSACTION_COLUMNS[1:], "city"]


def staged_rows(feed: Feed) -> DataFrame:
    """Data lines as the 28 parsed text fields with clean notes and city."""
    data = drop_header_lines(feed.lines, feed.heads)
    fields = parsed_once(data, csv_fields(F.col("clean")), "fields").join(feed.file_city, ["release", "file_name"])
    texts = [F.get(F.col("fields"), i).alias(c) for i, c in enumerate(TRANSACTION_COLUMNS)]
    out = fields.select("release", "file_name", "line_no", *texts, "city")
    return out.withColumn("note", remove_ascii_commas("note"))


def write_staged_csv(feed: Feed, output_dir: str, verify: bool = False) -> DataFrame:
    """One staged CSV per landed sales file under
    ``<output_dir>/release=<r>/file_name=<f>/``; returns the written rows as
    ``(release, file_name, line_no, note_clean, city)``.  A file that holds
    only headers is staged as its header.

    The rows are parsed once and stored as Parquet (they are both written
    out and returned).  A file must be one CSV, so each file is written by
    one task, in ``line_no`` order.  With ``verify`` the staged files are
    read back and counted before they replace earlier output (a full read
    of the CSV; off by default for large feeds).
    """
    spark = feed.spark
    rows = materialize(staged_rows(feed), "staged-rows")
    staging = new_staging(output_dir)
    body = rows.repartition("release", "file_name").sortWithinPartitions("release", "file_name", "line_no")
    renamed = body.select("release", "file_name", *[F.col(c).alias(h) for c, h in zip(
        [*TRANSACTION_COLUMNS, "city"], STAGED_HEADER)])
    (
        renamed.write.mode("error")
        .partitionBy("release", "file_name")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(staging)
    )
    # A landed file without data lines is staged as its header alone.
    fs = FileSystemOps(spark, staging)
    for r in feed.files.join(rows.select(*FILE_KEY).distinct(), FILE_KEY, "left_anti").select(*FILE_KEY).toLocalIterator():
        fs.create_text(f"{staging}/release={r.release}/file_name={r.file_name}/part-00000.csv", ",".join(STAGED_HEADER) + "\n")
    if verify:
        schema = T.StructType([T.StructField(h, T.StringType()) for h in STAGED_HEADER])
        back = spark.read.schema(schema).option("header", True).option("escape", '"').csv(staging).count()
        expected = rows.count()
        if back != expected:
            raise RuntimeError(f"staged CSV read back {back} rows, expected {expected}")
    swap_in(spark, staging, output_dir)
    return rows.select("release", "file_name", "line_no", F.col("note").alias("note_clean"), "city")
