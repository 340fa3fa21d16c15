"""The per-file quality report as a stream.

Which lines are headers and which have too many fields depends on a file's
two head lines, and these may land after the lines they judge.  So nothing is
judged for good.  Totals over all lines are kept per file and number of
fields, which tells how many lines are too long for any head line.  What the
header lines among them add is kept apart and taken off when the report is
made.  When a batch changes a file's head lines, earlier lines of the same
text are looked up by checksum among stored counts; nothing else is read again.

All state lies in batch-id folders, so a replayed batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.csvtext import BOM, clean_line, csv_fields
from deedflow.functions.dates import roc_date
from deedflow.functions.floors import floor_count
from deedflow.schema import TRANSACTION_COLUMNS
from deedflow.session import bounded_broadcast
from deedflow.sources.lines import FILE_KEY, parsed_once
from deedflow.streaming.batch_tables import BatchFolders
from deedflow.streaming.lines import HEADS_SCHEMA, merge_heads

MARKS = ["n_no_district", "n_bad_date", "n_bad_floor", "n_bom", "n_crlf"]
COUNTS = ["n_lines", *MARKS]
_FILE_FIELDS = [T.StructField(c, T.StringType()) for c in FILE_KEY]
_WIDTH = T.StructField("n_fields", T.IntegerType())
_TEXT = T.StructField("text", T.StringType())
_COUNT_FIELDS = [T.StructField(c, T.LongType()) for c in COUNTS]
TEXTS_SCHEMA = T.StructType([*_FILE_FIELDS, _TEXT, _WIDTH, *_COUNT_FIELDS])
TOTALS_SCHEMA = T.StructType([*_FILE_FIELDS, _WIDTH, *_COUNT_FIELDS])
REPORT_COLUMNS = ["n_lines", "n_header", "n_data", "n_short", "n_long", "n_no_district", "n_bad_date", "n_bad_floor", "n_bom", "n_crlf"]
REPORT_SCHEMA = T.StructType([*_FILE_FIELDS, *[T.StructField(c, T.LongType()) for c in REPORT_COLUMNS]])


def _checksum(clean) -> F.Column:
    return F.md5(clean)


def text_counts(lines: DataFrame) -> DataFrame:
    """Per file and distinct text (as a checksum of the cleaned line): the
    number of fields, how many lines hold it and how many of them have each mark."""
    parsed = parsed_once(lines.select(*FILE_KEY, "line", clean_line("line").alias("clean")), csv_fields(F.col("clean")), "fields")

    def field(name: str) -> F.Column:
        return F.get("fields", F.lit(TRANSACTION_COLUMNS.index(name)))

    floors = floor_count(field("total_floor"))
    marks = [
        field("district").isNull(), roc_date(field("trans_date")).isNull(),
        floors.isNull() | (field("total_floor").isNotNull() & (floors == 0)),
        F.col("line").startswith(BOM), F.col("line").endswith("\r"),
    ]
    return parsed.groupBy(*FILE_KEY, _checksum(F.col("clean")).alias("text"), F.size("fields").alias("n_fields")).agg(
        F.count(F.lit(1)).alias("n_lines"), *[F.count_if(F.coalesce(m, F.lit(False))).alias(n) for m, n in zip(marks, MARKS)]
    )


def _summed(parts: list[DataFrame], key: list[str]) -> DataFrame:
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*key).agg(*[F.sum(c).alias(c) for c in COUNTS])


def _head_texts(heads: DataFrame) -> DataFrame:
    return heads.select(*FILE_KEY, _checksum(F.col("clean")).alias("text")).distinct()


def report_from_counts(totals: DataFrame, headers: DataFrame, heads: DataFrame) -> DataFrame:
    """The quality report from the totals over all lines, the part of it that
    header lines make up, and the head lines."""
    widths = heads.groupBy(*FILE_KEY).agg(F.size(F.split(F.min_by("clean", "line_no"), ",", -1)).alias("width"))
    signed = totals.withColumn("sign", F.lit(1)).unionByName(headers.drop("text").withColumn("sign", F.lit(-1)))

    def data(condition, column: str = "n_lines") -> F.Column:
        return F.sum(F.when(condition, F.col(column) * F.col("sign")).otherwise(0))

    always, every = F.lit(True), F.col("sign") == 1
    return signed.join(bounded_broadcast(widths), FILE_KEY).groupBy(*FILE_KEY).agg(
        F.sum(F.when(every, F.col("n_lines")).otherwise(0)).alias("n_lines"),
        F.sum(F.when(~every, F.col("n_lines")).otherwise(0)).alias("n_header"),
        data(always).alias("n_data"),
        data(F.col("n_fields") < len(TRANSACTION_COLUMNS)).alias("n_short"),
        data(F.col("n_fields") > F.col("width")).alias("n_long"),
        *[data(always, c).alias(c) for c in MARKS[:3]],
        *[F.sum(F.when(every, F.col(c)).otherwise(0)).alias(c) for c in MARKS[3:]],
    )


def quality_batch_writer(spark: SparkSession, state_dir: str):
    """``foreachBatch`` function that brings the report up to date."""
    root = state_dir.rstrip("/")
    heads = BatchFolders(spark, f"{root}/heads", HEADS_SCHEMA)
    texts = BatchFolders(spark, f"{root}/texts", TEXTS_SCHEMA)
    totals = BatchFolders(spark, f"{root}/totals", TOTALS_SCHEMA)
    headers = BatchFolders(spark, f"{root}/headers", TEXTS_SCHEMA)
    report = BatchFolders(spark, f"{root}/report", REPORT_SCHEMA)
    total_key, text_key = [*FILE_KEY, "n_fields"], [*FILE_KEY, "text"]

    def write(batch: DataFrame, batch_id: int) -> None:
        if not heads.has(batch_id):
            heads.write(merge_heads(heads.read_latest(before=batch_id), batch), batch_id)
        if not texts.has(batch_id):
            texts.write(text_counts(batch), batch_id)
        landed = spark.read.schema(TEXTS_SCHEMA).parquet(texts.folder(batch_id))
        before = totals.read_latest(before=batch_id)
        if not totals.has(batch_id):
            totals.write(_summed([landed.drop("text"), *([before] if before is not None else [])], total_key), batch_id)
        now = heads.read_latest(before=batch_id + 1)
        if not headers.has(batch_id):
            old, known, current = heads.read_latest(before=batch_id), headers.read_latest(before=batch_id), _head_texts(now)
            if old is None:
                parts = [landed.join(bounded_broadcast(current), text_key, "left_semi")]
            else:
                stayed = bounded_broadcast(current.join(_head_texts(old), text_key, "left_semi"))
                new = bounded_broadcast(current.join(_head_texts(old), text_key, "left_anti"))
                parts = [known.join(stayed, text_key, "left_semi"), landed.join(stayed, text_key, "left_semi")]
                if not new.isEmpty():
                    parts.append(texts.read_all(up_to=batch_id).join(new, text_key, "left_semi"))
            headers.write(_summed(parts, [*text_key, "n_fields"]), batch_id)
        if not report.has(batch_id):
            report.write(report_from_counts(totals.read_latest(before=batch_id + 1), headers.read_latest(before=batch_id + 1), now), batch_id)

    return write


def run_quality_report_stream(lines_stream: DataFrame, state_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start (or resume) the streaming quality report; returns the query."""
    return (
        lines_stream.writeStream.foreachBatch(quality_batch_writer(lines_stream.sparkSession, state_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_quality_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report as of the latest batch."""
    latest = BatchFolders(spark, f"{state_dir.rstrip('/')}/report", REPORT_SCHEMA).read_latest()
    return spark.createDataFrame([], REPORT_SCHEMA) if latest is None else latest
