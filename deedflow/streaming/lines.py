"""Streaming over landing sales lines.

A line's fate depends on its file's head lines (the two lowest
``line_no``), which may arrive after it.  The jobs therefore keep two
small pieces of state in batch folders: per-file heads (at most two rows
per file, merged every batch) and the candidate rows of each batch (lines
that pass the job's own test, slim columns only).  Results are derived
from both after every batch, so arrival order and batch boundaries do not
change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.csvtext import clean_line
from deedflow.functions.dates import roc_date
from deedflow.operators.transactions import is_strict_tower
from deedflow.functions.floors import floor_count
from deedflow.schema import TIMELINE_SCHEMA
from deedflow.session import bounded_broadcast, broadcast_within
from deedflow.sinks.publish import publish_json_shards, read_published
from deedflow.sources.lines import FILE_KEY, with_fields, positional_columns
from deedflow.sources.manifest import checked_city, file_cities
from deedflow.operators.timeline import days_from_event_counts, random_split, timeline_by_city
from deedflow.streaming.batch_tables import BatchFolders

HEADS_SCHEMA = T.StructType(
    [
        T.StructField("release", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("clean", T.StringType()),
    ]
)


def merge_heads(previous: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Two lowest-``line_no`` lines per file over the previous heads and a
    new batch of lines.  Both inputs hold few rows per file after the
    partial per-file limit Spark inserts before the shuffle."""
    fresh = batch.select(*FILE_KEY, "line_no", clean_line("line").alias("clean"))
    rows = fresh if previous is None else previous.unionByName(fresh)
    w = Window.partitionBy(*FILE_KEY).orderBy("line_no")
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank <= 2").drop("_rank")


def heads_by_file(heads: DataFrame) -> DataFrame:
    """One row per file with ``head1`` and ``head2``.  ``heads`` is a stored
    heads version (at most two rows per file); the pivot is smaller still,
    so it is broadcast when the stored version is within the bound."""
    pivot = heads.groupBy(*FILE_KEY).agg(
        F.min_by("clean", "line_no").alias("head1"),
        F.max_by("clean", "line_no").alias("head2"),
        F.count(F.lit(1)).alias("_n"),
    ).withColumn("head2", F.when(F.col("_n") > 1, F.col("head2"))).drop("_n")
    return broadcast_within(pivot, heads.inputFiles())


def without_heads(candidates: DataFrame, heads: DataFrame) -> DataFrame:
    """Candidates whose cleaned text equals neither head of their file."""
    h = heads_by_file(heads)
    return (
        candidates.join(h, FILE_KEY, "left")
        .where(~(F.col("clean").eqNullSafe(F.col("head1")) | F.col("clean").eqNullSafe(F.col("head2"))))
        .drop("head1", "head2")
    )


class LineStreamState:
    """Heads and candidates of one streaming job under ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, candidate_schema: T.StructType):
        self.heads = BatchFolders(spark, f"{state_dir.rstrip('/')}/heads", HEADS_SCHEMA)
        self.candidates = BatchFolders(spark, f"{state_dir.rstrip('/')}/candidates", candidate_schema)

    def update(self, batch: DataFrame, candidates: DataFrame, batch_id: int) -> None:
        """Fold one micro-batch in; a replayed batch finds its folders and
        writes nothing."""
        if not self.heads.has(batch_id):
            self.heads.write(merge_heads(self.heads.read_latest(before=batch_id), batch), batch_id)
        self.candidates.write(candidates, batch_id)

    def current(self, batch_id: int | None = None) -> DataFrame:
        heads = self.heads.read_latest(before=None if batch_id is None else batch_id + 1)
        cands = self.candidates.read_all(up_to=batch_id)
        if heads is None:
            return cands
        return without_heads(cands, heads)


# ------------------------------------------------------------------ towers

TOWER_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("release", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("clean", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("district", T.StringType()),
        T.StructField("building_state", T.StringType()),
    ]
)


def listed_cities(manifest_lines: DataFrame) -> DataFrame:
    """First-listing city per listed file, materialised once; manifests do
    not grow with the feed, so it is broadcast."""
    return bounded_broadcast(file_cities(manifest_lines).withColumn("listed", F.lit(True)))


def tower_candidates(batch: DataFrame, cities: DataFrame) -> DataFrame:
    """Lines of a batch kept by the typed test, with city and date (raw
    line kept only where the date does not decode).  ``cities`` comes from
    :func:`listed_cities`; a file of the batch without a listing fails the
    batch, naming the file."""
    parsed = with_fields(batch).select(*FILE_KEY, "line_no", "line", *positional_columns())
    kept = parsed.where(
        F.col("district").isNotNull()
        & is_strict_tower(F.col("main_use"), F.col("building_state"), floor_count("total_floor"))
    ).withColumn("date", roc_date("trans_date"))
    files = (
        batch.select(*FILE_KEY).distinct()
        .join(cities, FILE_KEY, "left")
        .withColumn("listed", F.coalesce(F.col("listed"), F.lit(False)))
        .select(*FILE_KEY, checked_city().alias("city"))
    )
    return kept.join(bounded_broadcast(files), FILE_KEY).select(
        *FILE_KEY, "line_no", clean_line("line").alias("clean"),
        F.when(F.col("date").isNull(), F.col("line")).alias("line"),
        "city", "date", "district", "building_state",
    )


EVENT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("district", T.StringType()),
        T.StructField("building_state", T.StringType()),
        T.StructField("n", T.LongType()),
    ]
)
TEXT_COUNTS_SCHEMA = T.StructType(
    [T.StructField("release", T.StringType()), T.StructField("file_name", T.StringType()),
     T.StructField("clean", T.StringType()), *EVENT_COUNTS_SCHEMA.fields]
)
QUARANTINE_SCHEMA = T.StructType([TOWER_CANDIDATE_SCHEMA[c] for c in ("release", "file_name", "line_no", "clean", "line")])
EVENT_KEY = ["city", "date", "district", "building_state"]


def _head_texts(heads: DataFrame | None) -> DataFrame | None:
    return None if heads is None else heads.select(*FILE_KEY, "clean").distinct()


def head_changes(old: DataFrame | None, new: DataFrame) -> DataFrame | None:
    """``(release, file_name, clean, sign)``: +1 for a text no longer a head
    of its file (its lines count again), -1 for a new head text (its lines
    stop counting).  Only files that had heads before can have earlier
    rows, so only their changes matter.  None when nothing changed."""
    if old is None:
        return None
    old_t, new_t = _head_texts(old), _head_texts(new)
    known = old_t.select(*FILE_KEY).distinct()
    back = old_t.join(new_t, [*FILE_KEY, "clean"], "left_anti").withColumn("sign", F.lit(1))
    gone = new_t.join(known, FILE_KEY, "left_semi").join(old_t, [*FILE_KEY, "clean"], "left_anti").withColumn(
        "sign", F.lit(-1)
    )
    changes = broadcast_within(back.unionByName(gone), old.inputFiles() + new.inputFiles())
    return None if changes.isEmpty() else changes


def tower_timeline_batch_writer(spark: SparkSession, manifest_lines: DataFrame, state_dir: str, output_dir: str,
                                weights=(0.5, 0.5), seed: int = 1):
    """``foreachBatch`` function keeping the tower timeline incrementally.

    State, each in batch-id folders: per-file heads; per-batch counts of
    kept, dated lines by ``(file, cleaned text, event)``; per-batch kept
    lines whose date does not decode; and the running event counts by
    ``(city, date, district, building type)``.  A batch adds its own counts
    (minus lines equal to a head of their file).  When a batch changes a
    file's heads, only earlier lines whose text equals an old or new head
    text are re-counted, by a broadcast semi-join against the stored text
    counts.  The documents are rebuilt from the event counts (one row per
    distinct event) and republished after every batch.
    """
    root = state_dir.rstrip("/")
    cities = listed_cities(manifest_lines)
    heads = BatchFolders(spark, f"{root}/heads", HEADS_SCHEMA)
    texts = BatchFolders(spark, f"{root}/text_counts", TEXT_COUNTS_SCHEMA)
    events = BatchFolders(spark, f"{root}/event_counts", EVENT_COUNTS_SCHEMA)
    quarantine = BatchFolders(spark, f"{root}/quarantine", QUARANTINE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            old_heads = heads.read_latest(before=batch_id)
            if not heads.has(batch_id):
                heads.write(merge_heads(old_heads, batch), batch_id)
            new_heads = heads.read_latest(before=batch_id + 1)
            candidates = tower_candidates(batch, cities)
            dated = candidates.where(F.col("date").isNotNull())
            quarantine.write(candidates.where(F.col("date").isNull()).select(*QUARANTINE_SCHEMA.fieldNames()),
                             batch_id)
            texts.write(dated.groupBy(*FILE_KEY, "clean", *EVENT_KEY).agg(F.count(F.lit(1)).alias("n")), batch_id)
            if not events.has(batch_id):
                fresh = without_heads(
                    spark.read.schema(TEXT_COUNTS_SCHEMA).parquet(texts.folder(batch_id)), new_heads
                ).select(*EVENT_KEY, "n")
                parts = [fresh]
                previous = events.read_latest(before=batch_id)
                if previous is not None:
                    parts.append(previous)
                changes = head_changes(old_heads, new_heads)
                if changes is not None:
                    earlier = texts.read_all(up_to=batch_id - 1)
                    parts.append(
                        earlier.join(changes, [*FILE_KEY, "clean"]).select(
                            *EVENT_KEY, (F.col("n") * F.col("sign")).alias("n")
                        )
                    )
                total = parts[0]
                for part in parts[1:]:
                    total = total.unionByName(part)
                events.write(
                    total.groupBy(*EVENT_KEY).agg(F.sum("n").alias("n")).where(F.col("n") != 0), batch_id
                )
            counts = events.read_latest(before=batch_id + 1)
            docs = random_split(timeline_by_city(days_from_event_counts(counts)), weights, seed)
            publish_json_shards(docs.select("city", "time_slots", "shard"), output_dir, len(weights))
        finally:
            batch.unpersist()

    return write


def current_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Kept lines whose date does not decode, as of the latest batch."""
    root = state_dir.rstrip("/")
    latest = BatchFolders(spark, f"{root}/heads", HEADS_SCHEMA).read_latest()
    rows = BatchFolders(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).read_all()
    kept = rows if latest is None else without_heads(rows, latest)
    return kept.select(*FILE_KEY, "line_no", "line")


def run_tower_timeline_stream(lines_stream: DataFrame, manifest_lines: DataFrame, state_dir: str, output_dir: str,
                              checkpoint: str, trigger: dict | None = None):
    """Start (or resume) the streaming tower timeline; returns the query."""
    spark = lines_stream.sparkSession
    writer = tower_timeline_batch_writer(spark, manifest_lines, state_dir, output_dir)
    return (
        lines_stream.writeStream.foreachBatch(writer)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def published_timeline(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_published(spark, output_dir, TIMELINE_SCHEMA)


# ------------------------------------------------------------------ late sales

LATE_CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("release", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("clean", T.StringType()),
        T.StructField("serial_num", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("lag_days", T.IntegerType()),
    ]
)
LATE_DAYS = 365


def utc_day(ts) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_candidates(batch: DataFrame, max_days: int = LATE_DAYS) -> DataFrame:
    parsed = with_fields(batch).select(*FILE_KEY, "line_no", "line", "landed_at", *positional_columns())
    dated = parsed.withColumn("date", roc_date("trans_date")).withColumn(
        "lag_days", F.datediff(utc_day(F.col("landed_at")), F.col("date"))
    )
    return dated.where(F.col("date").isNotNull() & (F.col("lag_days") > max_days)).select(
        *FILE_KEY, "line_no", clean_line("line").alias("clean"), "serial_num", "date", "landed_at", "lag_days"
    )


def run_late_transactions_stream(lines_stream: DataFrame, state_dir: str, checkpoint: str,
                                 trigger: dict | None = None):
    spark = lines_stream.sparkSession
    state = LineStreamState(spark, state_dir, LATE_CANDIDATE_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        state.update(batch, late_candidates(batch), batch_id)

    return (
        lines_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def late_transactions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current result of the late-sales stream."""
    state = LineStreamState(spark, state_dir, LATE_CANDIDATE_SCHEMA)
    return state.current().select(*FILE_KEY, "line_no", "serial_num", "date", "landed_at", "lag_days")


# ------------------------------------------------------------------ landing counts

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("n_lines", T.LongType()),
    ]
)


def landing_counts(lines: DataFrame) -> DataFrame:
    """Lines per file and UTC hour of landing (hour windows are aligned to
    the epoch, so the session zone does not matter)."""
    return lines.groupBy("file_name", F.window("landed_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("n_lines")
    ).select("file_name", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
             "n_lines")


def merge_counts(previous: DataFrame | None, batch_counts: DataFrame) -> DataFrame:
    """Add one batch's counts to the stored totals (one row per file and
    hour, so the merge stays small)."""
    rows = batch_counts if previous is None else previous.unionByName(batch_counts)
    return rows.groupBy("file_name", "window_start", "window_end").agg(F.sum("n_lines").alias("n_lines"))


def run_landing_counts_stream(lines_stream: DataFrame, state_dir: str, checkpoint: str, trigger: dict | None = None):
    """Count landed lines per file and hour.  Each micro-batch is counted
    on its own and added to the stored totals, written as a new version
    per batch: no watermark drops a late upload (it still counts in its own
    hour) and no streaming state store is needed."""
    spark = lines_stream.sparkSession
    totals = BatchFolders(spark, f"{state_dir.rstrip('/')}/counts", COUNTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        if not totals.has(batch_id):
            totals.write(merge_counts(totals.read_latest(before=batch_id), landing_counts(batch)), batch_id)

    return (
        lines_stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_landing_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    snapshots = BatchFolders(spark, f"{state_dir.rstrip('/')}/counts", COUNTS_SCHEMA)
    latest = snapshots.read_latest()
    return latest if latest is not None else spark.createDataFrame([], COUNTS_SCHEMA)
