"""Batch folders: replayed batches write nothing, compaction keeps rows."""

from __future__ import annotations

import tempfile

from pyspark.sql import types as T

from deedflow.streaming import batch_tables
from deedflow.streaming.batch_tables import BatchFolders

SCHEMA = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType())])


def test_replay_and_compaction(spark, monkeypatch):
    monkeypatch.setattr(batch_tables, "COMPACT_AFTER", 3)
    folders = BatchFolders(spark, tempfile.mkdtemp(prefix="batches-"), SCHEMA)
    expected = []
    for b in range(7):
        rows = [(b, f"row{b}-{i}") for i in range(b + 1)]
        expected += rows
        assert folders.write(spark.createDataFrame(rows, SCHEMA), b)
        # A replay of the same batch id writes nothing.
        assert not folders.write(spark.createDataFrame([(99, "dup")], SCHEMA), b)
        got = sorted(tuple(r) for r in folders.read_all().collect())
        assert got == sorted(expected)
    assert folders.compactions()
    partial = sorted(tuple(r) for r in folders.read_all(up_to=1).collect())
    assert partial == sorted(r for r in expected if r[0] <= 1)


def test_timeline_writer_recounts_when_heads_arrive_late(spark):
    """Lines land before their file's header lines; once the headers land,
    lines that were taken for heads count again.  The result must equal
    the batch job over all lines.  All values are made up for the test."""
    import datetime as dt
    import os

    from deedflow.plans import jobs
    from deedflow.streaming.lines import current_quarantine, published_timeline, tower_timeline_batch_writer
    from tests.golden import CHINESE_HEADER, ENGLISH_HEADER, csv_line

    x = csv_line("第1區", "1080520", "十五層", "住宅大樓", "住家用", serial="X")
    y = csv_line("第2區", "1080521", "二十層", "住宅大樓", "住家用", serial="Y")
    bad = csv_line("第3區", "1080229", "二十層", "住宅大樓", "住家用", serial="Z")
    t0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    batches = [
        [(20, x), (30, y), (40, x)],
        [(0, CHINESE_HEADER), (10, ENGLISH_HEADER), (45, bad)],
        [(60, CHINESE_HEADER), (70, y)],
    ]
    schema = "release string, file_name string, line_no bigint, line string, landed_at timestamp"
    root = tempfile.mkdtemp(prefix="stream-heads-")
    manifest = spark.createDataFrame([("R1", 0, "a_deals_a.csv,x,甲城市買賣資料")], "release string, line_no bigint, line string")
    write = tower_timeline_batch_writer(spark, manifest, f"{root}/state", f"{root}/out")
    everything = []
    for b, rows in enumerate(batches):
        data = [("R1", "a_deals_a.csv", n, text, t0) for n, text in rows]
        everything += data
        write(spark.createDataFrame(data, schema), b)
        write(spark.createDataFrame(data, schema), b)  # a replayed batch changes nothing
    streamed = {r.city: [(s.date, [tuple(e) for e in s.events]) for s in r.time_slots]
                for r in published_timeline(spark, f"{root}/out").collect()}
    tables = os.path.join(root, "tables")
    spark.createDataFrame(everything, schema).write.parquet(os.path.join(tables, "deal_lines.parquet"))
    manifest.write.parquet(os.path.join(tables, "manifest_lines.parquet"))
    batch = {r.city: [(s.date, [tuple(e) for e in s.events]) for s in r.time_slots]
             for r in jobs.tower_timeline_lenient(spark, tables, os.path.join(root, "batch_out")).collect()}
    assert streamed == batch
    assert streamed["甲城市"] == [
        (dt.date(2019, 5, 20), [("第1區", "住宅大樓"), ("第1區", "住宅大樓")]),
        (dt.date(2019, 5, 21), [("第2區", "住宅大樓"), ("第2區", "住宅大樓")]),
    ]
    assert [r.line for r in current_quarantine(spark, f"{root}/state").collect()] == [bad]


def test_timeline_writer_fails_on_unlisted_file(spark):
    import datetime as dt

    import pytest

    from deedflow.streaming.lines import tower_timeline_batch_writer

    root = tempfile.mkdtemp(prefix="stream-unlisted-")
    manifest = spark.createDataFrame([("R1", 0, "a_deals_a.csv,x,甲城市買賣資料")], "release string, line_no bigint, line string")
    write = tower_timeline_batch_writer(spark, manifest, f"{root}/state", f"{root}/out")
    batch = spark.createDataFrame(
        [("R1", "q_deals_a.csv", 0, "x", dt.datetime(2020, 1, 1))],
        "release string, file_name string, line_no bigint, line string, landed_at timestamp",
    )
    with pytest.raises(Exception, match="release R1, file q_deals_a.csv"):
        write(batch, 0)
