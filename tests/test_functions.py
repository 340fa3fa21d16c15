"""Column decoders on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from deedflow.functions import (
    clean_line,
    csv_fields,
    floor_count,
    floor_count_first_token,
    format_yyyymmdd,
    parse_date_text,
    plain_split,
    remove_ascii_commas,
    roc_date,
    roc_date_parts,
    roc_date_text,
    shard_draw,
    shard_of,
)

FLOORS = [
    (None, 0, 0),
    ("", 0, 0),
    ("13", 0, 0),
    ("不詳", 0, 0),
    ("總樓層數", 0, 0),
    ("五層", 5, 5),
    ("十層", 10, 10),
    ("十二層", 12, 12),
    ("十三層", 13, 13),
    ("二十層", 20, 20),
    ("二十三層", 23, 23),
    ("一百層", 100, 100),
    ("一百零一層", 101, 101),
    ("一百一十層", 110, 110),
    ("一百十層", 110, 110),
    ("九百九十九層", 999, 999),
    ("地下二層", 2, 2),
    ("廿一層", 1, 1),
    ("一千二百三十四", 234, 234),
    ("三層，十四層", 14, 3),
    ("層", None, 0),
    ("百層", None, None),
    ("兩百層", None, None),
    ("十三樓", 10, 10),
]


def test_floor_counts(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in FLOORS], "t string")
    got = df.select("t", floor_count("t").alias("a"), floor_count_first_token("t").alias("b")).collect()
    assert [(r.t, r.a, r.b) for r in got] == FLOORS


def test_floor_text_is_stripped_few_times(spark):
    # Every mention of the stripped text in the expression strips it again.
    assert str(floor_count("t")).count("replace(") <= 6


DATES = [
    ("1080520", dt.date(2019, 5, 20), "2019-05-20"),
    ("1090229", dt.date(2020, 2, 29), "2020-02-29"),
    ("0990520", dt.date(2010, 5, 20), "2010-05-20"),
    ("1080229", None, "2019-02-29"),
    ("1081301", None, "2019-13-01"),
    ("1080500", None, "2019-05-00"),
    ("990520", dt.date(2010, 5, 20), "2010-05-20"),
    ("991015", dt.date(2010, 10, 15), "2010-10-15"),
    ("10805", None, None),
    (None, None, None),
    ("", None, None),
    ("交易年月日", None, None),
    (" 1080520", None, None),
    ("１０８０５２０", None, None),
]


def test_roc_dates(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in DATES], "t string")
    got = df.select("t", roc_date("t").alias("d"), roc_date_text("t").alias("x")).collect()
    assert [(r.t, r.d, r.x) for r in got] == DATES


def test_roc_date_parts_keep_text(spark):
    df = spark.createDataFrame([("1081301",), ("0050101",), ("abc",)], "t string")
    got = [tuple(r.p) if r.p else None for r in df.select(roc_date_parts("t").alias("p")).collect()]
    assert got == [(2019, "13", "01"), (1916, "01", "01"), None]


def test_parse_and_format_dates(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Taipei")
    try:
        df = spark.createDataFrame([("2019-05-20",), ("2019-5-2",), ("2019-02-29",), ("2019-13-01",), (None,)], "t string")
        got = df.select(F.unix_micros(parse_date_text("t")).alias("u")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expect = [dt.datetime(2019, 5, 20, tzinfo=dt.timezone.utc), dt.datetime(2019, 5, 2, tzinfo=dt.timezone.utc)]
    assert [r.u for r in got] == [int(e.timestamp()) * 1_000_000 for e in expect] + [None, None, None]
    d = spark.createDataFrame([(dt.date(2019, 5, 20),), (None,)], "d date")
    assert [r.f for r in d.select(format_yyyymmdd("d").alias("f")).collect()] == ["20190520", None]


CSV_CASES = [
    ("a,b,,c", ["a", "b", None, "c"]),
    ('"a""b,c",x', ['a"b,c', "x"]),
    ('"open,quote', ["open,quote"]),
    ('"ab""', ['ab"']),
    ("x,", ["x", None]),
    (",x", [None, "x"]),
    ("", [None]),
    (" a , b ", [" a ", " b "]),
    ('ab"c,d', ['ab"c', "d"]),
    ('"",z', [None, "z"]),
]


def test_csv_fields(spark):
    df = spark.createDataFrame([(line,) for line, _ in CSV_CASES], "line string")
    got = [r.f for r in df.select(csv_fields("line").alias("f")).collect()]
    assert got == [want for _, want in CSV_CASES]


def test_clean_line_and_plain_split(spark):
    # One BOM and one trailing CR are removed, nothing more.
    rows = [("﻿a,b\r",), ("﻿﻿a\r\r",), ("a,b,",), ('"x,y",z',)]
    df = spark.createDataFrame(rows, "line string")
    got = df.select(clean_line("line").alias("c"), plain_split(clean_line("line")).alias("s")).collect()
    assert [r.c for r in got] == ["a,b", "﻿a\r", "a,b,", '"x,y",z']
    assert [r.s for r in got] == [["a", "b"], ["﻿a\r"], ["a", "b", ""], ['"x', 'y"', "z"]]


def test_remove_ascii_commas(spark):
    df = spark.createDataFrame([("a,b，c",), (None,)], "n string")
    assert [r.c for r in df.select(remove_ascii_commas("n").alias("c")).collect()] == ["ab，c", None]


def test_shard_draw_is_stable_and_weighted(spark):
    df = spark.createDataFrame([("甲城市",), ("乙城市",), ("丙城市",), ("丁城市",), ("戊城市",)], "city string")
    draws = df.select("city", shard_draw("city", 1).alias("d")).withColumn("s", shard_of(F.col("d"), [0.5, 0.5]))
    shards = {r.city: r.s for r in draws.collect()}
    assert shards == {"乙城市": 1, "丁城市": 1, "戊城市": 1, "甲城市": 2, "丙城市": 2}
    three = draws.withColumn("s3", shard_of(F.col("d"), [1, 1, 1])).collect()
    assert all(1 <= r.s3 <= 3 for r in three)
    with pytest.raises(ValueError):
        shard_of(F.col("d"), [0, 0])
