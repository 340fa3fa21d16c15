"""Round trips and invariants over whole ranges and the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from deedflow.functions import floor_count, roc_date, roc_date_text
from deedflow.operators.timeline import build_timeline, random_split
from deedflow.plans import jobs
from deedflow.plans import timelines as tl
from deedflow.sources.feed import Feed

DIGITS = "一二三四五六七八九"


def chinese_floors(n: int) -> str:
    """Written form of 1-999 floors as the feed writes it (一百零一層,
    一百一十層, 二十三層, 十五層)."""
    hundreds, tens, units = n // 100, n // 10 % 10, n % 10
    text = ""
    if hundreds:
        text += DIGITS[hundreds - 1] + "百"
        if tens == 0 and units:
            text += "零"
    if tens:
        text += ("" if tens == 1 and not hundreds else DIGITS[tens - 1]) + "十"
    if units:
        text += DIGITS[units - 1]
    return text + "層"


def test_floor_numerals_round_trip(spark):
    df = spark.createDataFrame([(n, chinese_floors(n)) for n in range(1, 1000)], "n int, t string")
    bad = df.where(floor_count("t") != F.col("n")).collect()
    assert bad == []


def test_roc_dates_round_trip(spark):
    days = [dt.date(1912, 1, 1) + dt.timedelta(days=d) for d in range(0, 365 * 120, 7)]
    rows = [(d, f"{d.year - 1911:03d}{d.month:02d}{d.day:02d}") for d in days]
    df = spark.createDataFrame(rows, "d date, t string")
    assert df.where(~roc_date("t").eqNullSafe(F.col("d"))).count() == 0
    assert df.where(roc_date_text("t") != F.date_format("d", "yyyy-MM-dd")).count() == 0


def test_exploded_timeline_gives_back_the_kept_rows(spark, sf001):
    kept = tl.lenient_kept_with_date(Feed.open(spark, sf001)).select("city", "date", "district", "building_state")
    docs = build_timeline(kept)
    exploded = docs.select("city", F.explode("time_slots").alias("s")).select(
        "city", "s.date", F.explode("s.events").alias("e")
    ).select("city", "date", "e.district", "e.building_state")
    assert exploded.exceptAll(kept).count() == 0 and kept.exceptAll(exploded).count() == 0


def test_shards_are_disjoint_and_complete(spark, sf001):
    docs = jobs.timeline_by_city(spark, sf001)
    for weights in [(0.5, 0.5), (1, 2, 3), (1,)]:
        split = random_split(docs, weights, seed=7).collect()
        assert len(split) == docs.count()
        assert {r.shard for r in split} <= set(range(1, len(weights) + 1))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    base = jobs.events_by_city_date(spark, sf001).collect()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        kept = tl.strict_kept(Feed.open(spark, sf001)).repartition(5).sortWithinPartitions(F.rand(1))
        from deedflow.operators.timeline import events_by_city_date

        again = events_by_city_date(kept).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    def key(r):
        return (r.city, r.date or dt.date.min)

    assert sorted(base, key=key) == sorted(again, key=key)
