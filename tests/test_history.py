"""History merge: publication order, idempotent re-merge.  Made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from deedflow.plans import jobs
from tests.golden import CHINESE_HEADER, ENGLISH_HEADER, csv_line


def write_releases(spark, folder, releases):
    t0 = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    lines, manifest = [], []
    for release, rows in releases.items():
        texts = [CHINESE_HEADER, ENGLISH_HEADER] + [
            csv_line("第1區", "1080520", "十五層", "住宅大樓", "住家用", serial=s, price=str(p)) for s, p in rows
        ]
        lines += [(release, "a_deals_a.csv", i, t, t0) for i, t in enumerate(texts)]
        manifest += [(release, 0, "name,unused,description"), (release, 1, "a_deals_a.csv,x,甲城市買賣資料")]
    spark.createDataFrame(lines, "release string, file_name string, line_no bigint, line string, landed_at timestamp") \
        .write.parquet(os.path.join(folder, "deal_lines.parquet"))
    spark.createDataFrame(manifest, "release string, line_no bigint, line string").write.parquet(
        os.path.join(folder, "manifest_lines.parquet"))
    return folder


def test_latest_version_wins_in_publication_order(spark):
    folder = write_releases(spark, tempfile.mkdtemp(prefix="hist-"), {
        "curr": [("S1", 300)],
        "20190101": [("S1", 200), ("S2", 20)],
        "108S1": [("S1", 100), ("S1", 110), ("S3", 1)],
        "108S4": [("S2", 40)],
    })
    rows = {r.serial_num: r for r in jobs.merge_release_into_history(spark, folder).collect()}
    assert (rows["S1"].release, rows["S1"].unit_price_NTD, rows["S1"].n_versions) == ("curr", 300, 4)
    # 108S4 is published 2020-01-01, after 20190101.
    assert (rows["S2"].release, rows["S2"].unit_price_NTD, rows["S2"].n_versions) == ("108S4", 40, 2)
    assert (rows["S3"].release, rows["S3"].n_versions) == ("108S1", 1)


def test_same_publication_day_is_ordered_by_token(spark):
    # 109S2 is published the day after 2020-06-30, the same day as 20200701.
    folder = write_releases(spark, tempfile.mkdtemp(prefix="hist-"), {
        "20200701": [("S1", 2)],
        "109S2": [("S1", 1)],
    })
    rows = {r.serial_num: r for r in jobs.merge_release_into_history(spark, folder).collect()}
    assert (rows["S1"].release, rows["S1"].unit_price_NTD, rows["S1"].n_versions) == ("20200701", 2, 2)
