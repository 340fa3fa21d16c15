"""A file whose header lacks a key name fails every job that binds by
header; a file of headers only is staged; made-up feed."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from deedflow.operators.transactions import HEADER_FIELDS
from deedflow.plans import jobs
from deedflow.session import value_bytes
from deedflow.sources.lines import file_heads
from tests.golden import CHINESE_HEADER, ENGLISH_HEADER, csv_line


def landed(spark, headers: dict[str, str], rows: int = 1) -> str:
    """A feed with one file for each header line."""
    folder, at = tempfile.mkdtemp(prefix="feed-"), dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    lines, manifest = [], [("108S1", 0, "name,unused,description")]
    for i, (name, header) in enumerate(headers.items()):
        data = csv_line("第1區", "1080520", "十五層", "住宅大樓", "住家用", serial=f"S{i}", price="5")
        texts = [header, ENGLISH_HEADER] + [data] * (rows if i == 0 else 0)
        lines += [("108S1", name, n, t, at) for n, t in enumerate(texts)]
        manifest.append(("108S1", i + 1, f"{name},x,甲城市買賣資料"))
    spark.createDataFrame(lines, "release string, file_name string, line_no bigint, line string, landed_at timestamp").write.parquet(f"{folder}/deal_lines.parquet")
    spark.createDataFrame(manifest, "release string, line_no bigint, line string").write.parquet(f"{folder}/manifest_lines.parquet")
    return folder


@pytest.mark.parametrize("name", list(HEADER_FIELDS))
def test_each_missing_name_is_an_error(spark, name):
    folder = landed(spark, {"a_deals_a.csv": CHINESE_HEADER.replace(name, "其他")})
    for job in (jobs.bind_header, jobs.filter_towers_contains, jobs.variant_disagreements, jobs.tower_timeline_header):
        with pytest.raises(PySparkException, match=f"header lacks {name}.*a_deals_a.csv"):
            job(spark, folder).collect()


def test_header_only_file_is_staged(spark):
    folder, out = landed(spark, {"a_deals_a.csv": CHINESE_HEADER, "b_deals_a.csv": CHINESE_HEADER}), tempfile.mkdtemp(prefix="staged-")
    assert jobs.write_staged_csv(spark, folder, out).count() == 1
    staged = spark.read.text(f"{out}/release=108S1/file_name=b_deals_a.csv").collect()
    assert len(staged) == 1 and staged[0].value.lstrip("﻿").startswith("district,")


def test_repetitive_text_counts_in_full(spark):
    names = spark.range(2000).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert value_bytes(names) > 2_000_000


def test_heads_sort_no_line_text(spark, sf0001, capsys):
    file_heads(spark.read.parquet(f"{sf0001}/deal_lines.parquet")).explain()
    assert "SortAggregate" not in capsys.readouterr().out
