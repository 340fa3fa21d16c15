"""The sales warehouse and the reports on it, recomputed in plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import random
import re
import tempfile
import zipfile

import duckdb
import numpy as np
import pytest

from deedflow.operators.prices import city_price_index
from deedflow.plans import jobs
from deedflow.schema import TRANSACTION_COLUMNS, TRANSACTION_FIELDS
from tests.golden import CHINESE_HEADER, ENGLISH_HEADER, csv_line, write_golden

TYPES = {name: kind.simpleString() for name, kind in TRANSACTION_FIELDS}
DIGITS = "一二三四五六七八九"


def typed(name: str, text: str | None):
    if not text:
        return None
    if TYPES[name] == "double":
        return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None
    if TYPES[name] in ("int", "bigint"):
        limit = 2 ** (31 if TYPES[name] == "int" else 63)
        return int(text) if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit else None
    return text


def sale_date(text: str | None) -> dt.date | None:
    if not re.fullmatch("[0-9]{6,7}", text or ""):
        return None
    try:
        return dt.date(int(text[:-4]) + 1911, int(text[-4:-2]), int(text[-2:]))
    except ValueError:
        return None


def floors(text: str | None) -> int | None:
    if not text:
        return 0
    text = text.replace("層", "")
    if not text:
        return None

    def before(sign: str) -> int:
        at = text.index(sign)
        return DIGITS.find(text[at - 1]) + 1 if at else 0

    if "百" in text and not before("百"):
        return None
    return (100 * before("百") if "百" in text else 0) + (10 * (before("十") or 1) if "十" in text else 0) + DIGITS.find(text[-1]) + 1


def published(release: str) -> tuple:
    if release == "curr":
        return 2, dt.date.min, release
    if re.fullmatch("[0-9]{3}S[1-4]", release):
        year, quarter = int(release[:3]) + 1911, int(release[4])
        return 1, dt.date(year + quarter // 4, quarter % 4 * 3 + 1, 1), release
    return 1, dt.datetime.strptime(release, "%Y%m%d").date(), release


def file_rows(lines: list[tuple[int, str]]):
    """``line_no, values`` of the data lines of one file, read by the names in its second line."""
    clean = [(n, re.sub("\r$", "", re.sub("^﻿", "", x))) for n, x in sorted(lines)]
    heads = [x for _, x in clean[:2]]
    names = heads[1].split(",")
    for n, text in clean:
        if text not in heads:
            fields = next(csv.reader([text]), [""])
            found = {c: fields[names.index(c)] if names.index(c) < len(fields) else None for c in TRANSACTION_COLUMNS}
            yield n, {c: typed(c, v) for c, v in found.items()}


def made_up_feed(spark, folder: str, second_line: str) -> str:
    """The hand-built feed and a later release whose file has its columns in
    another order; neither archives nor staged sales."""
    from pyspark.sql import functions as F

    from deedflow.schema import STAGED_SCHEMA

    write_golden(spark, folder)
    turned = ",".join(csv_line("第9區", "1090301", "二十層", "公寓", " 住家用 ", serial="S01", price="7").split(",")[::-1])
    no_serial = ",".join(csv_line("第9區").split(",")[::-1])
    later = [("R1", "c_deals_a.csv", i, x, dt.datetime(2020, 2, 1)) for i, x in enumerate([CHINESE_HEADER, second_line, turned, no_serial])]
    lines = spark.read.parquet(f"{folder}/deal_lines.parquet")
    spark.createDataFrame(later, lines.schema).withColumn("release", F.lit("109S1")).write.mode("append").parquet(f"{folder}/deal_lines.parquet")
    spark.createDataFrame([("109S1", 0, "c_deals_a.csv,x,臺城市買賣")], "release string, line_no bigint, line string").write.mode("append").parquet(
        f"{folder}/manifest_lines.parquet")
    spark.createDataFrame([], STAGED_SCHEMA).write.parquet(f"{folder}/staged_deals.parquet")
    spark.createDataFrame([], "path string, release string, modification_time timestamp, length bigint, content binary").write.parquet(
        f"{folder}/release_archives.parquet")
    return folder


def test_columns_are_read_by_name(spark):
    folder = made_up_feed(spark, tempfile.mkdtemp(prefix="warehouse-"), ",".join(TRANSACTION_COLUMNS[::-1]))
    stored = os.path.join(folder, "stored")
    sales = {r.serial_num: r for r in jobs.sales_warehouse(spark, folder, stored).collect()}
    row = sales["S01"]
    assert (row.release, row.district, row.main_use, row.unit_price_NTD, row.city, row.floors, row.n_versions) == ("109S1", "第9區", "住家用", 7, "台城市", 20, 2)
    assert sales["S02"].district == "第2區" and sales["S02"].n_versions == 1
    assert [tuple(r) for r in spark.read.parquet(f"{stored}/quarantine").collect()] == [("raw", "109S1", "c_deals_a.csv", 3)]


def test_a_missing_name_is_an_error_that_names_the_file(spark):
    folder = made_up_feed(spark, tempfile.mkdtemp(prefix="warehouse-"), ENGLISH_HEADER.replace("land_use", "use"))
    with pytest.raises(Exception, match="second line lacks land_use: release 109S1, file c_deals_a.csv"):
        jobs.sales_warehouse(spark, folder, os.path.join(folder, "stored"))


def dense_index(sales: list[tuple]) -> dict:
    """Index of one city by least squares with a column for every effect."""
    sales = [(d, b, dt.date(t.year, (t.month - 1) // 3 * 3 + 1, 1), p) for _, d, b, t, p in sales if None not in (d, b, t, p) and p > 0]
    pairs, quarters = sorted({s[:2] for s in sales}), sorted({s[2] for s in sales})
    x = np.zeros((len(sales), len(pairs) + len(quarters)))
    for i, (d, b, q, _) in enumerate(sales):
        x[i, pairs.index((d, b))] = x[i, len(pairs) + quarters.index(q)] = 1
    effects = np.linalg.lstsq(x, np.log([s[3] for s in sales]), rcond=None)[0][len(pairs):]
    n = [sum(s[2] == q for s in sales) for q in quarters]
    base = n.index(max(n))
    linked = {quarters[base]}
    while True:
        own = {s[:2] for s in sales if s[2] in linked}
        wider = {s[2] for s in sales if s[:2] in own}
        if wider == linked:
            break
        linked = wider
    return {q: (n[i], 100 * np.exp(effects[i] - effects[base]) if q in linked else None) for i, q in enumerate(quarters)}


def test_price_index_equals_a_dense_solver(spark):
    draw, rows = random.Random(4), []
    for city in ("甲", "乙"):
        for _ in range(400):
            year = draw.randrange(2015, 2019)
            district = "old" if year == 2015 and city == "乙" else draw.choice("abc")  # 2015 has no district in common with later years
            rows.append((city, district, draw.choice(["x", "y", None]), dt.date(year, draw.randrange(1, 13), 3), draw.choice([0, None, *range(50, 99)])))
    rows.append(("丙", "a", "x", dt.date(2020, 5, 5), 10))
    sales = spark.createDataFrame(rows, "city string, district string, building_state string, date date, unit_price_NTD bigint")
    got = {(r.city, r.quarter): (r.n_sales, r.price_index) for r in city_price_index(sales).collect()}
    want = {(c, q): v for c in "甲乙丙" for q, v in dense_index([r for r in rows if r[0] == c]).items()}
    assert got.keys() == want.keys() and any(v[1] is None for v in want.values())
    for key, (n, index) in want.items():
        assert got[key][0] == n and (got[key][1] is None) == (index is None), key
        assert index is None or abs(got[key][1] - index) < 1e-6 * index, key
