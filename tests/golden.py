"""A small landed feed built in the test, with the odd rows the jobs must
handle: a byte-order mark, CRLF line ends, header lines repeated mid-file,
a quoted comma, an impossible date and a file listed twice in the
manifest.  All values are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from deedflow.schema import TRANSACTION_COLUMNS

CHINESE_HEADER = ",".join(
    {0: "鄉鎮市區", 7: "交易年月日", 10: "總樓層數", 11: "建物型態", 12: "主要用途", 26: "備註"}.get(i, f"欄{i}")
    for i in range(28)
)
ENGLISH_HEADER = ",".join(TRANSACTION_COLUMNS)


def csv_line(district="", date="", floors="", state="", use="", serial="", note="", price="") -> str:
    fields = [""] * 28
    fields[0], fields[7], fields[10], fields[11], fields[12] = district, date, floors, state, use
    fields[22], fields[26], fields[27] = price, note, serial
    quoted = ['"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f for f in fields]
    return ",".join(quoted)


# (file, district, date, floors, building type, use, typed keeps, header keeps)
GOLDEN_ROWS = [
    ("a", "第2區", "1080520", "十三層", "住宅大樓", "住家用", True, True),
    ("a", "第2區", "1080520", "二十層", "住宅大樓", "住家用", True, True),
    ("a", "第1區", "1080520", "十五層", "住宅大樓(有電梯)", "住家用", True, True),
    ("a", "第1區", "1080401", "一百零一層", "住宅大樓", "住家用", True, True),
    ("a", "第1區", "1080401", "十二層", "住宅大樓", "住家用", False, False),
    ("a", "第1區", "1080401", "", "住宅大樓", "住家用", False, False),
    ("b", "第3區", "1090229", "十四層", "住宅大樓", "住家用", True, True),
    ("b", "第3區", "1090229", "十四層", "新住宅大樓", "住家用", False, True),
    ("b", "第3區", "1090229", "十四層", "住宅大樓", "住家用及商業用", False, True),
    ("b", "", "1090229", "十四層", "住宅大樓", "住家用", False, True),
    ("b", "第4區", "1090229", "三層，十四層", "住宅大樓", "住家用", True, False),
    ("b", "第3區", "1090229", "十四層", "公寓", "商業用", False, False),
]

MANIFEST = [
    "name,unused,description",
    "a_deals_a.csv,x,甲城市買賣資料\r",
    "b_deals_a.csv,x,乙城市買賣資料",
    "b_deals_a.csv,x,丙城市買賣資料",
]


def golden_lines(extra_b: list[str] | None = None) -> list[tuple]:
    landed = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    files = {"a": ["﻿" + CHINESE_HEADER + "\r", ENGLISH_HEADER + "\r"], "b": [CHINESE_HEADER, ENGLISH_HEADER]}
    for i, (f, district, date, floors, state, use, _, _) in enumerate(GOLDEN_ROWS, start=1):
        note = "臨路,邊間" if i == 3 else ""
        line = csv_line(district, date, floors, state, use, serial=f"S{i:02d}", note=note, price=str(100000 + i))
        files[f].append(line + ("\r" if f == "a" else ""))
        if f == "b" and i == 9:
            # An appended upload repeats both header lines mid-file.
            files[f].extend([CHINESE_HEADER, ENGLISH_HEADER])
    files["b"].extend(extra_b or [])
    rows = []
    for f, lines in files.items():
        for n, text in enumerate(lines):
            rows.append(("R1", f"{f}_deals_a.csv", n * 10, text, landed + dt.timedelta(minutes=n)))
    return rows


def write_golden(spark: SparkSession, folder: str, extra_b: list[str] | None = None,
                 manifest: list[str] | None = None) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(
        golden_lines(extra_b), "release string, file_name string, line_no bigint, line string, landed_at timestamp"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "deal_lines.parquet"))
    spark.createDataFrame(
        [("R1", i, text) for i, text in enumerate(manifest or MANIFEST)], "release string, line_no bigint, line string"
    ).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "manifest_lines.parquet"))
    return folder
