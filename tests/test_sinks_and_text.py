"""Publishing pre-serialised documents and reading landed CSV text."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from deedflow.operators.timeline import json_documents, random_split
from deedflow.sources.lines import read_landed_text
from tests.golden import golden_lines


def test_landed_text_round_trip(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    rows = golden_lines()
    by_file = {}
    for release, name, _, text, _ in rows:
        by_file.setdefault((release, name), []).append(text)
    for (release, name), texts in by_file.items():
        os.makedirs(os.path.join(root, f"release={release}"), exist_ok=True)
        with open(os.path.join(root, f"release={release}", name), "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(texts) + "\n")
    lines = read_landed_text(spark, os.path.join(root, "release=*", "*.csv"))
    got = {}
    for r in lines.orderBy("release", "file_name", "line_no").collect():
        got.setdefault((r.release, r.file_name), []).append(r.line)
    assert got == {k: [t.lstrip("﻿") for t in v] for k, v in by_file.items()}
    assert lines.where(F.col("line_no").isNull()).count() == 0


def test_inferred_csv_keeps_second_header_line_as_data(spark):
    from deedflow.sources.lines import read_landed_csv_inferred

    root = tempfile.mkdtemp(prefix="inferred-")
    texts = [t for _, name, _, t, _ in golden_lines() if name == "b_deals_a.csv"]
    with open(os.path.join(root, "b_deals_a.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(texts) + "\n")
    df = read_landed_csv_inferred(spark, os.path.join(root, "b_deals_a.csv"))
    assert df.columns[0] == "鄉鎮市區"
    assert df.count() == len(texts) - 1
    assert df.where(F.col("鄉鎮市區") == "district").count() >= 1
