"""Landed CSV files: line order when files are read in pieces, and the
timeline and header documents published from them."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from deedflow.plans import jobs
from deedflow.sources.landed import landed_lines
from tests.golden import MANIFEST, csv_line, golden_lines, write_golden


@pytest.fixture
def small_pieces(spark):
    """Files are read in pieces of 300 bytes."""
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def write_files(files: dict[str, list[str]]) -> str:
    root = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(f"{root}/release=R1")
    for name, lines in files.items():
        with open(f"{root}/release=R1/{name}", "w", encoding="utf-8", newline="") as f:
            f.writelines(line + "\n" for line in lines)
    return root


def golden_files() -> dict[str, list[str]]:
    files: dict[str, list[str]] = {"manifest.csv": MANIFEST}
    for _, name, _, line, _ in golden_lines():
        files.setdefault(name, []).append(line)
    return files


def test_lines_keep_their_order_in_pieces(spark, small_pieces):
    files = {"long.csv": [f"{i}" + "x" * (i * 7 % 400) for i in range(500)], "blank.csv": [""] * 900 + ["end\r"], "one.csv": ["一"]}
    lines = landed_lines(spark, write_files(files))
    got = {name: {} for name in files}
    for r in lines.collect():
        assert r.release == "R1" and r.line_no not in got[r.file_name]
        got[r.file_name][r.line_no] = r.line
    for name, texts in files.items():
        assert [got[name][i] for i in range(len(texts))] == texts and len(got[name]) == len(texts)


def test_timeline_equals_that_of_the_tables(spark, small_pieces):
    tables = write_golden(spark, tempfile.mkdtemp(prefix="tables-"))
    from_files = jobs.timeline_from_landed_files(spark, write_files(golden_files()))
    assert sorted(map(repr, from_files.collect())) == sorted(map(repr, jobs.tower_timeline_lenient(spark, tables).collect()))


def test_a_file_that_no_manifest_lists_is_an_error(spark):
    files = golden_files() | {"q_deals_a.csv": golden_files()["a_deals_a.csv"]}
    with pytest.raises(Exception, match="release R1, file q_deals_a.csv"):
        jobs.timeline_from_landed_files(spark, write_files(files)).collect()


def test_header_documents_are_published_as_they_are(spark):
    """One district with signs that JSON escapes, one sale without a date."""
    odd = 'a"\\/\t區'
    extra = [csv_line(odd, "1090301", "二十層", "住宅大樓", "住家用", serial="X1"), csv_line("第5區", "", "二十層", "住宅大樓", "住家用", serial="X2")]
    tables, out = write_golden(spark, tempfile.mkdtemp(prefix="tables-"), extra), tempfile.mkdtemp(prefix="documents-")
    docs = jobs.publish_header_documents(spark, tables, out).collect()
    lines = []
    for shard in (1, 2):
        with open(f"{out}/result-part{shard}.json", encoding="utf-8", newline="") as f:
            found = f.read().split("\n")[:-1]
        assert sorted(found) == sorted(r.doc for r in docs if r.shard == shard)
        lines += found
    by_city = {json.loads(x)["city"]: json.loads(x) for x in lines}
    assert set(by_city) == {r.city for r in docs} == {"甲城市", "乙城市"}
    for line in lines:  # compact, Chinese as it is, short escapes
        assert line == json.dumps(json.loads(line), ensure_ascii=False, separators=(",", ":"))
    last = by_city["乙城市"]["time_slots"][-1]
    assert last == {"date": "2020-03-01", "events": [{"district": odd, "building_state": "住宅大樓"}]}
    assert [e["district"] for e in by_city["乙城市"]["time_slots"][0]["events"]] == ["", "第3區", "第3區", "第3區"]
    (aside,) = spark.read.option("recursiveFileLookup", True).parquet(f"{out}/quarantine").collect()
    assert (aside.release, aside.file_name, aside.line) == ("R1", "b_deals_a.csv", extra[1])
