"""The typed and header readings on a hand-built feed where they disagree."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest

from deedflow.plans import jobs
from tests.golden import GOLDEN_ROWS, write_golden


@pytest.fixture(scope="module")
def golden(spark):
    return write_golden(spark, tempfile.mkdtemp(prefix="golden-"))


def _events(row):
    return [(s.date, [(e.district, e.building_state) for e in s.events]) for s in row.time_slots]


def test_typed_timeline(spark, golden):
    out = tempfile.mkdtemp(prefix="published-")
    rows = {r.city: r for r in jobs.tower_timeline(spark, golden, out).collect()}
    assert set(rows) == {"甲城市", "乙城市"}
    assert _events(rows["甲城市"]) == [
        (dt.date(2019, 4, 1), [("第1區", "住宅大樓")]),
        (dt.date(2019, 5, 20), [("第1區", "住宅大樓(有電梯)"), ("第2區", "住宅大樓"), ("第2區", "住宅大樓")]),
    ]
    assert _events(rows["乙城市"]) == [(dt.date(2020, 2, 29), [("第3區", "住宅大樓"), ("第4區", "住宅大樓")])]
    assert rows["乙城市"].shard == 1 and rows["甲城市"].shard == 2
    with open(os.path.join(out, "result-part2.json"), encoding="utf-8") as f:
        doc = f.read().strip()
    assert doc == (
        '{"city":"甲城市","time_slots":[{"date":"2019-04-01","events":[{"district":"第1區","building_state":"住宅大樓"}]},'
        '{"date":"2019-05-20","events":[{"district":"第1區","building_state":"住宅大樓(有電梯)"},'
        '{"district":"第2區","building_state":"住宅大樓"},{"district":"第2區","building_state":"住宅大樓"}]}]}'
    )
    assert json.loads(open(os.path.join(out, "result-part1.json"), encoding="utf-8").read())["city"] == "乙城市"


def test_distinct_timeline_merges_repeats(spark, golden):
    rows = {r.city: r for r in jobs.tower_timeline_distinct(spark, golden, tempfile.mkdtemp()).collect()}
    assert sum(len(s.events) for r in rows.values() for s in r.time_slots) == 5


def test_header_timeline(spark, golden):
    rows = jobs.tower_timeline_header(spark, golden, tempfile.mkdtemp()).collect()
    events = sorted((r.city, s.date, e.district, e.building_state) for r in rows for s in r.time_slots for e in s.events)
    assert len(events) == sum(1 for row in GOLDEN_ROWS if row[7])
    assert ("乙城市", "2020-02-29", "", "住宅大樓") in events
    assert ("乙城市", "2020-02-29", "第3區", "新住宅大樓") in events
    assert all(isinstance(r.time_slots[0].date, str) for r in rows)


def test_variant_disagreements(spark, golden):
    got = {(r.line_no, r.kept_by) for r in jobs.variant_disagreements(spark, golden).collect()}
    expected_typed_only = sum(1 for row in GOLDEN_ROWS if row[6] and not row[7])
    expected_header_only = sum(1 for row in GOLDEN_ROWS if row[7] and not row[6])
    assert sum(1 for _, k in got if k == "strict") == expected_typed_only
    assert sum(1 for _, k in got if k == "contains") == expected_header_only


def test_header_lines_removed_wherever_they_recur(spark, golden):
    kept = jobs.drop_header_lines(spark, golden).collect()
    assert len(kept) == len(GOLDEN_ROWS)
    heads = jobs.head_lines(spark, golden).collect()
    assert sorted((r.file_name, r.rank) for r in heads) == [
        ("a_deals_a.csv", 1), ("a_deals_a.csv", 2), ("b_deals_a.csv", 1), ("b_deals_a.csv", 2)
    ]
    assert any(r.line.startswith("﻿") for r in heads)


def test_quoted_comma_stays_in_one_field(spark, golden):
    notes = {r.line_no: r.note for r in jobs.clean_notes(spark, golden).collect() if r.note}
    assert list(notes.values()) == ["臨路,邊間"]
    cleaned = [r.note_clean for r in jobs.clean_notes(spark, golden).collect() if r.note]
    assert cleaned == ["臨路邊間"]


def test_first_listing_wins_for_typed_and_last_for_staging(spark, golden):
    first = {r.file_name: r.city for r in jobs.manifest_for_files(spark, golden).collect()}
    assert first["b_deals_a.csv"] == "丙城市"
    tagged = {r.city for r in jobs.join_manifest_city(spark, golden).collect() if r.file_name == "b_deals_a.csv"}
    assert tagged == {"乙城市"}
    coverage = {r.file_name: r.status for r in jobs.manifest_coverage(spark, golden).collect()}
    assert coverage == {"a_deals_a.csv": "ok", "b_deals_a.csv": "conflict"}


def test_undecodable_date_fails_typed_and_is_quarantined_by_lenient(spark):
    bad = ["第9區,,,,,,,1080229,,,十五層,住宅大樓,住家用,,,,,,,,,,,,,,,S99"]
    folder = write_golden(spark, tempfile.mkdtemp(prefix="golden-bad-"), extra_b=bad)
    out = tempfile.mkdtemp(prefix="published-")
    jobs.tower_timeline(spark, write_golden(spark, tempfile.mkdtemp()), out)
    before = {n: open(os.path.join(out, n), encoding="utf-8").read() for n in os.listdir(out) if n.endswith(".json")}
    with pytest.raises(Exception, match="b_deals_a.csv, serial_num S99"):
        jobs.tower_timeline(spark, folder, out)
    after = {n: open(os.path.join(out, n), encoding="utf-8").read() for n in os.listdir(out) if n.endswith(".json")}
    assert after == before
    from deedflow.plans import timelines as tl
    from deedflow.sources.feed import Feed

    published, quarantine = tl.tower_timeline_lenient(Feed(spark, folder), tempfile.mkdtemp())
    assert [r.line for r in quarantine.collect()] == bad
    assert published.count() == 2


def test_file_missing_from_manifest_fails_naming_it(spark):
    folder = write_golden(spark, tempfile.mkdtemp(prefix="golden-unlisted-"),
                          manifest=["name,unused,description", "a_deals_a.csv,x,甲城市買賣資料"])
    with pytest.raises(Exception, match="release R1, file b_deals_a.csv"):
        jobs.join_manifest_city(spark, folder).collect()


def test_select_files_names_missing_file(spark, golden):
    with pytest.raises(ValueError, match="zz_deals_a.csv"):
        jobs.select_files(spark, golden, ["a_deals_a.csv", "zz_deals_a.csv"])
    assert jobs.select_files(spark, golden, ["a_deals_a.csv"]).count() == 8


def test_check_output_counts_documents(spark, golden):
    rows = {r.file_name: r.n_docs for r in jobs.check_output(spark, golden, tempfile.mkdtemp()).collect()}
    assert rows == {"result-part1.json": 1, "result-part2.json": 1}
