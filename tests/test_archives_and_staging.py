"""Archive ingest against a plain-Python expansion, and the staged CSV
writer by an exact round trip."""

from __future__ import annotations

import csv
import io
import os
import re
import tempfile
import zipfile

import duckdb

from deedflow.plans import jobs

SALES = re.compile(r"^[A-Za-z]_deals_a\.csv$")


def brute_force_ingest(tables_dir: str):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT path, release, content FROM read_parquet('{tables_dir}/release_archives.parquet')"
    ).fetchall()
    out = []
    for path, release, content in rows:
        z = zipfile.ZipFile(io.BytesIO(content))
        manifest = z.read("manifest.csv").decode("utf-8").split("\n")
        cities = {}
        for line in manifest:
            f = line.rstrip("\r").split(",")
            cities.setdefault(f[0], f[2][:3] if len(f) > 2 else None)
        for name in z.namelist():
            if not SALES.match(name):
                continue
            pieces = z.read(name).decode("utf-8").split("\n")
            if pieces[-1] == "":
                pieces.pop()
            lines = [p[:-1] if p.endswith("\r") else p for p in pieces]
            clean = [x[1:] if x.startswith("﻿") else x for x in lines]
            heads = set(clean[:2])
            for i, text in enumerate(clean):
                if text in heads:
                    continue
                fields = next(csv.reader([text]))
                fields = [f if f != "" else None for f in fields] + [None] * 28
                out.append((release, path, name, i, fields[0], fields[7], fields[10], fields[27], cities[name]))
    return sorted(out, key=repr)


def test_ingest_matches_plain_python(spark, sf0001):
    got = jobs.ingest_releases(spark, sf0001, tempfile.mkdtemp(prefix="ingest-")).select(
        "release", "path", "file_name", "line_no", "district", "trans_date", "total_floor", "serial_num", "city"
    )
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force_ingest(sf0001)


def test_scan_archives_line_count(spark, sf0001):
    con = duckdb.connect()
    expected = 0
    for (content,) in con.execute(f"SELECT content FROM read_parquet('{sf0001}/release_archives.parquet')").fetchall():
        z = zipfile.ZipFile(io.BytesIO(content))
        for name in z.namelist():
            pieces = z.read(name).decode("utf-8").split("\n")
            expected += len(pieces) - (1 if pieces[-1] == "" else 0)
    assert jobs.scan_archives(spark, sf0001).count() == expected


def test_staged_csv_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="staged-")
    from deedflow.plans.ingest import write_staged_csv
    from deedflow.sources.feed import Feed

    written = write_staged_csv(Feed.open(spark, sf0001), out, verify=True)
    by_key = {(r.release, r.file_name, r.line_no): r for r in written.collect()}
    data = {(r.release, r.file_name, r.line_no): r for r in jobs.clean_notes(spark, sf0001).collect()}
    assert set(by_key) == set(data)
    files = [os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs if f.endswith(".csv")]
    per_file = {}
    for path in files:
        raw = open(path, "rb").read()
        assert raw.startswith(b"\xef\xbb\xbf")
        rows = list(csv.reader(io.StringIO(raw.decode("utf-8-sig"))))
        assert rows[0][0] == "district" and rows[0][-1] == "city" and len(rows[0]) == 29
        release = re.search(r"release=([^/]+)", path).group(1)
        name = re.search(r"file_name=([^/]+)", path).group(1)
        assert (release, name) not in per_file, "one CSV per file"
        per_file[(release, name)] = rows[1:]
    total = sum(len(v) for v in per_file.values())
    assert total == len(data)
    for (release, name), rows in per_file.items():
        expected = sorted((k for k in data if k[:2] == (release, name)), key=lambda k: k[2])
        for key, row in zip(expected, rows):
            assert len(row) == 29
            assert (row[26] or None) == data[key].note_clean
            assert "," not in row[26]
            assert row[28] == by_key[key].city


def test_ingest_rerun_replaces_release_folders(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-rerun-")
    first = jobs.ingest_releases(spark, sf0001, out).count()
    second = jobs.ingest_releases(spark, sf0001, out).count()
    assert first == second > 0
    releases = sorted(n for n in os.listdir(out) if n.startswith("release="))
    assert releases and all(os.path.isdir(os.path.join(out, n)) for n in releases)
    # The earlier folders were moved aside, not deleted.
    aside = [d for d, _, files in os.walk(os.path.join(out, "_replaced")) if any(f.endswith(".parquet") for f in files)]
    assert aside
