"""The command-line runner lists and runs jobs."""

from __future__ import annotations

import os
import tempfile

from deedflow.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "tower_timeline_lenient" in listed and listed == job_names()


def test_runs_a_job_into_a_new_folder(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "quality")
    assert main(["feed_quality_report", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf0001, "deal_lines.parquet")).select(
        "release", "file_name").distinct().count()
