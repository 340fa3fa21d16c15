"""The streamed quality report equals the batch report after every batch."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from deedflow.operators.analytics import feed_quality_report
from deedflow.sources.lines import file_heads
from deedflow.streaming.quality import current_quality_report, quality_batch_writer
from tests.golden import CHINESE_HEADER, ENGLISH_HEADER, csv_line

SCHEMA = "release string, file_name string, line_no bigint, line string, landed_at timestamp"


@pytest.mark.parametrize("seed", [1, 2])
def test_report_is_right_after_every_batch(spark, seed):
    """Made-up lines land in random order, so head lines come late."""
    draw, rows = random.Random(seed), []
    for name in ("a_deals_a.csv", "b_deals_a.csv"):
        sale = csv_line("第1區", "1080520", "十五層", "住宅大樓", "住家用", serial="X")
        lines = ["﻿" + CHINESE_HEADER + "\r", ENGLISH_HEADER, sale, sale, sale + ",,", "cut,short", csv_line("", "1080229", "13", serial="Y"), CHINESE_HEADER,
                 csv_line("第2區", "", "層", serial="Z") + "\r", ENGLISH_HEADER + "\r", sale + ",", "", '"open, quote']
        rows += [("R1", name, 10 * i, x, dt.datetime(2020, 1, 1)) for i, x in enumerate(lines)]
    draw.shuffle(rows)
    state = tempfile.mkdtemp(prefix="quality-")
    assert current_quality_report(spark, state).count() == 0
    for batch_id, upto in enumerate((4, 11, 19, len(rows))):
        batch = rows[(0, 4, 11, 19)[batch_id] : upto]
        for _ in range(2):  # a replayed batch changes nothing; a restart makes a new writer
            quality_batch_writer(spark, state)(spark.createDataFrame(batch, SCHEMA), batch_id)
        landed = spark.createDataFrame(rows[:upto], SCHEMA)
        want = feed_quality_report(landed, file_heads(landed))
        got = current_quality_report(spark, state).select(want.columns)
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
