"""Plan shape of the main jobs: no Python on the line path, broadcast
joins for per-file tables, pruned scans, shuffles of aggregates only."""

from __future__ import annotations

import re

from deedflow.operators.timeline import events_by_city_date
from deedflow.plans import timelines as tl
from deedflow.sources.feed import Feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_line_path_stays_in_the_jvm(spark, sf001):
    plan = plan_text(tl.strict_kept(Feed.open(spark, sf001)))
    assert not re.search(r"EvalPython|PythonUDF|MapInPandas|FlatMapGroupsInPandas", plan)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    for read_schema in re.findall(r"ReadSchema: (struct<[^>]*>)", plan) or re.findall(r"FileScan parquet \[([^\]]*)\]", plan):
        assert "landed_at" not in read_schema


def test_timeline_shuffles_only_aggregates(spark, sf001):
    days = events_by_city_date(tl.strict_kept(Feed.open(spark, sf001)))
    plan = plan_text(days)
    # Two shuffles of aggregates; any other exchange is the spread of a small
    # scan over the cores (hash of the line key), which large scans skip.
    exchanges = re.findall(r"Exchange hashpartitioning\(([a-z_]+)", plan)
    assert exchanges.count("city") == 2
    assert set(exchanges) <= {"city", "release"}
    assert "partial_count" in plan and "partial_collect_list" in plan


def test_each_line_is_parsed_once(spark, sf001):
    plan = plan_text(tl.strict_kept(Feed.open(spark, sf001)))
    assert plan.count("regexp_extract_all") == 1
