"""Every job with a SQL statement of its result, checked on the sf0.001
tables and on the odd table copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from deedflow.plans import duckdb_sql as sql
from deedflow.plans import jobs
from tests.compare import assert_matches
from tests.conftest import tables_root

CHECKED = [
    "head_lines", "drop_header_lines", "scan_csv_typed", "split_fields", "scan_manifest", "city_from_description",
    "join_manifest_city", "manifest_for_files", "manifest_coverage", "city_name_variants", "scan_directory", "file_index",
    "scan_release", "select_files", "scan_csv_staged", "release_catalog", "floor_counts", "floor_counts_first_token",
    "roc_dates", "roc_date_text", "roc_date_parts", "parse_dates", "format_dates", "clean_notes",
    "normalize_transactions", "filter_towers_strict", "bind_header", "filter_towers_contains",
    "variant_disagreements", "undecodable_values", "header_drift", "feed_quality_report", "duplicate_lines",
    "release_overlap", "unit_price_by_district", "price_outliers", "floor_distribution_by_city",
    "tower_share_by_city_year", "events_by_city_date", "timeline_by_city", "distinct_events", "order_by_date",
    "random_split", "tower_timeline_lenient", "tower_timeline_by_year", "tower_timeline_staged",
    "tower_timeline_staged_header", "full_history_timeline", "tower_counts_by_city_month", "tower_running_totals",
    "top_tower_districts", "union_feeds", "link_same_property", "merge_release_into_history",
    "tower_unit_price_by_city_month", "sales_by_release_city", "reporting_lag_by_city_month",
]


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001)
    assert_matches(df, sf0001, getattr(sql, f"{name.upper()}_SQL"))


ODD = ["drop_header_lines", "scan_csv_typed", "join_manifest_city", "filter_towers_strict", "filter_towers_contains",
       "tower_timeline_lenient", "union_feeds", "feed_quality_report", "scan_csv_staged", "manifest_coverage",
       "price_outliers", "duplicate_lines", "release_overlap", "link_same_property", "full_history_timeline"]


def odd_dir() -> str:
    odd = os.path.join(os.path.dirname(tables_root().rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(tables_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd table copy next to the scale folders")
    return odd


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_tables(spark, name):
    odd = odd_dir()
    df = getattr(jobs, name)(spark, odd)
    assert_matches(df, odd, getattr(sql, f"{name.upper()}_SQL"))


def test_text_date_variants_fail_on_undecodable_date(spark):
    """A kept staged row whose date text does not decode fails the job and
    the message names its file."""
    with pytest.raises(Exception, match=r"undecodable transaction date: release \S+, file \S+"):
        jobs.tower_timeline_staged_header(spark, odd_dir()).collect()
