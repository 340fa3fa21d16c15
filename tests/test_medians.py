"""Exact medians on made-up prices, worked out by hand."""

from __future__ import annotations

from deedflow.operators.analytics import exact_medians, price_outliers


def test_even_odd_repeated_and_single(spark):
    rows = [("a", 1), ("a", 2), ("a", 10), ("b", 1), ("b", 4), ("b", 7), ("b", 100), ("c", 5), ("d", 3), ("d", 3), ("d", 9), ("d", 9)]
    got = exact_medians(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", "m").collect()
    assert {tuple(r) for r in got} == {("a", 2.0, 3), ("b", 5.5, 4), ("c", 5.0, 1), ("d", 6.0, 4)}


def test_outlier_scores(spark):
    prices = [100, 102, 98, 101, 99, 100, 1000]  # median 100, deviations 0 0 1 1 2 2 900: their median is 1
    rows = [("108S1", "f", i, "甲城市", "第1區", p) for i, p in enumerate(prices)]
    data = spark.createDataFrame(rows, "release string, file_name string, line_no long, city string, district string, unit_price_NTD long")
    got = price_outliers(data, min_lines=7).collect()
    assert [(r.line_no, r.median, r.mad, r.score) for r in got] == [(6, 100.0, 1.0, 900.0)]
    assert price_outliers(data, min_lines=8).count() == 0
