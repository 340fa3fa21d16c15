"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

from deedflow.plans import duckdb_sql as sql
from deedflow.plans import jobs
from tests.compare import duckdb_rows

EXACT_DISTINCT = sql._with(
    "SELECT city, count(DISTINCT serial_num) FROM dc WHERE serial_num IS NOT NULL GROUP BY city"
)
EXACT_QUANTILES = sql._with("""
SELECT city, quantile_disc(unit_price_NTD, 0.5), quantile_disc(unit_price_NTD, 0.9), quantile_disc(unit_price_NTD, 0.99)
FROM dc WHERE unit_price_NTD > 0 GROUP BY city""")


def test_distinct_serials_within_five_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, EXACT_DISTINCT)
    got = {r.city: r.approx_serials for r in jobs.approx_distinct_serials_by_city(spark, sf001).collect()}
    assert set(got) == {c for c, _ in exact}
    for city, n in exact:
        assert abs(got[city] - n) <= 0.05 * n, (city, got[city], n)


def test_quantiles_within_two_percent(spark, sf001):
    _, exact = duckdb_rows(sf001, EXACT_QUANTILES)
    got = {r.city: (r.p50, r.p90, r.p99) for r in jobs.approx_unit_price_quantiles(spark, sf001).collect()}
    assert set(got) == {row[0] for row in exact}
    for city, *qs in exact:
        for approx, q in zip(got[city], qs):
            assert abs(approx - q) <= 0.02 * q, (city, approx, q)
