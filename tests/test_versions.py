"""Versions of sales and resales, recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
import os
import random
from itertools import groupby

import pytest

from deedflow.operators.resales import resale_gains
from deedflow.plans import jobs
from deedflow.plans.versions import COMPARED, sale_versions
from deedflow.schema import TRANSACTION_FIELDS

TYPES = {name: kind.simpleString() for name, kind in TRANSACTION_FIELDS} | {"date": "date", "floors": "int", "line_no": "bigint"}


def test_last_versions_are_the_warehouse(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sales, versions = jobs.sales_warehouse(spark, folder), jobs.sale_versions(spark, folder)
    totals = versions.groupBy("serial_num").agg({"n_rows": "sum"}).withColumnRenamed("sum(n_rows)", "n_versions")
    last = versions.where("until_release is null").select("serial_num", *COMPARED).join(totals, "serial_num")
    stored = sales.select("serial_num", *COMPARED, "n_versions")
    assert stored.count() == last.count() > 0 and stored.exceptAll(last).isEmpty()


def test_resales(spark):
    draw, rows = random.Random(8), []
    for i in range(300):
        address = draw.choice(["hot", "hot", "a", "b", None])
        rows.append((f"S{i:03d}", draw.choice(["x", "x", None]), "d", address, draw.choice([None, *(dt.date(2019, 1, d) for d in range(1, 29))]), draw.choice([None, 0, 5, 8, 9])))
    expected, known = {}, [r for r in rows if None not in r and r[5] > 0]
    for r in known:
        earlier = [(o[4], o[0], o[5]) for o in known if o[1:4] == r[1:4] and o[4] < r[4]]
        if earlier:
            day, serial, price = max(earlier)
            expected[r[0]] = (serial, day, (r[4] - day).days, r[5] / price)
    sales = spark.createDataFrame(rows, "serial_num string, city string, district string, address string, date date, total_price_NTD bigint")
    assert {r[0]: tuple(r)[1:] for r in resale_gains(sales).collect()} == expected
    assert resale_gains(sales.limit(0)).count() == 0
