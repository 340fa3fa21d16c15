"""Price comparisons over the current sales of a warehouse table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _linked_to(base: int, joined: np.ndarray) -> np.ndarray:
    """Which quarters a chain of ``joined`` quarters links to ``base``."""
    linked = np.zeros(len(joined), bool)
    linked[base] = True
    while True:
        wider = linked | joined[linked].any(axis=0)
        if (wider == linked).all():
            return linked
        linked = wider


def solve_index(quarters: pd.DataFrame) -> pd.DataFrame:
    """Index of one city from its normal equations.

    Rows are ``quarter, other, both, n, total``: the weight that two quarters
    share through pairs sold in both, and, where ``other`` is the quarter
    itself, its sales and the sum of their logarithms less their pairs' means."""
    own = quarters[quarters.quarter == quarters.other].sort_values("quarter", ignore_index=True)
    place = {q: i for i, q in enumerate(own.quarter)}
    shared = np.zeros((len(own), len(own)))
    shared[quarters.quarter.map(place), quarters.other.map(place)] = quarters.both
    base = int(own.n.to_numpy().argmax())
    linked = _linked_to(base, shared > 0)
    effect = np.full(len(own), np.nan)
    effect[base] = 0.0
    free = linked & (np.arange(len(own)) != base)
    if free.any():
        system = np.diag(own.n.to_numpy(float)) - shared
        effect[free] = np.linalg.solve(system[np.ix_(free, free)], own.total.to_numpy(float)[free])
    index = [None if np.isnan(e) else 100 * float(np.exp(e)) for e in effect]
    return pd.DataFrame({"city": quarters.city.iloc[0], "quarter": own.quarter, "n_sales": own.n.astype("int64"), "price_index": pd.Series(index, dtype="Float64")})


def city_price_index(sales: DataFrame) -> DataFrame:
    """``city, quarter, n_sales, price_index``: 100 in the city's quarter with
    most sales, the earliest on a tie; null for a quarter that no chain of
    quarters with common districts and building types links to it.

    The logarithm of the unit price is fitted by least squares as one effect
    per district and building type plus one per quarter.  Sales are summed per
    pair and quarter before anything is shuffled, the pairs' effects are
    eliminated there, and what is left is one small system per city, with as
    many unknowns as it has quarters."""
    log = F.ln("unit_price_NTD")
    cells = (
        sales.where("district is not null and building_state is not null and date is not null and unit_price_NTD > 0")
        .groupBy("city", "district", "building_state", F.trunc("date", "quarter").alias("quarter"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(log).alias("s"))
    )
    pairs = cells.groupBy("city", "district", "building_state").agg(
        F.sum("n").alias("n_pair"), (F.sum("s") / F.sum("n")).alias("mean"), F.collect_list(F.struct("quarter", "n", "s")).alias("cells")
    )
    shares = (
        pairs.select("city", "n_pair", "mean", "cells", F.explode("cells").alias("c"))
        .select("city", "n_pair", "mean", "c", F.explode("cells").alias("o"))
        .select(
            "city", F.col("c.quarter").alias("quarter"), F.col("o.quarter").alias("other"),
            (F.col("c.n") * F.col("o.n") / F.col("n_pair")).alias("both"),
            F.when(F.col("c.quarter") == F.col("o.quarter"), F.col("c.n")).alias("n"),
            F.when(F.col("c.quarter") == F.col("o.quarter"), F.col("c.s") - F.col("c.n") * F.col("mean")).alias("total"),
        )
        .groupBy("city", "quarter", "other").agg(F.sum("both").alias("both"), F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    return shares.groupBy("city").applyInPandas(solve_index, "city string, quarter date, n_sales bigint, price_index double")
