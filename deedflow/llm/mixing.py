"""Mix sources to target weights by subset-sum budget fitting.

Every source has a word budget.  A source whose budget exceeds its size is
taken once whole and the rest of the budget is fitted; otherwise the budget
itself is fitted.  Fitting works on a histogram, not on documents: for each
source the documents are counted by exact length, each length gets its
proportional share, and a bounded-knapsack dynamic program spends what is
left to the word.  Which documents of a length are taken is decided by a
seeded hash, so reruns agree.

Edge cases: a null or blank text has length 0 and is never cut or counted; a
null source is a source of its own, ordered last; repeated rows are separate
documents of equal length; an empty table gives an empty mix.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import materialize

#: Largest remainder, in words, that the dynamic program fits in one go;
#: larger remainders are first reduced by whole documents.
FIT_WINDOW = 1 << 15

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: dict, weights: tuple[float, ...], total_share: float, max_repeat: float) -> dict:
    """Word budget per source.

    Sources in code-point order (null last) take the weights in turn and
    share ``total_share`` of all words; no budget exceeds ``max_repeat``
    times its source, and what that cuts off is shared again by weight."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left = total_share * sum(sizes.values())
    target, open_ = {}, set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > max_repeat * sizes[s]}
        if not full:
            target.update({s: unit * weight[s] for s in open_})
            break
        for s in full:
            target[s] = float(max_repeat * sizes[s])
            left -= target[s]
        open_ -= full
    return target


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words add up
    to ``budget``, or as close below it as any choice the program sees."""
    total = int((lengths * counts).sum())
    if total == 0 or budget <= 0:
        return np.zeros(len(lengths), dtype=np.int64)
    if budget >= total:
        return counts.copy()
    spread = max(0, budget - FIT_WINDOW // 2)
    take = np.array([int(c) * spread // total for c in counts.tolist()], dtype=np.int64)
    left = budget - int((lengths * take).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= FIT_WINDOW:
            break
        more = min(int(counts[i] - take[i]), (left - FIT_WINDOW) // int(lengths[i]) if lengths[i] else 0)
        take[i] += more
        left -= more * int(lengths[i])
    # Reachable sums as the bits of one integer; counts are split into powers
    # of two, and each step is kept to walk back from the best sum.
    mask, reach, steps = (1 << (left + 1)) - 1, 1, []
    for i in np.random.default_rng(11).permutation(len(lengths)):
        length, free, part = int(lengths[i]), int(counts[i] - take[i]), 1
        while 0 < length <= left and free > 0 and part * length <= left and not reach >> left & 1:
            n = min(part, free)
            steps.append((int(i), n, reach))
            reach |= (reach << n * length) & mask
            free, part = free - n, part * 2
    best = reach.bit_length() - 1
    for i, n, before in reversed(steps):
        if not before >> best & 1:
            take[i] += n
            best -= n * int(lengths[i])
    return take


def document_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``size``: the number of white-space separated words."""
    return docs.withColumn("size", F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long"))


def mix_sources(
    sized: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeat: int = 2,
    seed: int = 17,
) -> DataFrame:
    """``sized`` (``doc_id, source, size``) with ``source_size``, ``target``
    and ``copies``: how often the mix takes the document.

    The driver sees one row per source.  One task fits one source's
    histogram, at most a row per distinct length.  Documents of one source
    and length are ranked in about as many buckets as the square root of
    their number, so a length that very many documents share is spread."""
    spark = sized.sparkSession
    sized = materialize(sized.select("doc_id", "source", "size"), "sizes")
    histogram = materialize(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "lengths")
    totals = {r.source: int(r.words) for r in
              histogram.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("words")).collect()}
    targets = source_targets(totals, weights, total_share, max_repeat)
    plan_of = spark.createDataFrame(
        [(s, totals[s], float(targets[s])) for s in totals], "source string, source_size long, target double"
    )

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
        base = int(target // size) if size else 0
        rows = rows.sort_values("size", ignore_index=True)
        extra = fit_budget(rows["size"].to_numpy(), rows.n.to_numpy(), round(target - base * size))
        return rows.assign(base=base, extra=extra)

    plan = materialize(
        histogram.join(F.broadcast(plan_of), histogram.source.eqNullSafe(plan_of.source))
        .select(histogram.source, "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(fit, "source string, size long, n long, source_size long, target double, base int, extra long"),
        "mix-plan",
    )
    draw = F.xxhash64(F.lit(seed), "doc_id", "size")
    buckets = F.ceil(F.sqrt("n")).cast("long")
    p = plan.withColumnRenamed("source", "p_source").withColumnRenamed("size", "p_size")
    drawn = materialize(
        sized.join(p, F.col("source").eqNullSafe(F.col("p_source")) & (F.col("size") == F.col("p_size")))
        .drop("p_source", "p_size")
        .withColumn("draw", draw)
        .withColumn("bucket", F.pmod(F.col("draw"), buckets)),
        "drawn",
    )
    group = ["source", "size", "bucket"]
    before = F.sum("in_bucket").over(
        Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only documents of partly taken lengths need a rank.
    partly = (F.col("extra") > 0) & (F.col("extra") < F.col("n"))
    offsets = (
        drawn.where(partly).groupBy(*group).agg(F.count(F.lit(1)).alias("in_bucket"))
        .select(F.col("source").alias("o_source"), F.col("size").alias("o_size"), F.col("bucket").alias("o_bucket"),
                F.coalesce(before, F.lit(0)).alias("before"))
    )
    ranked = (
        drawn.where(partly)
        .withColumn("place", F.row_number().over(Window.partitionBy(*group).orderBy("draw", "doc_id")))
        .join(offsets, F.col("source").eqNullSafe(F.col("o_source")) & (F.col("size") == F.col("o_size"))
              & (F.col("bucket") == F.col("o_bucket")))
        .withColumn("copies", F.col("base") + (F.col("before") + F.col("place") <= F.col("extra")).cast("int"))
    )
    whole = drawn.where(~partly).withColumn("copies", F.col("base") + (F.col("extra") > 0).cast("int"))
    columns = ["doc_id", "source", "size", "source_size", "target", "copies"]
    return ranked.select(*columns).unionByName(whole.select(*columns))
