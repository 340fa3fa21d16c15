"""Release tokens and reproducible shard draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_description(token: Column | str) -> Column:
    """``struct(mode, roc_year, season, pub_date, gregorian_year)`` of a token.

    ``curr`` is the current release; ``YYYSQ`` (three digits, ``S``, quarter
    1-4) a season of a ROC year; ``YYYYMMDD`` forming a real Gregorian date a
    ten-day publication.  Anything else has a null mode.
    """
    t = _col(token)
    is_season = t.rlike(r"^[0-9]{3}S[1-4]\z")
    pub = F.when(t.rlike(r"^[0-9]{8}\z"), F.try_to_date(t, "yyyyMMdd"))
    mode = (
        F.when(t == "curr", F.lit("curr"))
        .when(is_season, F.lit("hist_season"))
        .when(pub.isNotNull(), F.lit("hist_date"))
    )
    roc_year = F.when(is_season, F.substring(t, 1, 3).cast("int"))
    return F.struct(
        mode.alias("mode"),
        roc_year.alias("roc_year"),
        F.when(is_season, F.substring(t, 5, 1).cast("int")).alias("season"),
        pub.alias("pub_date"),
        F.when(is_season, roc_year + 1911).when(pub.isNotNull(), F.year(pub)).alias("gregorian_year"),
    )


def shard_draw(key: Column | str, seed: int = 1) -> Column:
    """Uniform draw in [0, 1): the first 8 hex digits of md5('<seed>:<key>')
    as an unsigned integer over 2**32.  Independent of partitioning."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def shard_of(draw: Column, weights: Sequence[float]) -> Column:
    """1-based shard: the smallest i whose cumulative normalised weight
    exceeds the draw."""
    if not weights or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"weights must be non-negative with a positive sum: {weights!r}")
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    for i, w in enumerate(weights, start=1):
        cumulative += w / total
        bound = 1.0 if i == len(weights) else cumulative
        expr = F.when(draw < F.lit(bound), F.lit(i)) if expr is None else expr.when(draw < F.lit(bound), F.lit(i))
    return expr.otherwise(F.lit(len(weights))).cast("int")
