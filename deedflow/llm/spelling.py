"""Group spelling variants: words one edit apart, and the common word behind
a rare one.

Two words are near if they differ by exactly one inserted, deleted or
replaced character.  Dense tiles find them: the words of a tile stand as rows
of padded code-point matrices, whole blocks are compared at once, and a pair
is near where the lengths of its common prefix and common suffix reach the
longer word's length minus one.

An edit leaves the first or the last half of the shorter word unchanged, so
words meet in tiles by these halves and work grows with the vocabulary, not
with its square.  A half that very many words share is cut into blocks, and
every pair of blocks is a tile of its own.

Edge cases: null words are ignored; repeated words add up; a word without
near words is its own root; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import bounded_broadcast, materialize

#: Rows of a tile, more or less; a larger group of words is cut into blocks.
TILE_ROWS = 4096
#: Runs of Latin letters.
LETTER_RUNS = "[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every maximal run of Latin letters of the whole
    texts, A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTER_RUNS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def common_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of every row of ``a`` with every row of
    ``b``; both hold one code point per column."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.int32)
    for i in range(a.shape[1]):
        same &= a[:, i, None] == b[None, :, i]
        if not same.any():
            break
        length += same
    return length


def _matrix(words: list[str], width: int) -> np.ndarray:
    return np.array(words, dtype=f"<U{width}").view("<u4").reshape(len(words), width)


def _near(a: list[str], b: list[str], shorter: int, first_half: bool) -> np.ndarray:
    """Which words of ``a`` (``shorter`` characters long) and ``b`` (as long
    or one longer) are near, among those that share the half in question."""
    longer = len(b[0])
    prefix = common_lengths(_matrix(a, longer)[:, :shorter], _matrix(b, longer)[:, :shorter])
    suffix = common_lengths(_matrix([w[::-1] for w in a], longer)[:, :shorter], _matrix([w[::-1] for w in b], longer)[:, :shorter])
    near = (prefix + suffix >= longer - 1) & ((prefix < shorter) | (longer > shorter))
    # A pair that shares both halves is counted where it shares the first.
    return near & ((prefix >= shorter // 2) == first_half)


def _best(near: np.ndarray, words: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Per word with near words: how many, and the first of them (``others``
    come by falling count, then by code points)."""
    has = near.any(axis=1)
    first = others.iloc[near[has].argmax(axis=1)]
    return pd.DataFrame({
        "word": words.word[has].to_numpy(), "n_near": near[has].sum(axis=1),
        "form": first.word.to_numpy(), "form_n": first.n.to_numpy(),
    })


def _compare_tile(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    rows = rows.sort_values(["n", "word"], ascending=[False, True])
    one_block = bool((rows.low == rows.high).iloc[0])
    for (shorter, first_half), group in rows.groupby(["shorter", "first_half"]):
        long = group.word.str.len() > shorter
        for mine in [group.block == group.block] if one_block else [group.block == group.low, group.block == group.high]:
            a = group[mine & ~long]
            theirs = mine if one_block else ~mine
            for b in (group[theirs & ~long], group[theirs & long]):
                if len(a) and len(b):
                    near = _near(a.word.tolist(), b.word.tolist(), int(shorter), bool(first_half))
                    yield _best(near, a, b)
                    if b is not a and len(b.word.iloc[0]) > shorter:
                        yield _best(near.T, b, a)


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n`` of every word of ``counts`` (``word,
    n``, one row per word) that has near words: their number and the most
    frequent of them, the first in code-point order on a tie."""
    length = F.length("word")
    halves = F.explode(F.array(*[
        F.struct((length - less).alias("shorter"), F.lit(first).alias("first_half"))
        for less in (0, 1) for first in (True, False)
    ]))
    half = F.floor(F.col("h.shorter") / 2).cast("int")
    text = F.when(F.col("h.first_half"), F.expr("left(word, floor(h.shorter / 2))")).otherwise(F.expr("right(word, floor(h.shorter / 2))"))
    tiles = max(1, 4 * counts.count() // TILE_ROWS)
    rows = counts.withColumn("h", halves).select(
        "word", "n", "h.*", F.pmod(F.xxhash64("h.shorter", "h.first_half", F.when(half > 0, text)), F.lit(tiles)).alias("tile")
    )
    blocks = rows.groupBy("tile").agg(F.ceil(F.count(F.lit(1)) / (2 * TILE_ROWS)).cast("int").alias("blocks"))
    spread = (
        rows.join(bounded_broadcast(blocks), "tile")
        .withColumn("block", F.pmod(F.xxhash64("word", F.lit("block")), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "block", "word", "n", "shorter", "first_half")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = list(_compare_tile(rows))
        return pd.concat(found) if found else pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []})

    found = spread.groupBy("tile", "low", "high").applyInPandas(compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): the last
    word reached by following forms, which must not run in circles.  Every
    round doubles how far each word has gone."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        next_ = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        on = materialize(roots.join(next_, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = on.select("word", "root")
        if on.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every distinct ``word`` of at
    least ``least_length`` characters that occurs ``least_count`` times.

    A word's form is its most frequent near word if that is at least
    ``times`` (two or more) as frequent; its root is where following forms ends."""
    if times < 2:
        raise ValueError(f"a form must be more frequent than its variants, got times={times}")
    counts = materialize(
        words.where(F.length("word") >= max(1, least_length)).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count),
        "word-counts",
    )
    near = materialize(counts.join(near_words(counts), "word", "left"), "near-words")
    is_variant = F.col("form_n") >= times * F.col("n")
    roots = follow_forms(near.where(is_variant).select("word", "form"))
    return near.join(roots, "word", "left").select(
        "word", F.when(is_variant, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_variant, F.col("form_n")).alias("form_n"),
    )
