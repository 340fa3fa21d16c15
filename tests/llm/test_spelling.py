"""Spelling variants against comparing every pair of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from deedflow.llm import spelling
from tests.llm.rows import SCHEMA, documents


def one_edit(a: str, b: str) -> bool:
    """Whether ``a`` turns into ``b`` by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, length: int, least: int, times: int) -> set[tuple]:
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= least}
    near = {w: [x for x in words if one_edit(w, x)] for w in words}

    def form(w):
        best = min(near[w], key=lambda x: (-words[x], x), default=None)
        return best if best is not None and words[best] >= times * words[w] else None

    def root(w):
        while form(w) is not None:
            w = form(w)
        return w

    return {(w, form(w), root(w), n, len(near[w]), words.get(form(w))) for w, n in words.items()}


def made_up_words(seed: int) -> Counter:
    """Words of few letters, so that many are near each other, some of them
    long, and counts that form chains of ever more frequent forms."""
    draw = random.Random(seed)
    words = {"".join(draw.choices("abé", k=draw.randrange(1, 9))) for _ in range(600)} | {"x" * n for n in (299, 300, 301)} | {"x" * 150 + "y" + "x" * 150}
    return Counter({w: draw.choice([1, 1, 2, 3, 5, 9, 30, 200]) for w in words})


@pytest.mark.parametrize("tile_rows", [4096, 40])
def test_variants_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(spelling, "TILE_ROWS", tile_rows)  # small tiles cut groups that share a half into blocks
    counts = made_up_words(tile_rows)
    rows = spark.createDataFrame(list(counts.items()), "word string, times int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "times")).alias("n"))
    for length, least in ((1, 1), (6, 2)):
        got = spelling.spelling_variants(words, length, least, 5).collect()
        assert len(got) == len({r.word for r in got})
        assert set(map(tuple, got)) == expected(counts, length, least, 5)


def test_runs_of_letters(spark):
    rows = documents() + [(1, "Ärger NAÏVE l'été x2y", "clash", 0)]
    got = spelling.letter_runs(spark.createDataFrame(rows, SCHEMA)).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(lower)) for i, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert Counter(map(tuple, got)) == Counter(want)


def test_empty_and_null_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
    words = spark.createDataFrame([(None,)] * 9 + [("single",)] * 9, "word string")
    assert [tuple(r) for r in spelling.spelling_variants(words).collect()] == [("single", None, "single", 9, 0, None)]
