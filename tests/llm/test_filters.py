"""Page texts, URL verdicts, toxicity, source mixing and code search."""

from __future__ import annotations

import random
import time
from collections import defaultdict
from operator import ne

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deedflow.llm.code_search import probes, sign_codes, top_k_by_hamming
from deedflow.llm.main_text import main_text
from deedflow.llm.mixing import document_sizes, fit_budget, mix_sources, source_targets
from deedflow.llm.toxicity import SLICE_BYTES, _per_slice, score_toxicity
from deedflow.llm.url_filter import judge_urls
from tests.llm.rows import prose

# Made-up pages.
PAGES = [
    ("<nav><ul><li><a>Home</a><li>News</ul></nav><article><h1>T&amp;T</h1><p>One  <b>b</b>old &lt;x&gt;<p>Two<br>three"
     "<aside><p>Ad</aside></article><footer>&copy;</footer>", "T&T\nOne bold <x>\nTwo\nthree"),
    ("<main><p>Short.<div class='comment-list'><p>First!</div><form>Mail<input></form><p>End</main>", "Short.\nEnd"),
    ("<div class=menu>a</div><h1>Title</h1><p>" + "word " * 30 + "</p><p>Fin.</p><div id='cookie-notice'>ok</div>",
     "Title\n" + ("word " * 30).strip() + "\nFin."),
    ("<script>var a='</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes", "yes"),
    ("<div><p>" + "word " * 30 + "</p></div><ol class=comment-list><li><article>First!</article></ol>", ("word " * 30).strip()),
    *((f"<nav>a</nav><div class='{name}'><article><p>Long text.<div class=comments>Me!</div></article><div class=sidebar>b</div></div>", "Long text.")
      for name in ("has-sidebar", "no-sidebar", "with-ads", "nav-open", "has-comments")),
    ("<div class=has-sidebar><p>Long text.</p><div class=comments>" + "Me! " * 30 + "</div></div>", "Long text."),
    ("<div class=has-sidebar><article>Long text.</article></div><article class=card>Card</article>", "Long text.\nCard"),
    ("<article>Short.</article><div class=sidebar>" + "word " * 30 + "</div>", "Short."),
    ("<script>'<article>'</script><!-- <main> --><p>text", "text"),
    ("<article><p>one<svg viewBox='0 0 1 1'/> two<noscript><p>three<svg><text>no</text></svg></article>", "one two\nthree"),
    ("""<article><p class="a"">one<p title=it's>two<p title="a>b">three<p title='open>four</article>""", "one\ntwo\nthree\nfour"),
    ("<article><div class=entry-header>Title</div><div class=market-share>40%</div><div class='ad-box'>Buy</div></article>", "Title\n40%"),
    ("<article>1 < 2<p>kept</article><a href='x", "1 < 2\nkept"),
    ("<article><p>cut off in the mid", "cut off in the mid"), ("no markup", "no markup"), ("<nav>only</nav>", ""), ("", ""), (None, ""),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("piece", ["<a ", "<a x='", '<a x="', "<svg>", "<!", "<i></b>", "<b><div></b>", "<div class=ad>", "<i><p></p>", "<noscript", "</svg>", "<title>"])
def test_time_of_broken_pages(piece):
    started = time.process_time()
    main_text("<article>text " + piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 30


def test_urls(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    urls = [f"http://{h}.{d}/en/{i}" for i in range(40) for h, d in (("news", "example.net"), ("casino", "other.net"))]
    odd = ["HTTP://A.Example.NET/en/x?y#z", "http://example.net", "http://notexample.net/en/", "x://b.org/fr/?q", "no scheme", None, "",
           "http://news.example.com/en/3", "http://casino.other.com/xx/3", "a://b\n/c"]
    rows = [(i, u, "clash") for i, u in enumerate(urls + odd)] + [(0, urls[0], "clash")]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), rules).collect()
    assert len(got) == len(rows)
    by_url = {r.url: (r.host, r.path, r.rule, r.verdict) for r in got}
    assert by_url[odd[0]] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert by_url[odd[1]][:3] == ("example.net", "", None)
    assert by_url[odd[2]] == ("notexample.net", "/en/", "net/", "block")
    assert by_url[odd[3]] == ("b.org", "/fr/", "org/fr/", "allow")
    assert by_url[odd[4]][:3] == by_url[None][:3] == ("", "", None)
    assert by_url[odd[7]][3] == "allow" and by_url[odd[8]][3] == "block"
    empty = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(empty, rules).count() == 0


def test_toxicity_on_held_out_texts(spark):
    draw, bad, rows, labels = random.Random(2), ["grumwort", "zarkli", "blefop"], [], []
    for i in range(600):
        words, toxic = prose(i, 60).split(" "), i % 6 == 0
        for _ in range(4 if toxic else 0):
            words.insert(draw.randrange(len(words)), draw.choice(bad) + draw.choice(["", "s", "en", "!"]))
        rows.append((i, " ".join(words), "clash"))
        labels.append((i, int(toxic)))
    rows += [(9000, None, ""), (9001, "", ""), (None, "grumwort", ""), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    known = spark.createDataFrame(labels + [(9000, None)], "doc_id long, toxic int")
    got = score_toxicity(docs, known, F.col("doc_id") % 5 != 0).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [(r.score >= 0.5, r.doc_id % 6 == 0) for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 5 == 0]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)
    assert all(r.score < 0.5 for r in got if r.doc_id in (9000, 9001))
    assert all(r.score < 1e-9 for r in score_toxicity(docs, known.where("toxic = 0"), F.lit(True)).collect())


def test_texts_are_scored_in_small_slices():
    texts = pa.record_batch([pa.array(["ten bytes " * 100] * 4000)], names=["text"])
    parts = list(_per_slice(lambda part: part)([texts]))
    assert sum(p.num_rows for p in parts) == 4000
    assert max(p.num_rows for p in parts) * 1000 <= SLICE_BYTES + 1000 <= 1_000_000


def test_targets_share_what_a_small_source_leaves():
    targets = source_targets({"a": 100, "b": 1000, None: 10}, (5, 2, 1), 1.5, 2)
    assert targets["a"] == 200 and targets[None] == 20 and targets["b"] == pytest.approx(1445)


def test_budgets_are_met_to_the_word():
    lengths, counts = np.array([0, 3, 7, 50, 900]), np.array([5, 40, 30, 20, 3])
    for budget in (0, 1, 3, 100, 1234, 3909, 4030, 10**6):
        take = fit_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        spent = int((take * lengths).sum())
        assert spent == (min(budget, 4030) if budget != 1 else 0)


def test_mix(spark):
    rows = [(i, f"s{i % 4}" if i % 9 else None, prose(i, 1 + i % 37) if i % 50 else None) for i in range(800)] + [(1, "s1", "a b")] * 30
    docs = document_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got, again = mix_sources(docs).collect(), mix_sources(docs.repartition(3)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again)) and len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert mix_sources(docs.limit(0)).count() == 0


def test_nearest_codes(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(400, 64))
    points = np.concatenate([points, np.repeat(points[:1], 60, axis=0), points[5:9] + 0.1])
    vectors = [p.tolist() for p in points] + [draw.normal(size=n).tolist() for n in [100] * 30 + [3] * 20 + [33] * 4 + [7]]
    vectors += [[float("nan")] * 64, [None, *points[0, 1:].tolist()], [float("inf")] * 64]
    rows = [*enumerate(vectors), (5000, None), (5001, []), (None, vectors[0]), (3, vectors[3])]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = defaultdict(list)
    for r in top_k_by_hamming(codes, codes.where("id % 3 = 0"), k=7).collect():
        got[r.query_id].append((r.rank, r.distance, r.neighbour_id))
    signs = [[x is not None and x > 0 for x in v] for v in vectors]
    expected = {}
    for q in range(0, len(vectors), 3):
        apart = sorted((sum(map(ne, signs[q], s)), i) for i, s in enumerate(signs) if i != q and len(s) == len(signs[q]))
        expected[q] = [(n + 1, d, i) for n, (d, i) in enumerate(apart[:7])]
    assert {q: sorted(found) for q, found in got.items()} == {q: found for q, found in expected.items() if found}
    assert top_k_by_hamming(codes.limit(0), codes.limit(0)).count() == 0


def test_near_neighbours_limit_the_probes(spark):
    codes = sign_codes(spark.createDataFrame([(i, [1.0] * 64) for i in range(3)], "vec_id long, embedding array<double>"))
    queries = codes.join(spark.createDataFrame([(0, 8), (1, 10), (2, None)], "id long, far int"), "id").selectExpr(
        "id AS query_id", "code AS query", "code.bits", "8 AS width", "8 AS segments", "far"
    )
    flips = spark.createDataFrame([(8, 1 << b) for b in range(8)], "width int, flip long")
    got = defaultdict(set)
    for r in probes(queries, flips, radius=1).collect():
        got[r.query_id].add(r.segment)
    assert got == {0: {0}, 1: {0, 1, 2}, 2: set(range(8))}
