"""Personal data: plain patterns against regular expressions, the trained
field on examples it has not seen.  All data in these tests are made up."""

from __future__ import annotations

import random
import re

import pytest

from deedflow.llm.personal_data import (
    base_spans, digits_of, find_personal_data, labelled_table, made_up_examples, mark_texts, passes_luhn, train_field,
)
from tests.llm.rows import SCHEMA, documents, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def matches(text: str) -> list[tuple[str, int, int]]:
    holds = {
        "email": lambda m: True, "ip": lambda m: all(int(p) <= 255 for p in m.split(".")),
        "card": lambda m: 16 <= len(digits_of(m)) <= 19 and passes_luhn(digits_of(m)), "phone": lambda m: 8 <= len(digits_of(m)) <= 15,
    }
    return [(kind, *m.span()) for kind, pattern in PATTERNS.items() for m in re.finditer(pattern, text) if holds[kind](m[0])]


@pytest.fixture(scope="module")
def field(spark):
    return train_field(labelled_table(spark))


def test_base_spans_equal_patterns():
    draw = random.Random(1)
    for _ in range(20_000):
        text = "".join(draw.choices("a1@.+- (2)9\n٣", k=draw.randrange(30)))
        assert base_spans(text) == matches(text), text
    for text in ("4111 1111-11111111 x", "a@b.c@d.e.", "x" * 99 + "@b.co", "1.2.3.4.5.6.7.8", "+1 (555) 010-4477, 12"):
        assert base_spans(text) == matches(text), text


def test_long_runs_take_proportional_time(field):
    for text in ("x" * 100_000, "1" * 100_000, "1." * 50_000, "@" * 100_000, "+1" * 50_000, "a@" * 50_000):
        assert {s[0] for s in mark_texts([text], field)[0]} <= {"ip"}


def test_field_finds_what_it_has_not_seen(field):
    unseen = made_up_examples(400, seed=99)
    right = wrong = missed = 0
    for (_, spans), found in zip(unseen, mark_texts([t for t, _ in unseen], field)):
        got = {s[:3] for s in found}
        right, wrong, missed = right + len(got & set(spans)), wrong + len(got - set(spans)), missed + len(set(spans) - got)
    assert right / (right + wrong) > 0.97 and right / (right + missed) > 0.95


def test_field_adds_to_the_patterns(field):
    text = prose(3, 30) + " jane.roe (at) example (dot) org, (555) 010-4477 " + prose(4, 30) + " 4111.1111.1111.1111."
    assert base_spans(text) == []
    assert [(kind, text[a:b], base) for kind, a, b, base in mark_texts([text], field)[0]] == [
        ("email", "jane.roe (at) example (dot) org", False), ("card", "4111.1111.1111.1111", False), ("phone", "(555) 010-4477", False),
    ]


def test_table_with_odd_rows(spark):
    rows = documents() + [(1000, prose(1, 20_000) + " info@example.org", "clash", 0), (None, "10.0.0.1", "clash", 0)]
    got = find_personal_data(spark.createDataFrame(rows, SCHEMA), labelled_table(spark)).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, s.kind, s.base) for r in got for s in r.spans} == {(1000, "email", True), (None, "ip", True)}
    assert find_personal_data(spark.createDataFrame([], SCHEMA), labelled_table(spark)).count() == 0


def test_without_examples_only_patterns_count(spark):
    nothing = labelled_table(spark).limit(0)
    docs = spark.createDataFrame([(1, "10.0.0.1 (555) 010-4477")], "doc_id long, text string")
    assert [[tuple(s) for s in r.spans] for r in find_personal_data(docs, nothing).collect()] == [[("ip", 0, 8, True)]]
