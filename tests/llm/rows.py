"""Small made-up texts and tables that the operator tests share."""

from __future__ import annotations

import random

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ter", "ün") for b in ("ra", "sé", "to", "vu") for c in ("", "n", "sh", "lt")]


def prose(seed: int, words: int) -> str:
    """Words drawn at random, with line ends, capitals and commas."""
    draw = random.Random(seed)
    made = []
    for _ in range(words):
        word = draw.choice(WORDS) + draw.choice(WORDS)
        made.append(word.capitalize() if draw.random() < 0.1 else word + draw.choice(["", "", "", ",", "."]))
    return " ".join(w + ("\n" if draw.random() < 0.05 else "") for w in made).replace("\n ", "\n").strip()


def edited(text: str, seed: int, changes: int) -> str:
    """``text`` with some words replaced."""
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def documents() -> list[tuple[int | None, str | None, str, int]]:
    """``doc_id, text, component, _row``: prose, copies, near copies, shared
    passages and odd rows; the last two columns clash with names that
    operators use themselves."""
    base = [prose(i, 40 + 15 * i) for i in range(24)]
    passage = prose(99, 60)
    texts = [*base, base[3], base[3], edited(base[20], 1, 5), edited(base[20], 2, 6), edited(base[22], 3, 60),
             base[5] + "\n" + passage, passage + " " + base[7], "ab" * 400, "x" * 900, "one two", "One Two", "three",
             "", None, "  \n\t ", "tab\tand\x1cseparator, two  spaces\n\nline", "İstanbul. ß, <|endoftext|>"]
    rows = [(i, t, "clash", -i) for i, t in enumerate(texts)]
    return [*rows, rows[4], (None, base[9], "clash", 0), (7, "same id, other text", "clash", 0)]


SCHEMA = "doc_id long, text string, component string, _row long"
