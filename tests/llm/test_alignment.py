"""Aligned tokens against encoding whole texts and cutting at shared ends."""

from __future__ import annotations

import hashlib
import sys
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from deedflow.llm.alignment import Aligner, align_documents, byte_level_alphabet, link_statistics
from deedflow.llm.jobs import tokenizer_file
from tests.llm.rows import SCHEMA, documents, prose

FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# Made-up texts: white space of many kinds, letters of several bytes, letters
# and signs that the piece model spells out in bytes, special tokens as text.
ODD = [" a", "a  b\n\n c\t", "\n", "中文字 😀!", "é ﬁ", "<s> </s> <0x0A> <unk>", "a\x1cb, c\x85d", "a b 　c", "x▁y", "▁", "🏴󠁧󠁢 ꙮ\x00z", "a\r\nb"]


def groups_of(text: str | None) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    a_model = Tokenizer.from_file(tokenizer_file(FILES[0]))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[1]))
    a, b = a_model.encode(" " + text, add_special_tokens=False).ids, b_model.encode(text)
    alphabet = byte_level_alphabet()
    a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
        return []
    groups, left, right, i, j = [], 0, 0, 0, 0
    own_a, own_b = [], []
    while i < len(a) or j < len(b):
        if left <= right and i < len(a):
            left, i = left + len(a_bytes[i]), i + 1
            own_a.append(a[i - 1])
        else:
            right, j = right + len(b_bytes[j]), j + 1
            own_b.append(b[j - 1])
        if left == right:
            groups.append((own_a, own_b))
            own_a, own_b = [], []
    return groups


def test_statistics_equal_whole_texts(spark):
    rows = documents() + [(900 + i, t, "clash", 0) for i, t in enumerate(ODD)] + [(990, prose(5, 20_000), "clash", 0)]
    found = link_statistics(align_documents(spark.createDataFrame(rows, SCHEMA).repartition(5), *map(tokenizer_file, FILES)))
    groups = [groups_of(t) for _, t, *_ in rows]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in groups]
    counts = Counter(x for own in links for x in set(own))
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    expected = []
    for (doc_id, *_), own, g in zip(rows, links, groups):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        expected.append((doc_id, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(own), sum(counts[x] == highest[x[0]] for x in own),
                         sum(counts[x] for x in own), hashlib.sha256(text.encode()).hexdigest() if g else ""))
    got = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "digest").collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert sum(not g for g in groups) == 4  # null, empty, and the two with U+2581, which the piece model takes for a space


def test_empty_table(spark):
    assert link_statistics(align_documents(spark.createDataFrame([], SCHEMA), *map(tokenizer_file, FILES))).count() == 0


def test_remembered_words_are_small():
    """A worker remembers hundreds of thousands of words, each in few bytes."""
    def held(entry) -> int:
        return sys.getsizeof(entry) + (sum(map(held, entry)) if isinstance(entry, tuple) else 0)

    own = Aligner(*map(tokenizer_file, FILES))
    own.look_up([f" {word}" for word in set(prose(7, 2_000).split())])
    assert own.known and sum(map(held, own.known.values())) < 150 * len(own.known)
