"""Tokenising, packing and token files against the tokenizers library."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from deedflow.llm.jobs import tokenizer_file
from deedflow.llm.packing import pack_pieces, place_by_squares, tokenized_pieces
from deedflow.llm.token_files import decode_block, encode_block, read_token_files, write_token_files
from deedflow.llm.tokens import encoder
from deedflow.session import scratch_path
from tests.llm.rows import SCHEMA, documents


def whole_ids(name: str, text: str | None, end_id: int) -> np.ndarray:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], dtype="<u4")


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best fit needs, longest piece first."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        room = [g for g in gaps if g >= length]
        if room:
            gaps.remove(min(room))
        gaps.append((min(room) if room else capacity) - length)
    return len(gaps)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_whole_text_ids(name):
    words = encoder(tokenizer_file(name))
    # Made-up texts with white space, marks and letters that split oddly.
    odd = [" a", "a ", "\n", "\na\n", "a  b", "a\t\tb c", "it's, we'll. I'M", "3.5, 4.", "é, a. \u0301b", "x\u2009y\u3000 z", "a\x85b", "İ, ŉ. ß.",
           " a\tb", "a\n\nb\tc", "a\n\nb\u00a0c", "a\tb \t c"]
    for text in odd + [t or "" for _, t, *_ in documents()]:
        assert words.ids(text) == words.encode(text), text


def test_blocks_decode_to_what_was_encoded():
    draw = np.random.default_rng(1)
    for n in (1, 2, 59, 60, 61, 5000, 40_000):
        for top in (1, 2, 50_257, 2**31, 2**60, 2**63):
            ids = draw.integers(0, top, n, dtype=np.uint64)
            ids[draw.random(n) < 0.01] = np.uint64(2**64 - 1)
            assert (decode_block(*encode_block(ids), n) == ids).all()


def test_token_files_hold_all_documents_in_order(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    path = scratch_path(spark, "token-files")
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 2, path)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    expected = [(i, whole_ids("byte_bpe_50k.json", t, 2)) for i, t, *_ in documents()]
    key = lambda r: (r[0] is not None, r[0] or 0, *r[1:])
    assert sorted(((r.doc_id, r.n_tokens, r.ids_crc32) for r in rows), key=key) == sorted(
        ((i, len(x), zlib.crc32(x)) for i, x in expected), key=key
    )
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    assert [r.doc_id is not None and r.doc_id for r in rows] == sorted(r.doc_id is not None and r.doc_id for r in rows)


def test_pieces_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    pieces = tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), 0, 256)
    packed = pack_pieces(pieces.withColumn("offset", F.lit("clash")), 256).collect()
    expected = []
    for i, t, *_ in documents():
        ids = whole_ids("word_bpe_49k.json", t, 0).tolist()
        expected += [(i, at // 256, at, ids[at : at + 256]) for at in range(0, len(ids), 256)]
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.piece, r.start, r.ids)) for r in packed)
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= best_fit([r.length for r in packed], 256)


def test_sum_of_squares_wastes_next_to_nothing():
    lengths = np.random.default_rng(3).integers(1, 2049, 4000)
    sequence, offset = place_by_squares(lengths, 2048)
    assert np.bincount(sequence, weights=lengths).max() <= 2048 and (offset + lengths <= 2048).all()
    assert sequence.max() + 1 <= 1.005 * lengths.sum() / 2048 + 1


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert pack_pieces(tokenized_pieces(docs, tokenizer_file("word_bpe_49k.json"), 0, 256), 256).count() == 0
    path = scratch_path(spark, "token-files")
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), 2, path)
    assert read_token_files(spark, path).count() == 0
