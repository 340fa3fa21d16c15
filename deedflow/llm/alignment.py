"""Align the tokens that two tokenizers make of the same texts.

A byte-level tokenizer (``tokenizers``) and a piece model (``sentencepiece``)
cut a text at different places.  Where tokens of both end at the same byte,
the tokens between two such places form a group; tokens whose bytes share a
group are linked.  How many documents link an id of one vocabulary to an id
of the other tells which tokens stand for each other, for instance to move a
model to another tokenizer.

Coarse cuts come from the libraries: character offsets of the one, byte spans
of the other.  A token that ends inside a character (half of a multibyte
letter, a byte-fallback piece) is placed by its own decoded bytes.

Neither tokenizer merges across the start of white space, so each distinct
word, with the white space before it, is aligned once per worker and
remembered.  Documents are handled in blocks of some megabytes; how often two
ids are linked is counted per block first, and the corpus-wide counts come
back to each block, never to all documents at once.

Edge cases: both tokenizers see the text after one space, which the piece
model adds itself.  A null or empty text, and one that either tokenizer does
not give back byte for byte, has no tokens.  Repeated rows are separate
documents; an empty table gives no rows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.tokens import slices
from deedflow.session import materialize

#: Words kept per generation of a worker's memory; two generations are held.
REMEMBERED_WORDS = 200_000
#: New words that are encoded as one text.
ENCODED_AT_ONCE = 500

_WORDS = re.compile(r"\s+\S*")
# Python counts these as white space, the tokenizers do not.
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_PIECE_SPACE = "▁"
_SIGNS = str.maketrans(",|;", "   ")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>\Z")

DOCUMENT_FIELDS = "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, words array<int>, times array<int>"
BLOCK_FIELDS = "word_ends array<int>, word_links array<int>, links array<long>, link_docs array<int>"


def byte_level_alphabet() -> dict[str, int]:
    """Character to byte, as byte-level vocabularies write them: printable
    Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i] .. starts[i] + sizes[i]`` of all ``i`` in a row."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Aligner:
    """Aligns texts by distinct words, which it remembers."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.bytes_model = Tokenizer.from_file(byte_tokenizer)
        self.bytes_model.encode_special_tokens = True  # their strings in a text are ordinary text
        alphabet = byte_level_alphabet()
        self.a_bytes = {i: bytes(alphabet[c] for c in t) for t, i in self.bytes_model.get_vocab(False).items() if all(c in alphabet for c in t)}
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        self.b_bytes = []
        for i in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(i)
            self.b_bytes.append(bytes([int(_BYTE_PIECE.match(piece)[1], 16)]) if self.pieces.is_byte(i) else piece.replace(_PIECE_SPACE, " ").encode())
        self.a_sizes = np.array([len(self.a_bytes.get(i, b"")) for i in range(max(self.a_bytes) + 1)])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(len(self.b_bytes))])
        # Ids as text with what follows them: another id of the group, or its end.
        self.a_text = [np.array([f"{i}{sign}" for i in range(len(self.a_sizes))], object) for sign in ",|"]
        self.b_text = [np.array([f"{i}{sign}" for i in range(len(self.b_sizes))], object) for sign in ",;"]
        # Words can be encoded one by one only if no piece reaches over a space.
        self.by_word = not any(_PIECE_SPACE in self.pieces.id_to_piece(i).lstrip(_PIECE_SPACE) for i in range(len(self.b_bytes)))
        self.known: dict[str, str | None] = {}
        self.older: dict[str, str | None] = {}

    def words(self, text: str) -> list[str]:
        """``text`` after one space, cut before white space."""
        if self.by_word and not _SEPARATORS.search(text):
            return _WORDS.findall(" " + text)
        return [" " + text]

    def align(self, words: list[str]) -> list[str | None]:
        """What :meth:`look_up` returns of each word.

        The words, which start with white space and do not end with it unless
        there is only one, are encoded as one text behind a word that goes."""
        text = " a" + "".join(words)
        data = text.encode()
        encoding, pieces = self.bytes_model.encode(text, add_special_tokens=False), self.pieces.encode(text[1:], return_type="proto").pieces
        a, b = encoding.ids, [p.id for p in pieces]
        same = b"".join([self.a_bytes.get(i, b"") for i in a]) == b"".join([self.b_bytes[i] for i in b]) == data
        ids_a, ids_b = np.array(a), np.array(b)
        # Coarse cuts: where the libraries say that a token ends.  A token that
        # ends inside a character ends where its decoded bytes do.
        spans = np.array(encoding.offsets)
        byte_at = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
        inside = np.append(spans[1:, 0] < spans[:-1, 1], False)
        ends_a = np.where(inside, np.cumsum(self.a_sizes[ids_a]), byte_at[spans[:, 1]])
        ends_b = np.where(self.is_byte[ids_b], np.cumsum(self.b_sizes[ids_b]), np.array([p.end for p in pieces]) + 1)
        # Groups lie between the places where tokens of both sides end.
        cuts = np.intersect1d(ends_a, ends_b)
        word_ends = np.cumsum([2, *[len(w.encode()) for w in words]])
        if not same or not np.isin(word_ends, cuts).all():
            half = len(words) // 2
            return self.align(words[:half]) + self.align(words[half:]) if half else [None]
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        first_b = np.cumsum(in_b) - in_b
        signed = np.empty(len(ids_a) + len(ids_b), object)
        last_a, last_b = np.append(np.diff(group_a), 1) > 0, np.append(np.diff(group_b), 1) > 0
        signed[np.arange(len(ids_a)) + first_b[group_a]] = np.where(last_a, self.a_text[1][ids_a], self.a_text[0][ids_a])
        signed[np.arange(len(ids_b)) + np.cumsum(in_a)[group_b]] = np.where(last_b, self.b_text[1][ids_b], self.b_text[0][ids_b])
        signed = signed.tolist()
        at = sum(np.searchsorted(x, word_ends, "right") for x in (ends_a, ends_b)).tolist()
        return ["".join(signed[lo:hi])[:-1] for lo, hi in zip(at, at[1:])]

    def look_up(self, words: list[str]) -> dict[str, str | None]:
        """Each word's groups as text, from which :func:`_links` tells the
        rest; what is not known yet is aligned, and remembered if short."""
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        found, new = {}, []
        for word in words:
            if word in self.known:
                found[word] = self.known[word]
            elif word in self.older:
                found[word] = self.known[word] = self.older[word]
            else:
                new.append(word)
        blank = [w for w in new if w[-1].isspace()]
        new = [w for w in new if not w[-1].isspace()]
        for part in [*[[w] for w in blank], *[new[lo : lo + ENCODED_AT_ONCE] for lo in range(0, len(new), ENCODED_AT_ONCE)]]:
            for word, entry in zip(part, self.align(part)):
                found[word] = entry
                if len(word) <= 64:
                    self.known[word] = entry
        return found


_LOADED: dict[tuple[str, str], Aligner] = {}


def aligner(byte_tokenizer: str, piece_model: str) -> Aligner:
    """The worker's aligner for two tokenizer files, loaded once."""
    if (byte_tokenizer, piece_model) not in _LOADED:
        _LOADED[byte_tokenizer, piece_model] = Aligner(byte_tokenizer, piece_model)
    return _LOADED[byte_tokenizer, piece_model]


def _links(groups: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side, groups and links each text of groups
    holds, one row for each, and the links of all of them in a row."""
    text = "".join([g + ";" if g else "" for g in groups])
    data = np.frombuffer(text.encode(), np.uint8)
    ids = np.fromstring(text.translate(_SIGNS), np.int64, sep=" ") if text else np.zeros(0, np.int64)
    signs = np.flatnonzero(data > ord("9")) if text else np.zeros(0, int)  # the ends of a group's two sides
    ends = np.cumsum((data < ord("0")) | (data > ord("9")))[signs]
    in_a, in_b = np.diff(ends, prepend=0)[::2], np.diff(ends)[::2]
    of_token = np.repeat(np.arange(len(in_a)), in_a)
    first_a, first_b = ends[::2] - in_a, ends[::2]
    links = np.repeat(ids[_ranges(first_a, in_a)] << 32, in_b[of_token]) | ids[_ranges(first_b[of_token], in_b[of_token])]
    upto = np.searchsorted(signs[1::2], np.cumsum([0, *[len(g) + 1 if g else 0 for g in groups]]))
    sums = np.cumsum(np.stack([in_a, in_b, np.ones_like(in_a), in_a * in_b], 1), axis=0)
    return np.diff(np.concatenate([np.zeros((1, 4), np.int64), sums])[upto], axis=0), links


class _Numbers(dict):
    """Gives each new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


def _block(own: Aligner, number: int, ids: list, texts: list[str | None]) -> dict[str, list]:
    """A row for each document of a block, and one for the block itself."""
    numbers = _Numbers()
    in_order = [np.fromiter(map(numbers.__getitem__, own.words(t) if t else ()), np.int32) for t in texts]
    found = own.look_up(list(numbers))
    broken = np.array([found[w] is None for w in numbers], bool)
    # A word alone may merge with the space that the piece model adds; texts
    # with such words, and those that really do not come back, are aligned whole.
    whole = [i for i, order in enumerate(in_order) if broken[order].any()]
    for i in whole:
        in_order[i] = np.array([numbers[" " + texts[i]]], np.int32)
    found |= own.look_up(list(dict.fromkeys(" " + texts[i] for i in whole)))
    known = [found[w] for w in numbers]
    broken = np.array([k is None for k in known], bool)
    sizes, linked = _links(known)
    n_links = sizes[:, 3]
    starts = np.cumsum(n_links) - n_links
    links, word_links = np.unique(linked, return_inverse=True)
    rows = {f: [] for f in ("n_a", "n_b", "n_groups", "n_links", "groups", "words", "times")}
    pairs = []
    for i, order in enumerate(in_order):
        if broken[order].any():
            order = order[:0]
        distinct, times = np.unique(order, return_counts=True)
        for field, total in zip(("n_a", "n_b", "n_groups", "n_links"), times @ sizes[distinct]):
            rows[field].append(int(total))
        rows["groups"].append(";".join([known[w] for w in order.tolist()]))
        rows["words"].append(distinct.astype(np.int32))
        rows["times"].append(times.astype(np.int32))
        pairs.append(np.unique(word_links[_ranges(starts[distinct], n_links[distinct])]))
    link_docs = np.bincount(np.concatenate(pairs), minlength=len(links)) if pairs else np.zeros(0, int)
    none, n = [None], len(ids)
    return {
        "block": [number] * (n + 1), "doc_id": [*ids, None], **{f: v + none for f, v in rows.items()},
        "word_ends": none * n + [np.cumsum(n_links).astype(np.int32)], "word_links": none * n + [word_links.astype(np.int32)],
        "links": none * n + [links], "link_docs": none * n + [link_docs.astype(np.int32)],
    }


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Aligned tokens of every text of ``docs`` (``doc_id, text``).

    A document's row holds the numbers of its tokens, groups and links, and
    ``groups`` itself: ids of both sides, like ``a1,a2|b1;a3|b2,b3``.  Every
    block of documents has one more row, without ``groups``, with what
    :func:`link_statistics` needs."""
    fields = [x.split(" ")[0] for x in (DOCUMENT_FIELDS + ", " + BLOCK_FIELDS).split(", ")]
    lists = {"words", "times", "word_ends", "word_links", "link_docs"}
    types = {f: pa.list_(pa.int32()) if f in lists else pa.int64() for f in fields} | {"groups": pa.string(), "links": pa.list_(pa.int64())}
    schema = pa.schema(types)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(byte_tokenizer, piece_model), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                # No name holds a block's lists while the next block is made.
                yield pa.record_batch(_block(own, number, part.column("doc_id").to_pylist(), part.column("text").to_pylist()), schema)
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, f"{DOCUMENT_FIELDS}, {BLOCK_FIELDS}")


def _sums_of_block(found: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Per document: links whose count is the best of their first id, and the
    sum of all links' counts."""
    shared = found[found.links.notna()].iloc[0]
    docs = found[found.links.isna()]
    count, best = np.zeros(len(shared.links), np.int64), np.zeros(len(shared.links), np.int64)
    count[counts["at"]], best[counts["at"]] = counts["count"], counts["best"]
    ends = np.concatenate([[0], shared.word_ends]).astype(np.int64)
    by_word = [np.diff(np.concatenate([[0], np.cumsum(x[shared.word_links])])[ends]) for x in (best, count)]
    sums = [[int(times.astype(np.int64) @ x[words]) for words, times in zip(docs.words, docs.times)] for x in by_word]
    kept = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "digest"]
    return docs[kept].assign(n_best=sums[0], count_sum=sums[1])


def link_statistics(aligned: DataFrame) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, digest`` of
    every document of :func:`align_documents`.

    A link's count is the number of documents that hold it, over all of them.
    ``count_sum`` adds the counts of a document's links, repeats included;
    ``n_best`` is how many of them have the highest count of their first
    id.  ``digest`` is the SHA-256 of ``groups``, empty without tokens."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(aligned.withColumn("digest", digest).drop("groups"), "aligned")
    held = stored.where("links is not null").select(
        F.col("block").alias("of_block"), F.posexplode(F.arrays_zip("links", "link_docs")).alias("at", "l")
    ).select("of_block", "at", F.col("l.links").alias("link"), F.col("l.link_docs").alias("docs"))
    counts = materialize(held.groupBy("link").agg(F.sum("docs").alias("count")).withColumn("a", F.shiftright("link", 32)), "link-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    back = held.join(judged, "link").select("of_block", "at", "count", "best")
    return stored.groupBy("block").cogroup(back.groupBy("of_block")).applyInPandas(
        _sums_of_block, "doc_id long, n_a long, n_b long, n_groups long, n_links long, digest string, n_best long, count_sum long"
    )
