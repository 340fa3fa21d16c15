"""Token ids of whole texts with the ``tokenizers`` library.

Byte-pair tokenizers cut a text into words before they merge, and never
merge across white space.  So each distinct word is encoded once per worker
and remembered, and a text's ids are its words' ids in a row: the same ids
as encoding the text at once, in a fraction of the time.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept per generation of a worker's memory; two generations are held.
REMEMBERED_WORDS = 500_000
#: Bytes of text turned into ids at a time.
SLICE_BYTES = 4 << 20

# White space followed by a word.  Python also counts the separators
# U+001C to U+001F as white space; texts that hold one are encoded whole.
_PIECES = re.compile(r"\s*\S+|\s+")
_SEPARATORS = re.compile(r"[\x1c-\x1f]")


class _Words(dict):
    """Word, with the white space before it, to its ids as little-endian
    uint32 bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.older: dict = {}
        self.drops_space = self.encode(" a\n") == self.encode("a")
        self.newline = self.encode("\n")

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # A comma or full stop after a letter is a token of its own, but
            # not after a letter whose lower case ends in a combining mark.
            if word[-1] in ",." and word[-2:-1].lower().isalpha():
                ids = self[word[:-1]] + self[word[-1]]
            else:
                ids = self.encode(word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > REMEMBERED_WORDS:
            self.older = dict(self)
            self.clear()
        if _SEPARATORS.search(text):
            return self.encode(text)
        words = text.split()
        if self.drops_space:
            return b"".join(map(self.__getitem__, words))
        if not words or " ".join(words) != text.replace("\n", " "):
            return b"".join(map(self.__getitem__, _PIECES.findall(text)))
        # Only single spaces and line ends part the words.
        found = []
        for line in text.split("\n"):
            found.append(self.newline)
            first, *others = line.split(" ")
            found.append(self[first])
            found += [self[" " + word] for word in others]
        return b"".join(found[1:])


_LOADED: dict[str, _Words] = {}


def encoder(path: str) -> _Words:
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _LOADED:
        _LOADED[path] = _Words(path)
    return _LOADED[path]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose ``column`` holds about ``most`` bytes."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    lo = 0
    while lo < len(sizes):
        done = int(ends[lo - 1]) if lo else 0
        hi = max(lo + 1, int(np.searchsorted(ends, done + most)))
        yield batch.slice(lo, hi - lo)
        lo = hi


def crc32_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, dtype="<u4"))
