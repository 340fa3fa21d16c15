"""Word shingles of whole texts as 64-bit hashes, computed with vector
operations over the bytes of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_ODD = 0x9E3779B97F4A7C15 | 1
_BASE, _INVERSE = 0xD6E8FEB86659FD93, pow(0xD6E8FEB86659FD93, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_LOWER += np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts and the
    last one ends; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word: a run of bytes of one text of which none
    is set in ``apart`` (by default ASCII white space)."""
    n = len(data)
    inside = ~apart[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    own = bounds[:-1][bounds[:-1] < n]
    first[own] = inside[own]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | first[1:]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def running_hash(data: np.ndarray, exact: bool = False) -> np.ndarray:
    """Sums from which :func:`span_hashes` hashes any spans of ``data``;
    unless ``exact``, A-Z count as a-z."""
    values = data + np.uint64(1) if exact else _LOWER[data]
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(_BASE, len(data)), dtype=np.uint64)])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte spans, equal for equal spans wherever they start."""
    return mixed((sums[ends] - sums[starts]) * _power(_INVERSE, len(sums))[starts])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each white-space separated word, and where each text's words
    start and the last one's end."""
    if len(data) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    starts, ends = word_spans(data, bounds)
    return span_hashes(running_hash(data), starts, ends), np.searchsorted(starts, bounds)


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.  A text of fewer than
    ``words`` words has one shingle, all its words; one without words none."""
    hashes, bounds = word_hashes(*text_bytes(column))
    rolled = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        rolled = rolled * np.uint64(_ODD) + hashes[i : i + len(rolled)]
    rolled = mixed(rolled)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            own = np.sort(rolled[a : b - words + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        else:
            value = b - a
            for h in hashes[a:b].tolist():
                value = (value * _ODD + h) % (1 << 64)
            sets.append(mixed(np.array([value] if b > a else [], np.uint64)))
    return sets
