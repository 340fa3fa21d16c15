"""Remove text that repeats anywhere, by bucket-pointer refinement of suffixes.

Suffixes belong together as far as they agree on their first ``LENGTH``
bytes.  Buckets of short strings are refined by the buckets of later
offsets: two strings of 200 bytes are equal if those of 100 bytes at their
start and 100 bytes further on are, which are equal if their halves are, and
so on.  Buckets are named by 64-bit hashes, so tasks agree on them without a
common sort, and a refined name is reused for the next refinement.

Sorting every suffix of a corpus is not needed to find the repeated ones:

1. In each window of 200 bytes the 100-byte string with the smallest bucket
   name is its anchor.  Equal windows have equal anchors, so windows whose
   anchor occurs once are unique.  About one position in fifty is an anchor.
2. Neighbouring windows with one anchor form a stretch.  If a whole stretch
   recurs, all its windows do.
3. Only stretches that share an anchor but differ, at the edges of repeated
   text, have their windows sorted by the two 100-byte buckets.

Tasks do not send on what they already know to be repeated, so a passage or
a text that very many documents share burdens no single task.

Edge cases: a null text is empty; texts of fewer than 200 bytes repeat
nothing; texts are compared as UTF-8 bytes, and a removed stretch may end
inside a character, whose other bytes the remaining text then lacks too;
repeated rows are copies and are removed as such.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.shingles import mixed, running_hash, span_hashes, text_bytes
from deedflow.llm.tokens import slices
from deedflow.session import bounded_broadcast, materialize

LENGTH = 200
HALF, SHORTEST = LENGTH // 2, LENGTH // 8
#: Names a task remembers to tell repeated strings from new ones.
REMEMBERED = 1 << 19
#: Bytes of text looked at together; each takes some hundred bytes of memory.
SLICE_BYTES = 1 << 20
_PLACE = np.uint64((1 << 31) - 1)


def refined(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Bucket names of strings longer by ``offset``, from the names at each
    position and ``offset`` bytes later."""
    return mixed(buckets[:-offset] * np.uint64(3) + buckets[offset:])


def half_buckets(sums: np.ndarray) -> np.ndarray:
    """Bucket name of the 100-byte string at each position."""
    starts = np.arange(max(0, len(sums) - SHORTEST))
    buckets, size = span_hashes(sums, starts, starts + SHORTEST), SHORTEST
    while size < HALF and len(buckets) > size:
        buckets, size = refined(buckets, size), 2 * size
    return buckets if size == HALF else buckets[:0]


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor name and content
    name of every stretch."""
    sums = running_hash(data, exact=True)
    buckets, span = half_buckets(sums), HALF + 1
    lengths = np.diff(bounds)
    if not (lengths >= LENGTH).any():
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    # Smallest name in each run of ``span`` positions, the first if equal.
    names = np.full(-(-len(buckets) // span) * span, np.uint64(2**64 - 1))
    names[: len(buckets)] = buckets & ~_PLACE | np.arange(len(buckets), dtype=np.uint64)
    grid = names.reshape(-1, span)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(grid, axis=1).ravel()
    smallest = np.minimum(ahead[: len(buckets) - HALF], behind[HALF : len(buckets)]) & _PLACE
    long_ = lengths >= LENGTH
    inside = np.zeros(len(data) + 1, np.int8)
    inside[bounds[:-1][long_]] += 1
    inside[bounds[1:][long_] - LENGTH + 1] -= 1
    window = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[: len(smallest)])
    anchor = smallest[window].astype(np.int64)
    text = np.searchsorted(bounds, window, side="right") - 1
    new = np.ones(len(window), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(window)))
    start = window[first]
    return text[first], start - bounds[text[first]], count, buckets[anchor[first]], span_hashes(sums, start, start + count - 1 + LENGTH)


class _Met:
    """Tells which names a task has met at least twice before."""

    def __init__(self):
        self.times: dict[int, int] = {}

    def often(self, names: np.ndarray) -> np.ndarray:
        if len(self.times) > REMEMBERED:
            self.times = {}
        times, found = self.times, []
        for name in names.tolist():
            seen = times.get(name, 0)
            found.append(seen > 1)
            if seen < 2:
                times[name] = seen + 1
        return np.array(found, bool)


def _signed(names: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(names).view(np.int64))


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, contents = _Met(), _Met()
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            ids = part.column("text_id").to_numpy()
            data, bounds = text_bytes(part.column("text"))
            lengths = np.diff(bounds)
            whole = np.flatnonzero((lengths >= LENGTH) & ~texts.often(ids))
            text, start, count, anchor, content = stretches(data, bounds)
            fresh = np.isin(text, whole)
            text, start, count, anchor, content = (x[fresh] for x in (text, start, count, anchor, content))
            known = contents.often(content)
            # A whole text is a stretch too, named by its id: that finds copies.
            own = ids.view(np.uint64)
            key = np.concatenate([np.where(known, own[text], anchor), mixed(own[whole])])
            yield pa.record_batch(
                [_signed(key), _signed(np.concatenate([content, own[whole]])), pa.array(np.concatenate([ids[text], ids[whole]])),
                 pa.array(np.concatenate([start, np.zeros(len(whole), np.int64)])),
                 pa.array(np.concatenate([count, lengths[whole] - LENGTH + 1])),
                 pa.array(np.concatenate([known, np.zeros(len(whole), bool)]))],
                names=["key", "content", "text_id", "start", "windows", "known"],
            )


def _find_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts, names = _Met(), _Met()
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            ids = part.column("text_id").to_numpy()
            data, bounds = text_bytes(part.column("text"))
            buckets = half_buckets(running_hash(data, exact=True))
            often = texts.often(ids)
            edges = part.column("edges")
            text = np.repeat(np.arange(len(ids)), np.diff(edges.offsets.to_numpy()))
            start = edges.flatten().field("start").to_numpy()
            count = edges.flatten().field("windows").to_numpy()
            keep = ~often[text]
            text, start, count = text[keep], start[keep], count[keep]
            place = np.repeat(start - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            text = np.repeat(text, count)
            at = place + bounds[text]
            first, later = buckets[at], buckets[at + HALF]
            whole = mixed(first * np.uint64(3) + later)
            known = names.often(whole)
            own = ids.view(np.uint64)[text]
            yield pa.record_batch(
                [_signed(np.where(known, own, whole)), pa.array(ids[text]), pa.array(place.astype(np.int32)), pa.array(known)],
                names=["bucket", "text_id", "start", "known"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``text_id, spans`` of the texts that hold repeated strings; spans are
    ``start, end`` in bytes, in order, with a gap between any two."""
    texts = docs.select(text_id(), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.mapInArrow(
        _find_stretches, "key long, content long, text_id long, start long, windows long, known boolean"
    )
    recurs = F.expr("known or count(*) over (partition by key, content) > 1").alias("recurs")
    judged = materialize(
        found.select("*", recurs, F.expr("count(*) over (partition by key)").alias("n"),
                     F.expr("count(*) over (partition by key, content)").alias("same"),
                     F.expr("row_number() over (partition by key, content order by text_id, start)").alias("place"))
        .where("recurs or n > 1")
        .select("text_id", "start", "windows", "recurs",
                # Windows to compare: those of a stretch that shares its
                # anchor with others; equal stretches send one of them.
                F.expr("not known and n > same and place = 1").alias("compare")),
        "stretches",
    )
    edges = judged.where("compare").groupBy(F.col("text_id").alias("e_text_id")).agg(
        F.collect_set(F.struct("start", "windows")).alias("edges")
    )
    windows = (
        texts.join(bounded_broadcast(edges), F.col("text_id") == F.col("e_text_id")).select("text_id", "text", "edges")
        .mapInArrow(_find_windows, "bucket long, text_id long, start int, known boolean")
        .withColumn("recurs", F.expr("known or count(*) over (partition by bucket) > 1"))
        .where("recurs").select("text_id", "start", F.lit(1).alias("windows"))
    )
    spans = judged.where("recurs").select("text_id", F.col("start").cast("int"), F.col("windows").cast("int")).unionByName(windows)
    return spans.groupBy("text_id").agg(F.collect_list(F.struct("start", "windows")).alias("spans")).mapInArrow(
        _merge, "text_id long, spans array<struct<start:int,end:int>>"
    )


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Make spans of one text that touch or overlap one."""
    for batch in batches:
        spans, ends, starts, stops = batch.column("spans"), [0], [], []
        bounds = spans.offsets.to_numpy() - spans.offsets[0].as_py()
        first = spans.flatten().field("start").to_numpy()
        last = first + spans.flatten().field("windows").to_numpy() - 1 + LENGTH
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            order = np.argsort(first[a:b], kind="stable")
            start, stop = first[a:b][order], np.maximum.accumulate(last[a:b][order])
            new = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
            starts.append(start[new])
            stops.append(stop[np.append(new[1:], len(stop)) - 1])
            ends.append(ends[-1] + len(new))
        merged = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, stops)], names=["start", "end"])
        yield pa.record_batch([batch.column("text_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), merged)], names=["text_id", "spans"])


def text_id() -> Column:
    """Equal texts have equal ids; a null text counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_id")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the remaining text), ``n_bytes``,
    ``n_removed``, ``n_spans`` and ``kept_sha256`` (of the remaining bytes);
    columns of these names in the input are replaced."""
    made = ["kept", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    carried = [c for c in docs.columns if c not in made]
    spans = bounded_broadcast(repeated_spans(docs).withColumnRenamed("text_id", "_text_id").withColumnRenamed("spans", "_spans"))
    joined = docs.select(*carried, text_id().alias("_own_id")).join(spans, F.col("_own_id") == F.col("_text_id"), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                rows = []
                for text, spans in zip(part.column("text").to_pylist(), part.column("_spans").to_pylist()):
                    data, at, kept, gone = (text or "").encode(), 0, [], [(s["start"], s["end"]) for s in spans or []]
                    for start, end in gone:
                        kept.append(data[at:start])
                        at = end
                    kept = b"".join([*kept, data[at:]])
                    rows.append((kept.decode(errors="ignore"), len(data), len(data) - len(kept), len(gone), hashlib.sha256(kept).hexdigest()))
                values = list(zip(*rows)) or [()] * 5
                types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
                yield pa.record_batch(
                    [*[part.column(c) for c in carried], *[pa.array(v, t) for v, t in zip(values, types)]],
                    names=[*carried, *made],
                )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carried).schema)
    return joined.select(*carried, "_spans").mapInArrow(
        cut, f"{schema}, kept string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
