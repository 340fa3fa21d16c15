"""Token ids in files of word-aligned Simple-8b blocks.

A 64-bit word holds a 4-bit selector and as many ids as fit into the other
60 bits at one width.  An id of more than 60 bits is escaped: its word only
announces it and the next word is the id itself.  A block holds whole
documents.  Every 16,384 ids of a block start a new word, whose position the
block lists, so readers can decode any run of ids, and all of them with
vector operations.

The files are Parquet with one row per block, written in ascending document
order: ``part`` numbers the files, ``block`` the rows within a file.

Edge cases: a null or empty text is a document of its end id alone;
documents without an id come first; repeated rows are separate documents;
an empty table gives no blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.llm.tokens import encoder, slices

#: Ids per word and their width in bits, by selector; selector 0 escapes.
PACKINGS = [(1, 60), (2, 30), (3, 20), (4, 15), (5, 12), (6, 10), (7, 8), (8, 7),
            (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1)]
RUN = 1 << 14
BLOCK_SCHEMA = "part int, block int, first long, doc_ids array<long>, lengths array<long>, runs array<int>, words binary"


def encode_run(ids: np.ndarray) -> np.ndarray:
    """One run of unsigned ids as 64-bit words, each packed as full as it
    can be; the last word is filled up with zeros."""
    n = len(ids)
    values = np.concatenate([ids, np.zeros(60, ids.dtype)]).astype(np.uint64)
    selector = (values[:n] >> np.uint64(60) == 0).astype(np.int64)
    for s, (count, width) in enumerate(PACKINGS[1:], start=2):
        fits, joined = values < np.uint64(1 << width), 1
        while joined < count:  # fits[i]: the next ``joined`` ids are narrow enough
            more = min(joined, count - joined)
            fits = fits[: len(fits) - more] & fits[more:]
            joined += more
        if not fits[:n].any():
            break  # a denser packing would need even narrower ids
        selector[fits[:n]] = s
    counts = np.array([1] + [c for c, _ in PACKINGS])
    following = (np.arange(n) + counts[selector]).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.cumsum(chosen == 0) - (chosen == 0)
    words = np.zeros(len(starts) + int((chosen == 0).sum()), np.uint64)
    for s in np.unique(chosen).tolist():
        here, at = place[chosen == s], starts[chosen == s]
        if s == 0:
            words[here + 1] = values[at]
            continue
        count, width = PACKINGS[s - 1]
        word = np.full(len(at), s << 60, np.uint64)
        for i in range(count):
            word |= values[at + i] << np.uint64(i * width)
        words[here] = word
    return words


def decode_run(words: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids of one run."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == 0).tolist():  # an escaped id may itself look like an escape
        raw[i + 1 : i + 2] = not raw[i]
    heads = np.flatnonzero(~raw)
    chosen = selector[heads]
    counts = np.array([1] + [c for c, _ in PACKINGS])[chosen]
    begin = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for s in np.unique(chosen).tolist():
        here, at = heads[chosen == s], begin[chosen == s]
        if s == 0:
            ids[at] = words[here + 1]
            continue
        count, width = PACKINGS[s - 1]
        for i in range(count):
            ids[at + i] = words[here] >> np.uint64(i * width) & np.uint64((1 << width) - 1)
    return ids[:n]


def encode_block(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Word positions at which the runs of a block start, and its words."""
    runs = [encode_run(ids[i : i + RUN]) for i in range(0, len(ids), RUN)]
    starts = np.cumsum([0] + [len(r) for r in runs[:-1]]).tolist()
    return starts, np.concatenate(runs).astype("<u8").tobytes()


def decode_block(runs: list[int], words: bytes, n: int) -> np.ndarray:
    """All ``n`` ids of a block."""
    data = np.frombuffer(words, dtype="<u8").astype(np.uint64)
    ends = [*runs[1:], len(data)]
    return np.concatenate([decode_run(data[a:b], min(RUN, n - i * RUN)) for i, (a, b) in enumerate(zip(runs, ends))])


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write the ids of ``doc_id, text`` to a new folder at ``path``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, block, first = encoder(tokenizer), TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for rows in slices(batch, "text"):
                coded = [words.ids(t or "") + end for t in rows.column("text").to_pylist()]
                ids = np.frombuffer(b"".join(coded), dtype="<u4")
                runs, packed = encode_block(ids)
                lengths = [len(c) // 4 for c in coded]
                yield pa.record_batch(
                    [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                     pa.array([rows.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([lengths], pa.list_(pa.int64())), pa.array([runs], pa.list_(pa.int32())), pa.array([packed])],
                    names=["part", "block", "first", "doc_ids", "lengths", "runs", "words"],
                )
                block, first = block + 1, first + len(ids)

    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, BLOCK_SCHEMA)
        .write.mode("error").parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files:
    the ids of all documents before it, its own number of ids, and their
    unsigned CRC-32 as little-endian unsigned 32-bit integers."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per file; only these totals meet in one place.
    totals = blocks.groupBy("part").agg(F.max(F.col("first") + F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = totals.select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                lengths = np.array(row["lengths"], dtype=np.int64)
                ids = decode_block(row["runs"], row["words"], int(lengths.sum())).astype("<u4")
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                yield pa.record_batch(
                    [pa.array(np.full(len(crcs), row["part"], np.int32)), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["first"] + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    documents = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(before, "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
