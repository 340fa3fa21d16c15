"""Pack tokenised documents into training sequences by sum of squares.

Documents become token ids with an end id and are cut only where they exceed
a sequence.  Pieces go, longest first, where the squared counts of open
sequences per remaining gap become smallest; that keeps gaps of every size
available, so nearly all sequences are filled to the last token.  A new
sequence is opened only when no open one has room.

Pieces are packed in groups of some thousands, drawn by a hash: one task
holds one group's lengths, and a group wastes about one sequence at most.

Edge cases: a null or empty text is a document of its end id alone; repeated
rows are separate documents; an empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.tokens import encoder, slices
from deedflow.session import bounded_broadcast, materialize

GROUP_PIECES = 4096


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's ids, cut every
    ``capacity`` tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in slices(batch, "text"):
                coded = [words.ids(t or "") + end for t in part.column("text").to_pylist()]
                sizes = np.array([len(c) // 4 for c in coded], dtype=np.int64)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, sizes[row] - start)
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(coded), dtype="<i4"))
                yield pa.record_batch(
                    [part.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(length), pa.ListArray.from_arrays(pa.array(offsets), ids)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids array<int>"
    )


def place_by_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece."""
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ = np.zeros(capacity + 1)  # open sequences per gap; a full one costs nothing
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    opened = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        here = open_[size:]
        change = open_[: capacity + 1 - size] - here
        change[0] -= 0.5
        change[here == 0] = np.inf
        best = int(change.argmin())
        gap = size + best
        if here[best] > 0:
            sequence[i], offset[i] = waiting[gap].pop(), capacity - gap
            open_[gap] -= 1
        else:
            sequence[i], gap, opened = opened, capacity, opened + 1
        if gap > size:
            waiting[gap - size].append(int(sequence[i]))
            open_[gap - size] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity``) with
    ``sequence_id`` and ``offset``."""
    carried = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = materialize(pieces.select(*carried, F.monotonically_increasing_id().alias("_row")), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        sequence, offset = place_by_squares(group.length.to_numpy(), capacity)
        return pd.DataFrame({"_row": group._row, "sequence_id": group._group * (1 << 32) + sequence, "offset": offset})

    placed = (
        pieces.select("_row", F.col("length").cast("long"), F.pmod(F.xxhash64("_row"), F.lit(groups)).alias("_group"))
        .groupBy("_group")
        .applyInPandas(pack, "_row long, sequence_id long, offset long")
    )
    return pieces.join(bounded_broadcast(placed), "_row").drop("_row")
