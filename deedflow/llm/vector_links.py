"""Link near-duplicate vectors with a product-quantised inverted index.

Vectors are scaled to length one.  Each lies in the inverted list of its
nearest coarse centroid, and its residual is coded by one codeword per
subspace.  A vector probes its own list and every list in which a linked
vector can reasonably lie: moving by the link distance changes how near two
centroids are by a spread that depends on how much vectors vary along the line
between them, and lists within ``CERTAINTY`` spreads are probed, but none that
no linked vector can reach.  Links are missed where linked vectors differ along
one line in which the others hardly vary.  In a list, distances to the coded members come from lookup tables;
a member whose coded distance, less its own coding error, is beyond the link
distance is no candidate.  Candidates are compared by exact cosine in double
precision, so no link is invented.

Centroids and codewords are fitted on at most ``SAMPLE`` vectors; every
vector is indexed.  Equal vectors are one member that counts for all.  Long
lists are compared in blocks; a block reports the number of links per vector
and enough links to connect what is connected, not all pairs.

Vectors of each length have an index of their own and link only with each
other.

Edge cases: vectors that are null, empty or zero or that hold null or
non-finite components link with nothing; a vector without an id takes part
but names no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.llm.components import connected_components
from deedflow.session import materialize

SAMPLE, LIST_MEMBERS, MOST_LISTS = 20_000, 100, 1_000
SUBSPACES, CODEWORDS = 8, 64
CERTAINTY = 3
BLOCK_MEMBERS, BLOCK_QUERIES = 1_024, 4_096


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each centre."""
    return np.maximum(0, (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1))


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.random.default_rng(7).choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        own = nearest(points, centres).argmin(axis=1)
        order = np.argsort(own, kind="stable")
        held, first = np.unique(own[order], return_index=True)
        centres[held] = np.add.reduceat(points[order], first) / np.diff(np.append(first, len(own)))[:, None]
    return centres


class Index:
    """Coarse centroids and subspace codewords."""

    def __init__(self, sample: np.ndarray, n: int, cosine: float):
        self.reach = np.sqrt(2 - 2 * cosine)
        self.coarse = k_means(sample, int(np.clip(n // LIST_MEMBERS, 1, min(MOST_LISTS, max(1, len(sample) // 10)))))
        own = nearest(sample, self.coarse).argmin(axis=1)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        residuals = sample - self.coarse[own]
        self.words = [k_means(residuals[:, part], CODEWORDS) for part in self.parts]
        # Linked vectors differ like the vectors of a list, or evenly in all directions.
        variances, axes = np.linalg.eigh(residuals.T @ residuals / max((residuals**2).sum(), 1e-300))
        varied = self.coarse @ (axes * np.sqrt(np.maximum(variances, 0)))
        between = nearest(self.coarse, self.coarse)
        spread = np.sqrt(np.maximum(nearest(varied, varied), between / sample.shape[1]))
        self.margins = 2 * self.reach * np.minimum(CERTAINTY * spread, np.sqrt(between))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and coding error of each point."""
        own = nearest(points, self.coarse).argmin(axis=1)
        residuals = points - self.coarse[own]
        apart = [nearest(residuals[:, part], words) for part, words in zip(self.parts, self.words)]
        codes = np.stack([a.argmin(axis=1) for a in apart], axis=1).astype(np.uint8)
        return own, codes, np.sqrt(sum(a.min(axis=1) for a in apart))

    def probes(self, points: np.ndarray) -> np.ndarray:
        """Which lists each point looks into."""
        apart = nearest(points, self.coarse)
        return apart - apart.min(axis=1)[:, None] <= self.margins[apart.argmin(axis=1)] + 1e-9

    def candidates(self, queries: np.ndarray, own: int, codes: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Which coded members of a list may be linked with each query."""
        residuals, apart = queries - self.coarse[own], 0.0
        for part, words, code in zip(self.parts, self.words, codes.T):
            apart = apart + nearest(residuals[:, part], words)[:, code]
        return np.sqrt(apart) <= self.reach + error + 1e-6


def unit_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of length one, and which rows have one."""
    rows = np.zeros((len(column), size))
    lengths = np.asarray(pc.fill_null(pc.list_value_length(column), 0))
    fits = lengths == size
    flat = column.filter(pa.array(fits)).flatten().cast(pa.float64())
    rows[fits] = flat.to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = fits & np.isfinite(rows).all(axis=1)
    rows[~usable] = 0
    largest = np.abs(rows).max(axis=1, initial=0)
    usable &= largest > 0
    rows[usable] /= largest[usable, None]
    rows[usable] /= np.linalg.norm(rows[usable], axis=1)[:, None]
    return rows, usable


def spanning_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Links between rows ``a`` and columns ``b`` that connect all that
    ``linked`` connects."""
    group, found = np.arange(linked.shape[1]), []
    for row in np.flatnonzero(linked.any(axis=1)).tolist():
        at = np.flatnonzero(linked[row])
        met, first = np.unique(group[at], return_index=True)
        found += [(int(a[row]), int(b[i])) for i in at[first]]
        if len(met) > 1:
            group[np.isin(group, met)] = met[0]
    return found


def distinct_vector_links(nodes: DataFrame, n: int, size: int, cosine: float) -> DataFrame:
    """Links between the ``n`` different vectors ``node, embedding, copies`` of
    ``size`` components: rows ``a, n`` count the copies that ``a`` links with,
    rows ``a, b`` connect all that is connected."""
    drawn = nodes.orderBy("node").limit(SAMPLE).select("embedding").toArrow().column("embedding").combine_chunks()
    sample, usable = unit_vectors(drawn, size)
    index = nodes.sparkSession.sparkContext.broadcast(Index(sample[usable], n, cosine))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, usable = unit_vectors(batch.column("embedding"), size)
            points = points[usable]
            if not len(points):
                continue
            own, codes, error = index.value.encode(points)
            row, probed = np.nonzero(index.value.probes(points))
            ends = np.searchsorted(row, np.arange(len(points) + 1)).astype(np.int32)
            kept = batch.filter(pa.array(usable))
            yield pa.record_batch(
                [kept.column("node"), kept.column("copies"), pa.FixedSizeListArray.from_arrays(pa.array(points.ravel()), size).cast(pa.list_(pa.float64())),
                 pa.array(own.astype(np.int32)), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(probed.astype(np.int32)))],
                names=["node", "copies", "point", "list", "codes", "error", "probes"],
            )

    placed = materialize(
        nodes.mapInArrow(place, "node long, copies long, point array<double>, list int, codes binary, error double, probes array<int>"),
        "indexed-vectors",
    )
    # Blocks per list, at most one row per coarse centroid.
    members = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_MEMBERS).cast("int").alias("m_blocks"))
    asking = placed.select(F.explode("probes").alias("list")).groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("q_blocks"))
    blocks = F.broadcast(materialize(members.join(asking, "list"), "list-blocks"))
    nothing = F.lit(None)
    held = placed.join(blocks, "list").select(
        "list", F.pmod(F.xxhash64("node"), F.col("m_blocks")).cast("int").alias("m"), F.explode(F.sequence(F.lit(0), F.col("q_blocks") - 1)).alias("q"),
        "node", "copies", "point", "codes", "error",
    )
    asked = placed.select("node", "point", F.explode("probes").alias("list")).join(blocks, "list").select(
        "list", F.explode(F.sequence(F.lit(0), F.col("m_blocks") - 1)).alias("m"), F.pmod(F.xxhash64("node"), F.col("q_blocks")).cast("int").alias("q"),
        "node", nothing.cast("long").alias("copies"), "point", nothing.cast("binary").alias("codes"), nothing.cast("double").alias("error"),
    )

    def compare(group: pa.Table) -> pa.Table:
        member = pc.is_valid(group.column("copies"))
        mine, theirs = group.filter(member), group.filter(pc.invert(member))
        a, b = theirs.column("node").to_numpy(), mine.column("node").to_numpy()
        codes = np.frombuffer(b"".join(mine.column("codes").to_pylist()), np.uint8).reshape(len(b), -1)
        copies, error = mine.column("copies").to_numpy(), mine.column("error").to_numpy()
        asking, held = (pc.list_flatten(t.column("point")).to_numpy().reshape(-1, size) for t in (theirs, mine))
        linked = index.value.candidates(asking, group.column("list")[0].as_py(), codes, error)
        rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
        linked = linked[np.ix_(rows, columns)]
        linked &= asking[rows] @ held[columns].T >= cosine
        linked &= a[rows][:, None] != b[columns]
        n = linked @ copies[columns]
        links = spanning_links(linked, a[rows], b[columns])
        return pa.table({
            "a": pa.array(np.concatenate([a[rows][n > 0], np.array([x for x, _ in links], np.int64)])),
            "b": pa.array([None] * int((n > 0).sum()) + [y for _, y in links], pa.int64()),
            "n": pa.array(np.concatenate([n[n > 0], np.zeros(len(links), np.int64)])),
        })

    return materialize(
        held.unionByName(asked).groupBy("list", "m", "q").applyInArrow(compare, "a long, b long, n long"), "vector-links"
    )


def link_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id,
    embedding``: the number of other vectors at ``cosine`` or more, and the
    smallest id reachable over such links."""
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")
    ).withColumn("node", F.xxhash64(F.size("embedding"), "embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nodes = materialize(
        vectors.where(finite & F.exists("embedding", lambda x: x != 0))
        .groupBy("node").agg(F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies")),
        "distinct-vectors",
    )
    # One index per length: tables hold the vectors of one or a few models.
    lengths = nodes.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").collect()
    compared = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for length in lengths:
        same = nodes.where(F.size("embedding") == length.size)
        compared = compared.unionByName(distinct_vector_links(same, length.n, length.size, cosine))
    counts = compared.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    joined = connected_components(compared.where("b is not null").select("a", "b"))
    found = (
        nodes.select("node", "copies").join(counts, "node", "left").join(joined, "node", "left")
        .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    rows = materialize(vectors.select("vec_id", "node").join(found, "node", "left"), "vector-rows")
    smallest = rows.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(smallest, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
