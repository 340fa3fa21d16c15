"""Exact top-k search over binary codes by incremental multi-index hashing.

A vector's code holds the sign of each component.  Codes are cut into
segments and each segment value is indexed.  If every segment of a query has
been probed up to radius ``r``, every code within Hamming distance
``segments * (r + 1) - 1`` has been seen, because a farther-off segment adds
at least ``r + 1``.  The radius grows only for queries whose k-th verified
distance is not yet within that bound, so results are exact.

Once a query has k neighbours, the k-th one's distance limits its search: only
as many segments are probed at the next radius as that distance asks for, and
codes farther off are dropped where they are found.

Vectors that share a code share one index entry, which keeps the k + 1
smallest ids; a code that a large part of all vectors share therefore costs
no more than any other.  Vectors are compared with those of their own length;
all lengths are searched together, each cut into segments that suit its
number of codes.

Edge cases: null, NaN and zero components count as not above zero; vectors
that are null or empty have no code and appear neither as queries nor as
neighbours.  Ties in distance are broken by the smaller id.  A query is not
its own neighbour.  A repeated id counts once, with the smallest of its codes.
A vector with fewer than k others of its length has fewer neighbours.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deedflow.session import materialize

#: Bits of a code that one number holds.
WORD = 32


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, code``: the number of components and one bit per component, set
    where it is above zero."""
    above = F.transform(F.col(vector_col).cast("array<double>"), lambda x: F.coalesce((x > 0) & ~F.isnan(x), F.lit(False)).cast("long"))
    bits = F.size("above")
    words = F.transform(
        F.sequence(F.lit(0), F.floor((bits - 1) / WORD).cast("int")),
        lambda i: F.aggregate(F.slice("above", i * WORD + 1, F.lit(WORD)), F.lit(0).cast("long"), lambda word, bit: word * 2 + bit),
    )
    return (
        vectors.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), above.alias("above"))
        .where(bits > 0).select("id", F.struct(bits.alias("bits"), words.alias("words")).alias("code"))
    )


def segment_values(code: str) -> Column:
    """Array of ``(segment, value)`` structs of a code, ``segments`` of ``width``
    bits each.  Bits beyond the last whole segment of a word are left out, which
    keeps the bound: codes that differ little differ little in the others."""
    per_word = F.floor(WORD / F.col("width")).cast("int")

    def value(i: Column) -> Column:
        word = F.get(F.col(code)["words"], F.floor(i / per_word).cast("int"))
        shifted = F.call_function("shiftrightunsigned", word, i % per_word * F.col("width"))
        return F.struct(i.alias("segment"), shifted.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("width")) - 1).alias("value"))

    return F.transform(F.sequence(F.lit(0), F.col("segments") - 1), value)


def hamming(a: str, b: str) -> Column:
    """Number of bits in which two codes of one length differ."""
    apart = F.zip_with(F.col(a)["words"], F.col(b)["words"], lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(apart, F.lit(0), lambda total, n: total + n)


def probes(queries: DataFrame, flips: DataFrame, radius: int) -> DataFrame:
    """Segment values that differ from each query's in ``radius`` bits.

    ``far`` is the distance of a query's k-th neighbour so far, null while it
    has fewer.  A code within ``far = segments * radius + a`` that was not seen
    at smaller radii differs by ``radius`` in one of the first ``a + 1``
    segments, as it would be farther off otherwise."""
    needed = F.coalesce(F.col("far") - F.col("segments") * radius + 1, F.col("segments"))
    return (
        queries.select("query_id", "query", "far", "bits", "width", F.explode(F.slice(segment_values("query"), F.lit(1), needed)).alias("s"))
        .join(flips, "width")
        .select("query_id", "query", "far", "bits", "s.segment", F.col("s.value").bitwiseXOR(F.col("flip")).alias("value"))
    )


def top_k_by_hamming(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, neighbour_id, distance`` for each query's ``k``
    nearest codes.  ``codes`` and ``queries`` hold ``id, code``; queries are
    among the codes.

    Segments are about as wide as the number of codes of a length has binary
    digits, so that a segment value names a handful of codes whatever their
    number."""
    by_code = Window.partitionBy("code").orderBy("id")
    # row_number() <= k is applied before the shuffle as well.
    shared = materialize(
        codes.groupBy("id").agg(F.min("code").alias("code")).withColumn("place", F.row_number().over(by_code)).where(F.col("place") <= k + 1)
        .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")),
        "codes",
    )
    n = F.count(F.lit(1))
    # Wider segments name fewer codes, but need more probes for the same bound.
    width = F.when(n < 2**7, 4).when(n < 2**14, 8).when(n < 2**18, 10).when(n < 2**31, 16).otherwise(32)
    whole = F.floor(F.col("bits") / WORD) * F.floor(WORD / F.col("width")) + F.floor(F.col("bits") % WORD / F.col("width"))
    lengths = materialize(
        shared.groupBy(F.col("code.bits").alias("bits")).agg(width.alias("width"), (F.sum(F.size("ids")) - 1).alias("others"))
        .withColumn("segments", F.greatest(F.lit(1), whole).cast("int")),
        "code-lengths",
    )
    widest = lengths.agg(F.max("width")).first()[0] or 0
    index = materialize(
        shared.withColumn("bits", F.col("code.bits")).join(lengths, "bits").select("bits", "code", F.explode(segment_values("code")).alias("s"))
        .select("bits", "s.*", "code"),
        "segments",
    )
    open_ = materialize(
        queries.groupBy(F.col("id").alias("query_id")).agg(F.min("code").alias("query")).withColumn("bits", F.col("query.bits")).join(lengths, "bits")
        .withColumn("far", F.lit(None).cast("int")),
        "queries",
    )
    found = open_.select("query_id", "query", F.col("query").alias("code")).limit(0)
    done = []
    for radius in range(widest + 1):
        flips = open_.sparkSession.createDataFrame(
            [(width, sum(1 << b for b in flipped)) for width in (4, 8, 10, 16, 32) if radius <= width <= widest for flipped in combinations(range(width), radius)],
            "width int, flip long",
        )
        # Probes grow with the radius far beyond what the planner expects of
        # a few queries, so they must not be broadcast.
        seen = (
            probes(open_, flips, radius).hint("merge").join(index, ["bits", "segment", "value"])
            .where(F.col("far").isNull() | (hamming("query", "code") <= F.col("far")))
            .select("query_id", "query", "code")
        )
        nearest = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
        hits = (
            found.unionByName(seen).distinct()
            .join(shared, "code")
            .select("query_id", "query", "code", hamming("query", "code").alias("distance"), F.explode("ids").alias("neighbour_id"))
            .where("neighbour_id != query_id")
            .withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= k)
        )
        hits = materialize(hits, "hits")
        # Complete once no unseen code can be nearer, or none is unseen.
        covered = F.col("segments") * (radius + 1) - 1
        reached = open_.drop("far").join(
            hits.groupBy("query_id").agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("far")), "query_id", "left"
        )
        settled = (
            reached
            .where((F.col("n") == k) & (F.col("far") <= covered) | (F.coalesce("n", F.lit(0)) == F.col("others")) | (F.col("width") <= radius))
            .select("query_id")
        )
        done.append(hits.join(settled, "query_id", "left_semi").select("query_id", "rank", "neighbour_id", "distance"))
        if radius == widest:
            break
        limited = reached.withColumn("far", F.when(F.col("n") == k, F.col("far"))).drop("n")
        open_ = materialize(limited.join(settled, "query_id", "left_anti"), "queries")
        if open_.isEmpty():
            break
        found = hits.select("query_id", "query", "code").distinct().join(open_.select("query_id"), "query_id", "left_semi")
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result
