"""Score texts for toxicity by weak supervision.

1. Word beginnings that mark labelled toxic texts are mined and dealt to
   lexicon voters; pattern voters look at shouting, repeated marks and
   masked words.  Each voter votes "toxic" or abstains.
2. A generative label model explains the votes on all documents by a hidden
   label.  It estimates how often each voter votes under either label, and
   how voters correlate given the label; correlated voters share their say.
   Known labels are fixed in it.  There are 16 voters at most, so whatever
   the number of documents, their votes are at most 65,536 counted patterns.
3. A linear classifier over word beginnings learns the posterior labels and
   scores every whole text.

Only rows that the caller marks as known teach; ids, languages and sources
are no inputs.  Mining and the classifier are fitted on at most
``sample_rows`` texts; votes are counted over all.

Edge cases: a null or empty text has no word and gets the score of a text
without any evidence; if the known rows show no word that tells toxic texts
from clean ones, every score is next to 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.llm.shingles import running_hash, span_hashes, text_bytes, word_spans
from deedflow.llm.tokens import slices
from deedflow.session import materialize

#: Bytes of a word's beginning that make a feature.
BEGINNINGS = range(3, 9)
#: Bytes of text looked at together; a worker needs some fifty times as much.
SLICE_BYTES = 1 << 19
LEXICON_VOTERS, LEXICON_TERMS = 12, 240
CLASSIFIER_TERMS = 1024
# Letters are A-Z, a-z and every byte of characters beyond ASCII.
_NO_LETTER = np.ones(256, bool)
_NO_LETTER[65:91] = _NO_LETTER[97:123] = _NO_LETTER[128:] = False


def beginnings(column: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``(row, feature)`` pairs of a column of texts: the hashed
    beginnings of its words, all or those in the sorted array ``known``, in
    which case features are positions in it."""
    data, bounds = text_bytes(column)
    rows, features = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64 if known is None else np.int64)]
    if len(data):
        starts, ends = word_spans(data, bounds, _NO_LETTER)
        owner, sums = np.searchsorted(bounds, starts, side="right") - 1, running_hash(data)
        for size in BEGINNINGS:
            long_ = ends - starts >= size
            found = span_hashes(sums, starts[long_], starts[long_] + size)
            row = owner[long_]
            if known is not None:
                at = np.minimum(np.searchsorted(known, found), max(0, len(known) - 1))
                hit = known[at] == found if len(known) else np.zeros(len(found), bool)
                row, found = row[hit], at[hit]
            rows.append(row)
            features.append(found)
    row, feature = np.concatenate(rows), np.concatenate(features)
    order = np.lexsort((feature, row))
    row, feature = row[order], feature[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (feature[1:] != feature[:-1])
    return row[new], feature[new]


def _per_slice(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield make(part)

    return run


def telling_terms(weighted: DataFrame, most: int, both_ways: bool) -> np.ndarray:
    """Sorted hashes of the word beginnings that best tell toxic texts from
    clean ones.  ``weighted`` holds ``text, p``, the chance to be toxic."""

    def count(part: pa.RecordBatch) -> pa.RecordBatch:
        row, feature = beginnings(part.column("text"))
        p = part.column("p").to_numpy()
        terms, at = np.unique(feature, return_inverse=True)
        n = np.bincount(at, minlength=len(terms)).astype(float)
        toxic = np.bincount(at, weights=p[row], minlength=len(terms))
        return pa.record_batch([pa.array(terms.view(np.int64)), pa.array(toxic), pa.array(n)], names=["term", "toxic", "n"])

    sizes = weighted.agg(F.sum("p").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not sizes.toxic or sizes.toxic >= sizes.n:
        return np.zeros(0, np.uint64)
    t, c = F.col("toxic"), F.col("n") - F.col("toxic")
    odds = F.log((t + 0.5) / (c + 0.5)) - F.lit(float(np.log(sizes.toxic / (sizes.n - sizes.toxic))))
    # Log odds against the base rate, two standard errors nearer to zero.
    sure = F.abs(odds) - 2 * F.sqrt(1 / (t + 0.5) + 1 / (c + 0.5))
    best = (
        weighted.select("text", F.col("p").cast("double")).mapInArrow(_per_slice(count), "term long, toxic double, n double")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .withColumn("sure", sure).where((F.col("sure") > 0) & (F.lit(both_ways) | (odds > 0)))
        .orderBy(F.desc("sure"), "term").limit(most).select("term").collect()
    )
    return np.sort(np.array([r.term for r in best], np.int64).view(np.uint64))


def votes(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """``doc_id, votes``: one bit per voter."""
    voter_of = np.arange(len(lexicon)) % LEXICON_VOTERS

    def vote(part: pa.RecordBatch) -> pa.RecordBatch:
        text = part.column("text")
        row, term = beginnings(text, lexicon)
        bits = np.zeros(len(text), np.int64)
        np.bitwise_or.at(bits, row, 1 << voter_of[term])
        data, bounds = text_bytes(text)
        data = np.append(data, np.zeros(2, np.uint8))

        def per_text(mark: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(mark)])[bounds])

        upper, lower = (data >= 65) & (data < 91), (data >= 97) & (data < 123)
        shouts = per_text(upper[:-2]) > per_text(lower[:-2])
        bangs = per_text((data[:-2] == 33) & (data[1:-1] == 33)) > 0
        asks = per_text((data[:-2] == 63) & (data[1:-1] == 63)) > 0
        masked = per_text((upper | lower)[:-2] & (data[1:-1] == 42) & (upper | lower)[2:]) > 0
        for i, pattern in enumerate((shouts, bangs, asks, masked)):
            bits |= pattern.astype(np.int64) << (LEXICON_VOTERS + i)
        return pa.record_batch([part.column("doc_id"), pa.array(bits)], names=["doc_id", "votes"])

    return docs.select("doc_id", "text").mapInArrow(_per_slice(vote), "doc_id long, votes long")


def label_model(patterns: np.ndarray, unknown: np.ndarray, clean: np.ndarray, toxic: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Chance that a text with each vote pattern is toxic, from how many
    texts of unknown, clean and toxic label show the pattern."""
    said = (patterns[:, None] >> np.arange(LEXICON_VOTERS + 4) & 1).astype(float)
    say = np.ones(said.shape[1])
    chance = (toxic + 0.01) / (toxic + clean + 0.02 + 0.1 * (toxic + clean == 0))
    for turn in range(rounds):
        weight = [clean + unknown * (1 - chance), toxic + unknown * chance]
        rate = [np.clip((w @ said + 0.5) / (w.sum() + 1), 1e-6, 1 - 1e-6) for w in weight]
        if turn % 10 == 9:
            # A voter that repeats others, given the label, counts for less.
            alike = np.zeros((said.shape[1],) * 2)
            for w, r in zip(weight, rate):
                off = said - r
                cov = (off * w[:, None]).T @ off / max(w.sum(), 1)
                alike += 0.5 * np.abs(cov) / np.sqrt(np.outer(r * (1 - r), r * (1 - r)))
            say = 1 / np.maximum(1, np.minimum(alike, 1).sum(axis=1) - np.minimum(np.diag(alike), 1) + 1)
        odds = np.log(weight[1].sum() + 1) - np.log(weight[0].sum() + 1) + (
            said * np.log(rate[1] / rate[0]) + (1 - said) * np.log((1 - rate[1]) / (1 - rate[0]))
        ) @ say
        new = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        done, chance = np.abs(new - chance).max() < 1e-6 and turn > 20, new
        if done:
            break
    return chance


def length_feature(column: pa.Array) -> np.ndarray:
    """Long texts hold more beginnings of any kind by chance; this feature
    lets the classifier ask more of them."""
    return np.log1p(np.diff(text_bytes(column)[1])) / 5


def fit_linear(features: list[np.ndarray], length: np.ndarray, p: np.ndarray, size: int, rounds: int = 600) -> tuple[np.ndarray, float]:
    """Weights (the last one for ``length``) and bias of a logistic
    regression on soft labels."""
    count = np.array([len(f) for f in features])
    row = np.repeat(np.arange(len(p)), count)
    column = np.concatenate([np.asarray(f, np.int64) for f in features])

    def gradient(at: np.ndarray) -> np.ndarray:
        total = np.bincount(row, at[column], len(p)) + at[size] * length + at[size + 1]
        off = (1 / (1 + np.exp(-np.clip(total, -30, 30))) - p) / len(p)
        return np.concatenate([np.bincount(column, off[row], size), [off @ length, off.sum()]])

    # Accelerated gradient steps on all weights and, last, the bias.
    weights, ahead = np.zeros(size + 2), np.zeros(size + 2)
    step = 4 / (1 + float((count + length**2).mean()))
    for turn in range(rounds):
        new = ahead - step * (gradient(ahead) + 1e-5 * ahead)
        ahead, weights = new + turn / (turn + 3) * (new - weights), new
    return weights[:-1], float(weights[-1])


def score_toxicity(
    scored: DataFrame, labels: DataFrame, teaches: Column, sample_rows: int = 20_000, carried: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The ``carried`` columns and the ``score`` of every row of ``scored``,
    which holds ``doc_id`` and ``text``.

    ``labels`` holds ``doc_id, toxic``; ``teaches`` is a condition on
    ``doc_id`` that a row has to meet to be learned from in any way."""
    docs = scored.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = materialize(
        labels.where(teaches & F.col("toxic").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic")),
        "known-labels",
    )

    def drawn(rows: DataFrame) -> DataFrame:
        """At most ``sample_rows`` texts, drawn by a hash of the id."""
        few = materialize(rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows), "sample")
        return materialize(docs.join(F.broadcast(few), "doc_id"), "sample-texts")

    lexicon = telling_terms(drawn(known).select("text", F.col("toxic").alias("p")), LEXICON_TERMS, both_ways=False)
    cast = materialize(votes(docs, lexicon), "votes").where(teaches)
    counted = (
        cast.join(known, "doc_id", "left").groupBy("votes")
        .agg(*[F.count_if(c).alias(n) for n, c in
               (("unknown", F.col("toxic").isNull()), ("clean", F.col("toxic") == 0), ("toxic", F.col("toxic") == 1))])
        .orderBy("votes").toPandas()
    )
    chance = np.zeros(len(counted))
    if len(lexicon):
        chance = label_model(*[counted[c].to_numpy() for c in ("votes", "unknown", "clean", "toxic")])
    posterior = docs.sparkSession.createDataFrame(
        [(int(v), float(c)) for v, c in zip(counted.votes, chance)], "votes long, p double"
    )
    taught = cast.dropDuplicates(["doc_id"]).join(F.broadcast(posterior), "votes").select("doc_id", "p")
    texts = drawn(taught)
    terms = telling_terms(texts, CLASSIFIER_TERMS, both_ways=True)

    def extract(part: pa.RecordBatch) -> pa.RecordBatch:
        row, term = beginnings(part.column("text"), terms)
        ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
        return pa.record_batch(
            [part.column("p"), pa.array(length_feature(part.column("text"))), pa.ListArray.from_arrays(pa.array(ends), pa.array(term))],
            names=["p", "length", "terms"],
        )

    weights, bias = np.zeros(1), -50.0
    if len(terms):
        fitted = texts.select("text", "p").mapInArrow(_per_slice(extract), "p double, length double, terms array<long>").toPandas()
        weights, bias = fit_linear(fitted.terms.tolist(), fitted.length.to_numpy(), fitted.p.to_numpy(), len(terms))

    def score(part: pa.RecordBatch) -> pa.RecordBatch:
        row, term = beginnings(part.column("text"), terms)
        total = bias + weights[-1] * length_feature(part.column("text")) + np.bincount(row, weights=weights[term], minlength=part.num_rows)
        return pa.record_batch(
            [*[part.column(c) for c in carried], pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))], names=[*carried, "score"]
        )

    kept = scored.select(*carried)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return scored.select(*dict.fromkeys([*carried, "text"])).mapInArrow(_per_slice(score), f"{schema}, score double")
