"""Filter URLs by host rules and a character language-model ratio.

Rules decide the URLs they fit.  The others are judged by two smoothed
variable-order Markov models over the characters of host and path, one
trained on the URLs that the rules allow and one on those they block.  A
model backs off from longer to shorter contexts with Witten-Bell weights.
The verdict compares the mean log-likelihood difference per character with a
threshold calibrated on rule-decided URLs kept out of training.

Everything is DataFrame operations: contexts are rows, scoring is one join
per context length.

Edge cases: a null URL, or one without ``://``, has an empty host and path
and no characters to judge; its difference is 0.  With no URLs of one of the
two classes both models are uniform over what was seen and the threshold is
0.  Repeated rows are judged alike and all kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.session import bounded_broadcast, materialize

#: Marks the start of a URL in contexts; no host or path holds it.
START = "\u0002"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host (after the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    A-Z lower-cased) and path (from there up to ``?``, ``#`` or the end)."""
    text = F.coalesce(F.col(url), F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, lower), F.regexp_extract(text, pattern, 2)


def longest_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, else null.  A rule
    such as ``example.org/de/`` fits the host, its subdomains and every path
    that starts with the rule's."""
    fitting = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def _characters(rows: DataFrame, order: int) -> DataFrame:
    """One row per character of ``text`` with ``c`` and its contexts
    ``x0 .. x<order>``, the preceding 0 .. order characters."""
    padded = F.concat(F.lit(START * order), F.col("text"))
    return rows.withColumn("padded", padded).withColumn(
        "at", F.explode(F.sequence(F.lit(order + 1), F.length("padded")))
    ).select(
        *[c for c in rows.columns if c != "text"], F.expr("substr(padded, at, 1)").alias("c"), F.expr("substr(padded, at, 0)").alias("x0"),
        *[F.expr(f"substr(padded, at - {k}, {k})").alias(f"x{k}") for k in range(1, order + 1)],
    )


def train_models(labelled: DataFrame, order: int) -> DataFrame:
    """``context, a, b, next``: for each context the followers' number and
    distinct number under allowed (``a``) and blocked (``b``) URLs, and a map
    from follower to its two counts."""
    chars = _characters(labelled, order)
    contexts = F.explode(F.array(*[f"x{k}" for k in range(order + 1)])).alias("context")
    grams = chars.select("allowed", "c", contexts).groupBy("context", "c").agg(
        F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b")
    )
    # A context has at most as many followers as the URLs have different characters.
    return grams.groupBy("context").agg(
        F.struct(F.sum("a").alias("n"), F.count_if(F.col("a") > 0).alias("kinds")).alias("a"),
        F.struct(F.sum("b").alias("n"), F.count_if(F.col("b") > 0).alias("kinds")).alias("b"),
        F.map_from_entries(F.collect_list(F.struct("c", F.struct("a", "b")))).alias("next"),
    )


def _score(rows: DataFrame, models: DataFrame, order: int) -> DataFrame:
    """``rows`` (``row, text, ...``) to ``row, difference``: mean over the
    characters of the log ratio of their two smoothed probabilities."""
    scored = _characters(rows.select("row", "text"), order)
    prob = {side: F.lit(1.0 / 256) for side in "ab"}
    for k in range(order + 1):
        own = models.where(F.length("context") == k).select(
            F.col("context").alias("key"), F.struct("a", "b", "next").alias("m")
        )
        scored = scored.join(bounded_broadcast(own), F.col("key") == F.col(f"x{k}"), "left")
        new = []
        for side in "ab":
            seen = F.coalesce(F.element_at("m.next", F.col("c"))[side], F.lit(0))
            n, kinds = F.coalesce(F.col(f"m.{side}.n"), F.lit(0)), F.coalesce(F.col(f"m.{side}.kinds"), F.lit(0))
            new.append(F.when(n > 0, (seen + kinds * prob[side]) / (n + kinds)).otherwise(prob[side]).alias(f"p{side}"))
        kept = ["row", "c", *[f"x{j}" for j in range(k + 1, order + 1)]]
        scored = scored.select(*kept, *new)
        prob = {side: F.col(f"p{side}") for side in "ab"}
    return scored.groupBy("row").agg(F.avg(F.log("pa") - F.log("pb")).alias("difference"))


def judge_urls(
    urls: DataFrame, rules: list[tuple[str, str]], order: int = 4, held_out: int = 5, url: str = "url"
) -> DataFrame:
    """``urls`` with ``host, path, rule, verdict`` and, where the models
    decided, the log-likelihood ``difference``; columns of these names in the
    input are replaced.

    One in ``held_out`` rule-decided URLs calibrates the threshold: the point
    between the two classes' mean differences that lies equally many standard
    deviations from both."""
    made = ["host", "path", "rule", "verdict", "difference"]
    host, path = host_and_path(url)
    parsed = (
        urls.select(*[c for c in urls.columns if c == url or c not in made], host.alias("host"), path.alias("path"))
        .withColumn("_rule", longest_rule(rules, F.col("host"), F.col("path")))
        .withColumn("row", F.monotonically_increasing_id())
    )
    parsed = materialize(parsed, "urls")
    text = F.concat("host", "path").alias("text")
    labelled = parsed.where("_rule is not null").select(
        "row", text, (F.col("_rule.verdict") == "allow").alias("allowed"),
        (F.pmod(F.xxhash64("host", "path"), F.lit(held_out)) == 0).alias("calibrates"),
    )
    models = materialize(train_models(labelled.where("not calibrates").select("text", "allowed"), order), "url-models")
    to_score = parsed.where("_rule is null").select("row", text).unionByName(
        labelled.where("calibrates").select("row", "text")
    )
    scores = materialize(_score(to_score, models, order), "url-scores")
    means = {
        r.allowed: (r.mean, r.spread or 0.0)
        for r in scores.join(labelled.where("calibrates").select("row", "allowed"), "row")
        .groupBy("allowed").agg(F.avg("difference").alias("mean"), F.stddev("difference").alias("spread")).collect()
    }
    threshold = 0.0
    if len(means) == 2:
        (ma, sa), (mb, sb) = means[True], means[False]
        threshold = (ma * sb + mb * sa) / (sa + sb) if sa + sb > 0 else (ma + mb) / 2
    difference = F.coalesce(F.col("difference"), F.lit(0.0))
    return (
        parsed.join(scores, "row", "left")
        .withColumn("rule", F.col("_rule.rule"))
        .withColumn("verdict", F.coalesce("_rule.verdict", F.when(difference >= threshold, "allow").otherwise("block")))
        .withColumn("difference", F.when(F.col("rule").isNull(), difference))
        .drop("row", "_rule")
    )
