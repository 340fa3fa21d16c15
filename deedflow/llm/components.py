"""Connected components of a graph given as rows of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), where a
    component is named by its smallest node.

    Every round each node joins its smallest neighbour, and that one's, and
    the links between merged nodes disappear.  Stars, the usual shape of a
    group of copies, take one round.  Each round is written to the shared
    checkpoint folder; all joins are on single nodes, which adaptive
    execution can split."""
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    links = materialize(links.where("a != b").select(low, high).distinct(), "links")
    labels = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("near"))
        next_ = near.select(F.col("node").alias("near"), F.col("near").alias("parent"))
        step = materialize(near.join(next_, "near").select("node", "parent"), "parents")
        if labels is None:
            labels = step.select("node", F.col("parent").alias("component"))
        else:
            moved = step.select(F.col("node").alias("component"), "parent")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        left, right = step.toDF("a", "pa"), step.toDF("b", "pb")
        links = materialize(
            links.join(left, "a").join(right, "b").where("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct(),
            "links",
        )
        if links.isEmpty():
            return materialize(labels, "components")
