"""Every version of every sale, with the releases it held from and until.

The rows of a sale are put in the order in which the warehouse ranks them; a
run of rows with the same values is one version.  Rows meet by sale in one
shuffle, in which everything about their versions is found.

A sale with very many rows would gather in one task, so such sales are dealt to
tasks by ranges of sale and order.  What a range must know of the ones before
it, the last values and the number of versions so far, is one row for each range
that starts within a sale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.operators.history import publication_order
from deedflow.plans.warehouse import SALE_COLUMNS, VALUE_COLUMNS, sale_rows, version_order
from deedflow.session import materialize
from deedflow.sources.feed import Feed

COMPARED = [*VALUE_COLUMNS, "city"]
#: Sales of more rows are spread over several tasks.
LARGE_SALE = 100_000


def sale_versions(rows: DataFrame) -> DataFrame:
    """One row per version of the sales in ``rows`` (as :func:`sale_rows` gives
    them).  Rows without a serial number belong to no sale."""
    rows = materialize(rows.where(F.col("serial_num").isNotNull()), "sale-rows")
    large = materialize(rows.groupBy("serial_num").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_SALE).select("serial_num"), "large-sales")
    if large.isEmpty():
        return _versions(rows)
    large = F.broadcast(large)
    return _versions(rows.join(large, "serial_num", "left_anti")).unionByName(_spread_versions(rows.join(large, "serial_num", "left_semi")))


def _changed() -> F.Column:
    differing = F.array(*[F.when(~F.col(f"values.{c}").eqNullSafe(F.col(f"previous.{c}")), F.lit(c)) for c in COMPARED])
    return F.when(F.col("version") == 1, F.array().cast("array<string>")).otherwise(F.array_compact(differing)).alias("changed")


def _versions(rows: DataFrame) -> DataFrame:
    """Versions of sales whose rows fit one task."""
    # The columns of version_order() one by one, so that none is shuffled twice.
    order = ["published", "line_no", *SALE_COLUMNS]
    in_sale = Window.partitionBy("serial_num").orderBy(*order)
    everything = in_sale.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = F.struct(*COMPARED)
    placed = rows.withColumn("published", publication_order(F.col("release"))).select(
        "*", values.alias("values"), F.lag(values).over(in_sale).alias("previous"),
        F.row_number().over(in_sale).alias("place"), F.count(F.lit(1)).over(everything).alias("total"),
    )
    first = placed.where(F.col("previous").isNull() | ~F.col("values").eqNullSafe(F.col("previous")))
    return first.select(
        "*", F.row_number().over(in_sale).alias("version"), F.lead("release").over(in_sale).alias("until_release"),
        F.lead("place").over(in_sale).alias("next_place"),
    ).select(
        "serial_num", "version", F.col("release").alias("from_release"), "until_release",
        (F.coalesce("next_place", F.col("total") + 1) - F.col("place")).alias("n_rows"), _changed(), *COMPARED,
    )


def _spread_versions(rows: DataFrame) -> DataFrame:
    """Versions of sales whose rows are dealt to several tasks."""
    counted = rows.groupBy("serial_num", version_order().alias("at")).agg(F.count(F.lit(1)).alias("n"))
    ranged = materialize(counted.repartitionByRange("serial_num", "at").withColumn("part", F.spark_partition_id()), "ranged-sales")
    ranged = ranged.withColumn("values", F.struct(*[F.col(f"at.sale.{c}").alias(c) for c in COMPARED]))
    in_part, parts = Window.partitionBy("serial_num", "part").orderBy("at"), Window.partitionBy("serial_num").orderBy("part")

    # At most one sale goes on from one range to the next.
    carried = ranged.groupBy("serial_num", "part").agg(F.max_by("values", "at").alias("last"))
    carried = carried.withColumn("carried", F.lag("last").over(parts)).where("carried is not null").drop("last")
    marked = ranged.join(carried, ["serial_num", "part"], "left").withColumn("previous", F.coalesce(F.lag("values").over(in_part), "carried"))
    marked = materialize(
        marked.withColumn("starts", (F.col("previous").isNull() | ~F.col("values").eqNullSafe(F.col("previous"))).cast("int")).drop("carried"),
        "marked-sales",
    )
    earlier = marked.groupBy("serial_num", "part").agg(F.sum("starts").alias("own"))
    earlier = earlier.withColumn("before", F.sum("own").over(parts) - F.col("own")).where("before > 0").drop("own")
    numbered = materialize(
        marked.join(earlier, ["serial_num", "part"], "left")
        .withColumn("version", (F.sum("starts").over(in_part) + F.coalesce("before", F.lit(0))).cast("int"))
        .select("serial_num", "version", "starts", "n", F.col("at.sale.release").alias("release"), "values", "previous"),
        "numbered-sales",
    )
    n_rows = numbered.groupBy("serial_num", "version").agg(F.sum("n").alias("n_rows"))
    first = numbered.where("starts = 1")
    until = first.where("version > 1").select("serial_num", (F.col("version") - 1).alias("version"), F.col("release").alias("until_release"))
    return first.join(n_rows, ["serial_num", "version"]).join(until, ["serial_num", "version"], "left").select(
        "serial_num", "version", F.col("release").alias("from_release"), "until_release", "n_rows", _changed(), "values.*",
    )


def store_versions(feed: Feed, output_dir: str) -> DataFrame:
    """Store all versions under ``output_dir`` and return the stored table."""
    sale_versions(sale_rows(feed)).write.mode("error").parquet(output_dir)
    return feed.spark.read.parquet(output_dir)
