"""A feed that lies as CSV files in release folders, the form it lands in.

``<root>/release=<token>/`` holds a release's ``manifest.csv`` and its sales
files.  The files are read once, in pieces where they are large, and stored as
line tables of the same shape as ``deal_lines`` and ``manifest_lines``, which
all jobs work on.  A line's number is its place in its file, whatever pieces
the file was read in.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deedflow.schema import MANIFEST_FILE
from deedflow.session import bounded_broadcast, materialize
from deedflow.sources.feed import Feed, spread
from deedflow.sources.lines import FILE_KEY


def landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """``release, file_name, line_no, line, landed_at`` of every line of every
    file under ``root``, stored; ``line_no`` counts from 0 in file order.

    Only a line feed ends a line, so a carriage return stays; the text reader
    drops a byte-order mark at the start of a file.  ``landed_at`` is the
    file's modification time.

    Within one piece of a file rows come in file order, so their order is that
    of the pieces' starts and of the rows in each.  One row per piece tells
    how many lines come before it."""
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root)
    meta = F.col("_metadata")
    pieces = materialize(
        text.select(
            F.regexp_extract(meta["file_path"], r"release=([^/]+)/[^/]+$", 1).alias("release"),
            meta["file_name"].alias("file_name"),
            meta["file_block_start"].alias("piece"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
            meta["file_modification_time"].alias("landed_at"),
        ),
        "landed-lines",
    )
    sizes = pieces.groupBy(*FILE_KEY, "piece").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy(*FILE_KEY).orderBy("piece")) - F.col("n")
    starts = bounded_broadcast(sizes.select(*FILE_KEY, "piece", (before - F.col("first")).alias("shift")))
    return pieces.join(starts, [*FILE_KEY, "piece"]).select(*FILE_KEY, (F.col("place") + F.col("shift")).alias("line_no"), "line", "landed_at")


class LandedFeed(Feed):
    """The feed under a folder of release folders; it has no staged sales and
    no archives."""

    @cached_property
    def _all_lines(self) -> DataFrame:
        return landed_lines(self.spark, self.tables_dir)

    @cached_property
    def raw_lines(self) -> DataFrame:
        return self._all_lines.where(F.col("file_name") != MANIFEST_FILE)

    @cached_property
    def lines(self) -> DataFrame:
        return spread(self.raw_lines)

    @cached_property
    def manifest(self) -> DataFrame:
        return self._all_lines.where(F.col("file_name") == MANIFEST_FILE).select("release", "line_no", "line")
