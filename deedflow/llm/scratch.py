"""Intermediate tables that go as soon as a result is stored."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from deedflow.session import scratch_path
from deedflow.sinks.files import FileSystemOps


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that stores a table, like ``materialize``, in a new folder
    under the shared checkpoint folder; the folder is deleted at the end of
    the block, so what is needed later must be stored elsewhere by then."""
    folder = scratch_path(spark, "passing")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("error").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    try:
        yield store
    finally:
        FileSystemOps(spark, folder).delete_own(folder)
