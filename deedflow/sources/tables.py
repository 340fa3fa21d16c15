"""Where the landed tables live."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEAL_LINES = "deal_lines"
MANIFEST_LINES = "manifest_lines"
STAGED_DEALS = "staged_deals"
RELEASE_ARCHIVES = "release_archives"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
