"""One landed feed: its tables plus per-file facts computed once."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.schema import STAGED_SCHEMA
from deedflow.session import bounded_broadcast
from deedflow.sources.lines import FILE_KEY, data_lines, file_heads, file_sizes
from deedflow.sources.manifest import checked_city, file_cities
from deedflow.sources.tables import DEAL_LINES, MANIFEST_LINES, RELEASE_ARCHIVES, STAGED_DEALS, read_table


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A small table stored in few row groups scans in few tasks, leaving the
    per-line parsing on a handful of cores; it is then spread by a hash of
    the line key or, for archives, the path (deterministic under retries, no pre-sort as a round-robin
    spread needs).  A large table already scans in many more tasks than
    cores and is left as it is, so no shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *[c for c in ("release", "file_name", "line_no", "path") if c in df.columns])
    return df


def _snapshot(spark: SparkSession, tables_dir: str) -> tuple:
    """Identity of the landed tables' current files (names, sizes and
    modification times, from file-system metadata)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    key = []
    for name in (DEAL_LINES, MANIFEST_LINES, STAGED_DEALS, RELEASE_ARCHIVES):
        path = jvm.org.apache.hadoop.fs.Path(f"{tables_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            key.append((name, None))
            continue
        files = fs.listFiles(path, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        key.append((name, tuple(sorted(entries))))
    return tuple(key)


_OPEN: dict[tuple, "Feed"] = {}


class Feed:
    """The landed tables under one folder.

    ``heads`` (per-file head lines and counts) and ``file_city`` (per-file
    city, an error for a file missing from its manifest) are small,
    materialised once and broadcast under a size check.  :meth:`open`
    shares one ``Feed`` per session and table snapshot, so jobs run in the
    same session reuse those per-file tables until the landed files change.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._shared: dict[str, DataFrame] = {}

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table ``name``, built when first asked for, so that jobs
        over the same landed files share it."""
        if name not in self._shared:
            self._shared[name] = build()
        return self._shared[name]

    @classmethod
    def open(cls, spark: SparkSession, tables_dir: str) -> "Feed":
        key = (id(spark), spark.sparkContext.applicationId, tables_dir, _snapshot(spark, tables_dir))
        feed = _OPEN.get(key)
        if feed is None:
            feed = _OPEN[key] = cls(spark, tables_dir)
        return feed

    @cached_property
    def raw_lines(self) -> DataFrame:
        """``deal_lines`` as scanned, for passes that only aggregate."""
        return read_table(self.spark, self.tables_dir, DEAL_LINES)

    @cached_property
    def lines(self) -> DataFrame:
        """``deal_lines`` spread over the cores, for passes that parse."""
        return spread(self.raw_lines)

    @cached_property
    def manifest(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, MANIFEST_LINES)

    @cached_property
    def staged(self) -> DataFrame:
        df = read_table(self.spark, self.tables_dir, STAGED_DEALS)
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED_SCHEMA.fields])

    @cached_property
    def archives(self) -> DataFrame:
        return spread(read_table(self.spark, self.tables_dir, RELEASE_ARCHIVES))

    @cached_property
    def heads(self) -> DataFrame:
        return file_heads(self.raw_lines, cities=file_cities(self.manifest))

    @cached_property
    def files(self) -> DataFrame:
        """Landed files with ``n_lines``, ``city`` and ``listed``, from the
        key columns of their lines and the manifest."""
        listed = F.broadcast(file_cities(self.manifest).select(*FILE_KEY, "city").withColumn("listed", F.lit(True)))
        sizes = file_sizes(self.raw_lines).join(listed, FILE_KEY, "left")
        return bounded_broadcast(sizes.withColumn("listed", F.coalesce("listed", F.lit(False))))

    @cached_property
    def file_city(self) -> DataFrame:
        """Per-file city (first listing); a file without a listing fails
        the job that uses it, naming the file."""
        return self.files.select(*FILE_KEY, checked_city().alias("city"))

    def data(self) -> DataFrame:
        """Data lines parsed by position (``line`` kept)."""
        return data_lines(self.lines, self.heads)

    def data_with_city(self) -> DataFrame:
        """Data lines parsed by position, with the city of their file."""
        return self.data().join(self.file_city, FILE_KEY)
