"""Raw sales-file lines: file heads, header removal and positional parsing.

``deal_lines`` holds one row per landed line: ``release``, ``file_name``,
``line_no`` (file order, possibly with gaps), ``line`` and ``landed_at``.  A
file is a ``(release, file_name)``.  Its first two lines are headers, and
appended uploads repeat them further down.

Per-file facts (the head lines, line counts) are computed by two partial
aggregations that never sort or shuffle the lines themselves, are
materialised once, and reach the line-level work through a broadcast join
whose size is checked first (the number of files does not grow with rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.csvtext import clean_line, csv_fields, plain_split, typed_field
from deedflow.schema import DEFAULT_SALES_FILES, MANIFEST_FILE, TRANSACTION_FIELDS
from deedflow.session import bounded_broadcast

FILE_KEY = ["release", "file_name"]
LINE_KEY = ["release", "file_name", "line_no"]


def file_sizes(lines: DataFrame) -> DataFrame:
    """``first_no`` and ``n_lines`` of every file, from the key columns."""
    return lines.groupBy(*FILE_KEY).agg(F.min("line_no").alias("first_no"), F.count(F.lit(1)).alias("n_lines"))


def file_heads(lines: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """One row per file: ``n_lines``, ``first_no``/``first_line`` and
    ``second_no``/``second_line`` (the two lowest ``line_no``), and
    ``head1``/``head2``, those lines cleaned of a BOM and trailing CR.

    Two passes over the key columns alone find the line numbers with hash
    aggregates; a third fetches those two lines per file through a broadcast
    join, so no other line's text is sorted or shuffled.  The result is
    materialised.

    ``cities`` (one row per listed ``(release, file_name)`` with ``city``,
    derived from the fixed-size manifests) is joined on in the same job,
    adding ``city`` and ``listed``.
    """
    firsts = bounded_broadcast(file_sizes(lines))
    seconds = (
        lines.select(*LINE_KEY).join(firsts, FILE_KEY).where(F.col("line_no") > F.col("first_no"))
        .groupBy(*FILE_KEY).agg(F.min("line_no").alias("second_no"))
    )
    numbers = bounded_broadcast(firsts.join(seconds, FILE_KEY, "left"))
    wanted = numbers.select(*FILE_KEY, F.explode(F.array("first_no", "second_no")).alias("line_no")).where("line_no is not null")
    last = numbers.agg(F.max(F.coalesce("second_no", "first_no"))).first()[0]
    texts = bounded_broadcast(
        lines.select(*LINE_KEY, "line").where(F.col("line_no") <= F.lit(last)).join(bounded_broadcast(wanted), LINE_KEY)
        .groupBy(*LINE_KEY).agg(F.array_max(F.collect_set("line")).alias("text"))
    )
    heads = (
        numbers.join(texts.withColumnsRenamed({"line_no": "first_no", "text": "first_line"}), [*FILE_KEY, "first_no"], "left")
        .join(texts.withColumnsRenamed({"line_no": "second_no", "text": "second_line"}), [*FILE_KEY, "second_no"], "left")
        .withColumn("head1", clean_line("first_line"))
        .withColumn("head2", clean_line("second_line"))
    )
    if cities is not None:
        # Manifests do not grow with the feed: the city table is bounded.
        listed = F.broadcast(cities.select(*FILE_KEY, "city").withColumn("listed", F.lit(True)))
        heads = heads.join(listed, FILE_KEY, "left").withColumn("listed", F.coalesce("listed", F.lit(False)))
    return bounded_broadcast(heads)


def head_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """The first two lines of every file, ranked 1 and 2, copied unchanged."""
    heads = file_heads(lines) if heads is None else heads
    ranked = heads.select(
        *FILE_KEY,
        F.array(
            F.struct(F.lit(1).alias("rank"), F.col("first_no").alias("line_no"), F.col("first_line").alias("line")),
            F.when(
                F.col("second_no").isNotNull(),
                F.struct(F.lit(2).alias("rank"), F.col("second_no").alias("line_no"), F.col("second_line").alias("line")),
            ),
        ).alias("h"),
    )
    return (
        ranked.select(*FILE_KEY, F.explode("h").alias("h"))
        .where(F.col("h").isNotNull())
        .select(*FILE_KEY, F.col("h.rank").cast("int").alias("rank"), "h.line_no", "h.line")
    )


def is_header_line(cleaned: Column) -> Column:
    """True for a cleaned line equal to one of its file's cleaned heads."""
    return cleaned.eqNullSafe(F.col("head1")) | cleaned.eqNullSafe(F.col("head2"))


def drop_header_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Lines other than the two head lines of their file and their repeats.

    Comparison ignores one leading BOM and one trailing CR; returned lines
    are unchanged.  Keeps every column of ``lines`` and adds ``clean``.
    """
    heads = file_heads(lines) if heads is None else heads
    return (
        lines.join(heads.select(*FILE_KEY, "head1", "head2"), FILE_KEY)
        .withColumn("clean", clean_line("line"))
        .where(~is_header_line(F.col("clean")))
        .drop("head1", "head2")
    )


def parsed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name`` through a one-element generator.

    Filters on columns derived from ``name`` are not pushed below a
    generator, so Catalyst cannot inline an expensive parse into every
    pushed predicate (which would evaluate it once per predicate); the
    parse runs once per row and later predicates read its result.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def with_fields(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``fields``: the quote-aware CSV fields of the cleaned line."""
    return parsed_once(df, csv_fields(clean_line(line_col)), "fields")


def positional_columns(fields: str = "fields") -> list[Column]:
    """The 28 typed transaction columns bound by position from ``fields``:
    missing fields are null, extra ones ignored."""
    out = []
    for i, (name, dtype) in enumerate(TRANSACTION_FIELDS):
        out.append(typed_field(F.get(F.col(fields), i), dtype.simpleString()).alias(name))
    return out


def parse_positional(df: DataFrame, keep: Sequence[str] = LINE_KEY, line_col: str = "line") -> DataFrame:
    """``keep`` columns plus the 28 typed columns parsed from ``line_col``."""
    return with_fields(df, line_col).select(*keep, *positional_columns())


def scan_csv_typed(lines: DataFrame) -> DataFrame:
    """Every line, header lines included, parsed by position."""
    return parse_positional(lines)


def data_lines(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Parsed data lines: header lines removed, 28 typed columns bound by
    position, ``line`` kept for reporting."""
    kept = drop_header_lines(lines, heads)
    return parse_positional(kept, keep=[*LINE_KEY, "line"])


def split_fields(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines split on every comma, quotes being ordinary text."""
    kept = drop_header_lines(lines, heads)
    return kept.select(
        *LINE_KEY, plain_split("clean").alias("fields")
    ).withColumn("n_fields", F.size("fields").cast("int"))


def scan_directory(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """The sales files of each release: every landed file but the manifest."""
    heads = file_heads(lines) if heads is None else heads
    return heads.where(F.col("file_name") != MANIFEST_FILE).select(
        *FILE_KEY, "n_lines", F.col("first_no").alias("first_line_no")
    )


def release_token(mode: str = "hist_season", year: int | None = 108, season: int | None = 2, pub_date=None) -> str:
    """The release token of a choice: ``curr``, ``<YYY>S<Q>`` or ``YYYYMMDD``."""
    if mode == "curr":
        return "curr"
    if mode == "hist_season":
        if year is None or season is None or not (0 <= int(year) <= 999) or int(season) not in (1, 2, 3, 4):
            raise ValueError(f"a season needs a ROC year 0-999 and a quarter 1-4, got {year!r}, {season!r}")
        return f"{int(year):03d}S{int(season)}"
    if mode == "hist_date":
        if pub_date is None:
            raise ValueError("a ten-day publication needs pub_date")
        if hasattr(pub_date, "strftime"):
            return pub_date.strftime("%Y%m%d")
        text = str(pub_date).replace("-", "")
        if len(text) != 8 or not text.isdigit():
            raise ValueError(f"pub_date must be a date or YYYYMMDD text, got {pub_date!r}")
        return text
    raise ValueError(f"unknown release mode {mode!r}")


def scan_release(lines: DataFrame, mode: str = "hist_season", year=108, season=2, pub_date=None) -> DataFrame:
    """Rows of one release, unchanged; the equality reaches the Parquet scan
    as a pushed filter (or prunes partitions when stored by release)."""
    return lines.where(F.col("release") == release_token(mode, year, season, pub_date))


def select_files(lines: DataFrame, names: Sequence[str] = DEFAULT_SALES_FILES) -> DataFrame:
    """Rows of the requested files, unchanged.

    A requested name that never landed fails the job, naming it.  The check
    is a semi-join of the short request list against the distinct landed
    names (a partial aggregation), so it costs one small job.
    """
    names = list(dict.fromkeys(names))
    spark = lines.sparkSession
    wanted = spark.createDataFrame([(n,) for n in names], "file_name string")
    landed = lines.where(F.col("file_name").isin(names)).select("file_name").distinct()
    missing = [r.file_name for r in wanted.join(landed, "file_name", "left_anti").collect()]
    if missing:
        raise ValueError(f"requested sales files never landed: {', '.join(sorted(missing))}")
    return lines.where(F.col("file_name").isin(names))


def read_landed_text(spark, paths: Sequence[str] | str, release: str | None = None) -> DataFrame:
    """Landed sales CSV files read as raw lines in the ``deal_lines`` shape.

    ``release`` is taken from a ``release=<token>`` folder in each path
    unless given.  ``line_no`` follows file order (ids grow along a file's
    splits, with gaps), which is all the header logic needs.  ``landed_at``
    is the file's modification time.  Lines split at ``\n`` only, so a
    trailing CR stays as in landed lines; the text reader drops a leading
    byte-order mark, which the header logic ignores anyway.
    """
    df = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    rel = F.lit(release) if release is not None else F.regexp_extract(
        F.col("_metadata.file_path"), r"release=([^/]+)/", 1
    )
    return df.select(
        rel.alias("release"),
        F.col("_metadata.file_name").alias("file_name"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )


def read_landed_csv_inferred(spark, paths: Sequence[str] | str) -> DataFrame:
    """Landed CSV files read with column names from their first line and
    types inferred by Spark; the second header line stays as a data row
    (with text in every column, so numeric columns infer as text), and the
    date columns stay text.  Inference costs an extra pass over the files,
    so the jobs use the positional reader instead; this is for looking at
    files of unknown layout."""
    df = (
        spark.read.option("header", True).option("inferSchema", True).option("escape", '"')
        .csv(paths if isinstance(paths, str) else list(paths))
    )
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) if c in ("trans_date", "交易年月日") else F.col(f"`{c}`")
                       for c in df.columns])
