"""Decoding, tower predicates and header-bound field access.

Two readings of the same lines exist side by side:

* the **typed** reading binds the 28 fields by position, decodes floors and
  dates, drops rows without a district and keeps a sale when ``main_use``
  is exactly ``住家用``, ``building_state`` starts with ``住宅大樓`` and the
  floor count is at least 13;
* the **header** reading finds each field under its Chinese header name in
  the file's own first line, turns missing values into ``''`` and keeps a
  sale when both texts merely *contain* those words and the floors before
  the first ``層`` reach 13.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.csvtext import csv_fields
from deedflow.functions.dates import roc_date
from deedflow.functions.floors import floor_count, floor_count_first_token
from deedflow.schema import (
    HEADER_FIELDS,
    RESIDENTIAL_TOWER,
    RESIDENTIAL_USE,
    TOWER_MIN_FLOORS,
    TRANSACTION_COLUMNS,
)
from deedflow.sources.lines import FILE_KEY, LINE_KEY, drop_header_lines, file_heads, parsed_once

HEADER_COLUMNS = list(HEADER_FIELDS.values())


def normalize_transactions(data: DataFrame) -> DataFrame:
    """Add ``total_floor_trans`` and ``date``; drop rows without a district."""
    return data.where(F.col("district").isNotNull()).withColumns(
        {"total_floor_trans": floor_count("total_floor"), "date": roc_date("trans_date")}
    )


def is_strict_tower(main_use: Column, building_state: Column, floors: Column) -> Column:
    """The typed variant's test: exact use, type prefix, at least 13 floors.
    A null in any input fails it."""
    return F.coalesce(
        (main_use == RESIDENTIAL_USE)
        & building_state.startswith(RESIDENTIAL_TOWER)
        & (floors >= TOWER_MIN_FLOORS),
        F.lit(False),
    )


def is_contains_tower(main_use: Column, building_state: Column, floors_first: Column) -> Column:
    """The header variant's test: both words anywhere, first-token floors."""
    return F.coalesce(
        main_use.contains(RESIDENTIAL_USE)
        & building_state.contains(RESIDENTIAL_TOWER)
        & (floors_first >= TOWER_MIN_FLOORS),
        F.lit(False),
    )


def filter_towers_strict(normalized: DataFrame) -> DataFrame:
    """Rows kept by the typed variant's exact tests (district already
    required by :func:`normalize_transactions`)."""
    return normalized.where(
        is_strict_tower(F.col("main_use"), F.col("building_state"), F.col("total_floor_trans"))
    )


def header_positions(heads: DataFrame, required: bool = True) -> DataFrame:
    """Per file, the 0-based position of each key header name in the file's
    own first line (split on commas); the first equal name wins.

    With ``required`` a file lacking one of the names fails the job, naming
    the file.  Returns ``(release, file_name, pos_<column>...)``.
    """
    header = F.split(F.col("head1"), ",", -1)
    positions = {c: F.array_position(header, F.lit(name)).cast("int") for name, c in HEADER_FIELDS.items()}
    # Every position depends on all names, so the error does not depend on
    # which columns a job goes on to read.
    missing = F.concat_ws(", ", *[F.when(positions[c] == 0, F.lit(name)) for name, c in HEADER_FIELDS.items()])
    lacks = F.raise_error(F.concat(F.lit("header lacks "), missing, F.lit(": release "), F.col("release"),
                                   F.lit(", file "), F.col("file_name"))).cast("int")
    return heads.select(*FILE_KEY, *[
        (F.when(missing != "", lacks).otherwise(pos - 1) if required else pos - 1).alias(f"pos_{c}")
        for c, pos in positions.items()
    ])


def header_bound_columns(fields: str = "fields") -> list[Column]:
    """The six header-bound text columns from ``fields`` and ``pos_*``;
    missing or null values become ``''``."""
    return [
        F.coalesce(F.get(F.col(fields), F.col(f"pos_{c}")), F.lit("")).alias(c) for c in HEADER_COLUMNS
    ]


def bind_header(lines: DataFrame, heads: DataFrame | None = None, keep_line: bool = False) -> DataFrame:
    """Data lines with district, trans_date, total_floor, building_state,
    main_use and note read by each file's own header names, and the raw
    ``line`` with ``keep_line``."""
    heads = file_heads(lines) if heads is None else heads
    positions = header_positions(heads)
    kept = drop_header_lines(lines, heads)
    return (
        kept.join(positions, FILE_KEY)
        .transform(lambda df: parsed_once(df, csv_fields(F.col("clean")), "fields"))
        .select(*LINE_KEY, *(["line"] if keep_line else []), *header_bound_columns())
    )


def filter_towers_contains(bound: DataFrame) -> DataFrame:
    """Header-bound rows kept by the substring tests."""
    return (
        bound.withColumn("floors_first", floor_count_first_token("total_floor"))
        .where(is_contains_tower(F.col("main_use"), F.col("building_state"), F.col("floors_first")))
        .select(*LINE_KEY, "district", "trans_date", "total_floor", "floors_first", "building_state", "main_use")
    )


def variant_disagreements(lines: DataFrame, heads: DataFrame | None = None) -> DataFrame:
    """Data lines kept by exactly one of the two readings.

    Both readings come from one parse of each line in a single pass: the
    positional fields and the header-bound fields are read from the same
    field array, so no join between the two results is needed.
    """
    heads = file_heads(lines) if heads is None else heads
    positions = header_positions(heads)
    kept = drop_header_lines(lines, heads).join(positions, FILE_KEY)
    f = F.col("fields")
    pos = {c: F.get(f, TRANSACTION_COLUMNS.index(c)) for c in ("district", "total_floor", "building_state", "main_use")}
    strict = pos["district"].isNotNull() & is_strict_tower(
        pos["main_use"], pos["building_state"], floor_count(pos["total_floor"])
    )
    parsed = parsed_once(kept, csv_fields(F.col("clean")), "fields").select(
        *LINE_KEY, strict.alias("strict"), *header_bound_columns()
    )
    contains = is_contains_tower(F.col("main_use"), F.col("building_state"), floor_count_first_token("total_floor"))
    return (
        parsed.withColumn("contains", contains)
        .where(F.col("strict") != F.col("contains"))
        .select(
            *LINE_KEY,
            F.when(F.col("strict"), "strict").otherwise("contains").alias("kept_by"),
            "district",
            "total_floor",
            "building_state",
            "main_use",
        )
    )

