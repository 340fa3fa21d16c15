"""The tower-timeline jobs: which sales were in residential towers of 13 or
more floors, per city, in date order, published as sharded JSON Lines.

Four readings are offered, and they do not agree on every line:

==================  ===================  ================  ==================
job                 fields bound by      city from         predicate, date
==================  ===================  ================  ==================
typed (flagship)    position             manifest          exact, date
header              header name          manifest          substring, text
staged typed        position             own column        exact, date
staged header       position, '' nulls   own column        substring, text
==================  ===================  ================  ==================

A kept sale whose date does not decode fails the typed jobs (naming its
file and serial number) unless the lenient form is used, which sets such
rows aside in a quarantine folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deedflow.functions.dates import roc_date, roc_date_text
from deedflow.functions.floors import floor_count, floor_count_first_token
from deedflow.operators.timeline import build_timeline, json_documents, random_split, timeline_by_city_year
from deedflow.operators.transactions import (
    bind_header,
    filter_towers_strict,
    is_contains_tower,
    is_strict_tower,
    normalize_transactions,
)
from deedflow.schema import TEXT_TIMELINE_SCHEMA, TIMELINE_SCHEMA
from deedflow.session import materialize
from deedflow.sinks.publish import publish_json_shards, publish_text_shards, read_published
from deedflow.sources.feed import Feed
from deedflow.sources.lines import FILE_KEY

DEFAULT_WEIGHTS = (0.5, 0.5)
DEFAULT_SEED = 1


def _fail_if(condition: Column, message: Column, value: Column) -> Column:
    return F.when(condition, F.raise_error(message)).otherwise(value)


def _date_error(prefix: str) -> Column:
    return F.concat(
        F.lit(prefix), F.col("release"), F.lit(", file "), F.col("file_name"),
        F.lit(", serial_num "), F.coalesce(F.col("serial_num"), F.lit("(none)")),
    )


# --------------------------------------------------------------------------
# kept rows of each reading
# --------------------------------------------------------------------------

def strict_kept(feed: Feed) -> DataFrame:
    """Typed reading: kept rows with ``city``, ``date`` (possibly null),
    ``district``, ``building_state``, position and ``serial_num``."""
    kept = filter_towers_strict(normalize_transactions(feed.data_with_city()))
    return kept.select(*FILE_KEY, "line_no", "line", "serial_num", "city", "date", "district", "building_state")


def strict_kept_checked(feed: Feed) -> DataFrame:
    """Typed kept rows; a null date fails the job naming file and serial."""
    kept = strict_kept(feed)
    return kept.withColumn(
        "date", _fail_if(F.col("date").isNull(), _date_error("undecodable transaction date: release "), F.col("date"))
    )


def split_kept_dates(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialise kept rows once and split them into rows with a date and
    the quarantine (position and raw line of rows whose date is null)."""
    slim = kept.withColumn("line", F.when(F.col("date").isNull(), F.col("line")))
    slim = materialize(slim)
    good = slim.where(F.col("date").isNotNull()).drop("line")
    bad = slim.where(F.col("date").isNull()).select(*FILE_KEY, "line_no", "line")
    return good, bad


def header_kept(feed: Feed) -> DataFrame:
    """Header reading: rows kept by the substring tests, with city and the
    unvalidated date text; a null date text fails the job naming the file."""
    bound = bind_header(feed.lines, feed.heads).join(feed.file_city, FILE_KEY)
    kept = bound.where(
        is_contains_tower(F.col("main_use"), F.col("building_state"), floor_count_first_token("total_floor"))
    )
    date_text = roc_date_text("trans_date")
    message = F.concat(F.lit("undecodable transaction date: release "), F.col("release"),
                       F.lit(", file "), F.col("file_name"))
    return kept.select(
        *FILE_KEY, "line_no", "city", _fail_if(date_text.isNull(), message, date_text).alias("date"),
        "district", "building_state",
    )


def publish_header_documents(feed: Feed, output_dir: str, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED) -> DataFrame:
    """Header reading published from ready-made JSON texts, one per city.

    Kept rows without a readable date are set aside under
    ``<output_dir>/quarantine/run-.../`` with position and raw line.  Returns
    ``(city, doc, shard)``; the published lines are the ``doc`` values."""
    lines = feed.lines.select(*FILE_KEY, "line_no", "line")
    bound = bind_header(lines, feed.heads, keep_line=True).join(feed.file_city, FILE_KEY)
    kept = bound.where(
        is_contains_tower(F.col("main_use"), F.col("building_state"), floor_count_first_token("total_floor"))
    ).withColumn("date", roc_date_text("trans_date"))
    good, bad = split_kept_dates(kept.select(*FILE_KEY, "line_no", "line", "city", "date", "district", "building_state"))
    bad.write.mode("error").parquet(quarantine_path(output_dir))
    docs = json_documents(build_timeline(good.select("city", "date", "district", "building_state")))
    docs = materialize(random_split(docs, weights, seed).select("city", "doc", "shard"), "documents")
    publish_text_shards(docs, output_dir, len(weights))
    return docs


def scan_csv_staged(staged: DataFrame) -> DataFrame:
    """Staged rows minus the English header row that staging kept."""
    is_header = (
        (F.col("district") == "district") & (F.col("trans_date") == "trans_date") & (F.col("serial_num") == "serial_num")
    )
    return staged.where(~F.coalesce(is_header, F.lit(False)))


def staged_strict_kept(staged: DataFrame) -> DataFrame:
    """Staged typed reading: exact tests, the row's own city, decoded date."""
    rows = scan_csv_staged(staged)
    kept = rows.where(
        F.col("district").isNotNull()
        & is_strict_tower(F.col("main_use"), F.col("building_state"), floor_count("total_floor"))
    )
    return kept.select(*FILE_KEY, "serial_num", "city", roc_date("trans_date").alias("date"), "district", "building_state")


def staged_header_kept(staged: DataFrame) -> DataFrame:
    """Staged header reading: null text counts as '', substring tests, text
    dates; a null date text fails the job naming the file."""
    rows = scan_csv_staged(staged)
    text = {c: F.coalesce(F.col(c), F.lit("")) for c in ("district", "trans_date", "total_floor", "building_state", "main_use")}
    kept = rows.where(is_contains_tower(text["main_use"], text["building_state"], floor_count_first_token(text["total_floor"])))
    date_text = roc_date_text(text["trans_date"])
    message = F.concat(F.lit("undecodable transaction date: release "), F.col("release"), F.lit(", file "), F.col("file_name"))
    return kept.select(
        "city", _fail_if(date_text.isNull(), message, date_text).alias("date"),
        text["district"].alias("district"), text["building_state"].alias("building_state"),
    )


# --------------------------------------------------------------------------
# documents and publishing
# --------------------------------------------------------------------------

def sharded_timeline(kept: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED,
                     distinct: bool = False) -> DataFrame:
    """``(city, time_slots, shard)`` from kept rows."""
    docs = build_timeline(kept.select("city", "date", "district", "building_state"), distinct=distinct)
    return random_split(docs, weights, seed).select("city", "time_slots", "shard")


def publish_timeline(docs: DataFrame, output_dir: str, n_shards: int, text_dates: bool = False) -> DataFrame:
    """Publish ``(city, time_slots, shard)`` and return it read back."""
    publish_json_shards(docs.select("city", "time_slots", "shard"), output_dir, n_shards)
    schema = TEXT_TIMELINE_SCHEMA if text_dates else TIMELINE_SCHEMA
    return read_published(docs.sparkSession, output_dir, schema)


def tower_timeline(feed: Feed, output_dir: str, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED,
                   distinct: bool = False) -> DataFrame:
    """Flagship: typed reading over every landed file, published."""
    docs = sharded_timeline(strict_kept_checked(feed), weights, seed, distinct=distinct)
    return publish_timeline(docs, output_dir, len(weights))


def quarantine_path(output_dir: str) -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_dir.rstrip('/')}/quarantine/run-{stamp}-{uuid.uuid4().hex[:8]}"


def tower_timeline_lenient(feed: Feed, output_dir: str, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED
                           ) -> tuple[DataFrame, DataFrame]:
    """Flagship timeline that sets kept rows with an undecodable date aside.

    The quarantine (release, file_name, line_no, raw line) is written under
    ``<output_dir>/quarantine/run-.../`` as Parquet; earlier runs' folders
    are left alone.  Returns the published timeline and the quarantine.
    """
    good, bad = split_kept_dates(strict_kept(feed))
    qpath = quarantine_path(output_dir)
    bad.write.mode("error").parquet(qpath)
    docs = sharded_timeline(good, weights, seed)
    published = publish_timeline(docs, output_dir, len(weights))
    return published, feed.spark.read.parquet(qpath)


def tower_timeline_header(feed: Feed, output_dir: str, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED) -> DataFrame:
    """Header reading over every landed file, published with text dates."""
    docs = sharded_timeline(header_kept(feed), weights, seed)
    return publish_timeline(docs, output_dir, len(weights), text_dates=True)


def tower_timeline_staged(staged: DataFrame, output_dir: str, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED) -> DataFrame:
    """Staged typed reading, published; a null date fails the job."""
    kept = staged_strict_kept(staged)
    kept = kept.withColumn(
        "date", _fail_if(F.col("date").isNull(), _date_error("undecodable transaction date: release "), F.col("date"))
    )
    docs = sharded_timeline(kept, weights, seed)
    return publish_timeline(docs, output_dir, len(weights))


def tower_timeline_staged_header(staged: DataFrame, output_dir: str, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED
                                 ) -> DataFrame:
    """Staged header reading, published with text dates."""
    docs = sharded_timeline(staged_header_kept(staged), weights, seed)
    return publish_timeline(docs, output_dir, len(weights), text_dates=True)


def strict_kept_priced(feed: Feed) -> DataFrame:
    """Typed kept rows with a date and their unit price."""
    kept = filter_towers_strict(normalize_transactions(feed.data_with_city()))
    return kept.where(F.col("date").isNotNull()).select("city", "date", "district", "unit_price_NTD")


def lenient_kept_with_date(feed: Feed) -> DataFrame:
    """Typed kept rows that have a date (the lenient timeline's input)."""
    return strict_kept(feed).where(F.col("date").isNotNull())


def tower_timeline_by_year(feed: Feed, output_dir: str | None = None) -> DataFrame:
    """One document per city and year; written as JSON Lines when
    ``output_dir`` is given and returned."""
    docs = timeline_by_city_year(lenient_kept_with_date(feed).select("city", "date", "district", "building_state"))
    if output_dir is None:
        return docs
    docs.write.mode("error").json(output_dir)
    schema = T.StructType([*TIMELINE_SCHEMA.fields, T.StructField("year", T.IntegerType(), True)])
    return feed.spark.read.schema(schema).json(output_dir).select("city", "year", "time_slots")


def full_history_timeline(feed: Feed, weights=DEFAULT_WEIGHTS, seed=DEFAULT_SEED) -> DataFrame:
    """One timeline per city over staged history and raw feed together."""
    cols = ["city", "date", "district", "building_state"]
    raw = lenient_kept_with_date(feed).select(*cols)
    staged = staged_strict_kept(feed.staged).where(F.col("date").isNotNull()).select(*cols)
    return sharded_timeline(raw.unionByName(staged), weights, seed)
