"""Runnable jobs: each takes a session and the folder of landed tables
(``deal_lines``, ``manifest_lines``, ``staged_deals``, ``release_archives``
as Parquet) and returns its result as a DataFrame.  Jobs that publish
files write them to a fresh folder under the session's checkpoint folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import analytics, comparables, linking, prices, resales, timeline, transactions
from deedflow.operators.history import merge_into_history, read_history
from deedflow.plans import timelines as tl
from deedflow.plans.versions import store_versions
from deedflow.plans.warehouse import build_warehouse
from deedflow.schema import TRANSACTION_COLUMNS
from deedflow.session import scratch_path
from deedflow.sinks.publish import check_output as check_published
from deedflow.sources import lines as src
from deedflow.sources import manifest as man
from deedflow.sources.feed import Feed
from deedflow.sources.landed import LandedFeed
from deedflow.sources.lines import FILE_KEY, LINE_KEY


def _feed(spark: SparkSession, tables_dir: str) -> Feed:
    return Feed.open(spark, tables_dir)


# ---------------------------------------------------------------- sources


def scan_release(spark: SparkSession, tables_dir: str, mode: str = "hist_season", year=108, season=2,
                 pub_date=None) -> DataFrame:
    """Rows of one landed release (default: season 2 of ROC year 108)."""
    return src.scan_release(_feed(spark, tables_dir).raw_lines, mode, year, season, pub_date)


def select_files(spark: SparkSession, tables_dir: str, names=None) -> DataFrame:
    """Rows of the requested sales files; a name that never landed fails."""
    lines = _feed(spark, tables_dir).raw_lines
    return src.select_files(lines) if names is None else src.select_files(lines, names)


def scan_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales files of each release with line counts."""
    feed = _feed(spark, tables_dir)
    return src.scan_directory(feed.raw_lines, feed.files)


def file_index(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store one row per landed file with its two head lines, unchanged, its
    number of lines and its city, for other jobs and streams to read.  A file
    that its release's manifest lacks is an error.  After more lines have
    landed, the index is built again into a new folder; that reads the key
    columns and two lines per file."""
    feed, path = _feed(spark, tables_dir), output_dir or scratch_path(spark, "file-index")
    heads = feed.heads.select(*FILE_KEY, F.col("first_line").alias("head_1"), F.col("second_line").alias("head_2"), "n_lines")
    heads.join(feed.file_city, FILE_KEY).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def head_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first two lines of every landed file."""
    feed = _feed(spark, tables_dir)
    return src.head_lines(feed.raw_lines, feed.heads)


def drop_header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line except its file's header lines and their repeats."""
    feed = _feed(spark, tables_dir)
    return src.drop_header_lines(feed.raw_lines, feed.heads).select(*LINE_KEY, "line")


def scan_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line parsed into the 28 typed columns by position."""
    return src.scan_csv_typed(_feed(spark, tables_dir).lines)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines split on every comma, ignoring quotes."""
    feed = _feed(spark, tables_dir)
    return src.split_fields(feed.lines, feed.heads)


def scan_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every manifest line as positional fields."""
    return man.scan_manifest(_feed(spark, tables_dir).manifest)


def city_from_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of each manifest line with a description."""
    return man.city_from_description(_feed(spark, tables_dir).manifest)


def join_manifest_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line tagged with its file's city (first listing)."""
    feed = _feed(spark, tables_dir)
    return feed.raw_lines.select(*LINE_KEY).join(feed.file_city, FILE_KEY).select(*LINE_KEY, "city")


def manifest_for_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City of each landed file from its last listing, null when unlisted."""
    feed = _feed(spark, tables_dir)
    return man.manifest_for_files(feed.manifest, feed.files)


def manifest_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files against manifest listings."""
    feed = _feed(spark, tables_dir)
    return man.manifest_coverage(feed.manifest, feed.files)


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose manifest city changes between releases."""
    return man.city_name_variants(_feed(spark, tables_dir).manifest)


def scan_csv_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows without the header row that staging kept."""
    return tl.scan_csv_staged(_feed(spark, tables_dir).staged)


def release_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kind, ROC year and quarter or publication date of every release."""
    from deedflow.functions.releases import release_description

    feed = _feed(spark, tables_dir)
    tokens = (
        feed.raw_lines.select("release").distinct()
        .unionByName(feed.manifest.select("release").distinct())
        .unionByName(feed.archives.select("release").distinct())
        .distinct()
    )
    d = release_description(F.col("release"))
    return tokens.select("release", d["mode"].alias("mode"), d["roc_year"].alias("roc_year"),
                         d["season"].alias("season"), d["pub_date"].alias("pub_date"),
                         d["gregorian_year"].alias("gregorian_year"))


# ---------------------------------------------------------------- decoding


def floor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded floor count of every data line (typed rule)."""
    return analytics.floor_counts(_feed(spark, tables_dir).data())


def floor_counts_first_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floor count of the text before the first 層 (header rule)."""
    return analytics.floor_counts_first_token(_feed(spark, tables_dir).data())


def roc_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated Gregorian date of every data line's ROC date."""
    return analytics.roc_dates(_feed(spark, tables_dir).data())


def roc_date_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unvalidated Gregorian date text of every data line's ROC date."""
    return analytics.roc_date_texts(_feed(spark, tables_dir).data())


def roc_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gregorian year and the month and day text of every ROC date."""
    return analytics.roc_date_part_columns(_feed(spark, tables_dir).data())


def parse_dates(spark: SparkSession, tables_dir: str, pattern: str = "yyyy-M-d") -> DataFrame:
    """Midnight UTC of the header reading's date texts, parsed with ``pattern``."""
    return analytics.parse_dates(analytics.roc_date_texts(_feed(spark, tables_dir).data()), pattern)


def format_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded dates written as ``yyyyMMdd``."""
    return analytics.format_dates(analytics.roc_dates(_feed(spark, tables_dir).data()))


def clean_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes with ASCII commas removed."""
    return analytics.clean_notes(_feed(spark, tables_dir).data())


def normalize_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines with a district, plus decoded floors and date."""
    data = _feed(spark, tables_dir).data()
    return transactions.normalize_transactions(data).select(*LINE_KEY, *TRANSACTION_COLUMNS, "total_floor_trans", "date")


def filter_towers_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines kept by the typed reading's exact tower tests."""
    data = _feed(spark, tables_dir).data()
    kept = transactions.filter_towers_strict(transactions.normalize_transactions(data))
    return kept.select(*LINE_KEY, "district", "building_state", "main_use", "total_floor", "total_floor_trans",
                       "date", "serial_num")


def bind_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key fields of every data line read by its file's own header names."""
    feed = _feed(spark, tables_dir)
    return transactions.bind_header(feed.lines, feed.heads)


def filter_towers_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header-bound data lines kept by the substring tower tests."""
    feed = _feed(spark, tables_dir)
    return transactions.filter_towers_contains(transactions.bind_header(feed.lines, feed.heads))


def variant_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines kept by exactly one of the two readings."""
    feed = _feed(spark, tables_dir)
    return transactions.variant_disagreements(feed.lines, feed.heads)


def undecodable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct floor and date texts that fail to decode, with counts."""
    return analytics.undecodable_values(_feed(spark, tables_dir).data())


# ---------------------------------------------------------------- structure


def header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose first line deviates from the standard header layout."""
    return analytics.header_drift(_feed(spark, tables_dir).heads)


def feed_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file line, header and malformed-value counts."""
    feed = _feed(spark, tables_dir)
    return analytics.feed_quality_report(feed.lines, feed.heads)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-line texts occurring more than once in the feed."""
    feed = _feed(spark, tables_dir)
    return analytics.duplicate_lines(src.drop_header_lines(feed.raw_lines, feed.heads))


def release_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales present in several releases, with price changes."""
    return analytics.release_overlap(_feed(spark, tables_dir).data())


# ---------------------------------------------------------------- prices


def unit_price_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price count, mean, minimum and maximum per city and district."""
    return analytics.unit_price_by_district(_feed(spark, tables_dir).data_with_city())


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales far (in median absolute deviations) from their district's median price."""
    return analytics.price_outliers(_feed(spark, tables_dir).data_with_city())


def approx_unit_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 unit price per city."""
    return analytics.approx_unit_price_quantiles(_feed(spark, tables_dir).data_with_city())


def approx_distinct_serials_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct sales per city."""
    return analytics.approx_distinct_serials_by_city(_feed(spark, tables_dir).data_with_city())


def link_same_property(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of sales linked through shared addresses."""
    return linking.link_same_property(_feed(spark, tables_dir).data_with_city())


def merge_release_into_history(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """Merge every landed release into a history table (season releases
    first, then the rest), merge one release again to show it changes
    nothing, and return the current history."""
    feed = _feed(spark, tables_dir)
    history_dir = history_dir or scratch_path(spark, "history")
    rows = feed.data_with_city()
    landed = sorted({r.release for r in feed.files.select("release").distinct().collect()})
    seasons = [r for r in landed if re.fullmatch(r"[0-9]{3}S[1-4]", r)]
    others = [r for r in landed if r not in seasons]
    merge_into_history(spark, history_dir, rows.where(F.col("release").isin(seasons)), seasons)
    v = merge_into_history(spark, history_dir, rows.where(F.col("release").isin(others)), others)
    again = merge_into_history(spark, history_dir, rows.where(F.col("release").isin(seasons)), seasons)
    if again != v:
        raise RuntimeError("merging an already merged release wrote a new history version")
    current, _, _ = read_history(spark, history_dir)
    return current.drop("merged_in")


# ---------------------------------------------------------------- warehouse


def sales_warehouse(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One clean, current row per sale over landed lines, archives and staged
    history, stored; without ``output_dir`` the stored table is shared by all
    jobs of the session until landed files change."""
    feed = _feed(spark, tables_dir)
    if output_dir:
        return build_warehouse(feed, output_dir)
    return feed.shared("sales", lambda: build_warehouse(feed, scratch_path(spark, "warehouse")))


def city_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly price index per city with district and building type held fixed."""
    return prices.city_price_index(sales_warehouse(spark, tables_dir))


def comparable_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most comparable earlier sales of every sale."""
    return comparables.comparable_sales(sales_warehouse(spark, tables_dir))


def resale_gains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each resold property was held and what it gained."""
    return resales.resale_gains(sales_warehouse(spark, tables_dir))


def sale_versions(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every version of every sale, stored; without ``output_dir`` the stored
    table is shared by all jobs of the session until landed files change."""
    feed = _feed(spark, tables_dir)
    if output_dir:
        return store_versions(feed, output_dir)
    return feed.shared("versions", lambda: store_versions(feed, scratch_path(spark, "versions")))


def reporting_lag_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each month's sales is known after each month of landing."""
    feed = _feed(spark, tables_dir)
    landed = feed.lines.select(*LINE_KEY, "line", "landed_at")
    return analytics.reporting_lag_by_city_month(src.drop_header_lines(landed, feed.heads), feed.file_city)


# ---------------------------------------------------------------- towers


def events_by_city_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales of each city and day as one sorted event list."""
    kept = tl.strict_kept(_feed(spark, tables_dir))
    return timeline.events_by_city_date(kept)


def timeline_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's day groups nested into a date-ordered timeline."""
    kept = tl.strict_kept(_feed(spark, tables_dir))
    return timeline.build_timeline(kept)


def distinct_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct kept events per city, date, district and building type."""
    return timeline.distinct_events(tl.strict_kept(_feed(spark, tables_dir)))


def order_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sales in date order with a gapless position."""
    return timeline.order_by_date(tl.strict_kept(_feed(spark, tables_dir)))


def random_split(spark: SparkSession, tables_dir: str, weights=(0.5, 0.5), seed: int = 1) -> DataFrame:
    """Seeded, reproducible shard of every city document."""
    docs = timeline.build_timeline(tl.strict_kept(_feed(spark, tables_dir)))
    return timeline.random_split(docs.select("city"), weights, seed).select("city", "draw", "shard")


def json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city timeline as one compact JSON text."""
    return timeline.json_documents(timeline.build_timeline(tl.strict_kept(_feed(spark, tables_dir))))


def tower_timeline(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Flagship: publish the typed timeline; fails on an undecodable date."""
    return tl.tower_timeline(_feed(spark, tables_dir), output_dir or scratch_path(spark, "tower_timeline"))


def tower_timeline_distinct(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The flagship timeline with identical events merged."""
    return tl.tower_timeline(_feed(spark, tables_dir), output_dir or scratch_path(spark, "tower_timeline_distinct"),
                             distinct=True)


def tower_timeline_lenient(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The flagship timeline, kept sales with undecodable dates quarantined."""
    published, _ = tl.tower_timeline_lenient(
        _feed(spark, tables_dir), output_dir or scratch_path(spark, "tower_timeline_lenient")
    )
    return published


def timeline_from_landed_files(spark: SparkSession, landed_dir: str, output_dir: str | None = None) -> DataFrame:
    """The lenient flagship timeline straight from landed files:
    ``landed_dir`` holds one folder ``release=<token>`` per release with its
    ``manifest.csv`` and sales files, and nothing else is read."""
    published, _ = tl.tower_timeline_lenient(
        LandedFeed(spark, landed_dir), output_dir or scratch_path(spark, "timeline_from_landed_files")
    )
    return published


def tower_timeline_header(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The header reading's timeline, published with text dates."""
    return tl.tower_timeline_header(_feed(spark, tables_dir), output_dir or scratch_path(spark, "tower_timeline_header"))


def publish_header_documents(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The header reading's timelines published from ready-made JSON texts;
    kept sales without a readable date are set aside."""
    return tl.publish_header_documents(_feed(spark, tables_dir), output_dir or scratch_path(spark, "header_documents"))


def tower_timeline_staged(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The staged typed reading's timeline, published."""
    return tl.tower_timeline_staged(_feed(spark, tables_dir).staged,
                                    output_dir or scratch_path(spark, "tower_timeline_staged"))


def tower_timeline_staged_header(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The staged header reading's timeline, published."""
    return tl.tower_timeline_staged_header(_feed(spark, tables_dir).staged,
                                           output_dir or scratch_path(spark, "tower_timeline_staged_header"))


def tower_timeline_by_year(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """One timeline document per city and year, written as JSON Lines."""
    return tl.tower_timeline_by_year(_feed(spark, tables_dir), output_dir or scratch_path(spark, "tower_timeline_by_year"))


def full_history_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One timeline per city over staged history and raw feed."""
    return tl.full_history_timeline(_feed(spark, tables_dir))


def check_output(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish the lenient timeline into an empty folder and check it."""
    feed = _feed(spark, tables_dir)
    output_dir = output_dir or scratch_path(spark, "check_output")
    tl.tower_timeline_lenient(feed, output_dir)
    expected = tl.lenient_kept_with_date(feed).select("city").distinct().count()
    return check_published(spark, output_dir, 2, expected)


def tower_counts_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tower sales and districts per city and month."""
    return analytics.tower_counts_by_city_month(tl.lenient_kept_with_date(_feed(spark, tables_dir)))


def tower_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly kept tower sales per city with a running total."""
    monthly = analytics.tower_counts_by_city_month(tl.lenient_kept_with_date(_feed(spark, tables_dir)))
    return analytics.tower_running_totals(monthly)


def top_tower_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five districts of each city with the most kept tower sales."""
    return analytics.top_tower_districts(tl.lenient_kept_with_date(_feed(spark, tables_dir)))


def tower_share_by_city_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of residential sales in towers per city and year."""
    return analytics.tower_share_by_city_year(_feed(spark, tables_dir).data_with_city())


def tower_unit_price_by_city_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count, median and mean unit price of kept tower sales per city."""
    return analytics.tower_unit_price_by_city_month(tl.strict_kept_priced(_feed(spark, tables_dir)))


def sales_by_release_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines, kept tower sales and kept sales with undecodable dates per release and city."""
    return analytics.sales_by_release_city(_feed(spark, tables_dir).data_with_city())


def floor_distribution_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of decoded floor counts per city."""
    return analytics.floor_distribution_by_city(_feed(spark, tables_dir).data_with_city())


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged history (every row) and raw data lines as one typed table."""
    feed = _feed(spark, tables_dir)
    cols = ["release", "file_name", *TRANSACTION_COLUMNS, "city"]
    staged = feed.staged.select(F.lit("staged").alias("source"), *cols)
    raw = feed.data_with_city().select(F.lit("raw").alias("source"), *cols)
    return staged.unionByName(raw)


# ---------------------------------------------------------------- archives and staging


def scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every member of every landed archive."""
    from deedflow.sources.archives import scan_archives as expand

    return expand(_feed(spark, tables_dir).archives)


def ingest_releases(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Archives -> typed sales rows with city, stored partitioned by release."""
    from deedflow.plans.ingest import ingest_releases as ingest

    return ingest(_feed(spark, tables_dir).archives, output_dir or scratch_path(spark, "ingested"))


def write_staged_csv(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every landed sales file rewritten as a staged CSV."""
    from deedflow.plans.ingest import write_staged_csv as write

    return write(_feed(spark, tables_dir), output_dir or scratch_path(spark, "staged_csv"))


def unit_price_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the unit-price model on the landed sales and predict every one."""
    from deedflow.operators.model import predict_unit_prices

    scored, _ = predict_unit_prices(_feed(spark, tables_dir).data_with_city())
    return scored
