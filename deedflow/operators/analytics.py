"""Reports over parsed transactions: decoding audits, feed quality, prices,
tower counts.  All are partial (map-side) aggregations or narrow
projections; per-group work is bounded by distinct values, never by rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.csvtext import BOM, clean_line, csv_fields, remove_ascii_commas
from deedflow.functions.dates import format_yyyymmdd, parse_date_text, roc_date, roc_date_parts, roc_date_text
from deedflow.functions.floors import floor_count, floor_count_first_token
from deedflow.schema import (
    RESIDENTIAL_TOWER,
    RESIDENTIAL_USE,
    STANDARD_HEADER_POSITIONS,
    TOWER_MIN_FLOORS,
    TRANSACTION_COLUMNS,
)
from deedflow.session import bounded_broadcast, materialize
from deedflow.sources.lines import FILE_KEY, LINE_KEY, is_header_line, parsed_once

# --------------------------------------------------------------------------
# column decoders as row-level reports over data lines
# --------------------------------------------------------------------------


def floor_counts(data: DataFrame) -> DataFrame:
    return data.select(*LINE_KEY, "total_floor", floor_count("total_floor").alias("floors"))


def floor_counts_first_token(data: DataFrame) -> DataFrame:
    return data.select(*LINE_KEY, "total_floor", floor_count_first_token("total_floor").alias("floors_first"))


def roc_dates(data: DataFrame) -> DataFrame:
    return data.select(*LINE_KEY, "trans_date", roc_date("trans_date").alias("date"))


def roc_date_texts(data: DataFrame) -> DataFrame:
    return data.select(*LINE_KEY, "trans_date", roc_date_text("trans_date").alias("date_text"))


def roc_date_part_columns(data: DataFrame) -> DataFrame:
    parts = roc_date_parts("trans_date")
    return data.select(
        *LINE_KEY, "trans_date", parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day")
    )


def parse_dates(date_texts: DataFrame, pattern: str = "yyyy-M-d") -> DataFrame:
    """``roc_date_texts`` rows with ``parsed``: midnight UTC of the text."""
    return date_texts.select(*LINE_KEY, "date_text", parse_date_text("date_text", pattern).alias("parsed"))


def format_dates(dates: DataFrame) -> DataFrame:
    """``roc_dates`` rows with ``formatted`` as ``yyyyMMdd``."""
    return dates.select(*LINE_KEY, "date", format_yyyymmdd("date").alias("formatted"))


def clean_notes(data: DataFrame) -> DataFrame:
    return data.select(*LINE_KEY, "note", remove_ascii_commas("note").alias("note_clean"))


def undecodable_values(data: DataFrame) -> DataFrame:
    """Distinct non-empty floor texts decoding to null or 0 and date texts
    decoding to null, with their line counts."""
    floors = floor_count("total_floor")
    bad = F.array(
        F.when(F.col("total_floor").isNotNull() & (F.coalesce(floors, F.lit(0)) == 0),
               F.struct(F.lit("total_floor").alias("column"), F.col("total_floor").alias("value"))),
        F.when(F.col("trans_date").isNotNull() & roc_date("trans_date").isNull(),
               F.struct(F.lit("trans_date").alias("column"), F.col("trans_date").alias("value"))),
    )
    return (
        data.select(F.explode(F.filter(bad, lambda x: x.isNotNull())).alias("b"))
        .groupBy(F.col("b.column").alias("column"), F.col("b.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


# --------------------------------------------------------------------------
# feed structure
# --------------------------------------------------------------------------


def header_drift(heads: DataFrame) -> DataFrame:
    """Files whose first line deviates from the standard header layout."""
    header = F.split(F.col("head1"), ",", -1)
    names = {"pos_district": "鄉鎮市區", "pos_date": "交易年月日", "pos_floors": "總樓層數",
             "pos_state": "建物型態", "pos_use": "主要用途"}
    cols = {k: F.nullif(F.array_position(header, F.lit(v)).cast("int") - 1, F.lit(-1)) for k, v in names.items()}
    out = heads.select(*FILE_KEY, F.size(header).cast("int").alias("n_fields"), *[c.alias(k) for k, c in cols.items()])
    drift = F.col("n_fields") != len(TRANSACTION_COLUMNS)
    for k, v in names.items():
        drift = drift | ~F.col(k).eqNullSafe(F.lit(STANDARD_HEADER_POSITIONS[v]))
    return out.where(drift)


def feed_quality_report(lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Per file: line, header and data counts, malformed lines and values
    that fail to decode.  One pass over the lines against the broadcast
    per-file heads."""
    first_width = F.size(F.split(F.col("head1"), ",", -1))
    joined = lines.join(heads.select(*FILE_KEY, "head1", "head2"), FILE_KEY)
    clean = clean_line("line")
    row = parsed_once(
        joined.select(
            *FILE_KEY,
            F.col("line"),
            is_header_line(clean).alias("is_header"),
            first_width.alias("first_width"),
        ),
        csv_fields(clean_line("line")),
        "fields",
    )
    f = F.col("fields")
    district = F.get(f, TRANSACTION_COLUMNS.index("district"))
    trans_date = F.get(f, TRANSACTION_COLUMNS.index("trans_date"))
    total_floor = F.get(f, TRANSACTION_COLUMNS.index("total_floor"))
    floors = floor_count(total_floor)
    data = ~F.col("is_header")

    def count_data(cond):
        return F.sum(F.when(data & cond, 1).otherwise(0)).cast("bigint")

    return row.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("is_header"), 1).otherwise(0)).cast("bigint").alias("n_header"),
        count_data(F.lit(True)).alias("n_data"),
        count_data(F.size(f) < len(TRANSACTION_COLUMNS)).alias("n_short"),
        count_data(F.size(f) > F.col("first_width")).alias("n_long"),
        count_data(district.isNull()).alias("n_no_district"),
        count_data(roc_date(trans_date).isNull()).alias("n_bad_date"),
        count_data(floors.isNull() | (total_floor.isNotNull() & (floors == 0))).alias("n_bad_floor"),
        F.sum(F.when(F.col("line").startswith(BOM), 1).otherwise(0)).cast("bigint").alias("n_bom"),
        F.sum(F.when(F.col("line").endswith("\r"), 1).otherwise(0)).cast("bigint").alias("n_crlf"),
    )


def duplicate_lines(kept_lines: DataFrame) -> DataFrame:
    """Cleaned data-line texts occurring twice or more, with the number of
    occurrences and of files holding them.  Counted per (text, file) first,
    so the second shuffle carries one row per text and file."""
    per_file = kept_lines.groupBy("clean", *FILE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy(F.col("clean").alias("line"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_files"))
        .where(F.col("n") >= 2)
    )


def release_overlap(data: DataFrame) -> DataFrame:
    """Sales (serial numbers) present in two or more releases."""
    base = (
        data.where(F.col("serial_num").isNotNull())
        .groupBy("serial_num", "release", "unit_price_NTD")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        base.groupBy("serial_num")
        .agg(
            F.count_distinct("release").alias("n_releases"),
            F.array_sort(F.collect_set("release")).alias("releases"),
            F.sum("n").alias("n_lines"),
            F.count_distinct("unit_price_NTD").alias("n_unit_prices"),
        )
        .where(F.col("n_releases") >= 2)
    )


# --------------------------------------------------------------------------
# prices
# --------------------------------------------------------------------------


def _priced(data_with_city: DataFrame) -> DataFrame:
    return data_with_city.where(F.col("district").isNotNull() & (F.col("unit_price_NTD") > 0))


def unit_price_by_district(data_with_city: DataFrame) -> DataFrame:
    return _priced(data_with_city).groupBy("city", "district").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("unit_price_NTD").alias("avg_unit_price"),
        F.min("unit_price_NTD").alias("min_unit_price"),
        F.max("unit_price_NTD").alias("max_unit_price"),
    )


def exact_medians(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """``keys``, ``name`` and ``n``: the median of each group's ``value``
    (the mean of the two middle ones if their number is even) and how many
    there are.

    Equal values are counted before the shuffle; a running count over the
    distinct ones then finds the middle, which can spill, while an aggregate
    would hold a group's distinct values in memory."""
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_same"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_same").over(group.orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("_same").over(group)
    placed = counted.select(*keys, F.col(value).alias("_value"), upto.alias("_upto"), total.alias("_n"))
    lower = F.min(F.when(2 * F.col("_upto") >= F.col("_n"), F.col("_value")))
    upper = F.min(F.when(2 * F.col("_upto") > F.col("_n"), F.col("_value")))
    return placed.groupBy(*keys).agg(((lower + upper) / 2).cast("double").alias(name), F.max("_n").alias("n"))


def price_outliers(data_with_city: DataFrame, min_lines: int = 20, threshold: float = 5.0) -> DataFrame:
    """Sales whose unit price is more than ``threshold`` median absolute
    deviations from the median of their (city, district).
    """
    # The priced lines feed three aggregations; write them once (slim
    # columns) rather than parse every line three times.
    priced = materialize(_priced(data_with_city).select(*LINE_KEY, "city", "district", "unit_price_NTD"))
    groups = exact_medians(priced, ["city", "district"], "unit_price_NTD", "median").where(F.col("n") >= min_lines)
    # One row per (city, district): broadcast under a size check, so a
    # district holding most sales is never shuffled into one task.
    medians = bounded_broadcast(groups.select("city", "district", "median"))
    with_dev = priced.join(medians, ["city", "district"]).withColumn(
        "dev", F.abs(F.col("unit_price_NTD") - F.col("median"))
    )
    mads = bounded_broadcast(exact_medians(with_dev, ["city", "district"], "dev", "mad").drop("n"))
    return (
        with_dev.join(mads, ["city", "district"])
        .where((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad")))
        .select(*LINE_KEY, "city", "district", "unit_price_NTD", "median", "mad",
                (F.col("dev") / F.col("mad")).alias("score"))
    )


def approx_unit_price_quantiles(data_with_city: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50/p90/p99 of unit prices above 0 per city (rank error
    at most 1/accuracy of the group size)."""
    q = F.percentile_approx("unit_price_NTD", [0.5, 0.9, 0.99], accuracy)
    return (
        data_with_city.where(F.col("unit_price_NTD") > 0)
        .groupBy("city")
        .agg(q.alias("q"))
        .select("city", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_distinct_serials_by_city(data_with_city: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct serial numbers per city."""
    return (
        data_with_city.where(F.col("serial_num").isNotNull())
        .groupBy("city")
        .agg(F.approx_count_distinct("serial_num", rsd).cast("double").alias("approx_serials"))
    )


# --------------------------------------------------------------------------
# towers
# --------------------------------------------------------------------------


def floor_distribution_by_city(data_with_city: DataFrame) -> DataFrame:
    return data_with_city.groupBy("city", floor_count("total_floor").alias("floors")).agg(
        F.count(F.lit(1)).alias("n")
    )


def tower_share_by_city_year(data_with_city: DataFrame) -> DataFrame:
    """Share of exactly-residential sales with a date that are in towers."""
    date = roc_date("trans_date")
    residential = data_with_city.where(
        F.col("district").isNotNull() & (F.col("main_use") == RESIDENTIAL_USE) & date.isNotNull()
    )
    tower = F.col("building_state").startswith(RESIDENTIAL_TOWER) & (floor_count("total_floor") >= TOWER_MIN_FLOORS)
    return (
        residential.groupBy("city", F.year(date).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("n_residential"),
            F.count_if(F.coalesce(tower, F.lit(False))).alias("n_tower"),
        )
        .withColumn("share", F.col("n_tower") / F.col("n_residential"))
    )


def tower_counts_by_city_month(kept_with_date: DataFrame) -> DataFrame:
    return kept_with_date.groupBy("city", F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("district").alias("n_districts")
    )


def tower_running_totals(monthly: DataFrame) -> DataFrame:
    """Monthly counts with the city's running total.  The window holds one
    row per city and month, so its partitions stay small."""
    w = Window.partitionBy("city").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("city", "month", "n_events", F.sum("n_events").over(w).alias("cumulative"))


def top_tower_districts(kept_with_date: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` districts of each city with the most kept sales."""
    counts = kept_with_date.groupBy("city", "district").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("city").orderBy(F.col("n").desc(), F.col("district").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("city", "rank", "district", "n")
    )


def tower_unit_price_by_city_month(kept_priced: DataFrame) -> DataFrame:
    """Per city and month of the sale date: number of kept tower sales with
    a positive unit price, their exact median and their mean unit price."""
    priced = kept_priced.where(F.col("unit_price_NTD") > 0).withColumn("month", F.trunc("date", "month"))
    means = priced.groupBy("city", "month").agg(F.avg("unit_price_NTD").alias("avg_unit_price"))
    medians = exact_medians(priced, ["city", "month"], "unit_price_NTD", "median_unit_price")
    same = medians["city"].eqNullSafe(means["city"]) & medians["month"].eqNullSafe(means["month"])
    return medians.join(means, same).select(medians["city"], medians["month"], "n", "median_unit_price", "avg_unit_price")


def sales_by_release_city(data_with_city: DataFrame) -> DataFrame:
    """Per release and city: data lines, lines with a district, kept tower
    sales (typed reading) and kept tower sales whose date does not decode.
    One pass with partial aggregation; a completeness check of each release
    before its timeline is published."""
    date = roc_date("trans_date")
    floors = floor_count("total_floor")
    kept = F.col("district").isNotNull() & F.coalesce(
        (F.col("main_use") == RESIDENTIAL_USE)
        & F.col("building_state").startswith(RESIDENTIAL_TOWER)
        & (floors >= TOWER_MIN_FLOORS),
        F.lit(False),
    )
    return data_with_city.groupBy("release", "city").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count("district").alias("n_with_district"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(kept & date.isNull()).alias("n_kept_bad_date"),
    )


def reporting_lag_by_city_month(data: DataFrame, file_city: DataFrame) -> DataFrame:
    """Per city and month of the sale date, how many sales first landed in
    each later month and what share of all known ones was known by then.

    ``data`` holds data lines with ``clean`` and ``landed_at``.  A sale counts
    once, by its first landed line (ties by release, file and line), found
    with partial aggregation; a lag is counted in calendar months (UTC) and is
    negative if a line landed before the month of its date."""
    fields = parsed_once(data, csv_fields(F.col("clean")), "fields")
    first = F.min(F.struct("landed_at", *LINE_KEY, F.get("fields", F.lit(TRANSACTION_COLUMNS.index("trans_date"))).alias("trans_date")))
    sales = (
        fields.groupBy(F.get("fields", F.lit(TRANSACTION_COLUMNS.index("serial_num"))).alias("serial_num")).agg(first.alias("f"))
        .where(F.col("serial_num").isNotNull()).select("f.*")
    )
    landed = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    month = F.trunc(roc_date("trans_date"), "month")
    lag = (F.year("landed") - F.year("month")) * 12 + F.month("landed") - F.month("month")
    counts = (
        sales.join(file_city, FILE_KEY).select("city", month.alias("month"), landed.alias("landed"))
        .where("month is not null").groupBy("city", "month", lag.cast("int").alias("lag_months")).agg(F.count(F.lit(1)).alias("n_new"))
    )
    by_month = Window.partitionBy("city", "month")
    known = F.sum("n_new").over(by_month.orderBy("lag_months"))
    return counts.select("city", "month", "lag_months", "n_new", known.alias("n_known"), (known / F.sum("n_new").over(by_month)).alias("share"))
