"""Nesting kept sales into per-city, date-ordered timelines.

Input rows carry ``city``, ``date``, ``district`` and ``building_state``.
Identical events are first counted with a partial (map-side) aggregation,
so the shuffles carry one row per distinct event instead of one per sale,
and a hot city or day does not concentrate raw rows in one task.  The
repeats are restored with ``array_repeat`` when the arrays are built.

A city document holds that city's whole history in one value, as the
published format requires; :func:`timeline_by_city_year` cuts documents by
year for feeds where that value would grow too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.releases import shard_draw, shard_of

EVENT_KEY = ["city", "date", "district", "building_state"]


def _expand(counted: Column) -> Column:
    """Sorted ``(district, building_state, n)`` structs -> events with repeats."""
    return F.flatten(
        F.transform(
            counted,
            lambda e: F.array_repeat(
                F.struct(e["district"].alias("district"), e["building_state"].alias("building_state")),
                e["n"].cast("int"),
            ),
        )
    )


def events_by_city_date(kept: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per ``(city, date)`` with ``events`` sorted by district then
    building type (code-point order), repeats kept unless ``distinct``, and
    ``n_events``.  A null date forms its own group."""
    counted = kept.groupBy(*EVENT_KEY).agg(F.count(F.lit(1)).alias("n"))
    if distinct:
        counted = counted.withColumn("n", F.lit(1).cast("bigint"))
    return days_from_event_counts(counted)


def days_from_event_counts(counted: DataFrame) -> DataFrame:
    """``(city, date, district, building_state, n)`` event counts -> one row
    per ``(city, date)`` with the sorted, repeated events."""
    return (
        counted.groupBy("city", "date")
        .agg(F.sort_array(F.collect_list(F.struct("district", "building_state", "n"))).alias("counted"))
        .select("city", "date", _expand(F.col("counted")).alias("events"))
        .withColumn("n_events", F.size("events").cast("int"))
    )


def timeline_by_city(day_groups: DataFrame, key: Sequence[str] = ("city",)) -> DataFrame:
    """One row per ``key`` with ``time_slots``: ``{date, events}`` sorted by
    date ascending, a null date last."""
    slots = F.sort_array(
        F.collect_list(F.struct(F.col("date").isNull().alias("null_date"), "date", "events"))
    )
    return day_groups.groupBy(*key).agg(
        F.transform(slots, lambda s: F.struct(s["date"].alias("date"), s["events"].alias("events"))).alias(
            "time_slots"
        )
    )


def build_timeline(kept: DataFrame, distinct: bool = False) -> DataFrame:
    """Kept rows -> ``(city, time_slots)``."""
    return timeline_by_city(events_by_city_date(kept, distinct=distinct))


def timeline_by_city_year(kept: DataFrame) -> DataFrame:
    """``(city, year, time_slots)``: one document per city and calendar year
    of the date, so no document holds a whole history."""
    days = events_by_city_date(kept).withColumn("year", F.year("date"))
    return timeline_by_city(days, key=("city", "year")).select("city", "year", "time_slots")


def distinct_events(kept: DataFrame) -> DataFrame:
    """Distinct ``(city, date, district, building_state)``; nulls compare
    equal, text exactly."""
    return kept.select(*EVENT_KEY).distinct()


def order_by_date(kept: DataFrame) -> DataFrame:
    """Kept rows with ``pos``, their 1-based rank by date (null last), city,
    district, building type, release, file and line.

    The global order comes from one range-partitioned sort; positions are
    then numbered by counting each partition's rows (a tiny job) and adding
    the running offset, so no single task sees all rows.
    """
    order = [
        F.col("date").asc_nulls_last(),
        F.col("city").asc_nulls_first(),
        F.col("district").asc_nulls_first(),
        F.col("building_state").asc_nulls_first(),
        F.col("release").asc_nulls_first(),
        F.col("file_name").asc_nulls_first(),
        F.col("line_no").asc_nulls_first(),
    ]
    cols = ["release", "file_name", "line_no", "city", "date", "district", "building_state"]
    return zip_with_position(kept.select(*cols), order)


def zip_with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a gapless 1-based ``pos`` following ``order`` across the whole
    table without funnelling rows through one task.

    A range-partitioned sort is materialised with each row's partition and
    index inside it (both read off ``monotonically_increasing_id`` in the
    same pass); per-partition counts give running offsets on a table with
    one row per partition.
    """
    from pyspark.sql import Window

    from deedflow.session import bounded_broadcast, materialize

    mono = F.monotonically_increasing_id()
    sorted_df = materialize(
        df.sort(*order)
        .withColumn("_id", mono)
        .withColumn("_part", F.shiftright(F.col("_id"), 33))
        .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), 33))
    )
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        sorted_df.join(bounded_broadcast(offsets), "_part")
        .withColumn("pos", (F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_id", "_part", "_local", "_offset")
    )


def random_split(documents: DataFrame, weights: Sequence[float] = (0.5, 0.5), seed: int = 1,
                 key: str = "city") -> DataFrame:
    """Add ``draw`` and the 1-based ``shard`` of each document."""
    draw = shard_draw(key, seed)
    return documents.withColumn("draw", draw).withColumn("shard", shard_of(F.col("draw"), weights))


def json_documents(timelines: DataFrame) -> DataFrame:
    """``(city, doc)``: compact JSON of ``{city, time_slots}``, non-ASCII
    left as it is, null-valued keys omitted."""
    return timelines.select("city", F.to_json(F.struct("city", "time_slots")).alias("doc"))
