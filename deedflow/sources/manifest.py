"""Release manifests: which city each landed file belongs to.

``manifest_lines`` holds each release's ``manifest.csv`` as raw lines
(``name,unused,description``).  Field 0 is a file name and the first three
characters of field 2 are the city.  A file may be listed more than once;
the typed readers take the first listing, the staging step the last.

Manifests do not grow with the feed, so the per-file city table is small;
it is still materialised and size-checked before it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedflow.session import bounded_broadcast

FILE_KEY = ["release", "file_name"]
CITY_LENGTH = 3


def _strip_cr(c):
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def scan_manifest(manifest_lines: DataFrame) -> DataFrame:
    """Every manifest line as ``(release, line_no, file_name, description)``.

    One trailing CR is removed and the line split on every comma; quotes mean
    nothing.  ``description`` is null for lines with fewer than three fields.
    The header line is a row like any other.
    """
    parts = F.split(_strip_cr(F.col("line")), ",", -1)
    return manifest_lines.select(
        "release",
        "line_no",
        F.get(parts, 0).alias("file_name"),
        F.get(parts, 2).alias("description"),
    )


def city_of(description):
    """The city: the first three characters (not bytes) of a description."""
    return F.substring(description, 1, CITY_LENGTH)


def city_from_description(manifest_lines: DataFrame) -> DataFrame:
    """City of each manifest line that has a description."""
    return (
        scan_manifest(manifest_lines)
        .where(F.col("description").isNotNull())
        .select("release", "line_no", city_of(F.col("description")).alias("city"))
    )


def listings(manifest_lines: DataFrame) -> DataFrame:
    """Manifest lines that list a file (not the header, not blank)."""
    return (
        scan_manifest(manifest_lines)
        .where(~F.col("file_name").isin("", "name"))
        .withColumn("city", city_of(F.col("description")))
    )


def file_cities(manifest_lines: DataFrame, listing: str = "first") -> DataFrame:
    """One row per listed ``(release, file_name)`` with the city of its first
    (lowest ``line_no``) or last listing."""
    pick = F.min_by if listing == "first" else F.max_by
    return (
        scan_manifest(manifest_lines)
        .withColumn("city", city_of(F.col("description")))
        .groupBy(*FILE_KEY)
        .agg(pick("city", "line_no").alias("city"))
    )


def checked_city(city: str = "city", listed: str = "listed"):
    """``city``, or an error naming the release and file when the file has
    no listing in its release's manifest."""
    return F.when(
        ~F.col(listed),
        F.raise_error(F.concat(F.lit("file absent from its release's manifest: release "),
                               F.col("release"), F.lit(", file "), F.col("file_name"))),
    ).otherwise(F.col(city))


def attach_cities(files: DataFrame, manifest_lines: DataFrame, listing: str = "first", required: bool = True) -> DataFrame:
    """Add ``city`` to a per-file table (one row per ``(release, file_name)``).

    With ``required`` a file absent from its release's manifest fails the job
    with an error naming the release and the file.  The result is
    materialised and, within its size bound, marked for broadcast.
    """
    cities = file_cities(manifest_lines, listing).withColumn("_listed", F.lit(True))
    joined = files.join(cities, FILE_KEY, "left")
    if required:
        city = F.when(
            F.col("_listed").isNull(),
            F.raise_error(F.concat(F.lit("file absent from its release's manifest: release "),
                                   F.col("release"), F.lit(", file "), F.col("file_name"))),
        ).otherwise(F.col("city"))
    else:
        city = F.col("city")
    return bounded_broadcast(joined.withColumn("city", city).drop("_listed"))


def manifest_for_files(manifest_lines: DataFrame, heads: DataFrame) -> DataFrame:
    """City of each landed file from its last listing; null when unlisted."""
    files = attach_cities(heads.select(*FILE_KEY), manifest_lines, listing="last", required=False)
    return files.select(*FILE_KEY, "city")


def manifest_coverage(manifest_lines: DataFrame, heads: DataFrame) -> DataFrame:
    """Reconcile landed files with their release manifests.

    One row per file landed or listed: ``in_feed``, ``n_listings``,
    ``n_cities`` and a ``status`` of ``unlisted``, ``conflict`` (listed with
    more than one city), ``repeated``, ``not_landed`` or ``ok``.
    """
    listed = listings(manifest_lines).groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("n_listings"), F.count_distinct("city").alias("n_cities")
    )
    landed = heads.select(*FILE_KEY).withColumn("in_feed", F.lit(True))
    both = landed.join(listed, FILE_KEY, "full_outer")
    in_feed = F.coalesce(F.col("in_feed"), F.lit(False))
    n_listings = F.coalesce(F.col("n_listings"), F.lit(0)).cast("bigint")
    n_cities = F.coalesce(F.col("n_cities"), F.lit(0)).cast("bigint")
    status = (
        F.when(in_feed & (n_listings == 0), "unlisted")
        .when(n_cities > 1, "conflict")
        .when(n_listings > 1, "repeated")
        .when(~in_feed, "not_landed")
        .otherwise("ok")
    )
    return both.select(
        *FILE_KEY,
        in_feed.alias("in_feed"),
        n_listings.alias("n_listings"),
        n_cities.alias("n_cities"),
        status.alias("status"),
    )


def city_name_variants(manifest_lines: DataFrame) -> DataFrame:
    """Files whose first-listing city differs between releases, with the
    distinct cities (code-point order) and the number of listing releases."""
    per_release = (
        listings(manifest_lines).groupBy(*FILE_KEY).agg(F.min_by("city", "line_no").alias("city"))
    )
    return (
        per_release.groupBy("file_name")
        .agg(
            F.array_sort(F.collect_set("city")).alias("cities"),
            F.count_distinct("release").alias("n_releases"),
        )
        .where(F.size("cities") > 1)
    )
