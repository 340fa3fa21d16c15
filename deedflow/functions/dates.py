"""ROC (Minguo) calendar dates and Gregorian date text.

A transaction date is written ``YYYMMDD`` with the ROC year (Gregorian year
minus 1911).  Six-digit values are read as a zero-padded ``YYMMDD``.  Only
text of six or seven ASCII digits is a date; anything else decodes to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROC_YEAR_OFFSET = 1911


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_roc_digits(c: Column | str) -> Column:
    """True when the text is six or seven ASCII digits."""
    c = _col(c)
    return F.length(c).isin(6, 7) & (F.translate(c, "0123456789", "") == "")


def _padded(c: Column) -> Column:
    return F.lpad(c, 7, "0")


def roc_date(c: Column | str) -> Column:
    """Validated Gregorian date of a ROC ``YYYMMDD`` text, or null."""
    c = _col(c)
    # YYYMMDD + 1911_0000 is the Gregorian yyyyMMdd; a strict parse rejects
    # impossible days such as 2019-02-29 or month 13.
    gregorian = (c.cast("int") + F.lit(ROC_YEAR_OFFSET * 10000)).cast("string")
    return F.when(is_roc_digits(c), F.try_to_date(gregorian, "yyyyMMdd"))


def roc_date_parts(c: Column | str) -> Column:
    """``struct(year int, month string, day string)`` without calendar checks."""
    c = _col(c)
    p = _padded(c)
    return F.when(
        is_roc_digits(c),
        F.struct(
            (F.substring(p, 1, 3).cast("int") + ROC_YEAR_OFFSET).alias("year"),
            F.substring(p, 4, 2).alias("month"),
            F.substring(p, 6, 2).alias("day"),
        ),
    )


def roc_date_text(c: Column | str) -> Column:
    """Unvalidated Gregorian ``Y-MM-DD`` text of a ROC date, or null."""
    c = _col(c)
    p = _padded(c)
    year = (F.substring(p, 1, 3).cast("int") + ROC_YEAR_OFFSET).cast("string")
    return F.when(
        is_roc_digits(c),
        F.concat_ws("-", F.lpad(year, 4, "0"), F.substring(p, 4, 2), F.substring(p, 6, 2)),
    )


def parse_date_text(c: Column | str, pattern: str = "yyyy-M-d") -> Column:
    """Midnight UTC of a Gregorian date text parsed with a Spark datetime
    pattern (which must not itself name a zone); null when it does not fit or
    names no real day.  The zone is pinned so the session time zone does not
    matter."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" UTC")), F.lit(pattern + " z"))


def format_yyyymmdd(c: Column | str) -> Column:
    """Eight-digit ``yyyyMMdd`` text of a date."""
    return F.date_format(_col(c), "yyyyMMdd")
