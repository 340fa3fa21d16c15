"""Line cleaning and CSV field splitting as built-in expressions.

Raw lines may start with a byte-order mark and end with a carriage return.
A record is comma-separated; a field may be enclosed in double quotes,
inside which commas are text and a doubled quote stands for one quote; a
quote left open runs to the end of the line.  Splitting is a single
``regexp_extract_all`` (possessive quantifiers, so long quoted notes cost
linear time) followed by an unquoting ``transform``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
# One field after its leading comma: a quoted run (doubled quotes inside,
# closing quote optional) or anything up to the next comma.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?|[^,]*)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(c: Column | str) -> Column:
    """Remove one leading U+FEFF and one trailing ``\\r``."""
    c = _col(c)
    no_bom = F.when(c.startswith(BOM), F.substring(c, 2, 2**31 - 1)).otherwise(c)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def _unquote(token: Column) -> Column:
    n_quotes = F.length(token) - F.length(F.replace(token, F.lit('"'), F.lit("")))
    # An even quote count means the closing quote is present.
    inner = F.when(n_quotes % 2 == 0, token.substr(F.lit(2), F.length(token) - 2)).otherwise(
        F.substring(token, 2, 2**31 - 1)
    )
    return F.when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def csv_fields(cleaned: Column | str) -> Column:
    """Quote-aware fields of one cleaned line as ``array<string>``; empty
    fields become null.  Lines without a quote take a plain split."""
    c = _col(cleaned)
    tokens = F.when(
        c.contains('"'),
        F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(_FIELD_PATTERN), F.lit(1)),
    ).otherwise(F.split(c, ",", -1))
    return F.transform(tokens, lambda t: F.nullif(_unquote(t), F.lit("")))


def plain_split(cleaned: Column | str) -> Column:
    """Split on every comma, quotes being ordinary characters; empty fields,
    trailing ones included, are kept as ``''``."""
    return F.split(_col(cleaned), ",", -1)


def remove_ascii_commas(c: Column | str) -> Column:
    """Text with every U+002C removed; the full-width comma stays."""
    return F.replace(_col(c), F.lit(","), F.lit(""))


def typed_field(field: Column, data_type: str) -> Column:
    """Bind one text field to a column type: text stays as it is, a numeric
    column takes only a plain decimal number that fits, else null."""
    if data_type in ("int", "bigint"):
        return F.when(field.rlike(r"^-?[0-9]+\z"), field.try_cast(data_type))
    if data_type == "double":
        return F.when(field.rlike(r"^-?[0-9]+(\.[0-9]+)?\z"), field.try_cast("double"))
    return field
