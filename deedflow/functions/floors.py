"""Chinese floor-count numerals (``二十三層``) to integers.

The rule reads three terms from the text with every ``層`` removed:

* hundreds: if ``百`` occurs, 100 x the digit just before its first
  occurrence; no digit there makes the whole value null;
* tens: if ``十`` occurs, 10 x the digit just before its first occurrence,
  or 10 when that character is not a digit;
* units: the last character, when it is a digit.

Null or empty input gives 0 and input made only of ``層`` gives null.  All
other characters are ignored, so Arabic ``13`` gives 0 and ``三層，十四層``
gives 14.  Everything is a built-in expression, so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Chinese digits one to nine, in value order: position = value.
CHINESE_DIGITS = "一二三四五六七八九"
FLOOR_SUFFIX = "層"
HUNDRED = "百"
TEN = "十"


def _last_digit(text: Column) -> Column:
    """Value 1-9 of the last character, 0 when it is no Chinese digit."""
    # An empty text is found at the leading 0, as position 1.
    return F.greatest(F.instr(F.lit("0" + CHINESE_DIGITS), F.substring(text, -1, 1)) - 1, F.lit(0))


def _numeral_value(text: Column) -> Column:
    """Sum of the hundreds, tens and units terms of ``text`` (``層`` removed).
    Each use of ``text`` computes it anew, so each term uses it sparingly."""
    hundreds = F.nullif(_last_digit(F.substring_index(text, HUNDRED, 1)), F.lit(0)) * 100
    tens = F.greatest(_last_digit(F.substring_index(text, TEN, 1)), F.lit(1)) * 10
    return (
        F.when(text.contains(HUNDRED), hundreds).otherwise(F.lit(0))
        + F.when(text.contains(TEN), tens).otherwise(F.lit(0))
        + _last_digit(text)
    )


def floor_count(total_floor: Column | str) -> Column:
    """Decode a floor-count text to an int (see the module docstring)."""
    c = F.col(total_floor) if isinstance(total_floor, str) else total_floor
    stripped = F.replace(c, F.lit(FLOOR_SUFFIX), F.lit(""))
    return (
        F.when(c.isNull() | (c == ""), F.lit(0))
        .when(stripped == "", F.lit(None).cast("int"))
        .otherwise(_numeral_value(stripped))
        .cast("int")
    )


def floor_count_first_token(total_floor: Column | str) -> Column:
    """Decode only the text before the first ``層`` (all of it when absent)."""
    c = F.col(total_floor) if isinstance(total_floor, str) else total_floor
    return floor_count(F.substring_index(c, FLOOR_SUFFIX, 1))
