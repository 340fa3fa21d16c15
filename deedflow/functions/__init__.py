"""Column functions: decode the feed's text conventions with built-in expressions."""

from deedflow.functions.csvtext import (
    clean_line,
    csv_fields,
    plain_split,
    remove_ascii_commas,
)
from deedflow.functions.dates import (
    format_yyyymmdd,
    parse_date_text,
    roc_date,
    roc_date_parts,
    roc_date_text,
)
from deedflow.functions.floors import floor_count, floor_count_first_token
from deedflow.functions.releases import release_description, shard_draw, shard_of

__all__ = [
    "clean_line",
    "csv_fields",
    "plain_split",
    "remove_ascii_commas",
    "format_yyyymmdd",
    "parse_date_text",
    "roc_date",
    "roc_date_parts",
    "roc_date_text",
    "floor_count",
    "floor_count_first_token",
    "release_description",
    "shard_draw",
    "shard_of",
]
