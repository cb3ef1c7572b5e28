"""Column-level functions: time parsing, numbers, labels and JSON helpers."""

from fitspark.functions.jsonv import json_kind, metadata_json
from fitspark.functions.numbers import pace, to_numeric
from fitspark.functions.text import (
    blank_nulls,
    format_datetimes,
    run_label,
    stamp_created_at,
    two_decimals,
)
from fitspark.functions.times import parse_utc, trailing_cutoff

__all__ = [
    "blank_nulls",
    "format_datetimes",
    "json_kind",
    "metadata_json",
    "pace",
    "parse_utc",
    "run_label",
    "stamp_created_at",
    "to_numeric",
    "trailing_cutoff",
    "two_decimals",
]
