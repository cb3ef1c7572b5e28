"""Parsing of the sender's time text into UTC instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: date and time with a space or 'T', optionally followed by 'Z',
# by ' +hhmm' / ' -hhmm', or by '+hh:mm' / '-hh:mm'.
_ACCEPTED = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z| [+-]\d{4}|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z| [+-]\d{4}|[+-]\d{2}:\d{2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c) -> Column:
    """Time text to a UTC instant; offsets applied, naive text read as UTC.

    Anything outside the accepted forms, and impossible dates or times, gives NULL.
    Each value is parsed on its own, so one bad value never fails a job. Naive text
    gets an explicit 'Z' so the result does not depend on the session time zone.
    """
    text = _col(c)
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(_ACCEPTED), zoned.try_cast("timestamp"))


def trailing_cutoff(as_of: dt.datetime | str, months: int = 12) -> Column:
    """as_of minus a number of calendar months, keeping the time of day.

    The day is clamped to the month's end (2024-02-29 12:30 minus 12 months is
    2023-02-28 12:30). Folded to a constant by the optimizer, so a filter on it can
    be pushed to the Parquet scan.
    """
    return _as_instant(as_of) - F.make_ym_interval(F.lit(0), F.lit(int(months)))


def _as_instant(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return parse_utc(F.lit(as_of))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%fZ")).cast("timestamp")


def as_instant(as_of) -> Column:
    """A literal instant from a datetime (naive means UTC) or accepted time text."""
    return _as_instant(as_of)
