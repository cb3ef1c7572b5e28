"""Text rendering for labels, snapshots and reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from fitspark.functions.times import as_instant


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def two_decimals(c) -> Column:
    """A number with exactly two decimals, rounded half-even from its exact binary
    value (2.675 gives 2.67), without thousands separators."""
    return F.call_function("format_number", _col(c), F.lit("0.00"))


def run_label(start_ts, distance, pace_col) -> Column:
    """Hover text of a run: UTC date, distance and pace with two decimals.

    A missing pace prints 'nan'. The unit is always 'mi', whatever the stored unit.
    """
    return F.concat(
        F.lit("Date: "),
        F.date_format(_col(start_ts), "yyyy-MM-dd"),
        F.lit("\nDistance: "),
        F.coalesce(two_decimals(distance), F.lit("nan")),
        F.lit(" mi\nPace: "),
        F.coalesce(two_decimals(pace_col), F.lit("nan")),
        F.lit(" min/mi"),
    )


def format_datetimes(df: DataFrame) -> DataFrame:
    """Render every timestamp column as 'yyyy-MM-dd HH:mm:ss' text (UTC session)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            cols.append(F.date_format(F.col(f.name), "yyyy-MM-dd HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def blank_nulls(df: DataFrame) -> DataFrame:
    """Every column as text with missing values (NULL, and NaN in numbers) as ''.

    Timestamps are rendered first; doubles print as decimal text that reads back to
    the same value.
    """
    df = format_datetimes(df)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(F.coalesce(c.cast("string"), F.lit("")).alias(f.name))
    return df.select(*cols)


def stamp_created_at(now: dt.datetime | str | None = None) -> Column:
    """Insertion time in UTC, truncated to whole seconds; the clock when now is None."""
    base = F.current_timestamp() if now is None else as_instant(now)
    return F.date_trunc("second", base)
