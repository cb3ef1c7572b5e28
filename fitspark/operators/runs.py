"""Run analysis: the outdoor-run series behind the charts and the questions asked of it.

The series keeps workouts of one type that started within a trailing window and cover
more than a mile, with pace in minutes per distance unit. Units are never converted:
a distance in km is filtered, divided and labelled as if it were miles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitspark.functions.numbers import pace
from fitspark.functions.text import run_label
from fitspark.functions.times import as_instant, parse_utc, trailing_cutoff
from fitspark.operators.sequence import nearest_in_time, running_sum

DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
RUN_TYPE = "Outdoor Run"


def with_start_ts(df: DataFrame, source: str = "start_time") -> DataFrame:
    """Add start_ts, the start text parsed to a UTC instant (NULL when unreadable)."""
    return df.withColumn("start_ts", parse_utc(F.col(source)))


def filter_type(df: DataFrame, type: str = RUN_TYPE) -> DataFrame:
    """Rows whose type equals ``type`` exactly (case, spaces and accents matter)."""
    return df.where(F.col("type") == F.lit(type))


def filter_trailing_months(df: DataFrame, as_of=DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Rows whose start_ts is at or after as_of minus ``months`` calendar months.

    There is no upper bound: later starts are kept. NULL start_ts is dropped.
    """
    return df.where(F.col("start_ts") >= trailing_cutoff(as_of, months))


def filter_min_distance(df: DataFrame, min_qty: float = 1.0, column: str = "distance_qty") -> DataFrame:
    """Rows whose distance is strictly above ``min_qty``; NULL and NaN are dropped."""
    return df.where((F.col(column) > F.lit(float(min_qty))) & ~F.isnan(column))


def distance_pace_series(
    workouts: DataFrame, as_of=DEFAULT_AS_OF, type: str = RUN_TYPE, months: int = 12, min_qty: float = 1.0
) -> DataFrame:
    """The data behind the distance-and-pace chart: id, start_ts, distance_qty, pace.

    The type and distance filters reach the Parquet scan; the time filter needs the
    parsed start and runs right after it.
    """
    rows = filter_min_distance(filter_type(workouts.select("id", "type", "start_time", "distance_qty", "duration"), type), min_qty)
    rows = filter_trailing_months(with_start_ts(rows), as_of, months)
    return rows.select("id", "start_ts", "distance_qty", pace("duration", "distance_qty").alias("pace"))


def cumulative_distance(series: DataFrame) -> DataFrame:
    """Running total of distance ordered by start_ts, then id (NULL last), then distance."""
    order = [F.col("start_ts").asc(), F.col("id").asc_nulls_last(), F.col("distance_qty").asc()]
    out = running_sum(series, order, "distance_qty", "cum_distance", inclusive=True)
    return out.select("id", "start_ts", "distance_qty", "cum_distance")


def run_labels(series: DataFrame) -> DataFrame:
    """id, start_ts and the hover label of each run."""
    return series.select("id", "start_ts", run_label("start_ts", "distance_qty", "pace").alias("label"))


def _one_run_per_start(series: DataFrame) -> DataFrame:
    # Runs sharing a start time are equally near every probe; keep the one the tie
    # rules prefer (smallest id with NULL ids last, then smallest distance).
    pref = F.struct(F.col("id").isNull(), F.col("id"), F.col("distance_qty"))
    best = F.min_by(F.struct("id", "distance_qty", "pace"), pref)
    return series.where(F.col("start_ts").isNotNull()).groupBy("start_ts").agg(best.alias("run")).select(
        "start_ts", "run.id", "run.distance_qty", "run.pace"
    )


def nearest_run(probes: DataFrame, series: DataFrame) -> DataFrame:
    """For each probe, the run whose start is closest in either direction, however far.

    Ties go to the later start, then the smallest id (NULL last), then the smallest
    distance. A NULL probe time or no runs gives NULL run columns. No pair of probe and
    run is ever formed: probes and runs are merged into one time line instead.
    """
    runs = _one_run_per_start(series).withColumnRenamed("id", "run_id")
    matched = nearest_in_time(
        probes.select("probe_id", "probe_time"), "probe_time", runs, "start_ts", ["run_id", "distance_qty", "pace"]
    )
    return matched.select(
        "probe_id",
        "probe_time",
        F.col("match.run_id").alias("run_id"),
        F.col("match.time").alias("run_start"),
        F.col("match.distance_qty").alias("distance_qty"),
        F.col("match.pace").alias("pace"),
    )


def hover_labels(probes: DataFrame, series: DataFrame) -> DataFrame:
    """probe_id, the nearest run's id and its hover label."""
    near = nearest_run(probes, series)
    label = F.when(F.col("run_start").isNotNull(), run_label("run_start", "distance_qty", "pace"))
    return near.select("probe_id", "run_id", label.alias("label"))


def top_runs_by_distance(series: DataFrame, k: int = 10) -> DataFrame:
    """The k longest runs: rank, id, start_ts, distance_qty, pace.

    Ordered by distance descending, then start descending, then id (NULL last). The
    top k is taken per partition before the final merge, so only k rows per task move.
    """
    order = [F.col("distance_qty").desc(), F.col("start_ts").desc(), F.col("id").asc_nulls_last()]
    top = series.orderBy(*order).limit(int(k))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "id", "start_ts", "distance_qty", "pace")


def pace_trend_line(series: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Least-squares line pace = intercept + slope_per_day * t, t in days from as_of.

    Uses the numerically stable population covariance and variance aggregates.
    """
    t = (F.unix_micros(F.col("start_ts")) - F.unix_micros(as_instant(as_of))) / F.lit(86400e6)
    rows = series.where(F.col("pace").isNotNull()).select(t.alias("t"), "pace")
    stats = rows.agg(
        F.count("*").alias("runs"),
        F.covar_pop("t", "pace").alias("cov"),
        F.var_pop("t").alias("var"),
        F.avg("t").alias("mt"),
        F.avg("pace").alias("mp"),
    )
    ok = (F.col("runs") >= 2) & (F.col("var") > 0)
    slope = F.when(ok, F.col("cov") / F.col("var"))
    return stats.select(
        F.col("runs").cast("long").alias("runs"),
        slope.alias("slope_per_day"),
        F.when(ok, F.col("mp") - slope * F.col("mt")).alias("intercept"),
    )


def pace_quantiles_by_month(workouts: DataFrame, type: str = RUN_TYPE, min_qty: float = 1.0, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile pace per UTC month over all history.

    ``percentile_approx`` keeps a bounded sketch per month and merges partial sketches,
    so a month holding most runs is never gathered into one task. Its rank error is at
    most runs / accuracy.
    """
    rows = filter_min_distance(filter_type(workouts, type), min_qty)
    rows = with_start_ts(rows).where(F.col("start_ts").isNotNull())
    rows = rows.select(
        F.trunc(F.to_date("start_ts"), "month").alias("month"), pace("duration", "distance_qty").alias("pace")
    ).where(F.col("pace").isNotNull())
    q = F.percentile_approx("pace", [0.5, 0.9], accuracy)
    return rows.groupBy("month").agg(F.count("*").alias("runs"), q.alias("q")).select(
        "month", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )
