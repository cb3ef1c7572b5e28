"""Workouts that cover the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.functions.times import parse_utc


def overlapping_workouts(workouts: DataFrame) -> DataFrame:
    """Pairs of workouts that share at least half of the longer one's time, as when two
    devices record one activity.

    One row per pair: first_id (starts first; on equal starts the smaller id), second_id,
    overlap_seconds and share (of the longer span). Workouts need an id, a start and a
    later end; of several rows with one id the earliest start counts, then the latest end.

    Partners last at least half as long as the longer workout, and start within half its
    length of it. So each workout looks in time buckets as wide as its own length, rounded
    down to a power of two, and is found in those of its own and the next greater width.
    Workouts at other times are never compared.
    """
    start, end = parse_utc(F.col("start_time")), parse_utc(F.col("end_time"))
    spans = workouts.where(F.col("id").isNotNull()).select(
        "id", F.unix_micros(start).alias("start"), F.unix_micros(end).alias("end")
    )
    spans = spans.where("end > start").groupBy("id").agg(F.min(F.struct("start", (-F.col("end")).alias("end"))).alias("span"))
    spans = spans.select("id", F.col("span.start").alias("start"), (-F.col("span.end")).alias("end"))
    spans = spans.withColumn("length", F.expr("end - start"))
    # The greatest power of two that is no longer than the workout.
    level = F.length(F.bin("length")) - 1
    longer = spans.withColumn("level", level).select(
        F.struct("length", "id", "start", "end").alias("a"), "level",
        F.explode(F.expr("""transform(array(-1, 0, 1), d ->
            cast(floor(start / shiftleft(1L, level)) as long) + d)""")).alias("bucket"),
    )
    shorter = spans.withColumn("level", F.explode(F.array(level, level + 1))).select(
        F.struct("length", "id", "start", "end").alias("b"), "level",
        F.expr("cast(floor(start / shiftleft(1L, level)) as long)").alias("bucket"),
    )
    pairs = longer.join(shorter, ["level", "bucket"]).where("a > b").withColumn(
        "shared", F.expr("least(a.end, b.end) - greatest(a.start, b.start)")
    ).where("2 * shared >= a.length")
    a_first = F.expr("(a.start, a.id) < (b.start, b.id)")
    return pairs.select(
        F.when(a_first, F.col("a.id")).otherwise(F.col("b.id")).alias("first_id"),
        F.when(a_first, F.col("b.id")).otherwise(F.col("a.id")).alias("second_id"),
        F.expr("shared div 1000000").alias("overlap_seconds"),
        F.expr("shared / a.length").alias("share"),
    )
