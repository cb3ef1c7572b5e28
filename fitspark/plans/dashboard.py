"""The outdoor-run feed for a dashboard tool."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.functions.text import run_label
from fitspark.operators.sequence import running_sum
from fitspark.plans.export import CSV_OPTIONS
from fitspark.sources.store import leave_mark, replaceable_output

FEED_MARK = "_fitspark_feed"


def write_feed(series: DataFrame, path: str) -> DataFrame:
    """Write the feed as CSV text with a header, replacing the previous one (only a
    folder that does not exist yet or holds an earlier feed), and return the typed rows
    as written."""
    order = [F.col("start_ts").asc(), F.col("id").asc_nulls_last(), F.col("distance_qty").asc()]
    feed = running_sum(series.select("id", "start_ts", "distance_qty", "pace"), order, "distance_qty", "cum_distance")
    feed = feed.withColumn("label", run_label("start_ts", "distance_qty", "pace")).select(
        "id", "start_ts", "distance_qty", "pace", "cum_distance", "label"
    )
    feed = feed.checkpoint()
    replaceable_output(feed.sparkSession, path, FEED_MARK)
    feed.orderBy(*order).write.mode("overwrite").options(**CSV_OPTIONS).option(
        "timestampFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(path)
    leave_mark(feed.sparkSession, path, FEED_MARK)
    return feed
