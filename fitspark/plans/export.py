"""Publishing the workouts table as a spreadsheet-ready snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fitspark.functions.text import blank_nulls
from fitspark.operators.sequence import sequence_numbers
from fitspark.schemas import WORKOUT_COLUMNS
from fitspark.sources.store import leave_mark, replaceable_output

# Hidden file that marks a folder as a snapshot written by this library (readers skip
# files whose names start with '.' or '_').
SNAPSHOT_MARK = "_fitspark_snapshot"

# Newest first by the start text (code-point order, so mixed offsets are not
# chronological; '' sorts after every non-empty text and NULL last), then by id.
def newest_first_order():
    return [F.col("start_time").desc_nulls_last(), F.col("id").asc_nulls_last()]

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def workouts_newest_first(workouts: DataFrame) -> DataFrame:
    """pos (1-based), id and start_time in snapshot order; numbered without a
    single-task window."""
    numbered = sequence_numbers(workouts.select("id", "start_time"), newest_first_order(), "pos")
    return numbered.select("pos", "id", "start_time")


def snapshot_rows(workouts: DataFrame) -> DataFrame:
    """pos and the 20 columns as text, NULL and NaN as '', created_at as UTC text."""
    numbered = sequence_numbers(workouts.select(*WORKOUT_COLUMNS), newest_first_order(), "pos")
    return blank_nulls(numbered.select("pos", *WORKOUT_COLUMNS)).withColumn("pos", F.col("pos").cast("long"))


def export_snapshot(workouts: DataFrame, path: str) -> int:
    """Publish all workouts newest first as CSV text; returns the row count.

    Only a folder that does not exist yet or that holds an earlier snapshot of this
    library is replaced. The rows are shuffled once, by ranges of their order, so part files
    hold consecutive runs of rows and their names follow the order; they are counted
    while they are written.
    """
    spark = workouts.sparkSession
    replaceable_output(spark, path, SNAPSHOT_MARK)
    ordered = blank_nulls(workouts.select(*WORKOUT_COLUMNS).orderBy(*newest_first_order()))
    written = Observation()
    ordered.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    leave_mark(spark, path, SNAPSHOT_MARK)
    return written.get["rows"]


def sync_if_changed(workouts: DataFrame, stored_total: int, path: str | None) -> str:
    """Export only when something new was stored.

    Returns 'Not attempted' when nothing was stored, 'Success' when the snapshot was
    written and 'Failed' when it could not be; a failed export never raises.
    """
    if stored_total <= 0:
        return "Not attempted"
    if path is None:
        return "Failed"
    try:
        export_snapshot(workouts, path)
        return "Success"
    except Exception:
        return "Failed"
