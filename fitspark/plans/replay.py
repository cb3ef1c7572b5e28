"""Recovery drill: run a batch, stop a rerun part-way, then finish it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fitspark.plans.imports import ImportRun
from fitspark.sources.store import WorkoutStore


def replay_counts(spark: SparkSession, payloads: DataFrame, store: WorkoutStore, now: dt.datetime) -> DataFrame:
    """Rows of each table after a first run and after a replay of the same batch.

    The replay first stops right after writing route_points, as a crash between the
    two table writes would, and then runs again to the end. Both counts must match.
    """
    batch = store.next_batch_id()
    ImportRun(spark, payloads, store, batch_id=batch, now=now).run()
    after_run = {t: store.table(t).count() for t in ("workouts", "route_points")}
    ImportRun(spark, payloads, store, batch_id=batch, now=now).run(stop_after="route_points")
    ImportRun(spark, payloads, store, batch_id=batch, now=now).run()
    after_replay = {t: store.table(t).count() for t in ("workouts", "route_points")}
    rows = [(t, after_run[t], after_replay[t]) for t in ("workouts", "route_points")]
    return spark.createDataFrame(rows, "table_name string, rows_after_run bigint, rows_after_replay bigint")
