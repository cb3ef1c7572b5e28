"""A batch rerun after a stop, or after it finished, leaves the store as one run would."""

import pyarrow.parquet as pq

from fitspark import jobs
from tests.conftest import data_dir


def test_replay_leaves_the_store_as_one_run(spark):
    folder = data_dir("odd")
    counts = {r.table_name: (r.rows_after_run, r.rows_after_replay) for r in jobs.replay_import(spark, folder).collect()}
    log = jobs.import_payloads(spark, folder).where("status = 'success'")
    stored = log.agg({"stored": "sum"}).first()[0]
    base_workouts = pq.read_metadata(f"{folder}/workouts.parquet").num_rows
    assert counts["workouts"] == (base_workouts + stored, base_workouts + stored)
    after, replayed = counts["route_points"]
    assert after == replayed
    assert after > pq.read_metadata(f"{folder}/route_points.parquet").num_rows


def test_stopped_run_then_rerun_matches_clean_run(spark):
    from fitspark.plans.imports import ImportRun

    folder = data_dir("odd")
    payloads = jobs._payloads(spark, folder)
    clean = jobs._store(spark, folder)
    ImportRun(spark, payloads, clean, now=jobs.DEFAULT_NOW).run()
    crashed = jobs._store(spark, folder)
    ImportRun(spark, payloads, crashed, batch_id=0, now=jobs.DEFAULT_NOW).run(stop_after="workouts")
    ImportRun(spark, payloads, crashed, batch_id=0, now=jobs.DEFAULT_NOW).run()
    for table in ("workouts", "route_points"):
        a = crashed.table(table).exceptAll(clean.table(table)).count()
        b = clean.table(table).exceptAll(crashed.table(table)).count()
        assert (a, b) == (0, 0), table
    assert crashed.import_log().count() == clean.import_log().count()
