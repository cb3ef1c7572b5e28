"""Analysis and export semantics on small rows built here (made up for the tests)."""

import csv
import datetime as dt
import glob
import io
import math
import random

from pyspark.sql import functions as F

from fitspark import scratch_dir
from fitspark.functions.numbers import pace, to_numeric
from fitspark.functions.text import blank_nulls, run_label
from fitspark.functions.times import parse_utc
from fitspark.operators import runs
from fitspark.operators.sequence import nearest_in_time, running_sum
from fitspark.plans.export import export_snapshot, workouts_newest_first
from fitspark.schemas import WORKOUT_COLUMNS, WORKOUTS

AS_OF = dt.datetime(2024, 2, 29, 12, 30, tzinfo=dt.timezone.utc)
UTC = dt.timezone.utc


def workouts(spark, rows):
    """Workout rows from partial dicts; every other column NULL."""
    full = [tuple(r.get(c) for c in WORKOUT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, WORKOUTS)


def test_parse_utc_forms(spark):
    texts = [
        "2024-03-14 10:00:00 -0500", "2024-03-14T10:00:00Z", "2024-03-14T10:00:00", "2024-03-14 10:00:00",
        "2024-03-14T10:00:00+02:00", "", None, "junk", "2024-02-30 10:00:00", "2024-03-14",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_utc("t").alias("ts")).collect()]
    naive = [None if v is None else v.replace(tzinfo=None) for v in got]
    assert naive[:5] == [
        dt.datetime(2024, 3, 14, 15), dt.datetime(2024, 3, 14, 10), dt.datetime(2024, 3, 14, 10),
        dt.datetime(2024, 3, 14, 10), dt.datetime(2024, 3, 14, 8),
    ]
    assert naive[5:] == [None] * 5


def test_to_numeric_cells(spark):
    cells = ["6.2", " 6.2 ", "6,2", "NaN", "n/a", "1.234e+03", "", None, "-3", ".5"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.v for r in df.select(to_numeric("c").alias("v")).collect()]
    assert got == [6.2, 6.2, None, None, None, 1234.0, None, None, -3.0, 0.5]


def test_trailing_window_cutoff_and_no_upper_bound(spark):
    rows = [
        {"id": "at", "start_time": "2023-02-28 12:30:00"},
        {"id": "before", "start_time": "2023-02-28 12:29:59"},
        {"id": "future", "start_time": "2025-01-01 00:00:00"},
        {"id": "blank", "start_time": ""},
        {"id": "null", "start_time": None},
    ]
    df = runs.with_start_ts(workouts(spark, rows))
    kept = {r.id for r in runs.filter_trailing_months(df, AS_OF).collect()}
    assert kept == {"at", "future"}


def test_min_distance_type_and_pace(spark):
    rows = [
        {"id": "one", "type": "Outdoor Run", "distance_qty": 1.0, "duration": 600.0},
        {"id": "more", "type": "Outdoor Run", "distance_qty": 1.01, "duration": 600.0},
        {"id": "blank", "type": "Outdoor Run", "distance_qty": None, "duration": 600.0},
        {"id": "nan", "type": "Outdoor Run", "distance_qty": float("nan"), "duration": 600.0},
        {"id": "case", "type": "outdoor run", "distance_qty": 5.0, "duration": 600.0},
        {"id": "km", "type": "Outdoor Run", "distance_qty": 5.0, "distance_units": "km", "duration": 1500.0},
        {"id": "zero", "type": "Outdoor Run", "distance_qty": 3.0, "duration": 0.0},
        {"id": "nodur", "type": "Outdoor Run", "distance_qty": 3.0, "duration": None},
    ]
    df = runs.filter_min_distance(runs.filter_type(workouts(spark, rows)))
    got = {r.id: r.pace for r in df.select("id", pace("duration", "distance_qty").alias("pace")).collect()}
    assert set(got) == {"more", "km", "zero", "nodur"}
    assert got["km"] == 5.0 and got["zero"] == 0.0 and got["nodur"] is None


def test_run_label_rounding_and_nan(spark):
    ts = dt.datetime(2024, 3, 14, 23, 30, tzinfo=UTC)
    df = spark.createDataFrame(
        [(ts, 2.675, 9.67741935483871), (ts, 1.125, None), (ts, 1234.5, 5.0)], "ts timestamp, d double, p double"
    )
    got = [r.label for r in df.select(run_label("ts", "d", "p").alias("label")).collect()]
    assert got == [
        "Date: 2024-03-14\nDistance: 2.67 mi\nPace: 9.68 min/mi",
        "Date: 2024-03-14\nDistance: 1.12 mi\nPace: nan min/mi",
        "Date: 2024-03-14\nDistance: 1234.50 mi\nPace: 5.00 min/mi",
    ]


def test_nearest_run_ties_go_to_the_later_run(spark):
    series = spark.createDataFrame(
        [("a", dt.datetime(2024, 3, 1, 10, tzinfo=UTC), 3.0, 9.0), ("b", dt.datetime(2024, 3, 1, 12, tzinfo=UTC), 4.0, 8.0)],
        "id string, start_ts timestamp, distance_qty double, pace double",
    )
    probes = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1, 11, tzinfo=UTC)), (2, dt.datetime(2020, 1, 1, tzinfo=UTC)), (3, None)],
        "probe_id long, probe_time timestamp",
    )
    got = {r.probe_id: r.run_id for r in runs.nearest_run(probes, series).collect()}
    assert got == {1: "b", 2: "a", 3: None}
    empty = series.where(F.lit(False))
    assert {r.run_id for r in runs.nearest_run(probes, empty).collect()} == {None}


def test_nearest_in_time_matches_brute_force_across_slices(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    # Candidates crowd into a few hours so that some slices hold no candidate at all.
    cand_times = sorted({base + dt.timedelta(minutes=rnd.randrange(0, 300)) for _ in range(40)})
    cands = spark.createDataFrame([(t, i) for i, t in enumerate(cand_times)], "t timestamp, v long")
    probe_times = [base + dt.timedelta(minutes=rnd.randrange(-600, 3000)) for _ in range(300)] + cand_times[:5]
    probes = spark.createDataFrame(list(enumerate(probe_times)), "pid long, pt timestamp")
    got = {r.pid: r.match.v for r in nearest_in_time(probes, "pt", cands, "t", ["v"], slices=16).collect()}
    for pid, pt in enumerate(probe_times):
        best = min(range(len(cand_times)), key=lambda i: (abs((cand_times[i] - pt).total_seconds()), -i))
        assert got[pid] == best, pid


def test_running_sum_matches_brute_force_with_a_hot_key(spark):
    rnd = random.Random(3)
    # A third of the rows share one ordering value; ids keep the order total.
    rows = [(i, 5 if i % 3 == 0 else rnd.randrange(100), float(rnd.randrange(1, 10))) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, k long, v double")
    got = {r.id: r.s for r in running_sum(df, ["k", "id"], "v", "s", slices=12).collect()}
    total = 0.0
    for i, _, v in sorted(rows, key=lambda r: (r[1], r[0])):
        total += v
        assert math.isclose(got[i], total)


def test_newest_first_is_textual_with_blanks_and_nulls_last(spark):
    rows = [
        {"id": "a", "start_time": "2024-03-14 10:00:00 -0500"},
        {"id": "b", "start_time": "2024-03-14 12:00:00 +0000"},
        {"id": "c", "start_time": ""},
        {"id": "d", "start_time": None},
    ]
    got = [r.id for r in workouts_newest_first(workouts(spark, rows)).orderBy("pos").collect()]
    assert got == ["b", "a", "c", "d"]


def test_snapshot_replaces_target_and_reads_back_unchanged(spark):
    target = scratch_dir(spark, "test-snapshot")
    tricky = ['with, comma', 'with "quotes"', "two\nlines", "  outer spaces  ", "=SUM(A1)"]
    first = workouts(spark, [{"id": f"x{i}", "type": t, "start_time": f"2024-01-0{i + 1}"} for i, t in enumerate(tricky)])
    assert export_snapshot(first, target) == 5
    second = workouts(spark, [{"id": "y1", "type": tricky[0], "start_time": "2024-02-01", "distance_qty": 2.5}, {"id": "y2"}])
    assert export_snapshot(second, target) == 2
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{target.replace('file:', '')}/part-*")))
    rows = list(csv.reader(io.StringIO(text)))
    header = rows[0]
    data = [r for r in rows[1:] if r != header]
    assert header == WORKOUT_COLUMNS
    assert [r[0] for r in data] == ["y1", "y2"]
    assert data[0][1] == tricky[0] and data[0][6] == "2.5" and data[1][1] == ""
    first_rows = {r.id: r.type for r in blank_nulls(first).collect()}
    assert first_rows["x2"] == "two\nlines" and first_rows["x3"] == "  outer spaces  "


def test_snapshot_refuses_a_folder_it_did_not_write(spark):
    import os

    import pytest

    target = scratch_dir(spark, "test-foreign").replace("file:", "", 1)
    with open(os.path.join(target, "keep.txt"), "w") as f:
        f.write("not a snapshot")
    with pytest.raises(FileExistsError):
        export_snapshot(workouts(spark, [{"id": "a"}]), target)
    assert open(os.path.join(target, "keep.txt")).read() == "not a snapshot"
