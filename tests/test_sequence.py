"""Row numbers and running values on data larger than the sample that cuts the slices."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.operators.sequence import nearest_in_time, previous_in_group, running_sum, sequence_numbers
from fitspark.plans.export import snapshot_rows
from fitspark.sources.store import scan_workouts
from tests.conftest import data_dir


@pytest.fixture
def tiny_sample(spark):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(key, "1")
    yield
    spark.conf.unset(key)


@pytest.fixture
def rows(spark):
    rng = random.Random(1)
    data = [(i, rng.randrange(10**6), "hot" if i % 3 == 0 else f"g{i % 40}", rng.randrange(100), "x" * 50) for i in range(5000)]
    return spark.createDataFrame(data, "id long, at long, grp string, value long, unused string").repartition(7)


def test_running_sum_and_numbers_equal_a_plain_window(tiny_sample, rows):
    plain = Window.orderBy("at", "id")
    want = rows.select("id", F.sum("value").over(plain), F.row_number().over(plain))
    got = running_sum(rows, ["at", "id"], "value", "total").select("id", "total", "unused")
    numbered = sequence_numbers(rows, ["at", "id"], "n").select("id", "n")
    assert sorted(map(tuple, got.join(numbered, "id").select("id", "total", "n").collect())) == sorted(map(tuple, want.collect()))


def test_previous_row_equals_a_plain_window(tiny_sample, rows):
    want = rows.select("id", F.lag("value").over(Window.partitionBy("grp").orderBy("at", "id")))
    got = previous_in_group(rows, "grp", ["at", "id"], ["value"]).select("id", "prev_value")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_nearest_in_time_equals_a_search(tiny_sample, spark):
    rng = random.Random(2)
    times = sorted({rng.randrange(10**6) for _ in range(800)})
    probes = [(i, rng.randrange(10**6)) for i in range(900)]
    seconds = lambda c: F.timestamp_seconds(c)
    found = nearest_in_time(
        spark.createDataFrame(probes, "p long, s long").select("p", "s", seconds("s").alias("t")), "t",
        spark.createDataFrame([(t,) for t in times], "s long").select(seconds("s").alias("at"), F.col("s").alias("found")), "at", ["found"],
    )
    got = {r.p: r.match.found for r in found.collect()}
    assert got == {p: min(times, key=lambda t: (abs(t - s), -t)) for p, s in probes}


def test_snapshot_positions_have_no_gap(tiny_sample, spark):
    workouts = scan_workouts(spark, f"{data_dir()}/workouts.parquet")
    got = sorted(r.pos for r in snapshot_rows(workouts).select("pos").collect())
    assert got == list(range(1, workouts.count() + 1))
