"""Efforts, pauses and cells of GPS tracks against plain loops over whole tracks."""

import bisect
import datetime as dt
import math

import pytest
from fitspark.operators.sequence import running_in_group
from pyspark.sql import functions as F

START = dt.datetime(2024, 5, 1, 8)


@pytest.fixture
def small_slices(spark):
    """Split even small tracks over several tasks."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_values_stay_within_their_group(spark, inclusive):
    groups = ["a"] * 40 + [None] * 7 + ["b"] + ["c"] * 3
    rows = [(g, i, (i * 7) % 11 if i % 5 else None) for i, g in enumerate(groups)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(4)
    for function, plain in ((F.sum, sum), (F.min, min), (F.max, max)):
        got = {r.i: r.x for r in running_in_group(df, ["g"], ["i"], "v", "x", function, inclusive, slices=9).collect()}
        for g, i, _ in rows:
            seen = [v for h, j, v in rows if h == g and v is not None and (j < i or inclusive and j == i)]
            assert got[i] == (plain(seen) if seen else None)
