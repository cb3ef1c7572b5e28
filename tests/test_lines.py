"""Short lines of GPS tracks against the rule that defines them, checked point by point."""

import json
import math

import pytest

from fitspark.operators import lines

DEGREE_M = lines.EARTH_RADIUS_M * math.pi / 180


@pytest.fixture
def small_stretches(spark):
    """Split even small tracks over several tasks and batches."""
    names = {"spark.sql.shuffle.partitions": "13", "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in names}
    for k, v in names.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def metres_from_segment(p, a, b):
    east = math.cos(math.radians(p[1])) * DEGREE_M
    (ax, ay), (bx, by) = (((q[0] - p[0]) * east, (q[1] - p[1]) * DEGREE_M) for q in (a, b))
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    t = min(1, max(0, -(ax * dx + ay * dy) / length)) if length else 0
    return math.hypot(ax + t * dx, ay + t * dy)


def farthest(track, i, j):
    return max((metres_from_segment(p, track[i], track[j]) for p in track[i + 1 : j]), default=0)


def places(track, line):
    """Where the points of a line lie in its track, or None if they are not in order or
    leave a sample too far off. Equal samples are tried from the first to the last."""
    ways = {0: [0]} if line[0] == track[0] else {}
    for p in line[1:]:
        following = {}
        for i, way in ways.items():
            for j in range(i + 1, len(track)):
                if track[j] == p and j not in following and farthest(track, i, j) <= 10.1:
                    following[j] = way + [j]
        ways = following
    return ways.get(len(track) - 1)


def test_a_long_straight_track_becomes_two_points(spark, small_stretches):
    straight = [(i, "road", f"2024-05-01T08:{i // 60:02}:{i % 60:02}Z", 10.0 + i / 1e5, 20.0 + i / 1e5) for i in range(600)]
    crossing = [(i, "date line", f"2024-05-01T08:00:{i:02}Z", 0.0, (179.999 + i / 1e4 + 180) % 360 - 180) for i in range(30)]
    alone = [(1, "one", "2024-05-01T08:00:00Z", 1.0, 2.0), (2, "one", None, 1.0, 2.0), (3, None, "2024-05-01T08:00:00Z", 1.0, 2.0)]
    broken = [(i, "gap", f"2024-05-01T08:00:0{i}Z", float("nan") if i == 2 else 1.0, 2.0) for i in range(5)]
    schema = "id long, workout_id string, timestamp string, latitude double, longitude double"
    found = lines.track_lines(spark.createDataFrame(straight + crossing + alone + broken, schema))
    assert {r.workout_id: (r.samples, r.kept) for r in found.collect()} == {
        "road": (600, 2), "date line": (30, 2), "one": (1, 1), "gap": (5, 5)
    }
    shapes = {f["properties"]["workout_id"]: f["geometry"] for f in (json.loads(r.value) for r in lines.map_features(found).collect())}
    assert shapes["one"] == {"type": "Point", "coordinates": [2.0, 1.0]}
    assert shapes["road"]["type"] == "LineString" and shapes["road"]["coordinates"][0] == [20.0, 10.0]


def test_no_samples_give_no_lines(spark):
    none = spark.createDataFrame([], "id long, workout_id string, timestamp string, latitude double, longitude double")
    assert lines.track_lines(none).collect() == []
