"""Common units and similar courses, against plain loops."""

import datetime as dt
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from fitspark.operators.courses import nearest_in_area, repeated_courses
from fitspark.operators.units import standard_units, unknown_unit_counts
from fitspark.schemas import WORKOUTS
from tests.conftest import assert_same_rows, data_dir


def best_matches(points):
    courses = defaultdict(set)
    for workout, lat, lon in points:
        if None not in (workout, lat, lon) and not math.isnan(lat + lon):
            courses[workout].add((math.floor(lat * 1000.0), math.floor(lon * 1000.0)))
    visitors = defaultdict(set)
    for workout, cells in courses.items():
        for cell in cells:
            visitors[cell].add(workout)
    for workout, cells in courses.items():
        others = set().union(*[visitors[c] for c in cells]) - {workout}
        if others:
            low, match = min((-Fraction(len(cells & courses[o]), len(cells | courses[o])), o.encode()) for o in others)
            yield workout, match.decode(), len(cells & courses[match.decode()]), float(-low)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_most_similar_course_equals_a_search_of_all_pairs(spark, scale):
    points = spark.read.parquet(f"{data_dir(scale)}/route_points.parquet").select("workout_id", "latitude", "longitude")
    want = list(best_matches(points.collect()))
    assert_same_rows(repeated_courses(points).collect(), want)


def test_courses_of_every_similarity_find_their_match(spark):
    # Made-up tracks along one line: equal ones, longer and shorter ones, and one apart.
    spans = {"a": (0, 20), "b": (0, 20), "c": (0, 20), "d": (1, 21), "e": (10, 60), "f": (19, 300), "é": (58, 59), "z": (900, 950), "": (0, 2)}
    rows = [(w, 0.0005, cell / 1000 + 0.0005) for w, (start, end) in spans.items() for cell in range(start, end)]
    rows += [("a", 0.0005, 0.0005), (None, 0.0005, 0.0005), ("n", None, 0.0), ("n", math.nan, 0.0)]
    points = spark.createDataFrame(rows, "workout_id string, latitude double, longitude double")
    got = repeated_courses(points).collect()
    assert_same_rows(got, list(best_matches(rows)))
    assert {r.workout_id: r.match_id for r in got if r.similarity == 1} == {"a": "b", "b": "a", "c": "a"}
    assert repeated_courses(points.where("false")).isEmpty()


def test_long_and_short_courses_meet_in_busy_areas(spark):
    # Made-up tracks: straight lines of 1 to 900 cells around one crossing, on both sides of zero.
    rows = []
    for i in range(60):
        length, start = (1, 7, 40, 300, 900)[i % 5], -(i * 37 % 50)
        for step in range(start, start + length):
            lat, lon = (step, i % 3) if i % 2 else (i % 4, step)
            rows.append((f"t{i}", lat / 1000 + 0.0005, lon / 1000 + 0.0005))
    points = spark.createDataFrame(rows, "workout_id string, latitude double, longitude double")
    assert_same_rows(repeated_courses(points, area_visits=500).collect(), list(best_matches(rows)))


def test_courses_through_one_cell_leave_a_task_without_their_pairs():
    tracks = 300  # each has a cell of its own and one in common
    course = np.repeat(np.arange(tracks), 2)
    lat = np.where(np.arange(2 * tracks) % 2, course, -1)
    found = list(nearest_in_area(course, lat, np.zeros_like(lat), np.full_like(lat, 2), np.ones(2 * tracks, bool)))
    own, match, shared, similarity = (np.concatenate(c) for c in zip(*found))
    assert own.tolist() == list(range(tracks)) and match.tolist() == [1] + [0] * (tracks - 1)
    assert set(shared) == {1} and set(similarity) == {1 / 3}


def test_units_are_converted_and_unknown_ones_reported(spark):
    def workout(**values):
        return tuple(values.get(f.name) for f in WORKOUTS)

    late = "2024-05-01 23:30:00 -0800"
    rows = [
        workout(id="mi", start_time=late, duration=600.0, distance_qty=1.0, distance_units="mi", temperature_qty=50.0, temperature_units="degF"),
        workout(id="m", start_time="2024-13-01 10:00:00", duration=600.0, distance_qty=0.0, distance_units="m", elevation_up_qty=10.0, elevation_up_units="ft"),
        workout(id="odd", distance_qty=5.0, distance_units="KM", energy_burned_qty=418.4, energy_burned_units="kJ", elevation_up_qty=1.0),
        workout(id=None, distance_qty=math.nan, distance_units="miles", temperature_units="K"),
    ]
    converted = standard_units(spark.createDataFrame(rows, WORKOUTS))
    mi, m, odd, empty = converted.collect()
    assert (mi.start_ts.timestamp(), mi.local_date) == (
        dt.datetime(2024, 5, 2, 7, 30, tzinfo=dt.timezone.utc).timestamp(), dt.date(2024, 5, 1)
    )
    assert (mi.distance_km, mi.temperature_c) == (1.609344, pytest.approx(10)) and mi.pace_km == pytest.approx(10 / 1.609344)
    assert (m.start_ts, m.local_date, m.distance_km, m.elevation_m, m.pace_km) == (None, None, 0, pytest.approx(3.048), None)
    assert (odd.distance_km, odd.energy_kcal, odd.elevation_m) == (None, pytest.approx(100), None)
    assert odd.unknown_units == ["distance", "elevation_up"] and mi.unknown_units == empty.unknown_units == []
    assert sorted(map(tuple, unknown_unit_counts(converted).collect())) == [("distance", 1), ("elevation_up", 1)]
