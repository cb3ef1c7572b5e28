"""Import semantics on small hand-built payloads, each into an empty store.

The payload bodies are made up for these tests.
"""

import datetime as dt
import json

import pytest

from fitspark import scratch_dir
from fitspark.plans.imports import ImportRun
from fitspark.schemas import PAYLOADS
from fitspark.sources.store import WorkoutStore

NOW = dt.datetime(2024, 3, 15, 12, 0, 0, tzinfo=dt.timezone.utc)

POINT = {
    "timestamp": "2024-03-14T10:00:00", "latitude": 40.0, "longitude": -74.0, "altitude": 10.0,
    "speed": 2.8, "speedAccuracy": 0.5, "course": 90.0, "courseAccuracy": 1.0,
    "horizontalAccuracy": 2.0, "verticalAccuracy": 3.0,
}

SEED = {
    "id": "seed", "name": "Outdoor Run", "location": "Outdoor",
    "start": "2024-03-14T10:00:00", "end": "2024-03-14T11:00:00", "duration": 3600,
    "distance": {"qty": 6.2, "units": "mi"},
    "elevationUp": {"qty": 120, "units": "ft"},
    "activeEnergyBurned": {"qty": 800, "units": "kcal"},
    "temperature": {"qty": 55, "units": "degF"},
    "humidity": {"qty": 40, "units": "%"},
    "intensity": {"qty": 9.5, "units": "MET"},
    "metadata": {"k": 1},
    "route": [POINT],
}


def body(*workouts):
    return json.dumps({"data": {"workouts": list(workouts)}})


def run_import(spark, bodies, store=None):
    rows = [(i, dt.datetime(2024, 1, 1, 0, 0, i), f"p{i}.json", b) for i, b in enumerate(bodies)]
    payloads = spark.createDataFrame(rows, PAYLOADS)
    store = store or WorkoutStore(spark, scratch_dir(spark, "test-store"))
    log = ImportRun(spark, payloads, store, now=NOW, snapshot_path=f"{store.root}/snapshot").run()
    return store, {r.payload_id: r for r in log.collect()}


def stored(store):
    return {r.id: r for r in store.workouts().collect()}


def test_seed_import_then_repeat(spark):
    store, log = run_import(spark, [body(SEED)])
    assert (log[0].processed, log[0].stored, log[0].duplicates, log[0].rejected) == (1, 1, 0, 0)
    assert log[0].sheets_update == "Success"
    assert log[0].total_in_db == 1
    w = stored(store)["seed"]
    assert (w.type, w.distance_qty, w.distance_units, w.energy_burned_qty) == ("Outdoor Run", 6.2, "mi", 800.0)
    assert json.loads(w.metadata) == {"k": 1}
    assert w.created_at.replace(tzinfo=None) == NOW.replace(tzinfo=None)
    points = store.route_points().collect()
    assert len(points) == 1 and points[0].workout_id == "seed" and points[0].id == 1
    assert points[0].speed_accuracy == 0.5

    _, again = run_import(spark, [body(SEED)], store)
    assert (again[0].stored, again[0].duplicates, again[0].sheets_update) == (0, 1, "Not attempted")
    assert store.workouts().count() == 1 and store.route_points().count() == 1


def test_absent_keys_take_defaults_but_nulls_stay(spark):
    store, _ = run_import(spark, [body({"id": "a"}, {"id": "b", "name": None, "duration": None, "metadata": None})])
    rows = stored(store)
    a = rows["a"]
    assert (a.type, a.start_time, a.end_time, a.location, a.duration) == ("Unknown", "", "", "", 0.0)
    assert a.distance_qty is None and a.distance_units is None and a.metadata == "{}"
    b = rows["b"]
    assert b.type is None and b.duration is None and b.metadata == "null"


def test_first_valid_record_wins(spark):
    first = {"id": "x", "name": "First", "route": [POINT]}
    second = {"id": "x", "name": "Second", "route": [POINT, POINT]}
    store, log = run_import(spark, [body(first, second)])
    assert stored(store)["x"].type == "First"
    assert store.route_points().count() == 1
    assert (log[0].stored, log[0].duplicates, log[0].rejected) == (1, 1, 0)


def test_invalid_then_valid_stores_the_second(spark):
    bad = {"id": "y", "name": "Bad", "distance": None}
    good = {"id": "y", "name": "Good"}
    store, log = run_import(spark, [body(bad), body(good)])
    assert stored(store)["y"].type == "Good"
    assert (log[0].stored, log[0].duplicates, log[0].rejected) == (0, 1, 1)
    assert (log[1].stored, log[1].duplicates, log[1].rejected) == (1, 0, 0)


def test_valid_then_invalid_counts_a_duplicate_not_a_rejection(spark):
    store, log = run_import(spark, [body({"id": "z", "name": "Good"}, {"id": "z", "distance": 5})])
    assert stored(store)["z"].type == "Good"
    assert (log[0].stored, log[0].duplicates, log[0].rejected) == (1, 1, 0)


@pytest.mark.parametrize(
    "element",
    [
        {"id": "r", "distance": None},
        {"id": "r", "distance": 5},
        {"id": "r", "name": {"x": 1}},
        {"id": "r", "route": None},
        {"id": "r", "route": [POINT, {k: v for k, v in POINT.items() if k != "course"}]},
        3,
        None,
        {"name": "no id but points", "route": [POINT]},
    ],
)
def test_malformed_elements_are_rejected_whole(spark, element):
    store, log = run_import(spark, [body(element, {"id": "ok"})])
    assert set(stored(store)) == {"ok"}
    assert store.route_points().count() == 0
    assert (log[0].processed, log[0].stored, log[0].duplicates, log[0].rejected) == (2, 1, 1, 1)
    assert store.batch_rows("rejected", 0).count() == 1


def test_lenient_shapes_are_stored(spark):
    null_course = dict(POINT, course=None)
    elements = [
        {"id": "d", "distance": {}},
        {"id": "e", "route": []},
        {"id": "f", "route": {}},
        {"id": "g", "route": ""},
        {"id": "h", "route": [null_course]},
    ]
    store, log = run_import(spark, [body(*elements)])
    rows = stored(store)
    assert set(rows) == {"d", "e", "f", "g", "h"}
    assert rows["d"].distance_qty is None
    points = store.route_points().collect()
    assert len(points) == 1 and points[0].workout_id == "h" and points[0].course is None
    assert log[0].rejected == 0


def test_unusual_ids(spark):
    elements = [{"name": "no id"}, {"name": "no id again"}, {"id": None}, {"id": None}, {"id": 7}, {"id": "7"}]
    store, log = run_import(spark, [body(*elements)])
    ids = [r.id for r in store.workouts().collect()]
    assert sorted(ids, key=lambda i: (i is None, i or "")) == ["", "7", None, None]
    assert (log[0].processed, log[0].stored, log[0].duplicates) == (6, 4, 2)


def test_envelopes(spark):
    bodies = ["{}", json.dumps({"data": {}}), json.dumps({"data": None}), json.dumps({"data": {"workouts": None}})]
    store, log = run_import(spark, bodies)
    for i in (0, 1):
        assert log[i].status == "success"
        assert (log[i].processed, log[i].stored, log[i].duplicates) == (0, 0, 0)
        assert log[i].sheets_update == "Not attempted"
    for i in (2, 3):
        assert log[i].status == "error"
    assert store.workouts().count() == 0


def test_route_point_ids_continue_in_arrival_order(spark):
    w1 = {"id": "p1", "route": [POINT, POINT]}
    w2 = {"id": "p2", "route": [POINT]}
    store, _ = run_import(spark, [body(w1), body(w2)])
    points = sorted((r.id, r.workout_id) for r in store.route_points().collect())
    assert points == [(1, "p1"), (2, "p1"), (3, "p2")]
    store, _ = run_import(spark, [body({"id": "p3", "route": [POINT]})], store)
    assert max(r.id for r in store.route_points().collect()) == 4
