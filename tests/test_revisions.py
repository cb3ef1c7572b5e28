"""Stores brought up to date or rid of workouts, against plain loops over their rows."""

import json
from collections import Counter

import pytest

from fitspark import jobs
from fitspark.plans.revisions import apply_edits, erase_workouts
from fitspark.schemas import ROUTE_POINT_COLUMNS, WORKOUT_COLUMNS
from fitspark.sources.store import WorkoutStore
from tests.conftest import assert_same_rows, data_dir


def old_store(spark, folder, root):
    return WorkoutStore(spark, str(root), f"{folder}/workouts.parquet", f"{folder}/route_points.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_latest_version_of_each_workout_is_kept(spark, tmp_path, scale):
    folder = data_dir(scale)
    payloads = spark.read.parquet(f"{folder}/payloads.parquet")
    arrived = {r.payload_id: r.received_at for r in payloads.select("payload_id", "received_at").collect()}
    elements, routes = {}, Counter()
    for job in (jobs.apply_defaults, jobs.flatten_quantities, jobs.metadata_json):
        for row in job(spark, folder).collect():
            elements.setdefault((row.payload_id, row.workout_pos), {}).update(row.asDict())
    for row in jobs.explode_route(spark, folder).select("payload_id", "workout_pos").collect():
        routes[tuple(row)] += 1
    last, last_route = {}, {}
    for key in sorted(elements, key=lambda k: (arrived[k[0]], k)):
        if elements[key]["id"]:
            last[elements[key]["id"]] = key
            if routes[key]:
                last_route[elements[key]["id"]] = key
    stored = [r.asDict() for r in spark.read.parquet(f"{folder}/workouts.parquet").collect()]
    before = Counter(r[0] for r in spark.read.parquet(f"{folder}/route_points.parquet").select("workout_id").collect())
    rows = [{**r, "payload_id": None, "workout_pos": None} for r in stored if r["id"] not in last]
    rows += [elements[key] for key in last.values()]
    columns = ["payload_id", "workout_pos", *[c for c in WORKOUT_COLUMNS if c not in ("created_at", "metadata")]]
    points = lambda i: None if i is None else routes[last_route[i]] if i in last_route else before[i]
    want = [(*[r[c] for c in columns], points(r["id"])) for r in rows]

    once = WorkoutStore(spark, str(tmp_path / "once"))
    got = apply_edits(payloads, old_store(spark, folder, tmp_path / "old"), once)
    assert last_route and any(r["payload_id"] is None for r in rows)
    assert_same_rows(got.select(*columns, "points").collect(), want)
    sent = {key: json.loads(e["metadata"]) for key, e in elements.items()}
    for row in got.where("payload_id is not null").collect():
        assert json.loads(row.metadata) == sent[row.payload_id, row.workout_pos]
    ids = once.route_points().select("id")
    assert ids.distinct().count() == ids.count()

    twice = WorkoutStore(spark, str(tmp_path / "twice"))
    apply_edits(payloads, once, twice)
    for table, names in (("workouts", WORKOUT_COLUMNS), ("route_points", ROUTE_POINT_COLUMNS)):
        first, second = once.table(table).select(*names), twice.table(table).select(*names)
        assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()


def workouts_of(body):
    """The workouts of a payload, or None if it is malformed."""
    def fail(name):
        raise ValueError(name)

    try:
        data = json.loads(body, parse_constant=fail).get("data", {})
        found = data.get("workouts", [])
        return found if isinstance(found, list) else None
    except (ValueError, AttributeError):
        return None


def id_of(workout):
    if not isinstance(workout, dict):
        return None
    value = workout.get("id", "")
    return str(value) if isinstance(value, (str, int)) and not isinstance(value, bool) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erased_workouts_are_gone_everywhere(spark, tmp_path, scale):
    folder = data_dir(scale)
    payloads = spark.read.parquet(f"{folder}/payloads.parquet")
    before = {r.payload_id: r.body for r in payloads.collect()}
    sent = [id_of(w) for body in before.values() for w in workouts_of(body) or []]
    common = [i for i, _ in Counter(i for i in sent if i is not None).most_common(3)]
    requests = spark.read.parquet(f"{folder}/workout_requests.parquet").select("workout_id")
    requests = requests.unionAll(spark.createDataFrame([(i,) for i in [*common, "", None, "nobody"]], "workout_id string"))
    ids = {r[0] for r in requests.collect()} - {None}

    store, new = old_store(spark, folder, tmp_path / "old"), WorkoutStore(spark, str(tmp_path / "new"))
    paths = str(tmp_path / "payloads"), str(tmp_path / "snapshot")
    got = erase_workouts(requests, payloads, store, new, *paths).collect()
    counts = [Counter(r[0] for r in t.collect()) for t in (store.workouts().select("id"), store.route_points().select("workout_id"))]
    counts.append(Counter(sent))
    assert_same_rows(got, [(i, *[c[i] for c in counts]) for i in ids])
    assert sum(r.elements for r in got) > 0

    for table, column in (("workouts", "id"), ("route_points", "workout_id")):
        stays = [r for r in store.table(table).collect() if r[column] not in ids]
        assert_same_rows(new.table(table).collect(), stays)
    after = {r.payload_id: r.body for r in spark.read.parquet(paths[0]).collect()}
    assert after.keys() == before.keys()
    for payload, body in before.items():
        found = workouts_of(body)
        if not found or not ids & {id_of(w) for w in found}:
            assert after[payload] == body
            continue
        want = json.loads(body)
        want["data"]["workouts"] = [w for w in found if id_of(w) not in ids]
        assert json.loads(after[payload]) == want

    again = erase_workouts(requests, spark.read.parquet(paths[0]), new, WorkoutStore(spark, str(tmp_path / "again")),
                           str(tmp_path / "payloads2"), str(tmp_path / "snapshot2"))
    assert {tuple(r)[1:] for r in again.collect()} == {(0, 0, 0)}
