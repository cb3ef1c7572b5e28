"""Revisions of a whole store: bringing it up to date, and erasing workouts from it.

A revision reads one store and writes another, which is complete once the function
returns. The old store is never changed, so a run that fails leaves it usable; callers
switch to the new one afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.functions.jsonv import as_array, as_object
from fitspark.operators.classify import point_offsets
from fitspark.operators.ingest import describe_elements, element_id, explode_elements, parse_payloads
from fitspark.plans.export import export_snapshot
from fitspark.plans.imports import stored_point_rows, stored_workout_rows
from fitspark.schemas import ROUTE_POINT_COLUMNS, WORKOUT_COLUMNS
from fitspark.session import checkpoint
from fitspark.sources.store import WorkoutStore

ELEMENT = ["payload_id", "workout_pos"]


def _write(store: WorkoutStore, workouts: DataFrame, points: DataFrame) -> None:
    batch = store.claim_batch("revision")
    store.write_batch("route_points", points.select(*ROUTE_POINT_COLUMNS), batch)
    store.write_batch("workouts", workouts.select(*WORKOUT_COLUMNS), batch)
    store.note_totals(batch, store.workouts().count(), store.route_points().agg(F.max("id")).first()[0] or 0)


def apply_edits(payloads: DataFrame, store: WorkoutStore, updated: WorkoutStore) -> DataFrame:
    """Write ``store`` to ``updated`` with the latest version sent of every workout.

    The last valid element of an id, in order of arrival, replaces all stored rows of the
    id. The last one that has GPS points replaces its route, so an edit without points
    keeps the route. Elements without an id, or with an empty one, are left out. Rows carry
    the time at which their payload arrived, and points are numbered after those that stay,
    so applying the same payloads to the result gives the same tables.

    Returns the new workouts with the payload_id and workout_pos they came from (NULL for
    unchanged rows) and ``points``, the GPS points of their id (NULL without an id).
    """
    elements = describe_elements(explode_elements(parse_payloads(payloads)))
    elements = checkpoint(elements.where("valid and id is not null and id <> ''"))
    arrival = F.struct("received_at", *ELEMENT)
    latest = checkpoint(elements.groupBy("id").agg(
        F.max(arrival).alias("last"), F.max(F.when(F.col("route_len") > 0, arrival)).alias("route")
    ))
    edits, routes = latest.select("id", "last.*"), latest.where("route is not null").select("id", "route.*")

    workouts = store.workouts().join(edits, "id", "left_anti").select(*WORKOUT_COLUMNS).unionByName(
        stored_workout_rows(elements.join(edits.select(*ELEMENT), ELEMENT, "left_semi"), F.col("received_at")).drop(*ELEMENT)
    )
    kept = store.route_points().join(routes.select(F.col("id").alias("workout_id")), "workout_id", "left_anti")
    start = kept.agg(F.max("id")).first()[0] or 0
    sent = elements.join(routes.select(*ELEMENT), ELEMENT, "left_semi")
    offsets = point_offsets(sent.drop("element"), start).select(*ELEMENT, "point_offset")
    points = stored_point_rows(sent.join(offsets, ELEMENT))
    _write(updated, workouts, kept.select(*ROUTE_POINT_COLUMNS).unionByName(points.select(*ROUTE_POINT_COLUMNS)))

    lengths = updated.route_points().groupBy(F.col("workout_id").alias("id")).agg(F.count("*").alias("points"))
    found = updated.workouts().join(edits.select("id", *ELEMENT), "id", "left").join(lengths, "id", "left")
    return found.select(
        *ELEMENT, *[c for c in WORKOUT_COLUMNS if c != "created_at"],
        F.when(F.col("id").isNotNull(), F.coalesce("points", F.lit(0))).alias("points"),
    )


def _without(body: Column, places: Column) -> Column:
    """The JSON text of a payload without the workouts at these places."""
    def replaced(value: Column, key: str, new) -> Column:
        changed = F.transform_values(as_object(value), lambda k, v: F.when(k == key, new(v)).otherwise(v))
        return F.call_function("to_variant_object", changed)

    kept = lambda workouts: F.call_function(
        "to_variant_object", F.filter(as_array(workouts), lambda _, at: ~F.array_contains(places, at))
    )
    return F.to_json(replaced(F.try_parse_json(body), "data", lambda data: replaced(data, "workouts", kept)))


def erase_workouts(
    ids: DataFrame, payloads: DataFrame, store: WorkoutStore, updated: WorkoutStore, payload_path: str, snapshot_path: str
) -> DataFrame:
    """Erase workouts for good: from the tables, the original payloads and the snapshot.

    ``ids`` has one column; its distinct non-NULL texts are erased. The tables without them
    are written to ``updated``, the payloads to ``payload_path`` and the snapshot to
    ``snapshot_path``. Elements that an import would reject are erased too. A payload
    that loses none keeps its text as it is, also a malformed one.

    Returns one row per id, also if nothing has it: workout_id and how many workouts,
    points and elements were removed.
    """
    erased = checkpoint(ids.toDF("workout_id").where("workout_id is not null").distinct())
    named = store.workouts().withColumn("workout_id", F.col("id"))
    points = store.route_points()
    elements = explode_elements(parse_payloads(payloads)).select(*ELEMENT, element_id(F.col("element")).alias("workout_id"))
    elements = checkpoint(elements.join(erased, "workout_id", "left_semi"))

    _write(updated, named.join(erased, "workout_id", "left_anti"), points.join(erased, "workout_id", "left_anti"))
    places = elements.groupBy("payload_id").agg(F.collect_set("workout_pos").alias("places"))
    body = F.when(F.col("places").isNull(), F.col("body")).otherwise(_without(F.col("body"), F.col("places")))
    payloads.join(places, "payload_id", "left").withColumn("body", body).select(*payloads.columns).write.parquet(payload_path)
    export_snapshot(updated.workouts(), snapshot_path)

    result = erased
    for rows, name in ((named, "workouts"), (points, "points"), (elements, "elements")):
        counts = rows.join(erased, "workout_id", "left_semi").groupBy("workout_id").agg(F.count("*").alias(name))
        result = result.join(counts, "workout_id", "left")
    return result.na.fill(0, ["workouts", "points", "elements"])
