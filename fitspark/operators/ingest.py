"""Parsing, validation and flattening of workout payloads.

A payload is one JSON document ``{"data": {"workouts": [workout, ...]}}``. Bodies are
parsed once into VARIANT (``try_parse_json``), which keeps the difference between an
absent key and an explicit JSON null that the defaults depend on. Everything here is
a narrow transformation: no shuffle until workouts are classified against the store.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitspark.functions.jsonv import as_object, field, is_container, is_object, json_kind, metadata_json
from fitspark.schemas import POINT_FIELDS, QUANTITIES, SCALARS

# Names of the validation rules, in the order they are checked.
RULES = ["not_object", "quantity", "quantity_field", "scalar", "route", "point", "route_without_id"]

# Envelope errors, in the order they are checked.
ENVELOPE_ERRORS = ["invalid_json", "not_object", "data_not_object", "workouts_not_array"]

ARRIVAL = ["received_at", "payload_id"]


def parse_payloads(payloads: DataFrame, *extra: Column) -> DataFrame:
    """Parse each body once and name what is wrong with its envelope, if anything.

    Adds ``doc`` (VARIANT, NULL for invalid JSON, bare NaN or cut-off text) and
    ``envelope_error``: 'invalid_json', 'not_object', 'data_not_object' (data present
    and not an object, null included) or 'workouts_not_array' (workouts present and not
    an array, null included). A missing data or workouts key is not an error. ``extra``
    columns of the payloads are kept.
    """
    # The generator keeps the optimizer from repeating the parse in later filters.
    doc = F.explode(F.array(F.try_parse_json(F.col("body"))))
    parsed = payloads.select("payload_id", "received_at", "source_path", *extra, doc.alias("doc"))
    # Tests for the right kind copy nothing and come first.
    has_data = F.try_variant_get(F.col("doc"), "$.data", "struct<>").isNotNull()
    has_workouts = F.try_variant_get(F.col("doc"), "$.data.workouts", "array<struct<>>").isNotNull()
    workouts = F.try_variant_get(F.col("doc"), "$.data.workouts", "variant")
    error = (
        F.when(F.col("doc").isNull(), "invalid_json")
        .when(~is_object("doc"), "not_object")
        .when(~has_data & field("doc", "data").isNotNull(), "data_not_object")
        .when(~has_workouts & workouts.isNotNull(), "workouts_not_array")
    )
    return parsed.withColumn("envelope_error", error)


def body_ok(payloads: DataFrame) -> DataFrame:
    """The payload columns other than body, and whether the body is valid JSON with an
    object at the top."""
    doc = F.try_parse_json(F.col("body"))
    keep = [c for c in payloads.columns if c != "body"]
    return payloads.select(*keep, is_object(doc).alias("body_ok"))


def payload_errors(parsed: DataFrame) -> DataFrame:
    """One row per payload with a malformed envelope: payload_id, reason."""
    return parsed.where(F.col("envelope_error").isNotNull()).select(
        "payload_id", F.col("envelope_error").alias("reason")
    )


def explode_elements(parsed: DataFrame, keep_payloads: bool = False) -> DataFrame:
    """One row per element of data.workouts of each good payload, with its position.

    A missing data or workouts key gives no rows. With ``keep_payloads`` the payload's other
    columns stay, and payloads without elements, malformed ones included, have one row
    whose position and element are NULL.
    """
    items = F.try_variant_get(F.col("doc"), "$.data.workouts", "array<variant>")
    if keep_payloads:
        good = F.when(F.col("envelope_error").isNull(), items)
        kept = [c for c in parsed.columns if c != "doc"]
        rows = parsed.select(*kept, F.posexplode_outer(good).alias("workout_pos", "element"))
    else:
        good = parsed.where(F.col("envelope_error").isNull())
        rows = good.select("payload_id", "received_at", F.posexplode(items).alias("workout_pos", "element"))
    return rows.withColumn("workout_pos", F.col("workout_pos").cast("int"))


def element_id(e: Column) -> Column:
    """The workout id as the import reads it: JSON string or number text (7 is "7"),
    '' when the key is absent, NULL when null or when the element is not an object."""
    raw = field(e, "id")
    return (
        F.when(~is_object(e), F.lit(None).cast("string"))
        .when(raw.isNull(), F.lit(""))
        .otherwise(F.try_variant_get(e, "$.id", "string"))
    )


def _route(e: Column, **kinds: str) -> Column:
    """The route of an element as an array of points with the given fields, read in one pass.
    NULL unless it is an array; a point that is not an object is NULL, as is a field that is
    absent or of another kind."""
    fields = ", ".join(f"{key}: {kind}" for key, kind in kinds.items())
    return F.try_variant_get(e, "$.route", f"array<struct<{fields}>>")


def _broken_point(e: Column) -> Column:
    """True when some point of the route is not an object, lacks one of its ten keys or holds
    an object or array in one."""
    keys = [key for key, _ in POINT_FIELDS]

    def some(kind: str, test) -> Column:
        found = F.exists(_route(e, **dict.fromkeys(keys, kind)), test)
        return F.coalesce(found, F.lit(False))

    lacks_one = lambda p: reduce(or_, [p[key].isNull() for key in keys], p.isNull())
    has_one = lambda p: reduce(or_, [p[key].isNotNull() for key in keys])
    return some("variant", lacks_one) | some("struct<>", has_one) | some("array<struct<>>", has_one)


def reject_reason(e: Column) -> Column:
    """The first validation rule an element breaks, or NULL when it can be stored whole.

    Rules, in order: not an object; a quantity present but not an object (null fails,
    {} passes); a quantity's qty or units is an object or array; a stored scalar is an
    object or array; route present and none of an array, {} or ""; a point that is not
    an object, lacks one of its ten keys or holds an object or array; a route with
    points but no id key. metadata and unknown keys may hold anything.
    """
    quantity_bad = F.lit(False)
    quantity_field_bad = F.lit(False)
    for key, _ in QUANTITIES:
        q = field(e, key)
        quantity_bad = quantity_bad | (q.isNotNull() & ~is_object(q))
        for part in ("qty", "units"):
            quantity_field_bad = quantity_field_bad | is_container(
                F.try_variant_get(e, f"$.{key}.{part}", "variant")
            )
    scalar_bad = F.lit(False)
    for key, _, _ in SCALARS:
        scalar_bad = scalar_bad | is_container(field(e, key))
    route = field(e, "route")
    points = _route(e)
    empty_object = F.when(is_object(route), F.size(as_object(route)) == 0).otherwise(F.lit(False))
    empty_text = F.coalesce(F.try_variant_get(route, "$", "string") == "", F.lit(False)) & (
        json_kind(route) == "string"
    )
    route_bad = route.isNotNull() & points.isNull() & ~empty_object & ~empty_text
    point_bad = _broken_point(e)
    no_id = F.coalesce(F.size(points) > 0, F.lit(False)) & field(e, "id").isNull()
    return (
        F.when(~is_object(e), "not_object")
        .when(quantity_bad, "quantity")
        .when(quantity_field_bad, "quantity_field")
        .when(scalar_bad, "scalar")
        .when(route_bad, "route")
        .when(point_bad, "point")
        .when(no_id, "route_without_id")
    )


def describe_elements(elements: DataFrame) -> DataFrame:
    """Add element_type, id, reason, valid and route_len to exploded elements."""
    e = F.col("element")
    return (
        elements.withColumn("element_type", json_kind(e))
        .withColumn("id", element_id(e))
        .withColumn("reason", reject_reason(e))
        .withColumn("valid", F.col("reason").isNull())
        .withColumn("route_len", F.coalesce(F.size(_route(e)), F.lit(0)))
    )


def _scalar_value(key: str, default) -> Column:
    e = F.col("element")
    kind = "double" if isinstance(default, float) else "string"
    return F.when(field(e, key).isNull(), F.lit(default)).otherwise(
        F.try_variant_get(e, f"$.{key}", kind)
    )


def scalar_columns() -> list[Column]:
    """id, type, start_time, end_time, duration, location with absent-key defaults.

    Only a missing key gets its default; an explicit null stays NULL.
    """
    return [_scalar_value(key, default).alias(col) for key, col, default in SCALARS]


def quantity_columns() -> list[Column]:
    """The twelve qty/units columns; qty as double, units exactly as sent."""
    e = F.col("element")
    cols = []
    for key, prefix in QUANTITIES:
        cols.append(F.try_variant_get(e, f"$.{key}.qty", "double").alias(f"{prefix}_qty"))
        cols.append(F.try_variant_get(e, f"$.{key}.units", "string").alias(f"{prefix}_units"))
    return cols


def metadata_column() -> Column:
    return metadata_json(F.col("element")).alias("metadata")


def receipt_columns() -> list[Column]:
    """The receipt of a stored workout: type, start, end, activeEnergyBurned, units.

    Missing energy reads as 0 'kcal' here, unlike the stored table where it is NULL.
    """
    e = F.col("element")
    qty = F.try_variant_get(e, "$.activeEnergyBurned.qty", "variant")
    units = F.try_variant_get(e, "$.activeEnergyBurned.units", "variant")
    return [
        _scalar_value("name", "Unknown").alias("type"),
        F.try_variant_get(e, "$.start", "string").alias("start"),
        F.try_variant_get(e, "$.end", "string").alias("end"),
        F.when(qty.isNull(), F.lit(0.0))
        .otherwise(F.try_variant_get(e, "$.activeEnergyBurned.qty", "double"))
        .alias("activeEnergyBurned"),
        F.when(units.isNull(), F.lit("kcal"))
        .otherwise(F.try_variant_get(e, "$.activeEnergyBurned.units", "string"))
        .alias("units"),
    ]


def explode_route(elements: DataFrame, keep=("payload_id", "workout_pos")) -> DataFrame:
    """One row per GPS point of each element: point_pos, workout_id and the ten fields."""
    kinds = {key: "string" if col == "timestamp" else "double" for key, col in POINT_FIELDS}
    exploded = elements.select(
        *keep,
        F.col("id").alias("workout_id"),
        F.posexplode(_route(F.col("element"), **kinds)).alias("point_pos", "point"),
    )
    fields = [F.col("point")[key].alias(col) for key, col in POINT_FIELDS]
    return exploded.select(
        *keep, F.col("point_pos").cast("int").alias("point_pos"), "workout_id", *fields
    )
