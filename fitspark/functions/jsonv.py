"""Helpers over VARIANT values parsed from JSON text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(v, key: str) -> Column:
    """The value under a top-level key as VARIANT; SQL NULL only when the key is absent
    (an explicit JSON null is a VARIANT null)."""
    return F.try_variant_get(_col(v), f"$.{key}", "variant")


def as_object(v) -> Column:
    """The value as a map of its keys when it is a JSON object, else NULL."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def is_object(v) -> Column:
    """True when the value is a JSON object; False when absent, null, scalar or array.
    Casting to an empty struct reads no member, so the test costs the same for a
    two-key object as for a workout with a route of thousands of points."""
    return F.try_variant_get(_col(v), "$", "struct<>").isNotNull()


def is_array(v) -> Column:
    """True when the value is a JSON array. No element is copied for the test."""
    return F.try_variant_get(_col(v), "$", "array<struct<>>").isNotNull()


def as_array(v) -> Column:
    """The value as an array when it is a JSON array, else NULL."""
    return F.try_variant_get(_col(v), "$", "array<variant>")


def json_kind(v) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL NULL when absent."""
    v = _col(v)
    scalar = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(is_object(v), "object")
        .when(is_array(v), "array")
        .when(scalar == "VOID", "null")
        .when(scalar == "STRING", "string")
        .when(scalar == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def is_container(v) -> Column:
    """True when the value is a JSON object or array (absent and scalars are False)."""
    return is_object(v) | is_array(v)


def metadata_json(element) -> Column:
    """Free-form metadata as JSON text: absent gives '{}', null gives 'null'."""
    return F.coalesce(F.to_json(field(element, "metadata")), F.lit("{}"))
