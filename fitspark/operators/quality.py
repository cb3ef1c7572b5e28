"""Data-quality views of incoming payloads and stored metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.functions.jsonv import as_object


def rejection_counts(classified: DataFrame) -> DataFrame:
    """Rejected elements per first failed rule: rule, elements."""
    return (
        classified.where(F.col("outcome") == "rejected")
        .groupBy(F.col("reason").alias("rule"))
        .agg(F.count("*").alias("elements"))
    )


def distinct_incoming_ids(described: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct non-NULL ids among object elements ('' counts), and the
    exact number of object elements. HyperLogLog++ keeps the state per task bounded."""
    objects = described.where(F.col("element_type") == "object")
    return objects.agg(
        F.approx_count_distinct("id", rsd).cast("long").alias("ids"), F.count("*").alias("elements")
    )


def metadata_fields(workouts: DataFrame) -> DataFrame:
    """One row per top-level key of metadata that is a JSON object: id, key, value
    (the value's JSON text). Repeated keys count once, the last value winning."""
    doc = F.try_parse_json(F.col("metadata"))
    return workouts.select("id", F.explode(as_object(doc)).alias("key", "v")).select(
        "id", "key", F.to_json(F.col("v")).alias("value")
    )
