"""Deciding which incoming workouts are stored, and numbering their GPS points.

A one-at-a-time import checks the id against the store, then validates, then inserts.
The same outcome is computed here for a whole batch at once, without depending on how
the input is split:

* ``duplicate``: the id is not NULL and is already stored, or an earlier element
  with the same id is stored in this batch (malformed or not);
* ``rejected``: otherwise, the element is invalid;
* ``stored``: otherwise. Among new elements with one id the earliest valid one wins.

The per-id winner is an aggregation (``min`` of the arrival key), so a hot id that
holds a large share of all elements is pre-aggregated on the map side rather than
collected into one task. Joining the winner back is a plain equi-join that adaptive
execution may split when one id dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.operators.sequence import running_sum


def arrival_key():
    """The order in which a one-at-a-time import would meet the elements."""
    return F.struct(F.col("received_at"), F.col("payload_id"), F.col("workout_pos"))


def first_valid_wins(described: DataFrame) -> DataFrame:
    """One row per non-NULL id: id, payload_id and workout_pos of its earliest valid
    element in arrival order (received_at, payload_id, workout_pos)."""
    winners = (
        described.where(F.col("valid") & F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(arrival_key()).alias("first"))
    )
    return winners.select("id", F.col("first.payload_id").alias("payload_id"), F.col("first.workout_pos").alias("workout_pos"))


def known_ids(incoming: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Distinct incoming ids already present in the store.

    The store side is filtered by the batch's distinct ids (a semi join). When those
    ids are small enough, adaptive execution broadcasts them and the store's id column
    is only scanned, never shuffled; a batch too large for that falls back to a
    shuffled join of the two id columns.
    """
    batch_ids = incoming.where(F.col("id").isNotNull()).select("id").distinct()
    return stored_ids.where(F.col("id").isNotNull()).join(batch_ids, "id", "left_semi").distinct()


def classify(described: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Add ``outcome`` ('stored', 'duplicate' or 'rejected') to every element."""
    slim = described.select("payload_id", "received_at", "workout_pos", "id", "valid")
    winners = (
        slim.where(F.col("valid") & F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(arrival_key()).alias("first"))
    )
    nothing = F.lit(None).cast(winners.schema["first"].dataType).alias("first")
    # One row per id, so that elements are joined once, in a join that adaptive execution
    # splits for a hot id. NULL ids have nothing to look up and stay out of it.
    ids = (
        known_ids(slim, stored_ids).select("id", F.lit(True).alias("known"), nothing)
        .unionByName(winners.withColumn("known", F.lit(None).cast("boolean")))
        .groupBy("id").agg(F.max("known").alias("known"), F.max("first").alias("first"))
    )
    without_id = slim.where(F.col("id").isNull()).select("*", F.lit(None).cast("boolean").alias("known"), nothing)
    decided = (
        slim.where(F.col("id").isNotNull()).join(ids, "id", "left")
        .unionByName(without_id)
        .withColumn(
            "outcome",
            F.when(F.col("id").isNotNull() & F.col("known").isNotNull(), "duplicate")
            .when(F.col("id").isNull(), F.when(F.col("valid"), "stored").otherwise("rejected"))
            .when(F.col("first").isNull(), "rejected")
            .when(arrival_key() < F.col("first"), "rejected")
            .when(arrival_key() == F.col("first"), "stored")
            .otherwise("duplicate"),
        )
        .select("payload_id", "workout_pos", "outcome")
    )
    return described.join(decided, ["payload_id", "workout_pos"])


def new_workouts(described: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """Valid elements whose id is NULL or not yet stored; repeats of an id are kept."""
    valid = described.where(F.col("valid"))
    known = known_ids(valid, stored_ids)
    return valid.join(known, "id", "left_anti")


def point_offsets(stored: DataFrame, start) -> DataFrame:
    """Give each stored element the id its first GPS point will get, minus one.

    ``stored`` holds one row per stored element with route_len. Points are numbered
    consecutively in arrival order (received_at, payload_id, workout_pos, point_pos)
    after ``start``, the highest id already used: a point's id is
    start + exclusive running total of route lengths + point_pos + 1.
    """
    with_routes = stored.where(F.col("route_len") > 0).withColumn("route_len", F.col("route_len").cast("long"))
    offsets = running_sum(
        with_routes, ["received_at", "payload_id", "workout_pos"], "route_len", "point_offset", inclusive=False
    )
    return offsets.withColumn("point_offset", F.col("point_offset") + F.lit(start).cast("long"))


def import_counts(described_with_outcome: DataFrame, good_payloads: DataFrame) -> DataFrame:
    """Per good payload: processed, stored, duplicates (incl. rejected), rejected.

    Payloads with no elements report zeros.
    """
    counts = described_with_outcome.groupBy("payload_id").agg(
        F.count("*").alias("processed"),
        F.count_if(F.col("outcome") == "stored").alias("stored"),
        F.count_if(F.col("outcome") != "stored").alias("duplicates"),
        F.count_if(F.col("outcome") == "rejected").alias("rejected"),
    )
    zero = F.lit(0).cast("long")
    return good_payloads.select("payload_id").join(counts, "payload_id", "left").select(
        "payload_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("processed", "stored", "duplicates", "rejected")],
    )
