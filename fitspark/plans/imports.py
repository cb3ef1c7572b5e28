"""The batch import of workout payloads into the store.

Steps, for one batch of payloads:

1. parse every body once, explode data.workouts into elements, validate each and read
   its id (all narrow). This is the costly part, so its result is checkpointed, with the
   only full copy of the elements that a small batch needs;
2. name the batch after its payloads, or take the given id;
3. classify every element against the store (without what this batch wrote) and
   number the GPS points of stored workouts; the slim outcome table is checkpointed
   so that writing the store cannot change it;
4. write route_points, then workouts, then the rejected elements, each into this
   batch's own partition, replacing what an earlier attempt of the batch wrote;
5. export the snapshot when anything was stored, then write the import log.

Running the same batch again after a stop anywhere in step 4 or 5 classifies the
same way (its own rows do not count as stored) and overwrites the same partitions, so the store ends
up as if the batch ran once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.functions.text import stamp_created_at
from fitspark.operators.classify import classify, import_counts, point_offsets
from fitspark.operators.ingest import (
    describe_elements,
    explode_elements,
    explode_route,
    metadata_column,
    parse_payloads,
    quantity_columns,
    receipt_columns,
    scalar_columns,
)
from fitspark.operators.sequence import running_sum
from fitspark.plans.export import sync_if_changed
from fitspark.schemas import IMPORT_LOG_COLUMNS, ROUTE_POINT_COLUMNS, WORKOUT_COLUMNS
from fitspark.session import checkpoint, configure
from fitspark.sources.store import PENDING, WorkoutStore

# Outcomes of so many elements, about a hundred bytes each, may be sent to all tasks.
BROADCAST_ELEMENTS = 500_000

TABLE_ORDER = ["route_points", "workouts", "rejected", "import_log"]


def parse_elements(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed payloads with their envelope error, described elements)."""
    parsed = parse_payloads(payloads)
    return parsed, describe_elements(explode_elements(parsed))


def classify_batch(described: DataFrame, stored_workouts: DataFrame, start_point_id) -> DataFrame:
    """Slim outcome per element: keys, id, valid, reason, outcome, point_offset."""
    outcomes = classify(
        described.select("payload_id", "received_at", "workout_pos", "id", "valid", "reason", "route_len", "element_type"),
        stored_workouts.select("id"),
    )
    stored = outcomes.where(F.col("outcome") == "stored")
    offsets = point_offsets(stored, start_point_id).select("payload_id", "workout_pos", "point_offset")
    return outcomes.join(offsets, ["payload_id", "workout_pos"], "left")


def stored_workout_rows(elements: DataFrame, now) -> DataFrame:
    """The 20 stored columns of stored elements (plus their keys)."""
    return elements.select(
        "payload_id",
        "workout_pos",
        *scalar_columns(),
        *quantity_columns(),
        metadata_column(),
        stamp_created_at(now).alias("created_at"),
    )


def stored_point_rows(elements: DataFrame) -> DataFrame:
    """GPS points of stored elements with their new ids."""
    pts = explode_route(elements, keep=("payload_id", "workout_pos", "point_offset"))
    return pts.withColumn("id", F.col("point_offset") + F.col("point_pos") + F.lit(1)).drop("point_offset")


def receipts(elements: DataFrame) -> DataFrame:
    return elements.select("payload_id", "workout_pos", *receipt_columns())


def payload_set(fingerprints: DataFrame) -> str:
    """A name for a set of payloads, given a hash of each one's columns and body: the same
    whatever their order or partitions, another one for a corrected body or a repeated row."""
    total = F.sum(F.col("fingerprint").cast("decimal(38,0)"))
    row = fingerprints.agg(F.count("*").alias("n"), total.alias("sum")).first()
    return f"payloads-{row['n']}-{int(row['sum'] or 0) % (1 << 64):016x}"


class ImportRun:
    """One batch import against a store. Build it, then call ``run()``.

    With ``publish_later`` the snapshot is left to ``publish_pending``, for callers that
    import many batches in a row."""

    def __init__(
        self,
        spark: SparkSession,
        payloads: DataFrame,
        store: WorkoutStore,
        batch_id: int | None = None,
        now: dt.datetime | None = None,
        snapshot_path: str | None = None,
        publish_later: bool = False,
    ):
        configure(spark)
        self.spark = spark
        self.store = store
        given = parse_payloads(payloads, F.xxhash64("payload_id", "received_at", "source_path", "body").alias("fingerprint"))
        rows = checkpoint(describe_elements(explode_elements(given, keep_payloads=True)))
        # The first row of a payload stands for it; one without elements has a row without any.
        self.parsed = rows.where("coalesce(workout_pos, 0) = 0").select("payload_id", "received_at", "fingerprint", "envelope_error")
        self.elements = rows.where("workout_pos is not null")
        # Without a given id, the same payloads always are the same batch.
        self.batch_id = store.claim_batch(payload_set(self.parsed)) if batch_id is None else int(batch_id)
        self.imported_before = batch_id is None and store.has_log(self.batch_id)
        self.now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
        self.snapshot_path = snapshot_path
        self.publish_later = publish_later
        self._prepared = False
        self._classified: DataFrame | None = None

    def prepare(self) -> "ImportRun":
        if self._prepared:
            return self
        history = self.store.workouts(without_batch=None if self.imported_before else self.batch_id)
        before = self.store.totals(without_batch=None if self.imported_before else self.batch_id)
        self.before_total, start = before
        outcomes = classify_batch(self.elements, history, start)
        if self.imported_before:  # workouts without an id are in the store, too
            again = F.when(F.col("outcome") == "stored", "duplicate").otherwise(F.col("outcome"))
            outcomes = outcomes.withColumn("outcome", again)
        self.outcomes = checkpoint(outcomes)
        stored = F.col("outcome") == "stored"
        sizes = self.outcomes.agg(
            F.count("*"), F.count_if(stored), F.coalesce(F.sum(F.when(stored, F.col("route_len").cast("long"))), F.lit(0))
        ).first()
        self.element_count, self.stored_count, self.last_point_id = sizes[0], sizes[1], start + sizes[2]
        self._prepared = True
        return self

    def classified(self) -> DataFrame:
        """Every element with its outcome, reason and (for stored ones) point offset.

        All tables are written from it. The outcomes of a batch of bounded size are sent
        to the elements; a larger batch is joined once and checkpointed."""
        self.prepare()
        if self._classified is None:
            outcomes = self.outcomes.select("payload_id", "workout_pos", "outcome", "point_offset")
            keys = ["payload_id", "workout_pos"]
            if self.element_count <= BROADCAST_ELEMENTS:
                self._classified = self.elements.join(F.broadcast(outcomes), keys)
            else:
                self._classified = checkpoint(self.elements.join(outcomes, keys))
        return self._classified

    def stored_elements(self) -> DataFrame:
        return self.classified().where(F.col("outcome") == "stored")

    def workout_rows(self) -> DataFrame:
        return stored_workout_rows(self.stored_elements(), self.now)

    def point_rows(self) -> DataFrame:
        return stored_point_rows(self.stored_elements())

    def rejected_rows(self) -> DataFrame:
        rows = self.classified().where(F.col("outcome") == "rejected")
        return rows.select("payload_id", "workout_pos", "id", F.to_json("element").alias("element"), "reason")

    def counts(self) -> DataFrame:
        self.prepare()
        good = self.parsed.where(F.col("envelope_error").isNull())
        return import_counts(self.outcomes, good)

    def import_log(self, sheets_status: str, size_mb: float) -> DataFrame:
        """One row per payload: success counters or an error line."""
        counts = self.counts().join(self.parsed.select("payload_id", "received_at"), "payload_id")
        running = running_sum(counts, ["received_at", "payload_id"], "stored", "_stored_so_far")
        success = running.select(
            "payload_id",
            F.lit("success").alias("status"),
            F.format_string("Processed %d workouts", F.col("processed")).alias("message"),
            "processed",
            "stored",
            "duplicates",
            "rejected",
            (F.lit(self.before_total) + F.col("_stored_so_far")).cast("long").alias("total_in_db"),
            F.lit(float(size_mb)).alias("db_size_mb"),
            F.when(F.col("stored") == 0, F.lit("Not attempted")).otherwise(F.lit(sheets_status)).alias("sheets_update"),
        )
        null_long = F.lit(None).cast("long")
        errors = self.parsed.where(F.col("envelope_error").isNotNull()).select(
            "payload_id",
            F.lit("error").alias("status"),
            F.concat(F.lit("Invalid payload: "), F.col("envelope_error")).alias("message"),
            *[null_long.alias(c) for c in ("processed", "stored", "duplicates", "rejected", "total_in_db")],
            F.lit(None).cast("double").alias("db_size_mb"),
            F.lit(None).cast("string").alias("sheets_update"),
        )
        return success.unionByName(errors).select(*IMPORT_LOG_COLUMNS)

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Write the batch and return its import log as written.

        ``stop_after`` names a table after whose write the run stops, as a crash
        would; the next run of the same batch completes it. A set of payloads that
        was imported before, without a given batch id, changes no table: the log returned
        reports its workouts as duplicates.
        """
        self.prepare()
        if self.imported_before:
            return self.import_log("Not attempted", self.store.size_mb())
        writes = {
            "route_points": lambda: self.point_rows().select(*ROUTE_POINT_COLUMNS),
            "workouts": lambda: self.workout_rows().select(*WORKOUT_COLUMNS),
            "rejected": self.rejected_rows,
        }
        # Noted first, so that no later batch uses this one's point ids.
        self.store.note_totals(self.batch_id, self.stored_count, self.last_point_id)
        for table in TABLE_ORDER[:3]:
            self.store.write_batch(table, writes[table](), self.batch_id)
            if stop_after == table:
                return self.store.import_log().where(F.col("batch_id") == self.batch_id).drop("batch_id")
        if self.publish_later:
            status = PENDING
        else:
            status = sync_if_changed(self.store.workouts(), self.stored_count, self.snapshot_path)
        log = self.import_log(status, self.store.size_mb())
        self.store.write_batch("import_log", log, self.batch_id)
        return self.store.import_log().where(F.col("batch_id") == self.batch_id).drop("batch_id")


def import_payloads(
    spark: SparkSession,
    payloads: DataFrame,
    store: WorkoutStore,
    batch_id: int | None = None,
    now: dt.datetime | None = None,
    snapshot_path: str | None = None,
) -> DataFrame:
    """Import one batch of payloads into the store and return its import log."""
    return ImportRun(spark, payloads, store, batch_id, now, snapshot_path).run()


def publish_pending(store: WorkoutStore, snapshot_path: str | None) -> str:
    """Publish the snapshot once for all batches imported with ``publish_later``, if any
    of them stored something. Returns the status, which their log entries then show."""
    waiting = store.import_log().where(F.col("sheets_update") == PENDING).agg(F.max("batch_id")).first()[0]
    if waiting is None:
        return "Not attempted"
    status = sync_if_changed(store.workouts(), 1, snapshot_path)
    store.note_published(waiting, status)
    return status
