"""Ready-to-run jobs over a folder of input tables.

Each job takes a SparkSession and the folder that holds the input tables as
``<name>.parquet`` and returns a DataFrame. Jobs that write (imports, exports,
ledgers, streams) write into a fresh folder under the session's shared checkpoint
location and never modify the input folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.functions.numbers import pace as pace_of
from fitspark.functions.numbers import to_numeric
from fitspark.functions.text import blank_nulls as blank_nulls_of
from fitspark.functions.text import format_datetimes as format_datetimes_of
from fitspark.functions.text import stamp_created_at as stamp
from fitspark.functions.times import parse_utc
from fitspark.operators import courses, edits, lines, overlaps, quality, routes, runs, summaries, units
from fitspark.operators.classify import classify as classify_elements
from fitspark.operators.classify import first_valid_wins as first_valid
from fitspark.operators.classify import import_counts, new_workouts as new_of
from fitspark.operators.ingest import (
    explode_route as route_of,
    metadata_column,
    parse_payloads,
    payload_errors as errors_of,
    quantity_columns,
    scalar_columns,
)
from fitspark.plans.export import export_snapshot as publish_snapshot, workouts_newest_first as newest_first
from fitspark.plans.imports import ImportRun, classify_batch, parse_elements, publish_pending
from fitspark.schemas import CSV_FILES, PAYLOADS, WORKOUT_COLUMNS, WORKOUTS
from fitspark.session import checkpoint, configure, scratch_dir
from fitspark.sources import payloads as payload_source
from fitspark.sources.csv_folder import (
    csv_rejected_rows as csv_rejected_of,
    list_csv_files as list_csv_of,
    read_csv_workouts as read_csv_of,
    skip_processed_files as skip_of,
)
from fitspark.sources.sheet import numbered_cells, sheet_grid
from fitspark.sources.store import WorkoutStore

# Fixed moment used as "now" by jobs that stamp rows, so results repeat.
DEFAULT_NOW = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _workouts(spark, folder):
    return table(spark, folder, "workouts")


def _series(spark, folder):
    return runs.distance_pace_series(_workouts(spark, folder))


# --- analysis of stored workouts -------------------------------------------------

def filter_type(spark, folder):
    return runs.filter_type(_workouts(spark, folder)).select("id", "type", "start_time", "distance_qty", "duration")


def filter_trailing_months(spark, folder):
    rows = runs.with_start_ts(_workouts(spark, folder).select("id", "start_time"))
    return runs.filter_trailing_months(rows).select("id", "start_time", "start_ts")


def filter_min_distance(spark, folder):
    return runs.filter_min_distance(_workouts(spark, folder)).select("id", "distance_qty", "distance_units")


def parse_utc_job(spark, folder):
    return _workouts(spark, folder).select("id", "start_time", parse_utc(F.col("start_time")).alias("start_ts"))


def to_numeric_job(spark, folder):
    rows = table(spark, folder, "sheet_rows")
    return rows.select("row_num", to_numeric("distance_qty").alias("distance_qty"), to_numeric("duration").alias("duration"))


def pace_job(spark, folder):
    w = _workouts(spark, folder)
    return w.select("id", "duration", "distance_qty", pace_of("duration", "distance_qty").alias("pace"))


def distance_pace_series(spark, folder):
    return _series(spark, folder)


def nearest_run(spark, folder):
    return runs.nearest_run(table(spark, folder, "probes"), _series(spark, folder))


def run_label(spark, folder):
    return runs.run_labels(_series(spark, folder))


def run_hover_labels(spark, folder):
    return runs.hover_labels(table(spark, folder, "probes"), _series(spark, folder))


def cumulative_distance(spark, folder):
    return runs.cumulative_distance(_series(spark, folder))


def top_runs_by_distance(spark, folder):
    return runs.top_runs_by_distance(_series(spark, folder))


def pace_trend_line(spark, folder):
    return runs.pace_trend_line(_series(spark, folder))


def pace_quantiles_by_month(spark, folder):
    return runs.pace_quantiles_by_month(_workouts(spark, folder))


def weekly_summary(spark, folder):
    return summaries.weekly_summary(_workouts(spark, folder))


def workout_heatmap(spark, folder):
    return summaries.workout_heatmap(_workouts(spark, folder))


def workout_streaks(spark, folder):
    return summaries.workout_streaks(_workouts(spark, folder))


def sheet_distance_pace(spark, folder):
    grid = sheet_grid(table(spark, folder, "sheet_rows"))
    typed = grid.select(
        "row_num", "id", "type", parse_utc(F.col("start_time")).alias("start_ts"),
        to_numeric("distance_qty").alias("distance_qty"), to_numeric("duration").alias("duration"),
    )
    kept = runs.filter_trailing_months(runs.filter_min_distance(runs.filter_type(typed)))
    return kept.select("row_num", "id", "start_ts", "distance_qty", pace_of("duration", "distance_qty").alias("pace"))


def monthly_totals(spark, folder):
    return summaries.monthly_totals(_workouts(spark, folder))


def pace_by_distance_band(spark, folder):
    return summaries.pace_by_distance_band(_workouts(spark, folder))


def training_load(spark, folder):
    return summaries.training_load(_workouts(spark, folder))


def personal_best_progress(spark, folder):
    return summaries.personal_best_progress(_workouts(spark, folder))


def overlapping_workouts(spark, folder):
    return overlaps.overlapping_workouts(_workouts(spark, folder))


def standard_units(spark, folder):
    """Workouts in common units, written with a count of the values in unknown units."""
    root = scratch_dir(spark, "standard-units")
    units.standard_units(_workouts(spark, folder)).write.parquet(f"{root}/workouts")
    converted = spark.read.parquet(f"{root}/workouts")
    units.unknown_unit_counts(converted).write.parquet(f"{root}/unknown_units")
    return converted


def run_dashboard_feed(spark, folder):
    from fitspark.plans.dashboard import write_feed
    return write_feed(_series(spark, folder), scratch_dir(spark, "dashboard"))


# --- the store as stored ---------------------------------------------------------

def scan_workouts(spark, folder):
    return _workouts(spark, folder).select(*WORKOUT_COLUMNS)


def workouts_newest_first(spark, folder):
    return newest_first(_workouts(spark, folder))


def format_datetimes(spark, folder):
    return format_datetimes_of(_workouts(spark, folder).select("id", "start_time", "end_time", "created_at"))


def blank_nulls(spark, folder):
    return blank_nulls_of(_workouts(spark, folder).select(*WORKOUT_COLUMNS))


def read_sheet(spark, folder):
    return sheet_grid(table(spark, folder, "sheet_rows"))


def export_snapshot(spark, folder):
    path = f"{scratch_dir(spark, 'snapshot')}/workouts"
    publish_snapshot(_workouts(spark, folder), path)
    return numbered_cells(spark, path)


def total_workouts(spark, folder):
    return _workouts(spark, folder).agg(F.count("*").alias("workouts"))


def storage_size_mb(spark, folder):
    store = _store(spark, folder)
    size = store.size_mb()
    return spark.range(1).select(F.lit(size).alias("db_size_mb"))


def metadata_fields(spark, folder):
    return quality.metadata_fields(_workouts(spark, folder))


# --- routes ---------------------------------------------------------------------

def _points(spark, folder):
    return table(spark, folder, "route_points")


def get_workout(spark, folder):
    return routes.get_workout(table(spark, folder, "workout_requests"), _workouts(spark, folder), _points(spark, folder))


def orphan_route_points(spark, folder):
    return routes.orphan_route_points(_points(spark, folder), _workouts(spark, folder))


def route_summary(spark, folder):
    return routes.route_summary(_points(spark, folder))


def route_track_distance(spark, folder):
    return routes.route_track_distance(_points(spark, folder))


def route_elevation_gain(spark, folder):
    return routes.route_elevation_gain(_points(spark, folder))


def route_points_outside_span(spark, folder):
    return routes.route_points_outside_span(_points(spark, folder), _workouts(spark, folder))


def duplicate_route_samples(spark, folder):
    return routes.duplicate_route_samples(_points(spark, folder))


def route_splits(spark, folder):
    return routes.route_splits(_points(spark, folder))


def best_efforts(spark, folder):
    return routes.best_efforts(_points(spark, folder))


def track_pauses(spark, folder):
    return routes.track_pauses(_points(spark, folder))


def activity_map(spark, folder):
    return routes.activity_map(_points(spark, folder))


def repeated_courses(spark, folder):
    return courses.repeated_courses(_points(spark, folder))


def track_lines(spark, folder):
    """Tracks as short lines, also written as GeoJSON features for a map."""
    root = scratch_dir(spark, "track-lines")
    lines.track_lines(_points(spark, folder)).write.parquet(f"{root}/lines")
    found = spark.read.parquet(f"{root}/lines")
    lines.map_features(found).write.text(f"{root}/map")
    return found


# --- payload ingest ---------------------------------------------------------------

def _payloads(spark, folder):
    return payload_source.spread(table(spark, folder, "payloads").select(*PAYLOADS.fieldNames()))


def _described(spark, folder):
    parsed, described = parse_elements(_payloads(spark, folder))
    return parsed, described


def _classified(spark, folder, *extra):
    """Every element's outcome against the stored workouts. The slim described rows
    are checkpointed first, so the JSON is parsed once although the classification
    reads them twice (per-id winners and the per-element decision)."""
    _, d = _described(spark, folder)
    slim = d.select("payload_id", "received_at", "workout_pos", "id", "valid", *extra).checkpoint()
    return classify_elements(slim, _workouts(spark, folder).select("id"))


def read_payloads(spark, folder):
    return payload_source.read_payloads(_payloads(spark, folder))


def payload_errors(spark, folder):
    parsed, _ = _described(spark, folder)
    return errors_of(parsed)


def explode_workouts(spark, folder):
    _, d = _described(spark, folder)
    return d.select("payload_id", "workout_pos", "element_type", F.to_json("element").alias("element"))


def validate_workouts(spark, folder):
    """Whether each element can be stored whole. The first rule an invalid element
    breaks is kept as its reason in rejected_workouts and counted in rejection_counts."""
    _, d = _described(spark, folder)
    return d.select("payload_id", "workout_pos", "valid")


def _valid(spark, folder):
    _, d = _described(spark, folder)
    return d.where(F.col("valid"))


def apply_defaults(spark, folder):
    return _valid(spark, folder).select("payload_id", "workout_pos", *scalar_columns())


def flatten_quantities(spark, folder):
    return _valid(spark, folder).select("payload_id", "workout_pos", *quantity_columns())


def explode_route(spark, folder):
    return route_of(_valid(spark, folder))


def metadata_json(spark, folder):
    return _valid(spark, folder).select("payload_id", "workout_pos", metadata_column())


def classify_workouts(spark, folder):
    return _classified(spark, folder).select("payload_id", "workout_pos", "id", "outcome")


def new_workouts(spark, folder):
    _, d = _described(spark, folder)
    return new_of(d.select("payload_id", "workout_pos", "id", "valid"), _workouts(spark, folder).select("id")).select(
        "payload_id", "workout_pos", "id"
    )


def first_valid_wins(spark, folder):
    _, d = _described(spark, folder)
    return first_valid(d)


def import_summary(spark, folder):
    parsed = parse_payloads(_payloads(spark, folder))
    return import_counts(_classified(spark, folder), parsed.where(F.col("envelope_error").isNull()))


def rejection_counts(spark, folder):
    return quality.rejection_counts(_classified(spark, folder, "reason"))


def distinct_incoming_ids(spark, folder):
    _, d = _described(spark, folder)
    return quality.distinct_incoming_ids(d)


def ignored_edits(spark, folder):
    elements = _classified(spark, folder, *edits.content_columns())
    return edits.ignored_edits(elements, _workouts(spark, folder))


def number_route_points(spark, folder):
    _, d = _described(spark, folder)
    d = checkpoint(d)  # read three times below
    start = _points(spark, folder).agg(F.max("id")).first()[0] or 0
    outcomes = classify_batch(d, _workouts(spark, folder), int(start)).where(F.col("outcome") == "stored")
    stored = d.join(outcomes.select("payload_id", "workout_pos", "point_offset"), ["payload_id", "workout_pos"])
    pts = route_of(stored, keep=("payload_id", "workout_pos", "point_offset"))
    return pts.select("payload_id", "workout_pos", "point_pos", (F.col("point_offset") + F.col("point_pos") + 1).alias("id"))


def _store(spark, folder):
    root = scratch_dir(spark, "store")
    return WorkoutStore(
        spark, root,
        base_workouts=f"{folder.rstrip('/')}/workouts.parquet",
        base_route_points=f"{folder.rstrip('/')}/route_points.parquet",
    )


def _import_run(spark, folder, now=DEFAULT_NOW):
    store = _store(spark, folder)
    return ImportRun(spark, _payloads(spark, folder), store, now=now, snapshot_path=f"{store.root}/snapshot")


def import_payloads(spark, folder):
    return _import_run(spark, folder).run()


def import_report(spark, folder):
    from fitspark.plans.report import deliver_notifications, import_report as report_of
    run = _import_run(spark, folder)
    reports = report_of(run.run())
    deliver_notifications(reports, f"{run.store.root}/outbox", run.batch_id)
    return reports


def stored_receipts(spark, folder):
    from fitspark.plans.imports import receipts
    run = _import_run(spark, folder).prepare()
    return receipts(run.stored_elements())


def append_workouts(spark, folder):
    run = _import_run(spark, folder)
    run.run()
    return run.workout_rows().select("payload_id", "workout_pos", *WORKOUT_COLUMNS)


def append_route_points(spark, folder):
    run = _import_run(spark, folder)
    run.run()
    return run.store.batch_rows("route_points", run.batch_id)


def stamp_created_at(spark, folder, now=DEFAULT_NOW):
    run = _import_run(spark, folder, now).prepare()
    return run.stored_elements().select("payload_id", "workout_pos", stamp(now).alias("created_at"))


def rejected_workouts(spark, folder):
    run = _import_run(spark, folder)
    run.run()
    return run.store.batch_rows("rejected", run.batch_id)


def init_tables(spark, folder):
    return _store(spark, folder).init_tables()


def replay_import(spark, folder):
    from fitspark.plans.replay import replay_counts
    return replay_counts(spark, _payloads(spark, folder), _store(spark, folder), DEFAULT_NOW)


def sync_if_changed(spark, folder):
    run = _import_run(spark, folder)
    log = run.run()
    return log.where(F.col("status") == "success").agg(
        F.coalesce(F.sum("stored"), F.lit(0)).cast("long").alias("stored_total"),
        F.coalesce(F.max(F.when(F.col("stored") > 0, F.col("sheets_update"))), F.lit("Not attempted")).alias("sheets_update"),
    )


def apply_edits(spark, folder):
    from fitspark.plans.revisions import apply_edits as apply
    return apply(_payloads(spark, folder), _store(spark, folder), WorkoutStore(spark, scratch_dir(spark, "edited-store")))


def erase_workouts(spark, folder):
    from fitspark.plans.revisions import erase_workouts as erase
    root = scratch_dir(spark, "erased-store")
    ids = table(spark, folder, "workout_requests").select("workout_id")
    return erase(ids, _payloads(spark, folder), _store(spark, folder), WorkoutStore(spark, f"{root}/store"),
                 f"{root}/payloads", f"{root}/snapshot")


def write_jdbc(spark, folder, url, table_name, properties=None):
    """Append the stored workouts to a database table over JDBC (a live database is
    needed, so this job returns nothing and is run by hand)."""
    from fitspark.plans.jdbc import write_jdbc as write
    write(_workouts(spark, folder), url, table_name, properties)


# --- CSV drop folder ----------------------------------------------------------------

def _listed(spark, folder):
    return list_csv_of(table(spark, folder, "csv_files"))


def list_csv_files(spark, folder):
    return _listed(spark, folder)


def skip_processed_files(spark, folder):
    return skip_of(_listed(spark, folder), table(spark, folder, "processed_files")).select("file_name", "modification_time")


def read_csv_workouts(spark, folder):
    rows = table(spark, folder, "csv_rows").join(_listed(spark, folder).select("file_name"), "file_name", "left_semi")
    typed = read_csv_of(rows)
    return typed.drop(*[c for c in typed.columns if c.startswith("raw_")])


def csv_rejected_rows(spark, folder):
    new = skip_of(_listed(spark, folder), table(spark, folder, "processed_files"))
    rows = table(spark, folder, "csv_rows").join(new.select("file_name"), "file_name", "left_semi")
    return csv_rejected_of(read_csv_of(rows))


def _csv_store(spark, folder):
    root = scratch_dir(spark, "csv-store")
    return WorkoutStore(
        spark, root,
        base_workouts=f"{folder.rstrip('/')}/workouts.parquet",
        base_processed_files=f"{folder.rstrip('/')}/processed_files.parquet",
    )


def import_csv_folder(spark, folder, now=DEFAULT_NOW):
    from fitspark.plans.csv_import import import_csv_folder as load
    store = _csv_store(spark, folder)
    return load(spark, table(spark, folder, "csv_files"), table(spark, folder, "csv_rows"), store, None, now)


def processed_files_ledger(spark, folder, now=DEFAULT_NOW):
    from fitspark.plans.csv_import import import_csv_folder as load, processed_files_ledger as ledger_of
    store = _csv_store(spark, folder)
    batch = store.claim_batch("ledger-load")
    load(spark, table(spark, folder, "csv_files"), table(spark, folder, "csv_rows"), store, batch, now)
    return ledger_of(store, batch)


# --- streams ------------------------------------------------------------------------

def _table_stream(spark, folder, name, schema):
    """The rows of a table that is one file or a folder of files; those there at the start
    are one micro-batch. Only as a pattern, the path may name a single file."""
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{{{name}}}.parquet")


def stream_ingest(spark, folder):
    from fitspark.streaming.ingest import stream_ingest as start
    store = _store(spark, folder)
    query = start(spark, _table_stream(spark, folder, "payloads", PAYLOADS), store,
                  f"{store.root}/_checkpoint", now=DEFAULT_NOW)
    query.awaitTermination()
    publish_pending(store, f"{store.root}/snapshot")
    return store.import_log().drop("batch_id")


def stream_csv_folder(spark, folder):
    from fitspark.streaming.csv_folder import stream_csv_folder as start
    store = _csv_store(spark, folder)
    query = start(spark, _table_stream(spark, folder, "csv_files", CSV_FILES), table(spark, folder, "csv_rows"),
                  store, f"{store.root}/_checkpoint", DEFAULT_NOW)
    query.awaitTermination()
    return store.table("processed_files").join(
        table(spark, folder, "processed_files").select("filename"), "filename", "left_anti"
    ).select("filename", "file_create_datetime", "records_inserted")


def stream_weekly_summary(spark, folder):
    from fitspark.streaming.weekly import current_weekly_summary, stream_weekly_summary as start
    root = scratch_dir(spark, "weekly")
    query = start(spark, _table_stream(spark, folder, "workouts", WORKOUTS), f"{root}/updates", f"{root}/_checkpoint")
    query.awaitTermination()
    return current_weekly_summary(spark, f"{root}/updates")
