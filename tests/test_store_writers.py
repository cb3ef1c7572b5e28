"""Several writers on one store, reruns, and the size it reports. All inputs are made up."""

import datetime as dt
import json
import os

from fitspark import jobs
from fitspark.plans.imports import import_payloads, payload_set
from fitspark.schemas import CSV_FILES, PAYLOADS
from fitspark.session import scratch_dir
from fitspark.sources.payloads import read_payload_files
from fitspark.sources.store import WorkoutStore

NOW = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def payloads(spark, *numbered):
    rows = []
    for number, ids in numbered:
        point = {k: 1.0 for k in ("latitude", "longitude", "altitude", "speed", "speedAccuracy", "course", "courseAccuracy", "horizontalAccuracy", "verticalAccuracy")}
        workouts = [{"id": i, "name": "Walk", "start": "s", "end": "e", "route": [{"timestamp": "t", **point}] if i else []} for i in ids]
        rows.append((number, NOW, f"f{number}", json.dumps({"data": {"workouts": workouts}})))
    return spark.createDataFrame(rows, PAYLOADS)


def csv_tables(spark):
    listing = spark.createDataFrame([("a.csv", "/drop/a.csv", NOW, 10)], CSV_FILES)
    columns = "file_name string, name string, start_time string, end_time string, activeEnergyBurned string, duration string, distance string"
    lines = spark.createDataFrame([("a.csv", "Run", "2024-01-01 10:00:00", "2024-01-01 11:00:00", "1", "60", "2")], columns)
    return listing, lines


def test_store_size_is_that_of_its_files(spark):
    root = scratch_dir(spark, "size")
    local = root.removeprefix("file:")
    base = f"{root}/history.parquet"
    payload_rows = payloads(spark, (1, ["a" * 500_000]))
    payload_rows.selectExpr("body as id").write.parquet(base)
    store = WorkoutStore(spark, f"{root}/store", base_workouts=base)

    def real():
        folders = [f"{local}/history.parquet", f"{local}/store/workouts", f"{local}/store/route_points"]
        files = [os.path.join(d, f) for top in folders for d, _, names in os.walk(top) for f in names if f[0] not in "._"]
        return round(sum(map(os.path.getsize, files)) / 1048576, 2)

    before = store.size_mb()
    assert before == real() > 0
    import_payloads(spark, payloads(spark, (1, [str(i) * 40 for i in range(3000)])), store, now=NOW)
    assert store.size_mb() == real() > before


def test_payload_files_are_numbered_by_arrival(spark):
    root = scratch_dir(spark, "files").removeprefix("file:")
    for k, name in enumerate(["b.json", "a.json", "c.json", "note.txt"]):
        path = os.path.join(root, name)
        with open(path, "w") as file:
            file.write(f'{{\n "n": {k}}}')
        os.utime(path, (1000 + k, 1000 + k))
    got = sorted((r.payload_id, r.source_path.rsplit("/", 1)[1], json.loads(r.body)["n"]) for r in read_payload_files(spark, root).collect())
    assert got == [(1, "b.json", 0), (2, "a.json", 1), (3, "c.json", 2)]


def test_outcomes_when_a_third_of_all_elements_share_an_id(spark):
    from pyspark.sql import functions as F

    from fitspark.operators.classify import classify

    rows = [(n, NOW, 0, "hot" if n % 3 == 0 else None if n % 3 == 1 else f"id{n % 50}", n % 7 > 0) for n in range(3000)]
    df = spark.createDataFrame(rows, "payload_id long, received_at timestamp, workout_pos int, id string, valid boolean")
    stored = spark.createDataFrame([("id8",), ("id11",), (None,)], "id string")
    got = {r.payload_id: r.outcome for r in classify(df, stored).collect()}
    known, want = {"id8", "id11"}, {}
    for n, _, _, key, valid in rows:
        want[n] = "duplicate" if key is not None and key in known else "stored" if valid else "rejected"
        if want[n] == "stored" and key is not None:
            known.add(key)
    assert got == want


def test_new_store_has_empty_tables_and_keeps_what_is_there(spark):
    store = WorkoutStore(spark, scratch_dir(spark, "init"))
    assert sorted(map(tuple, store.init_tables().collect())) == [("route_points", 0), ("workouts", 0)]
    import_payloads(spark, payloads(spark, (1, ["a"])), store, now=NOW)
    assert sorted(map(tuple, store.init_tables().collect())) == [("route_points", 1), ("workouts", 1)]


def test_a_corrected_payload_is_imported_and_a_true_repeat_is_not(spark):
    store = WorkoutStore(spark, scratch_dir(spark, "corrected"))
    assert import_payloads(spark, payloads(spark, (1, ["a"])), store, now=NOW).first().stored == 1
    corrected = payloads(spark, (1, ["a", "b"]))  # same payload id, time and path
    assert import_payloads(spark, corrected, store, now=NOW).first().stored == 1
    assert import_payloads(spark, corrected, store, now=NOW).first().stored == 0
    assert sorted(r.id for r in store.workouts().collect()) == ["a", "b"]
    twice = corrected.unionAll(corrected)
    assert payload_set_name(twice) != payload_set_name(payloads(spark, (2, ["x"]), (2, ["x"])))


def payload_set_name(rows):
    return payload_set(rows.selectExpr("xxhash64(payload_id, received_at, source_path, body) as fingerprint"))


def test_many_input_files_are_parsed_where_they_are_read(spark):
    folder, cores = scratch_dir(spark, "splits"), spark.sparkContext.defaultParallelism
    rows = payloads(spark, *[(n, [f"w{n}"]) for n in range(3 * cores)])
    rows.coalesce(1).write.parquet(f"{folder}/few/payloads.parquet")
    rows.repartition(3 * cores).write.parquet(f"{folder}/many/payloads.parquet")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a split of its own for each small file
    try:
        for job in (jobs.explode_route, jobs.validate_workouts):
            assert "Exchange" not in job(spark, f"{folder}/many")._jdf.queryExecution().toString()
            assert job(spark, f"{folder}/few").rdd.getNumPartitions() == cores
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", before)


def test_a_new_store_has_empty_tables_without_python_workers(spark):
    store = WorkoutStore(spark, scratch_dir(spark, "new-store"))
    for rows in (store.workouts(), store.route_points(), store.import_log()):
        assert rows.isEmpty() and "ExistingRDD" not in rows._jdf.queryExecution().toString()
    assert store.totals() == (0, 0)
