"""The workout store: two insert-only tables plus the import log and quarantine.

Layout under one root folder, every table partitioned by ``batch_id``:

    workouts/batch_id=N/       20 columns of stored workouts
    route_points/batch_id=N/   12 columns of their GPS points
    import_log/batch_id=N/     one row per payload of the batch
    rejected/batch_id=N/       workout elements that could not be stored
    processed_files/batch_id=N/  ledger entries of CSV files loaded by the batch
    csv_rejected/batch_id=N/   CSV lines that could not be loaded
    totals/batch_id=N/         workouts and highest GPS point id of the batch
    published/batch_id=N/      snapshot published for all batches up to N

A store may also sit on top of read-only history tables (``base_workouts``,
``base_route_points``) that were loaded before it existed; they count as stored rows
older than every batch. A batch writes only its own partition and overwrites it when
it runs again, so a replay after a stop leaves each table as if it ran once. Writers
claim their batch ids, so several can share a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fitspark.schemas import IMPORT_LOG, PROCESSED_FILES, ROUTE_POINT_COLUMNS, ROUTE_POINTS, WORKOUT_COLUMNS, WORKOUTS

TABLES = {"workouts": WORKOUTS, "route_points": ROUTE_POINTS}
LEDGER = {"processed_files": PROCESSED_FILES}
TOTALS = StructType([StructField("workouts", LongType()), StructField("last_point_id", LongType())])
PUBLISHED = StructType([StructField("status", StringType())])
PENDING = "Pending"  # status of a snapshot that is still to be published
CLAIMS = "batch_claims"  # one empty file per batch id taken
OWNERS = "batch_owners"  # one empty file per owner, named owner=batch id


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", LongType())])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def replaceable_output(spark: SparkSession, path: str, mark: str) -> None:
    """Allow replacing ``path`` only when it does not exist yet, is an empty folder, or
    holds ``mark``, the hidden file this library leaves in folders it writes whole
    (snapshots, feeds). Any other existing path is refused, so a mistyped target never
    loses data."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or fs.exists(_fs_path(spark, f"{path.rstrip('/')}/{mark}")[1]):
        return
    if fs.getFileStatus(hpath).isDirectory() and len(fs.listStatus(hpath)) == 0:
        return
    raise FileExistsError(f"{path} exists and was not written by this library; refusing to replace it")


def leave_mark(spark: SparkSession, path: str, mark: str) -> None:
    """Create the hidden marker file of a folder written whole by this library."""
    fs, hpath = _fs_path(spark, f"{path.rstrip('/')}/{mark}")
    fs.create(hpath, True).close()


def _mkdirs(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hpath)


class WorkoutStore:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_workouts: DataFrame | str | None = None,
        base_route_points: DataFrame | str | None = None,
        base_processed_files: DataFrame | str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._base_files = [
            file
            for base in (base_workouts, base_route_points)
            if base is not None
            for file in ([base] if isinstance(base, str) else base.inputFiles())
        ]
        self._base_totals: tuple[int, int] | None = None
        self._base = {
            "workouts": self._as_frame(base_workouts, WORKOUTS),
            "route_points": self._as_frame(base_route_points, ROUTE_POINTS),
            "processed_files": self._as_frame(base_processed_files, PROCESSED_FILES),
        }

    def _as_frame(self, src, schema):
        if src is None or isinstance(src, DataFrame):
            return src
        return self.spark.read.schema(schema).parquet(src)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def init_tables(self) -> DataFrame:
        """Create missing tables with their fixed schemas, keeping existing rows.

        Returns one row per table: table_name and its row count.
        """
        for table in list(TABLES) + ["import_log", "rejected", "processed_files", "csv_rejected"]:
            if not _exists(self.spark, self.path(table)):
                _mkdirs(self.spark, self.path(table))
        counts = [
            self.table(t).agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "rows")
            for t in TABLES
        ]
        return counts[0].unionByName(counts[1])

    def _batches(self, table: str, schema: StructType) -> DataFrame:
        path = self.path(table)
        if not _exists(self.spark, path):
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in _with_batch(schema)])
        return self.spark.read.schema(_with_batch(schema)).option("basePath", path).parquet(path)

    def table(self, table: str, without_batch: int | None = None) -> DataFrame:
        """All stored rows of a table (base history first), optionally without those of
        one batch; the table's own columns only."""
        schema = {**TABLES, **LEDGER}[table]
        batches = self._batches(table, schema)
        if without_batch is not None:
            batches = batches.where(F.col("batch_id") != without_batch)
        rows = batches.select(*schema.fieldNames())
        base = self._base.get(table)
        if base is not None:
            rows = base.select(*schema.fieldNames()).unionByName(rows)
        return rows

    def workouts(self, without_batch: int | None = None) -> DataFrame:
        return self.table("workouts", without_batch).select(*WORKOUT_COLUMNS)

    def route_points(self, without_batch: int | None = None) -> DataFrame:
        return self.table("route_points", without_batch).select(*ROUTE_POINT_COLUMNS)

    def processed_files(self) -> DataFrame:
        """The processed-files ledger: earlier entries plus those of every CSV load."""
        return self.table("processed_files")

    def import_log(self) -> DataFrame:
        """The result of every imported payload, with the batch it belongs to."""
        log = self._batches("import_log", IMPORT_LOG)
        if not _exists(self.spark, self.path("published")):
            return log
        row = self._batches("published", PUBLISHED).agg(F.max(F.struct("batch_id", "status"))).first()[0]
        published = (F.col("sheets_update") == PENDING) & (F.col("batch_id") <= row["batch_id"])
        return log.withColumn("sheets_update", F.when(published, F.lit(row["status"])).otherwise(F.col("sheets_update")))

    def _one_row(self, schema: StructType, *values) -> DataFrame:
        columns = [F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, schema)]
        return self.spark.range(0, 1, 1, 1).select(*columns)

    def note_published(self, batch_id: int, status: str) -> None:
        """Record the outcome of a snapshot that covers all batches up to this one."""
        self.write_batch("published", self._one_row(PUBLISHED, status), batch_id)

    def note_totals(self, batch_id: int, workouts: int, last_point_id: int = 0) -> None:
        """Record how many workouts a batch adds, and the highest id of its GPS points."""
        self.write_batch("totals", self._one_row(TOTALS, workouts, last_point_id), batch_id)

    def totals(self, without_batch: int | None = None) -> tuple[int, int]:
        """Number of stored workouts and highest GPS point id, from the batches' notes.

        Stored rows are read for the earlier history only, and once per store object."""
        if self._base_totals is None:
            workouts, points = self._base["workouts"], self._base["route_points"]
            self._base_totals = (
                workouts.count() if workouts is not None else 0,
                points.agg(F.max("id")).first()[0] or 0 if points is not None else 0,
            )
        batches = self._batches("totals", TOTALS)
        if without_batch is not None:
            batches = batches.where(F.col("batch_id") != without_batch)
        row = batches.agg(F.sum("workouts"), F.max("last_point_id")).first()
        return self._base_totals[0] + (row[0] or 0), max(self._base_totals[1], row[1] or 0)

    def batch_rows(self, table: str, batch_id: int) -> DataFrame:
        """The rows one batch wrote to a table, as written."""
        return (
            self.spark.read.option("basePath", self.path(table))
            .parquet(f"{self.path(table)}/batch_id={int(batch_id)}")
            .drop("batch_id")
        )

    def write_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Replace this batch's partition of a table with ``df``."""
        df.write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={int(batch_id)}")

    def next_batch_id(self) -> int:
        """One above the highest batch any table of the store holds (0 when new)."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        highest = -1
        for table in ("workouts", "route_points", "import_log", "rejected", "processed_files", "csv_rejected", CLAIMS):
            path = jvm.org.apache.hadoop.fs.Path(self.path(table))
            fs = path.getFileSystem(conf)
            if not fs.exists(path):
                continue
            for status in fs.listStatus(path):
                name = status.getPath().getName()
                if name.startswith("batch_id="):
                    highest = max(highest, int(name.split("=", 1)[1]))
        return highest + 1

    def claim_batch(self, owner: str) -> int:
        """The batch id that belongs to ``owner``, the same on every call.

        An owner is one unit of work, such as a micro-batch of one stream or the import
        of one set of payloads. The first call takes an id that no other writer has: the
        file that claims it can be created only once.
        """
        fs, owners = _fs_path(self.spark, self.path(OWNERS))
        fs.mkdirs(owners)
        for status in fs.listStatus(owners):
            name, _, batch = status.getPath().getName().rpartition("=")
            if name == owner:
                return int(batch)
        _mkdirs(self.spark, self.path(CLAIMS))
        while True:
            batch = self.next_batch_id()
            if fs.createNewFile(_fs_path(self.spark, f"{self.path(CLAIMS)}/batch_id={batch}")[1]):
                fs.createNewFile(_fs_path(self.spark, f"{self.path(OWNERS)}/{owner}={batch}")[1])
                return batch

    def has_log(self, batch_id: int) -> bool:
        """Whether the payload import of this batch ran to its end."""
        return _exists(self.spark, f"{self.path('import_log')}/batch_id={int(batch_id)}/_SUCCESS")

    def size_mb(self) -> float:
        """On-disk size of workouts and route_points in MB, earlier history included
        (bytes / 1024**2, 2 places); 0 on error."""
        own = [self.path(t) for t in TABLES if _exists(self.spark, self.path(t))]
        return storage_size_mb(self.spark, self._base_files + own)


def storage_size_mb(spark: SparkSession, paths: list[str]) -> float:
    """Total size in MB of the files under the given folders or files, rounded half-even
    to 2 places; 0 when nothing can be listed. Contents are never read."""
    if not paths:
        return 0.0
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(paths)
            .select("length")
        )
        total = listing.agg(F.bround(F.coalesce(F.sum("length"), F.lit(0)) / F.lit(1048576.0), 2)).first()[0]
        return float(total or 0.0)
    except Exception:
        return 0.0


def scan_workouts(spark: SparkSession, path: str) -> DataFrame:
    """Every stored workout, all 20 columns, exactly as stored."""
    return spark.read.schema(WORKOUTS).parquet(path).select(*WORKOUT_COLUMNS)
