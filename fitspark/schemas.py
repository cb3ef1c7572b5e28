"""Fixed schemas of the stored tables and their inputs."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The six {qty, units} quantities of a workout: JSON key and stored column prefix.
QUANTITIES = [
    ("distance", "distance"),
    ("elevationUp", "elevation_up"),
    ("activeEnergyBurned", "energy_burned"),
    ("temperature", "temperature"),
    ("humidity", "humidity"),
    ("intensity", "intensity"),
]

# The six scalar workout fields: JSON key, stored column, default when the key is absent.
SCALARS = [
    ("id", "id", ""),
    ("name", "type", "Unknown"),
    ("start", "start_time", ""),
    ("end", "end_time", ""),
    ("duration", "duration", 0.0),
    ("location", "location", ""),
]

# The ten keys every GPS point must carry: JSON key and stored column.
POINT_FIELDS = [
    ("timestamp", "timestamp"),
    ("latitude", "latitude"),
    ("longitude", "longitude"),
    ("altitude", "altitude"),
    ("speed", "speed"),
    ("speedAccuracy", "speed_accuracy"),
    ("course", "course"),
    ("courseAccuracy", "course_accuracy"),
    ("horizontalAccuracy", "horizontal_accuracy"),
    ("verticalAccuracy", "vertical_accuracy"),
]


def _quantity_fields():
    out = []
    for _, prefix in QUANTITIES:
        out.append(StructField(f"{prefix}_qty", DoubleType()))
        out.append(StructField(f"{prefix}_units", StringType()))
    return out


WORKOUTS = StructType(
    [
        StructField("id", StringType()),
        StructField("type", StringType()),
        StructField("start_time", StringType()),
        StructField("end_time", StringType()),
        StructField("duration", DoubleType()),
        StructField("location", StringType()),
        *_quantity_fields(),
        StructField("metadata", StringType()),
        StructField("created_at", TimestampType()),
    ]
)
WORKOUT_COLUMNS = WORKOUTS.fieldNames()

ROUTE_POINTS = StructType(
    [
        StructField("id", LongType()),
        StructField("workout_id", StringType()),
        StructField("timestamp", StringType()),
        *[StructField(c, DoubleType()) for _, c in POINT_FIELDS[1:]],
    ]
)
ROUTE_POINT_COLUMNS = ROUTE_POINTS.fieldNames()

PAYLOADS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("source_path", StringType()),
        StructField("body", StringType()),
    ]
)

SHEET_ROWS = StructType(
    [StructField("row_num", LongType())] + [StructField(c, StringType()) for c in WORKOUT_COLUMNS]
)

CSV_FILES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("path", StringType()),
        StructField("modification_time", TimestampType()),
        StructField("length", LongType()),
    ]
)

# Cells of a workout CSV line, named as in the export's header.
CSV_CELLS = ["name", "start_time", "end_time", "activeEnergyBurned", "duration", "distance"]
CSV_ROWS = StructType(
    [StructField("file_name", StringType())] + [StructField(c, StringType()) for c in CSV_CELLS]
)

PROCESSED_FILES = StructType(
    [
        StructField("id", LongType()),
        StructField("filename", StringType()),
        StructField("file_create_datetime", TimestampType()),
        StructField("file_upload_datetime", TimestampType()),
        StructField("records_inserted", LongType()),
    ]
)

IMPORT_LOG = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("status", StringType()),
        StructField("message", StringType()),
        StructField("processed", LongType()),
        StructField("stored", LongType()),
        StructField("duplicates", LongType()),
        StructField("rejected", LongType()),
        StructField("total_in_db", LongType()),
        StructField("db_size_mb", DoubleType()),
        StructField("sheets_update", StringType()),
    ]
)
IMPORT_LOG_COLUMNS = IMPORT_LOG.fieldNames()

ROUTE_ELEMENT = StructType(
    [
        StructField("id", LongType()),
        StructField("timestamp", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("altitude", DoubleType()),
        StructField("speed", DoubleType()),
    ]
)
ROUTE = ArrayType(ROUTE_ELEMENT)

__all__ = [
    "BooleanType",
    "CSV_CELLS",
    "CSV_FILES",
    "CSV_ROWS",
    "IMPORT_LOG",
    "PAYLOADS",
    "POINT_FIELDS",
    "PROCESSED_FILES",
    "QUANTITIES",
    "ROUTE",
    "ROUTE_POINTS",
    "SCALARS",
    "SHEET_ROWS",
    "WORKOUTS",
]
