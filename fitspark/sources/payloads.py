"""Payload documents: from a table, a folder of JSON files or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.operators.ingest import body_ok
from fitspark.operators.sequence import sequence_numbers
from fitspark.schemas import PAYLOADS


def read_payload_table(spark: SparkSession, path: str) -> DataFrame:
    """Payload rows stored as Parquet: payload_id, received_at, source_path, body."""
    return spark.read.schema(PAYLOADS).parquet(path)


def read_payload_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """One payload per JSON file: the whole file is the body, the path its source.

    Arrival is the file's modification time; payload_id numbers files in arrival
    order (then path), so repeated reads of the same folder give the same ids.
    """
    files = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder, wholetext=True)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("source_path"),
            F.col("_metadata.file_modification_time").alias("received_at"),
        )
    )
    numbered = sequence_numbers(files, ["received_at", "source_path"], "payload_id")
    return numbered.select(*PAYLOADS.fieldNames())


def read_payload_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads kept as one file each under received_us=N/payload_id=N, where received_us
    is the arrival time in microseconds since 1970."""
    files = spark.read.schema("body string, received_us long, payload_id long").text(folder, wholetext=True)
    return files.select(
        "payload_id", F.timestamp_micros("received_us").alias("received_at"),
        F.col("_metadata.file_path").alias("source_path"), "body",
    )


def read_payload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads kept as JSON Lines: payload_id, received_us (the arrival time in microseconds
    since 1970) and the body as text. Files hold many payloads each, so that their number
    stays small however many there are."""
    lines = spark.read.schema("body string, received_us long, payload_id long").option("maxStringLen", 2**31 - 1).json(folder)
    return lines.select(
        "payload_id", F.timestamp_micros("received_us").alias("received_at"),
        F.col("_metadata.file_path").alias("source_path"), "body",
    )


def spread(payloads: DataFrame) -> DataFrame:
    """Deal payloads out to all cores when a few large files would be parsed by as few tasks.

    A scan splits its input into parts of bounded size. With at least one part per core,
    the bodies stay where they are read.
    """
    cores = payloads.sparkSession.sparkContext.defaultParallelism
    return payloads if payloads.rdd.getNumPartitions() >= cores else payloads.repartition(cores, "payload_id")


def read_payloads(payloads: DataFrame) -> DataFrame:
    """payload_id, arrival_seq (1-based rank by received_at, then payload_id) and
    whether the body is a usable JSON object.

    Bodies are tested where they are read; only the id, arrival time and the flag
    take part in the ordering shuffle."""
    checked = body_ok(payloads.select("payload_id", "received_at", "body"))
    ranked = sequence_numbers(checked, ["received_at", "payload_id"], "arrival_seq")
    return ranked.select("payload_id", "arrival_seq", "body_ok")
