"""Helpers shared by the corpus operators: stored intermediate tables, joins that
choose their strategy by a measured size, connected components, and block joins."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitspark.session import scratch_dir

# Texts per Arrow batch. A batch is the unit a Python worker holds in memory, so with
# documents of up to some hundred kilobytes it stays well below 100 MB.
TEXTS_PER_BATCH = 256

# A join side that holds at most this many values (tens of bytes each) may be broadcast.
BROADCAST_ITEMS = 2_000_000


def text_batches(spark: SparkSession) -> None:
    """Bound the number of texts that one Python worker receives at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared scratch folder and read it from there.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and
    several uses of the table do not compute it several times.
    """
    path = f"{scratch_dir(df.sparkSession, 'corpus')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_by_size(big: DataFrame, side: DataFrame, on: list[str] | str, how: str, items: str = "1") -> DataFrame:
    """Join a stored ``side`` to ``big`` without moving ``big`` when the side is small.

    ``items`` is a SQL expression for the number of fixed-size values in a row of the
    side, for rows that hold lists. With at most ``BROADCAST_ITEMS`` values in all, the
    side is broadcast; beyond that both sides are shuffled.
    """
    total = side.agg(F.expr(f"sum(cast({items} as long) + 1)")).first()[0] or 0
    return big.join(F.broadcast(side) if total <= BROADCAST_ITEMS else side, on, how)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: ``node``, ``component``.

    ``component`` is the smallest id that can be reached. Alternates the large-star and
    small-star steps, which replace each node's links by links to its smallest
    neighbour, until nothing changes; the number of rounds grows with the logarithm of
    the longest chain, and the number of links never grows. Ids are non-null longs.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state[0] == 0 or state == before:
            break
        before = state
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(least.select("u", F.col("m").alias("v")))
        )
        links = stored(small.distinct(), "links")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
        links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def smallest_labels(rows: np.ndarray, cols: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray) -> tuple:
    """Smallest id each row and column reaches through the links ``(rows[i], cols[i])``."""
    row_labels, col_labels = row_ids.copy(), col_ids.copy()
    while True:
        before = row_labels.copy()
        np.minimum.at(col_labels, cols, row_labels[rows])
        np.minimum.at(row_labels, rows, col_labels[cols])
        if np.array_equal(before, row_labels):
            return row_labels, col_labels


def block_join(left: DataFrame, right: DataFrame, key: str, block: int, compare, schema: str) -> DataFrame:
    """Compare all left rows with all right rows of the same ``key`` in bounded blocks.

    Both sides have ``key`` and a long ``id``. The rows of a key are cut into blocks of
    about ``block`` rows on each side, and ``compare(left_rows, right_rows)`` sees one
    pair of blocks, so a key of any size is spread over many tasks of equal memory.
    The number of keys must be bounded by the caller: their sizes are broadcast.
    """
    size = left.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("lefts")).join(
        right.groupBy(key).agg(F.ceil(F.count("*") / block).cast("int").alias("rights")), key
    )
    size = stored(size, "block_sizes")
    left = (
        left.join(F.broadcast(size), key)
        .withColumn("l", F.expr("cast(pmod(xxhash64(id), lefts) as int)"))
        .withColumn("r", F.expr("explode(sequence(0, rights - 1))"))
        .drop("lefts", "rights")
    )
    right = (
        right.join(F.broadcast(size), key)
        .withColumn("r", F.expr("cast(pmod(xxhash64(id), rights) as int)"))
        .withColumn("l", F.expr("explode(sequence(0, lefts - 1))"))
        .drop("lefts", "rights")
    )
    return (
        left.groupBy(key, "l", "r").cogroup(right.groupBy(key, "l", "r")).applyInPandas(compare, schema)
    )


def vector_lengths(df: DataFrame, vector_col: str) -> list[int]:
    """The lengths that vectors have. Only vectors of one length can be compared."""
    rows = df.select(F.size(vector_col).alias("n")).where("n > 0").distinct().orderBy("n").collect()
    return [r["n"] for r in rows]


def vectors(df: DataFrame, id_col: str, vector_col: str, length: int) -> DataFrame:
    """``id`` and ``vector`` (little-endian doubles) of the usable vectors of one length.

    Vectors that are null, all zero or hold a null or non-finite component are left out,
    as are rows without an id. Rows that repeat an id and its vector count once.
    """
    usable = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        "id is not null and v is not null and exists(v, x -> x <> 0)"
        " and not exists(v, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    ).where(F.size("v") == length)

    def packed(batches):
        import pyarrow as pa

        for batch in batches:
            v = batch.column(1)
            n = len(batch)
            width = len(v.values) // n if n else 0
            flat = v.flatten().to_numpy(zero_copy_only=False).astype("<f8").tobytes()
            rows = [flat[i * width * 8 : (i + 1) * width * 8] for i in range(n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["id", "vector"])

    return usable.mapInArrow(packed, "id long, vector binary").dropDuplicates(["id", "vector"])


def matrix(column) -> np.ndarray:
    """The vectors of a pandas column of packed doubles, one per row."""
    return np.frombuffer(b"".join(column), dtype="<f8").reshape(len(column), -1)


def blocks_for(rows: int, size: int, least: int, most: int) -> int:
    return min(most, max(least, math.ceil(rows / size)))
