"""Shards of near-equal size by a k-d tree over document metadata."""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.llm.common import stored

DIMENSIONS = 3
COORDINATE_BITS = 20
TIE_BITS = 40
STEP_BITS = 15  # of a cut that one pass over the points fixes
SLOTS_AT_A_TIME = 250_000
LARGE = 0.125  # share of a shard from which a group of equal texts is placed by itself


def _short_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A few rows as a table. Spark reads them from a literal, so no Python worker starts."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{schema}>>")))


def _homes(groups: list[tuple[int, int]], shard_bytes: float, shards: int) -> tuple[list[tuple], list[float]]:
    """Places for large groups of equal texts, and the room that is left in every shard.

    Largest first, each group (text, bytes) goes whole to the emptiest shard. One that no
    shard has room for is cut into small pieces instead. Gives (text, home, pieces), with
    home NULL for cut groups.
    """
    room, places = [shard_bytes] * shards, []
    for text, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        home = max(range(shards), key=lambda s: (room[s], -s))
        if size <= room[home]:
            room[home] -= size
            places.append((text, home, 1))
        else:
            places.append((text, None, math.ceil(size / (shard_bytes * LARGE))))
    return places, room


def _cuts(points: DataFrame, leaves: dict[int, int], room: list[float]) -> list[tuple[int, int, int]]:
    """(node, dimension, cut) for every node that still holds several leaves.

    The cut is the weighted quantile of the node's widest dimension that gives each side
    the share of bytes that its leaves have room for. It is found digit by digit: each pass sums the weights of at most
    32,768 intervals a node and keeps the interval in which the quantile lies.
    """
    widths = points.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        *[(F.max(f"k{d}") - F.min(f"k{d}")).alias(f"w{d}") for d in range(DIMENSIONS)],
    ).collect()
    open_nodes = []
    for row in widths:
        if leaves[row["node"]] > 1:
            dimension = max(range(DIMENSIONS), key=lambda d: (row[f"w{d}"], -d))
            node, n = row["node"], leaves[row["node"]]
            share = sum(room[node : node + n // 2]) / (sum(room[node : node + n]) or 1.0)
            open_nodes.append([row["node"], dimension, 0, float(row["weight"]) * share])
    spark = points.sparkSession
    for shift in range(COORDINATE_BITS + TIE_BITS - STEP_BITS, -1, -STEP_BITS):
        if not open_nodes:
            break
        known = _short_table(spark, open_nodes, "node int, dimension int, low long, want double")
        key = F.element_at(F.array(*[f"k{d}" for d in range(DIMENSIONS)]), F.col("dimension") + 1)
        sums = (
            points.join(F.broadcast(known), "node")
            .withColumn("digit", F.shiftright(key - F.col("low"), shift))
            .where(f"digit >= 0 and digit < {1 << STEP_BITS}")
            .groupBy("node", "digit").agg(F.sum("weight").alias("weight"), F.first("want").alias("want"))
            .withColumn("upto", F.sum("weight").over(Window.partitionBy("node").orderBy("digit")))
            .where("upto >= want")
            .groupBy("node").agg(F.min(
                F.struct("digit", (F.col("want") - F.col("upto") + F.col("weight")).alias("rest"), "weight")
            ).alias("x"))
            .select("node", "x.*").collect()
        )
        step = {r["node"]: r for r in sums}
        for n in open_nodes:
            if n[0] in step:
                n[2] += step[n[0]]["digit"] << shift
                n[3] = step[n[0]]["rest"]
                if shift == 0 and 2 * n[3] < step[n[0]]["weight"]:
                    n[2] -= 1  # closer to its share without the text at the cut
    return [(n, d, low) for n, d, low, _ in open_nodes]


def shard(
    docs: DataFrame,
    shards: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
    metadata: tuple[str, str] = ("source", "lang"),
) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    The tree splits the documents at the weighted median of their widest metadata
    dimension (text size and the two ``metadata`` columns) until each leaf holds one
    shard's bytes. Documents that agree in a dimension are ordered by a hash of the text,
    so a source with a third of all rows is cut like any other range. Equal texts stay
    in one shard: groups above an eighth of a shard are placed first, and the tree fills the
    room they leave. Only a group that no shard has room for is cut.

    Columns: ``id``, ``size`` (UTF-8 bytes plus one; null text: one), ``text_crc32``,
    ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 within the shard, by
    id). Repeated rows each get a slot. With fewer texts than shards, some stay empty.
    """
    text = F.col(text_col).cast("string")
    scaled = lambda column: F.coalesce(
        F.crc32(F.col(column).cast("string").cast("binary")) % (1 << COORDINATE_BITS), F.lit(0)
    )
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1).alias("size"),
            F.coalesce(F.crc32(text.cast("binary")), F.lit(0).cast("long")).alias("text_crc32"),
            F.xxhash64(text).alias("text"),
            scaled(metadata[0]).alias("c1"),
            scaled(metadata[1]).alias("c2"),
        ),
        "sizes",
    )
    total = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    shard_bytes = max(1.0, (total["bytes"] or 0) / shards)
    # At most shards / LARGE texts are that large, so their list is short.
    large = rows.groupBy("text").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > shard_bytes * LARGE)
    places, room = _homes([tuple(r) for r in large.collect()], shard_bytes, shards)
    places = _short_table(docs.sparkSession, places, "text long, home int, pieces int")
    rows = rows.join(F.broadcast(places), "text", "left").withColumn(
        "piece", F.when(F.col("pieces").isNull(), 0).otherwise(F.expr("pmod(xxhash64(id, text_crc32), pieces)")).cast("int")
    )
    tie = F.shiftrightunsigned(F.xxhash64("text", "piece"), 64 - TIE_BITS)
    size = F.least(F.floor(F.log2(F.min("size").cast("double")) * (1 << 14)), F.lit((1 << COORDINATE_BITS) - 1))
    placed = lambda c: F.shiftleft(c.cast("long"), TIE_BITS) + tie
    points = stored(
        rows.where("home is null").groupBy("text", "piece").agg(
            F.sum("size").alias("weight"), size.alias("c0"), F.min("c1").alias("c1"), F.min("c2").alias("c2")
        ).select(
            "text", "piece", "weight", F.lit(0).alias("node"),
            *[placed(F.col(f"c{d}")).alias(f"k{d}") for d in range(DIMENSIONS)],
        ),
        "points",
    )
    # Nodes are named by their first leaf, so the last names are the shards.
    leaves = {0: shards}
    for _ in range(math.ceil(math.log2(shards))):
        cuts = _cuts(points, leaves, room)
        for node, *_rest in cuts:
            left = leaves[node] // 2
            leaves[node], leaves[node + left] = left, leaves[node] - left
        if not cuts:
            break
        halves = _short_table(
            docs.sparkSession, [(n, d, cut, leaves[n]) for n, d, cut in cuts], "node int, dimension int, cut long, left int"
        )
        key = F.element_at(F.array(*[f"k{d}" for d in range(DIMENSIONS)]), F.col("dimension") + 1)
        points = points.join(F.broadcast(halves), "node", "left").withColumn(
            "node", F.when(key > F.col("cut"), F.col("node") + F.col("left")).otherwise(F.col("node"))
        ).drop("dimension", "cut", "left")
    homes = points.select("text", "piece", F.col("node").alias("shard"))
    columns = ["id", "size", "text_crc32", "shard"]
    placed_rows = stored(
        rows.where("home is null").join(homes, ["text", "piece"]).select(*columns)
        .unionAll(rows.where("home is not null").withColumn("shard", F.col("home")).select(*columns)),
        "placed",
    )

    # Numbering: within parts of a shard, then shifted by the rows of the parts before.
    parts = max(1, math.ceil((total["rows"] or 0) / SLOTS_AT_A_TIME))
    placed_rows = placed_rows.withColumn("part", F.expr(f"cast(pmod(xxhash64(id), {parts}) as int)"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed_rows.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("shard", "part").orderBy("id", "text_crc32")
    return placed_rows.join(F.broadcast(offsets), ["shard", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("offset") + F.row_number().over(within) - 1).alias("slot")
    )
