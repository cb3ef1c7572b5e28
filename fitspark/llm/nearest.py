"""Approximate nearest neighbours by multiprobe p-stable hashing."""

from __future__ import annotations

from functools import reduce
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fitspark.llm.common import block_join, matrix, stored, vector_lengths, vectors

BLOCK = 4096
SAMPLE = 2000  # rows from which the distance of a neighbour is estimated
EDGE = 4  # projections beyond this many buckets' widths from zero share the outer bucket

_phi = np.vectorize(lambda x: 0.5 * (1 + erf(x / sqrt(2))))


class Tables:
    """Hash tables of ``hashes`` Gaussian projections each, cut into buckets of ``width``.

    The difference of two points' projections is normal with their distance as deviation,
    which gives the chance that a point at a known distance lies in a given bucket.
    """

    def __init__(self, dimensions: int, tables: int, hashes: int, width: float, seed: int = 5):
        random = np.random.default_rng(seed)
        self.directions = random.standard_normal((tables, dimensions, hashes))
        self.shifts = random.uniform(0, width, (tables, hashes))
        self.width, self.tables, self.hashes, self.sides = width, tables, hashes, 2 * EDGE

    def _codes(self, cells: np.ndarray) -> np.ndarray:
        return cells @ (self.sides ** np.arange(self.hashes))

    def buckets(self, points: np.ndarray, table: int) -> np.ndarray:
        at = np.floor((points @ self.directions[table] + self.shifts[table]) / self.width).astype(int)
        return self._codes(np.clip(at + EDGE, 0, self.sides - 1))

    def probes(self, point: np.ndarray, table: int, distance: float, success: float) -> np.ndarray:
        """Buckets from the likeliest downwards until a point at ``distance`` would be
        found with the chance ``success``."""
        at = point @ self.directions[table] + self.shifts[table]
        borders = (np.arange(1, self.sides) - EDGE) * self.width
        below = np.hstack([np.zeros((self.hashes, 1)), _phi((borders - at[:, None]) / distance), np.ones((self.hashes, 1))])
        chances = np.diff(below, axis=1)
        joint, code = np.ones(1), np.zeros(1, int)
        for h in range(self.hashes):
            joint = (joint[:, None] * chances[h]).ravel()
            code = (code[:, None] + np.arange(self.sides) * self.sides**h).ravel()
        order = joint.argsort()[::-1]
        visited = int(np.searchsorted(np.cumsum(joint[order]), success)) + 1
        return code[order[:visited]]


def nearest(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    recall: float = 0.97,
    tables: int = 2,
    hashes: int = 3,
    width: float = 1.0,
) -> DataFrame:
    """The ``k`` rows of ``docs`` with the largest inner product for each query found.

    Vectors are scaled to the unit ball and lifted onto the sphere, where the nearest
    point has the largest inner product. Each query visits its buckets in the order of
    their estimated success until a neighbour would be found in one of the tables with
    probability ``recall``; the distance of a neighbour comes from a sample of ``SAMPLE``
    rows, in which the nearest lie no closer than in the whole table. Candidates of all
    tables are merged and ranked by the inner product of the original vectors in double
    precision. All rows are indexed, and buckets of any size are searched whole.

    Columns: ``query_id``, ``rank`` (from 1; ties go to the smaller id), ``id`` and
    ``score``. A query's own id is no candidate. Vectors that are null, zero or hold a null
    or non-finite component take no part, and a query finds vectors of its own length only.
    Rows that repeat an id count once, with their largest score.
    """
    found = [
        _nearest(docs, queries, id_col, vector_col, k, recall, tables, hashes, width, n)
        for n in vector_lengths(docs, vector_col) or [0]
    ]
    return reduce(DataFrame.unionAll, found)


def _nearest(
    docs: DataFrame, queries: DataFrame, id_col: str, vector_col: str, k: int, recall: float,
    tables: int, hashes: int, width: float, length: int,
) -> DataFrame:
    rows = stored(vectors(docs, id_col, vector_col, length), "vectors")
    asked = stored(vectors(queries, id_col, vector_col, length), "queries")
    schema = "query_id long, id long, score double"
    sample = rows.orderBy(F.xxhash64("vector"), "id").limit(SAMPLE).toPandas()
    if not len(sample):
        return docs.sparkSession.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), "id", "score")

    def longest(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"n": [float(np.linalg.norm(matrix(batch["vector"]), axis=1).max())]})

    norm = rows.mapInPandas(longest, "n double").agg(F.max("n")).first()[0]

    def lifted(x: np.ndarray) -> np.ndarray:
        x = x / norm
        return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(1)))[:, None]])

    def asking(x: np.ndarray) -> np.ndarray:
        return np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))])

    known = lifted(matrix(sample["vector"]))
    total = rows.count()
    place = min(len(known) - 1, max(1, round(k * len(known) / total)))  # rank of the k-th neighbour in the sample
    index = Tables(known.shape[1], tables, hashes, width)
    success = 1 - (1 - recall) ** (1 / tables)

    def hashed(batches):
        for batch in batches:
            if len(batch):
                points = lifted(matrix(batch["vector"]))
                for t in range(tables):
                    bucket = index.buckets(points, t) + t * index.sides**hashes
                    yield pd.DataFrame({"bucket": bucket.astype(np.int32), "id": batch["id"], "vector": batch["vector"]})

    def probed(batches):
        for batch in batches:
            for i, x in zip(batch["id"], asking(matrix(batch["vector"])) if len(batch) else ()):
                close = np.partition(known @ x, -place - 1)[-place - 1]
                distance = sqrt(max(1e-12, 2 - 2 * close))
                visited = [index.probes(x, t, distance, success) + t * index.sides**hashes for t in range(tables)]
                bucket = np.concatenate(visited).astype(np.int32)
                vector = batch["vector"][batch["id"] == i].iloc[0]
                yield pd.DataFrame({"bucket": bucket, "id": i, "vector": [vector] * len(bucket)})

    def compare(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(candidates) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        candidates = candidates.sort_values("id")
        ids, own = candidates["id"].to_numpy(), asked["id"].to_numpy()
        x, found = matrix(candidates["vector"]), []
        for i in range(0, len(own), 256):
            scores = matrix(asked["vector"].iloc[i : i + 256]) @ x.T
            scores[own[i : i + 256, None] == ids] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k] if len(ids) <= 4 * k else _top(scores, k)
            q = np.repeat(own[i : i + 256], top.shape[1])
            found.append(pd.DataFrame({"query_id": q, "id": ids[top].ravel(), "score": np.take_along_axis(scores, top, 1).ravel()}))
        found = pd.concat(found)
        return found[found["score"] > -np.inf]

    placed = rows.mapInPandas(hashed, "bucket int, id long, vector binary")
    visits = asked.mapInPandas(probed, "bucket int, id long, vector binary")
    candidates = block_join(placed, visits, "bucket", BLOCK, compare, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        candidates.groupBy("query_id", "id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` largest scores of each row; at equal scores the first ones."""
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    top = np.empty((len(scores), k), int)
    for r, border in enumerate(least):
        above = np.flatnonzero(scores[r] > border)
        top[r, : len(above)] = above
        top[r, len(above) :] = np.flatnonzero(scores[r] == border)[: k - len(above)]
    return top
