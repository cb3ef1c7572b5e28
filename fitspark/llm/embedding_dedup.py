"""Exact near-duplicate links between embeddings by a dual traversal of nested covers."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.llm.common import block_join, blocks_for, components, matrix, smallest_labels, stored, vector_lengths, vectors

# Vectors per cell of the top level, on average, and on each side of a comparison. Every
# vector is sent once to each cell that it may link to, so larger tables have larger cells.
LEAST_CELL, LARGEST_CELL = 2048, 16384
CELLS = 16  # until cells have their largest size
MOST_CELLS = 1024
VISITS = 1 << 16  # vectors that a task hands on at a time
COSINES = 1 << 21  # cosines that a task holds at a time, and links before they are added up
SLACK = 1e-7  # radians; covers rounding, as every link is verified on its own
LEAF = 64
MOST_NODES = 32


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1.0, 1.0))


def cover(points: np.ndarray, members: np.ndarray, radius: float) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Nodes (centre, members, covering radius) whose centres are over ``radius`` apart.

    Empty if that takes more than ``MOST_NODES`` nodes: then the members lie too far
    apart for this level to bound anything.
    """
    nearest, home, centres = np.full(len(members), np.inf), np.zeros(len(members), int), []
    own = points[members]
    while (far := int(nearest.argmax())) >= 0 and nearest[far] > radius:
        if len(centres) == MOST_NODES:
            return []
        angle = _angles(own @ own[far])
        closer = angle < nearest
        nearest[closer], home[closer] = angle[closer], len(centres)
        centres.append(own[far])
    return [(c, members[home == k], float(nearest[home == k].max())) for k, c in enumerate(centres)]


def dual_traversal(left: np.ndarray, right: np.ndarray, least_cosine: float):
    """Pairs of member arrays that can hold a link, from the coarsest nodes downwards.

    Two nodes are dropped when the angle between their centres exceeds both covering
    radii and the largest linking angle. Otherwise the node with the larger radius is
    replaced by a cover of half its radius, until nodes are small or cannot be covered
    by few nodes.
    """
    reach = float(np.arccos(least_cosine)) + SLACK
    everyone = lambda points: (points[0], np.arange(len(points)), float(_angles(points @ points[0]).max()))
    todo = [(everyone(left), everyone(right))]
    below: dict[tuple[int, int, int], list] = {}
    while todo:
        a, b = todo.pop()
        if float(_angles(a[0] @ b[0])) > a[2] + b[2] + reach:
            continue
        side = int(b[2] > a[2])
        for side in (side, 1 - side):
            node, points = ((a, left), (b, right))[side]
            if len(node[1]) <= LEAF or node[2] <= reach / 4:
                continue
            key = (side, int(node[1][0]), len(node[1]))
            if key not in below:
                below[key] = cover(points, node[1], node[2] / 2)
            if below[key]:
                todo += [(a, child) if side else (child, b) for child in below[key]]
                break
        else:
            yield a[1], b[1]


def _slices(batches, cells: int):
    """The rows of the batches, so few at a time that visits to all cells stay few, too."""
    rows = max(1, VISITS // max(1, cells))
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i : i + rows]


def _linked(a: np.ndarray, b: np.ndarray, least_cosine: float):
    """Rows and columns of the links between two sets of unit vectors, some at a time."""
    for i, j in dual_traversal(a, b, least_cosine):
        others, rows = b[j].T, max(1, COSINES // len(j))
        for k in range(0, len(i), rows):
            r, c = np.nonzero(a[i[k : k + rows]] @ others >= least_cosine)
            if len(r):
                yield i[k + r], j[c]


def links(docs: DataFrame, id_col: str, vector_col: str, cosine: float, length: int) -> tuple[DataFrame, DataFrame]:
    """``(id, links, label)`` for parts of the links of every vector, and the copies.

    Equal vectors are compared once, with their number as weight.
    """
    found = stored(vectors(docs, id_col, vector_col, length), "vectors")
    copies = stored(
        found.groupBy("vector").agg(F.min("id").alias("first"), F.count_distinct("id").alias("copies")), "distinct_vectors"
    )
    rows = copies.count()
    size = min(LARGEST_CELL, max(LEAST_CELL, rows // CELLS))
    cells = blocks_for(rows, size, 1, MOST_CELLS)
    centres = copies.orderBy(F.xxhash64("vector"), "first").limit(cells).toPandas()["vector"]
    pivots = matrix(centres) if len(centres) else np.zeros((0, 0))
    pivots = pivots / np.linalg.norm(pivots, axis=1, keepdims=True) if len(pivots) else pivots
    reach = float(np.arccos(cosine)) + SLACK

    def home(batches):
        for batch in _slices(batches, len(pivots)):
            x = matrix(batch["vector"])
            angles = _angles(x / np.linalg.norm(x, axis=1, keepdims=True) @ pivots.T)
            yield pd.DataFrame({
                "id": batch["first"], "copies": batch["copies"], "vector": batch["vector"],
                "cell": angles.argmin(1).astype(np.int32), "angle": angles.min(1),
            })

    homes = stored(copies.mapInPandas(home, "id long, copies long, vector binary, cell int, angle double"), "cells")
    radii = np.full(len(pivots), -np.inf)
    for row in homes.groupBy("cell").agg(F.max("angle").alias("radius")).collect():  # one row per cell
        radii[row["cell"]] = row["radius"]

    def visits(batches):
        for batch in _slices(batches, len(pivots)):
            x = matrix(batch["vector"])
            angles = _angles(x / np.linalg.norm(x, axis=1, keepdims=True) @ pivots.T)
            near = angles <= radii + reach
            near &= np.arange(len(pivots)) >= batch["cell"].to_numpy()[:, None]  # each pair in one cell
            row, cell = np.nonzero(near)
            yield pd.DataFrame({
                "id": batch["id"].to_numpy()[row], "copies": batch["copies"].to_numpy()[row],
                "vector": batch["vector"].to_numpy()[row], "home": batch["cell"].to_numpy()[row], "cell": cell.astype(np.int32),
            })

    def compare(here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(here) or not len(there):
            return pd.DataFrame({"id": [], "links": [], "label": []})
        a, b = matrix(here["vector"]), matrix(there["vector"])
        a, b = a / np.linalg.norm(a, axis=1, keepdims=True), b / np.linalg.norm(b, axis=1, keepdims=True)
        a_id, b_id = here["id"].to_numpy(), there["id"].to_numpy()
        a_n, b_n = here["copies"].to_numpy(), there["copies"].to_numpy()
        same_cell = (there["home"] == there["cell"]).to_numpy()
        found, pairs = [], []

        def add_up() -> None:
            r, c = np.concatenate(pairs, axis=1)
            pairs.clear()
            a_label, b_label = smallest_labels(r, c, a_id, b_id)
            a_links = np.bincount(r, b_n[c], len(a)).astype(np.int64)
            b_links = np.bincount(c, a_n[r], len(b)).astype(np.int64)
            out = pd.DataFrame({
                "id": np.concatenate([a_id, b_id]), "links": np.concatenate([a_links, b_links]),
                "label": np.concatenate([a_label, b_label]),
            })
            found.append(out[out["links"] > 0])

        for r, c in _linked(a, b, cosine):
            once = ~same_cell[c] | (a_id[r] < b_id[c])
            pairs.append(np.stack([r[once], c[once]]).astype(np.int32))
            if sum(p.shape[1] for p in pairs) >= COSINES:
                add_up()
        if pairs:
            add_up()
        return pd.concat(found) if found else pd.DataFrame({"id": [], "links": [], "label": []})

    visitors = homes.mapInPandas(visits, "id long, copies long, vector binary, home int, cell int")
    found_links = block_join(
        homes.select("cell", "id", "copies", "vector"), visitors, "cell", size, compare, "id long, links long, label long"
    )
    members = found.join(copies, "vector").select("id", "first", "copies")
    return stored(found_links, "links_by_block"), stored(members, "members")


def near_duplicates(
    docs: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95
) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` and label what links reach.

    Columns: ``id``, ``n_links`` (other vectors linked directly), ``component`` (smallest
    id reachable, itself included) and ``kept`` (whether it is that smallest id). The
    search is exact: covering radii only drop pairs that cannot link, and links are
    counted in double precision. Vectors of different lengths never link. Vectors that are
    null, zero or hold a null or non-finite component link with nothing, as do rows
    without an id. Copies are
    links like any other; rows that repeat id and vector are one vector.
    """
    parts = [links(docs, id_col, vector_col, cosine, n) for n in vector_lengths(docs, vector_col) or [0]]
    by_block, members = (reduce(DataFrame.unionAll, tables) for tables in zip(*parts))
    counts = by_block.groupBy("id").agg(F.sum("links").alias("links"))
    linked = stored(components(by_block.select(F.col("id").alias("a"), F.col("label").alias("b"))), "components")
    found = (
        members.join(counts, members["first"] == counts["id"], "left").drop(counts["id"])
        .join(linked, F.col("first") == F.col("node"), "left")
        .groupBy("id").agg(
            F.max(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.min(F.coalesce("component", "first")).alias("component"),
        )
    )
    ids = docs.select(F.col(id_col).cast("long").alias("id"))
    return ids.join(found, "id", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"), (F.coalesce("component", "id") == F.col("id")).alias("kept"),
    )
