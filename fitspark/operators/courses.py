"""GPS tracks that follow nearly the same course."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.operators.routes import map_cells
from fitspark.operators.sequence import sequence_numbers
from fitspark.session import checkpoint

CELL = ["lat_cell", "lon_cell"]

# Courses up to 2**SMALL_BITS cells across meet in the smallest areas. Each further level
# of areas is for courses up to 2**LEVEL_BITS times as large.
SMALL_BITS = 5
LEVEL_BITS = 3

# Shared cells of pairs that a task looks at together, besides those of one course.
MATCHES_AT_A_TIME = 1 << 21

# Visits of courses to the cells of one area that a task compares at once.
AREA_VISITS = 400_000


def nearest_in_area(course, lat, lon, cells, alone):
    """The most similar other course of each course that is ``alone``, by the cells given.

    Takes one entry per course and cell; ``cells`` counts all cells of the course. Yields
    arrays of courses, their matches (on ties the smallest), shared cells and similarities.
    """
    order = np.lexsort((lon, lat))
    course, lat, lon, cells, alone = (x[order] for x in (course, lat, lon, cells, alone))
    begins = np.flatnonzero(np.concatenate([[True], (lat[1:] != lat[:-1]) | (lon[1:] != lon[:-1])]))
    sizes = np.diff(np.append(begins, len(lat)))
    first, visitors = np.repeat(begins, sizes), np.repeat(sizes, sizes)
    names, one, visitor = np.unique(course, return_index=True, return_inverse=True)
    size = cells[one]
    asking = np.flatnonzero(alone & (visitors > 1))
    asking = asking[np.argsort(visitor[asking], kind="stable")]
    if not len(asking):
        return
    # Cut between courses, where enough matches have come together.
    before = np.cumsum(visitors[asking]) - visitors[asking]
    _, start, nth = np.unique(visitor[asking], return_index=True, return_inverse=True)
    batch = before[start][nth] // MATCHES_AT_A_TIME
    for part in np.split(asking, np.flatnonzero(np.diff(batch)) + 1):
        n = visitors[part]
        met = np.repeat(first[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        own, other = np.repeat(visitor[part], n), visitor[met]
        pairs, shared = np.unique((own * len(names) + other)[own != other], return_counts=True)
        own, other = np.divmod(pairs, len(names))
        similarity = shared / (size[own] + size[other] - shared)
        start = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        highest = np.repeat(np.maximum.reduceat(similarity, start), np.diff(np.append(start, len(own))))
        best = np.flatnonzero(similarity == highest)
        best = best[np.unique(own[best], return_index=True)[1]]
        yield names[own[best]], names[other[best]], shared[best], similarity[best]


def _in_areas(visits: DataFrame) -> DataFrame:
    """Every visit in each map area that it belongs to: ``bits``, ``lat_area``, ``lon_area``.

    Areas of a level are four times as wide as its courses may be, and reach over into
    their neighbours by the width of one. So the area around a cell that two courses share
    holds all of the smaller one. A larger course takes part in the smaller areas, too.
    """
    levels = F.explode(F.expr("sequence(0, level)")).alias("step")
    bits = F.least(F.lit(SMALL_BITS) + F.col("step") * LEVEL_BITS, F.lit(63)).alias("bits")
    placed = visits.select("*", levels).select("*", bits).drop("step", "level")
    for cell, area in zip(CELL, ("lat_area", "lon_area")):
        near = f"shiftright({cell}, bits)"
        placed = placed.withColumn(area, F.expr(f"explode(sequence(shiftright({near} - 1, 2), shiftright({near} + 1, 2)))"))
    return placed


def most_similar(visits: DataFrame, area_visits: int = AREA_VISITS) -> DataFrame:
    """The most similar other course of each course that is ``alone``.

    ``visits`` has a row per course and cell: course (a long), lat_cell, lon_cell, cells,
    alone and level, the level of areas that hold the whole course. Returns course, other,
    shared_cells and similarity. Pairs are compared within map areas and only the best of
    each course leaves a task. An area of more than ``area_visits`` visits is cut into
    blocks of courses, and every two blocks are compared in a task of their own.
    """
    area = ["bits", "lat_area", "lon_area"]
    placed = _in_areas(visits)
    busy = placed.groupBy(*area).agg(F.count("*").alias("n")).where(F.col("n") > area_visits).select(
        *area, F.ceil(F.col("n") * 2 / area_visits).alias("blocks")
    )
    block = "pmod(course, coalesce(blocks, 1))"
    dealt = placed.join(F.broadcast(busy), area, "left").withColumn(
        "with", F.expr("explode(sequence(0L, coalesce(blocks, 1L) - 1))")
    ).select(
        *area, F.expr(f"least({block}, with)").alias("a"), F.expr(f"greatest({block}, with)").alias("b"),
        "course", *CELL, "cells", "alone",
    )

    def compare(rows):
        import pyarrow as pa

        columns = [rows.column(c).to_numpy() for c in ("course", *CELL, "cells", "alone")]
        found = list(nearest_in_area(*columns))
        whole = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, t) for t in ("i8", "i8", "i8", "f8")]
        return pa.table(whole, ["course", "other", "shared_cells", "similarity"])

    found = dealt.groupBy(*area, "a", "b").applyInArrow(compare, "course long, other long, shared_cells long, similarity double")
    best = found.groupBy("course").agg(F.min(F.struct((-F.col("similarity")).alias("low"), "other", "shared_cells")).alias("b"))
    return best.select("course", "b.other", "b.shared_cells", (-F.col("b.low")).alias("similarity"))


def repeated_courses(points: DataFrame, area_visits: int = AREA_VISITS) -> DataFrame:
    """For each GPS track, the other track whose course is most similar.

    A course is the set of map cells with a sample; the similarity of two courses is the
    share of their cells that both have. One row per workout that shares a cell with
    another: workout_id, match_id (on ties the smallest), shared_cells, similarity. The
    result is that of a comparison of all pairs.

    Equal courses match each other and are searched for as one. The others are compared
    with all courses that share a cell, within map areas, so that no pairs are moved.
    """
    visits = checkpoint(map_cells(points).where("workout_id is not null").distinct())
    cell_hash = F.xxhash64(*CELL)
    across = [F.max(c).cast("double") - F.min(c).cast("double") for c in CELL]
    courses = visits.groupBy("workout_id").agg(
        F.count("*").alias("cells"), F.bit_xor(cell_hash).alias("mixed"), F.sum(F.hash(*CELL).cast("long")).alias("added"),
        F.greatest(*across).alias("across"),
    )
    course = ["cells", "mixed", "added"]
    first = courses.groupBy(*course).agg(F.min("workout_id").alias("first"), F.count("*").alias("tracks"))
    courses = checkpoint(courses.join(first, course))
    second = courses.where("workout_id <> first").groupBy("first").agg(F.min("workout_id").alias("second"))
    equal = courses.where("tracks > 1").join(second, "first").select(
        "workout_id", F.when(F.col("workout_id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("match_id"),
        F.col("cells").alias("shared_cells"), F.lit(1.0).alias("similarity"),
    )

    # One track of each course, numbered in the order of the ids. The small addend keeps
    # rounding from choosing too low a level.
    level = F.ceil(F.log2(F.greatest(F.col("across"), F.lit(1.0)) / 2**SMALL_BITS) / LEVEL_BITS + 1e-9)
    single = checkpoint(sequence_numbers(
        courses.where("workout_id = first").select(
            "workout_id", "cells", (F.col("tracks") == 1).alias("alone"), F.greatest(level, F.lit(0)).cast("int").alias("level")
        ), ["workout_id"], "course",
    ))
    numbered = checkpoint(visits.join(single, "workout_id").drop("workout_id"))
    names = single.select("course", "workout_id")
    others = single.select(F.col("course").alias("other"), F.col("workout_id").alias("match_id"))
    similar = most_similar(numbered, area_visits).join(names, "course").join(others, "other")
    return equal.unionByName(similar.select("workout_id", "match_id", "shared_cells", "similarity"))
