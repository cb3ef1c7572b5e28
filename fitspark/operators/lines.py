"""GPS tracks as short lines for a web map, within a given distance of every sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitspark.operators.routes import EARTH_RADIUS_M, ordered_samples

FEW = 8  # up to this many samples are carried along without looking for their corners


def metres_off(lon, lat, a_lon, a_lat, b_lon, b_lat) -> np.ndarray:
    """Distance of samples from the straight segments a to b on a flat local map.

    Infinite where a coordinate is no number, so that such samples are never left out.
    """
    across = EARTH_RADIUS_M * np.pi / 180
    east = across * np.cos(np.radians((a_lat + b_lat) / 2))
    turn = lambda degrees: (degrees + 180) % 360 - 180  # over the 180th meridian
    x, y = turn(lon - a_lon) * east, (lat - a_lat) * across
    to_x, to_y = turn(b_lon - a_lon) * east, (b_lat - a_lat) * across
    length = to_x**2 + to_y**2
    share = np.clip((x * to_x + y * to_y) / np.where(length == 0, 1, length), 0, 1)
    return np.nan_to_num(np.hypot(x - share * to_x, y - share * to_y), nan=np.inf)


def line_points(lon: np.ndarray, lat: np.ndarray, kept: np.ndarray, within_m: float) -> np.ndarray:
    """Extend ``kept`` until every other sample is near the segment around it.

    All segments that are too far from a sample get their farthest sample as a new point,
    at the same time, until there is none.
    """
    kept = kept.copy()
    left = np.flatnonzero(~kept)
    while len(left):
        points = np.flatnonzero(kept)
        segment = np.searchsorted(points, left) - 1
        a, b = points[segment], points[segment + 1]
        off = metres_off(lon[left], lat[left], lon[a], lat[a], lon[b], lat[b])
        begins = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
        farthest = np.repeat(np.maximum.reduceat(off, begins), np.diff(np.append(begins, len(left))))
        found = np.flatnonzero((off == farthest) & (farthest > within_m))
        _, first = np.unique(segment[found], return_index=True)
        kept[left[found[first]]] = True
        left = left[(farthest > within_m) & ~kept[left]]
    return kept


def corners(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    """Positions of the samples at the corners of the convex hull of some samples.

    No sample is farther from any segment than the farthest corner is.
    """
    if len(lon) <= FEW:
        return np.arange(len(lon))
    x = (lon - lon[0] + 180) % 360 - 180
    order = np.lexsort((lat, x)).tolist()
    hull: list[int] = []
    for way in (order, order[::-1]):
        side: list[int] = []
        for i in way:
            while len(side) > 1:
                o, p = side[-2], side[-1]
                if (x[p] - x[o]) * (lat[i] - lat[o]) - (lat[p] - lat[o]) * (x[i] - x[o]) > 0:
                    break
                side.pop()
            side.append(i)
        hull += side[:-1]
    return np.array(hull)


def without_needless(lon, lat, track, off_lon, off_lat, after, within_m: float) -> np.ndarray:
    """Which points of some lines remain when needless ones are left out.

    ``off_lon`` and ``off_lat`` are samples left out before, each ``after`` a point. A point
    is needless when all samples between its neighbours stay near the segment that joins
    them. Points next to each other are never left out at the same time.
    """
    kept = np.ones(len(lon), bool)
    lon_of, lat_of = np.concatenate([lon, off_lon]), np.concatenate([lat, off_lat])
    place = np.concatenate([np.arange(len(lon)), after])
    while True:
        points = np.flatnonzero(kept)
        inner = np.zeros(len(points) + 1, bool)
        inner[1:-2] = (track[points[:-2]] == track[points[2:]])
        segment = np.cumsum(kept)[place] - 1
        itself = np.concatenate([kept, np.zeros(len(after), bool)])
        needed = np.zeros(len(points) + 1, bool)
        for tested, asked in ((segment, inner[segment]), (segment + 1, inner[segment + 1] & ~itself)):
            at, middle = np.flatnonzero(asked), tested[asked]
            a, b = points[middle - 1], points[middle + 1]
            off = metres_off(lon_of[at], lat_of[at], lon[a], lat[a], lon[b], lat[b])
            needed[middle[off > within_m]] = True
        needless = np.flatnonzero(inner & ~needed)
        if not len(needless):
            return kept
        begins = np.concatenate([[True], np.diff(needless) > 1])
        nth = np.arange(len(needless)) - np.maximum.accumulate(np.where(begins, np.arange(len(needless)), 0))
        kept[points[needless[nth % 2 == 0]]] = False


def track_lines(points: DataFrame, within_m: float = 10.0) -> DataFrame:
    """Every GPS track as a line through few of its samples.

    The line starts at the first sample and ends at the last. Every sample left out lies
    within ``within_m`` metres of the segment that passes it, and no single inner point of
    the line could be left out as well. Samples are taken in order of time, then id; those
    without a workout, time or position are ignored. One row per track: workout_id,
    samples, kept (points of the line) and line, a list of longitude and latitude.

    A long recording is split over many tasks. Each task shortens its stretches and passes
    on the points of their lines, with the corners of what it left out between them. This
    is enough to judge the points where stretches meet, so one task per track never sees
    more than the line itself and these corners.
    """
    order = ["workout_id", "ts", "id", "latitude", "longitude"]
    samples = ordered_samples(points, ["latitude", "longitude"]).select(*order)
    placed = samples.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "workout_id", F.col("longitude").cast("double"), F.col("latitude").cast("double"), F.spark_partition_id().alias("slice")
    )

    def shorten(batches):
        import pyarrow as pa

        seen = 0
        for batch in batches:
            if not len(batch):
                continue
            track = batch.column(0).dictionary_encode().indices.to_numpy()
            lon, lat = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            ends = np.concatenate([[True], track[1:] != track[:-1], [True]])
            at = np.flatnonzero(line_points(lon, lat, ends[1:] | ends[:-1], within_m))
            passed = [i + 1 + corners(lon[i + 1 : j], lat[i + 1 : j]) for i, j in zip(at, np.append(at[1:], len(lon)))]
            offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in passed])]).astype(np.int32))
            passed = np.concatenate(passed).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(at)), batch.column(3).take(pa.array(at)), pa.array(seen + at),
                    pa.array(np.diff(np.append(at, len(lon)))), pa.array(lon[at]), pa.array(lat[at]),
                    pa.ListArray.from_arrays(offsets, pa.array(lon[passed])), pa.ListArray.from_arrays(offsets, pa.array(lat[passed])),
                ],
                ["workout_id", "slice", "n", "samples", "longitude", "latitude", "off_lon", "off_lat"],
            )
            seen += len(batch)

    stretches = placed.mapInArrow(
        shorten,
        "workout_id string, slice int, n long, samples long, longitude double, latitude double, off_lon array<double>, off_lat array<double>",
    )
    part = F.struct("slice", "n", "longitude", "latitude", "off_lon", "off_lat")
    joined = stretches.groupBy("workout_id").agg(F.sum("samples").alias("samples"), F.array_sort(F.collect_list(part)).alias("parts"))

    def join(batches):
        import pyarrow as pa

        for batch in batches:
            parts = batch.column(2)
            sizes, parts = np.diff(parts.offsets.to_numpy()), parts.flatten()
            lon, lat, off_lon, off_lat = (parts.field(i) for i in range(2, 6))
            lon, lat = lon.to_numpy(), lat.to_numpy()
            track = np.repeat(np.arange(len(batch)), sizes)
            after = np.repeat(np.arange(len(lon)), np.diff(off_lon.offsets.to_numpy()))
            kept = without_needless(lon, lat, track, off_lon.flatten().to_numpy(), off_lat.flatten().to_numpy(), after, within_m)
            counts = np.bincount(track[kept], minlength=len(batch))
            line = pa.StructArray.from_arrays([pa.array(lon[kept]), pa.array(lat[kept])], ["longitude", "latitude"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(offsets, line)],
                ["workout_id", "samples", "kept", "line"],
            )

    return joined.mapInArrow(
        join, "workout_id string, samples long, kept long, line array<struct<longitude:double,latitude:double>>"
    )


def map_features(lines: DataFrame) -> DataFrame:
    """Lines as GeoJSON features, one JSON text per row, for files that web maps load.

    A track of a single sample is a point."""
    pairs = F.transform("line", lambda p: F.array(p["longitude"], p["latitude"]))
    about = F.struct("workout_id", "samples", "kept").alias("properties")
    feature = lambda kind, shape: F.to_json(F.struct(
        F.lit("Feature").alias("type"), about, F.struct(F.lit(kind).alias("type"), shape.alias("coordinates")).alias("geometry")
    ))
    return lines.select(F.when(F.col("kept") > 1, feature("LineString", pairs)).otherwise(feature("Point", pairs[0])).alias("value"))
