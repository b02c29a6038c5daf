"""Thin tracks to the points that a map needs (Douglas-Peucker)."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.functions.geo import METRES_PER_DEGREE, MIN_COS_LAT
from geotrack.session import checkpoint_root

TOLERANCE_M = 100.0
MAX_TASK_POINTS = 200_000  # longer sections are cut by Spark before a task gets them
_POINT = "user string, device string, tst bigint, lat double, lon double"


def _far(a, b, lat, lon, cos, least, greatest, sqrt, where):
    """Distance in metres of (lat, lon) from the segment a-b, on a plane scaled at a."""
    scale = METRES_PER_DEGREE * greatest(cos(a[0] * (np.pi / 180)), MIN_COS_LAT)
    bx, by = (b[1] - a[1]) * scale, (b[0] - a[0]) * METRES_PER_DEGREE
    px, py = (lon - a[1]) * scale, (lat - a[0]) * METRES_PER_DEGREE
    length = bx * bx + by * by
    along = least(greatest((px * bx + py * by) / where(length), 0.0), 1.0)
    dx, dy = px - along * bx, py - along * by
    return sqrt(dx * dx + dy * dy)


def _thin(section: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    """The points to keep strictly inside one section."""
    section = section.sort_values("tst")
    ends = section.iloc[0]
    lat = np.concatenate([[ends["a_lat"]], section["lat"], [ends["b_lat"]]])
    lon = np.concatenate([[ends["a_lon"]], section["lon"], [ends["b_lon"]]])
    keep, todo = np.zeros(len(lat), dtype=bool), [(0, len(lat) - 1)]
    while todo:
        a, b = todo.pop()
        if b - a < 2:
            continue
        far = _far((lat[a], lon[a]), (lat[b], lon[b]), lat[a + 1:b], lon[a + 1:b], np.cos, np.minimum, np.maximum, np.sqrt,
                   lambda length: length or 1.0)
        at = int(far.argmax())  # the first of equally far ones
        if far[at] > tolerance:
            keep[a + 1 + at] = True
            todo += [(a, a + 1 + at), (a + 1 + at, b)]
    return section.loc[keep[1:-1], ["user", "device", "tst", "lat", "lon"]]


def simplified_tracks(locs: DataFrame, tolerance: float = TOLERANCE_M, max_task_points: int = MAX_TASK_POINTS) -> DataFrame:
    """Every device's first and last point and those that keep its line within ``tolerance`` metres.

    A section of a track is what lies between two kept points. Its farthest point is
    kept if it is farther than ``tolerance`` from the straight line and cuts the
    section in two. Sections of more than ``max_task_points`` are cut by an aggregate
    over all of them at once, round by round; a task finishes each shorter one.
    """
    checkpoint_root(locs.sparkSession)
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    points = locs.select("user", "device", "tst", "lat", "lon")
    point = F.struct("tst", "lat", "lon")
    ends = points.groupBy("user", "device").agg(F.min(point).alias("a"), F.max(point).alias("b"), F.count(F.lit(1)).alias("n")).checkpoint()
    kept = ends.select("user", "device", F.explode(F.array_distinct(F.array("a", "b"))).alias("p")).select("user", "device", "p.*")
    inner = points.join(ends, ["user", "device"]).where("tst > a.tst and tst < b.tst")
    long = inner.where(F.col("n") - 2 > max_task_points)
    short = inner.where(F.col("n") - 2 <= max_task_points)
    distance = _far((F.col("a.lat"), F.col("a.lon")), (F.col("b.lat"), F.col("b.lon")), F.col("lat"), F.col("lon"), F.cos,
                    lambda x, y: F.least(x, F.lit(y)), lambda x, y: F.greatest(x, F.lit(y)), F.sqrt,
                    lambda length: F.when(length == 0, 1.0).otherwise(length))
    keys = ["user", "device", "a"]
    while ends.where(F.col("n") - 2 > max_task_points).limit(1).count():
        # One numeric key each for distance and time keeps this a small, map-side combined aggregate.
        cuts = (long.withColumn("far", distance).groupBy(*keys)
                .agg(F.max(F.struct("far", (-F.col("tst")).alias("back"), "lat", "lon")).alias("c")).where(F.col("c.far") > tolerance)
                .select(*keys, F.struct((-F.col("c.back")).alias("tst"), "c.lat", "c.lon").alias("cut")).checkpoint())
        kept = kept.union(cuts.select("user", "device", "cut.*"))
        halves = (long.drop("n").join(cuts, keys).where("tst <> cut.tst")
                  .select("user", "device", "tst", "lat", "lon", F.when(F.col("tst") < F.col("cut.tst"), F.col("a")).otherwise(F.col("cut")).alias("a"),
                          F.when(F.col("tst") < F.col("cut.tst"), F.col("cut")).otherwise(F.col("b")).alias("b")).checkpoint())
        ends = halves.groupBy(*keys).agg((F.count(F.lit(1)) + 2).alias("n")).checkpoint()
        sized = halves.join(ends, keys)
        long, done = sized.where(F.col("n") - 2 > max_task_points), sized.where(F.col("n") - 2 <= max_task_points)
        short = short.unionByName(done)

    flat = short.select("user", "device", "tst", "lat", "lon", F.col("a.tst").alias("a_tst"), F.col("a.lat").alias("a_lat"),
                        F.col("a.lon").alias("a_lon"), F.col("b.lat").alias("b_lat"), F.col("b.lon").alias("b_lon"))
    return kept.union(flat.groupBy("user", "device", "a_tst").applyInPandas(lambda rows: _thin(rows, tolerance), _POINT))
