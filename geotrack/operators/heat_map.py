"""The map's heat layer for every zoom level, as a pyramid of tiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ZOOM = 15
TILE_CELLS = 64  # cells along the edge of a tile
CELL_PIXELS = 8
# Zoom levels and the values that the map client draws with; between them it takes the straight line.
RADIUS_PIXELS = [(0, 2.0), (9, 12.0), (15, 25.0)]
INTENSITY = [(0, 1.0), (15, 3.0)]


def between(stops: list[tuple[int, float]], zoom: int) -> float:
    """Value at a zoom level on the line through the given stops."""
    (low, a), (high, b) = next((s, t) for s, t in zip(stops, stops[1:]) if zoom <= t[0])
    return a + (b - a) * (zoom - low) / (high - low)


def kernel(zoom: int) -> list[tuple[int, int, int, float]]:
    """(zoom, cells east, cells south, weight) of all cells that a position warms."""
    radius, intensity = between(RADIUS_PIXELS, zoom), between(INTENSITY, zoom)
    reach = int(radius // CELL_PIXELS)
    out = []
    for dx in range(-reach, reach + 1):
        for dy in range(-reach, reach + 1):
            share = math.hypot(dx, dy) * CELL_PIXELS / radius
            if share <= 1:
                out.append((zoom, dx, dy, intensity * math.exp(-4.5 * share * share)))
    return out


def heat_map_tiles(locs: DataFrame) -> DataFrame:
    """One row per warm cell of every zoom level: its tile, place in it, positions and heat.

    Positions are counted once on the finest grid, whose cells make up those of all
    other levels. Counts then spread to the cells around them, across tile edges but
    not around the world. Positions at or beyond the poles or the date line are left out.
    """
    spark = locs.sparkSession
    grid = TILE_CELLS << MAX_ZOOM
    x = (F.col("lon") + 180.0) / 360.0
    y = (1.0 - F.asinh(F.tan(F.radians("lat"))) / math.pi) / 2.0
    finest = (locs.where("abs(lat) < 90").select(x.alias("x"), y.alias("y")).where("x >= 0 and x < 1 and y >= 0 and y < 1")
              .groupBy(F.floor(F.col("x") * grid).alias("x"), F.floor(F.col("y") * grid).alias("y")).agg(F.count(F.lit(1)).alias("n")))
    zoom = F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))).alias("zoom")
    shift = (F.lit(MAX_ZOOM) - F.col("zoom")).cast("int")
    cells = (finest.select("x", "y", "n", zoom)
             .groupBy("zoom", F.call_function("shiftright", "x", shift).alias("x"), F.call_function("shiftright", "y", shift).alias("y"))
             .agg(F.sum("n").alias("n")))
    near = spark.createDataFrame([k for z in range(MAX_ZOOM + 1) for k in kernel(z)], "zoom int, dx int, dy int, weight double")
    warmed = cells.join(F.broadcast(near), "zoom").select(  # a few hundred fixed rows
        "zoom", (F.col("x") + F.col("dx")).alias("x"), (F.col("y") + F.col("dy")).alias("y"),
        F.when((F.col("dx") == 0) & (F.col("dy") == 0), F.col("n")).otherwise(0).alias("n"), (F.col("n") * F.col("weight")).alias("heat"))
    edge = F.call_function("shiftleft", F.lit(TILE_CELLS).cast("bigint"), F.col("zoom"))
    warm = (warmed.where((F.col("x") >= 0) & (F.col("y") >= 0) & (F.col("x") < edge) & (F.col("y") < edge))
            .groupBy("zoom", "x", "y").agg(F.sum("n").alias("n"), F.sum("heat").alias("heat")))
    return warm.select(
        F.col("zoom").cast("bigint").alias("zoom"), *(F.floor(F.col(c) / TILE_CELLS).alias(f"tile_{c}") for c in "xy"),
        *((F.col(c) % TILE_CELLS).alias(f"cell_{c}") for c in "xy"), "n", "heat")
