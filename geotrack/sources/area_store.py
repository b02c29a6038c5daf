"""Stored locations in spatial order, for searches by place.

The store keeps locations by day and device, so the fixes near one place lie in
almost every file. Here they are sorted along a Z-order curve instead: latitude
and longitude are cut into 2 ** BITS steps each and their bits interleaved. A row
group then covers a small area, and its minima and maxima let the Parquet reader
skip it when a search box lies elsewhere. Nothing about the search itself changes:
``operators.store.bbox`` and ``near`` push their box down to the scan as usual.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.schema import LOCATION_SCHEMA

BITS = 24
ROW_GROUP_BYTES = 16 << 20
# Shift and mask of each step that spreads the bits of a number out to every other place.
_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)]


def _steps(value: Column, low: float, span: float) -> Column:
    """Number of the step that holds a coordinate; those out of range count as the nearest edge, null as the lowest."""
    steps = F.floor((F.coalesce(value, F.lit(low)) - low) / span * (1 << BITS))
    return F.greatest(F.lit(0), F.least(F.lit((1 << BITS) - 1), steps)).cast("bigint")


def curve_position(lat: Column, lon: Column) -> Column:
    """Place on the Z-order curve: near places mostly have near positions."""
    parts = [_steps(lon, -180.0, 360.0), _steps(lat, -90.0, 180.0)]
    for shift, mask in _SPREAD:
        parts = [p.bitwiseOR(F.shiftleft(p, shift)).bitwiseAND(F.lit(mask)) for p in parts]
    return parts[0].bitwiseOR(F.shiftleft(parts[1], 1))


def write_by_area(locs: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Add locations to the spatially ordered table in ``path``.

    Fixes at one place are cut by time, so a busy place is spread over tasks. Rows
    added later form sorted files of their own, which are skipped just as well.
    """
    order = ["_curve", "tst", "id"]
    placed = locs.withColumn("_curve", curve_position(F.col("lat"), F.col("lon")))
    (placed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
     .write.mode("append").option("compression", "zstd").option("parquet.block.size", row_group_bytes).parquet(path))


def read_by_area(spark: SparkSession, path: str) -> DataFrame:
    """The 19 public columns of a spatially ordered table."""
    return spark.read.schema(LOCATION_SCHEMA).parquet(path)
