"""Great-circle distance and search boxes as column expressions.

The distance is the haversine formula on a sphere of radius 6,371 km; the
box around a point widens the longitude span by 1 / cos(latitude). Both are
plain arithmetic columns, so they stay in whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
# Metres per degree of latitude used for search boxes.
METRES_PER_DEGREE = 111_111.0
# Floor for cos(latitude) so boxes near the poles stay finite.
MIN_COS_LAT = 0.000_001
_TO_RAD = math.pi / 180.0


def _col(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def haversine_m(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dlat = (lat2 - lat1) * F.lit(_TO_RAD)
    dlon = (lon2 - lon1) * F.lit(_TO_RAD)
    s_lat = F.sin(dlat / 2.0)
    s_lon = F.sin(dlon / 2.0)
    a = s_lat * s_lat + F.cos(lat1 * F.lit(_TO_RAD)) * F.cos(lat2 * F.lit(_TO_RAD)) * (s_lon * s_lon)
    return F.lit(2.0 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def box_around(lat: float, lon: float, radius_m: float) -> tuple[float, float, float, float]:
    """(min_lat, max_lat, min_lon, max_lon) of the search box around a literal point.

    Computed on the driver so the bounds are literals that reach the Parquet
    scan as pushed filters.
    """
    lat_deg = radius_m / METRES_PER_DEGREE
    cos_lat = max(math.cos(lat * _TO_RAD), MIN_COS_LAT)
    lon_deg = radius_m / (METRES_PER_DEGREE * cos_lat)
    return lat - lat_deg, lat + lat_deg, lon - lon_deg, lon + lon_deg


def box_around_cols(lat: Column, lon: Column, radius_m: Column) -> tuple[Column, Column, Column, Column]:
    """The search box around a column of centres (same arithmetic as ``box_around``)."""
    lat_deg = radius_m / F.lit(METRES_PER_DEGREE)
    cos_lat = F.greatest(F.cos(lat * F.lit(_TO_RAD)), F.lit(MIN_COS_LAT))
    lon_deg = radius_m / (F.lit(METRES_PER_DEGREE) * cos_lat)
    return lat - lat_deg, lat + lat_deg, lon - lon_deg, lon + lon_deg


def in_box(lat: Column, lon: Column, min_lat, max_lat, min_lon, max_lon) -> Column:
    """Inclusive box test on exact doubles; no wrap at +-180 degrees."""
    return (lat >= _col(min_lat)) & (lat <= _col(max_lat)) & (lon >= _col(min_lon)) & (lon <= _col(max_lon))


def round_centi(d: Column) -> Column:
    """Round metres to two decimals, halves away from zero: round(d * 100) / 100."""
    return F.round(d * 100.0) / 100.0
