"""Helpers shared by the report jobs."""

from __future__ import annotations

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from geotrack.functions.time import PRESET_HOURS


def anchor_row(locs: DataFrame) -> Row | None:
    """The stored row with the smallest id (lat, lon, user, device, tst), or None.

    One aggregate; a single row reaches the driver, so later predicates on
    its values are literals that push down into the scan.
    """
    row = locs.agg(F.min_by(F.struct("id", "lat", "lon", "user", "device", "tst"), F.col("id")).alias("a")).first()
    return None if row is None or row["a"] is None else row["a"]


def local_to_utc(local: str, zone: str) -> int:
    """Unix seconds of a local wall-clock text ('YYYY-MM-DDTHH:MM') in a zone.

    Skipped times move forward by the daylight-saving jump, ambiguous times
    read as the earlier instant.
    """
    naive = datetime.fromisoformat(local)
    tz = ZoneInfo(zone)
    aware = naive.replace(tzinfo=tz, fold=0)
    # A wall clock inside a spring-forward gap does not round-trip; it is
    # read with the offset before the jump, which moves it forward.
    return int(aware.timestamp())


def preset_range(kind: str, now: datetime, zone: str) -> tuple[int | None, int | None]:
    """(from, to) unix seconds of a map-client preset at instant ``now``."""
    if kind == "all":
        return None, None
    tz = ZoneInfo(zone)
    local_now = now.astimezone(tz)
    if kind == "today":
        start = local_now.replace(hour=0, minute=0, second=0, microsecond=0)
    elif kind in PRESET_HOURS:
        start = (now - timedelta(hours=PRESET_HOURS[kind])).astimezone(tz)
    else:
        raise ValueError(f"unknown preset: {kind!r}")

    def cut(x: datetime) -> int:
        wall = x.replace(second=0, microsecond=0, tzinfo=None)
        return local_to_utc(wall.isoformat(), zone)

    return cut(start), cut(local_now)
