"""Reports over the stored locations and messages.

Each ``*_SQL`` constant states the same report in plain SQL over tables
named ``locations`` and ``messages``; the tests compare both.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators import store as S
from geotrack.operators.store import LocationFilter
from geotrack.plans.common import anchor_row, local_to_utc, preset_range
from geotrack.schema import LOCATION_COLUMNS
from geotrack.sources import tables as T

# Report parameters.
FLEET_USER = "fleetops"
PHONE_DEVICE = "phone"
MARCH_2026 = (1772323200, 1775001599)          # 2026-03-01T00:00:00Z .. 2026-03-31T23:59:59Z
MARCH_1_2026 = (1772323200, 1772409600)        # 2026-03-01T00:00:00Z .. 2026-03-02T00:00:00Z
Q1_2026 = (1767225600, 1775001599)             # 2026-01-01T00:00:00Z .. 2026-03-31T23:59:59Z
BERLIN = "Europe/Berlin"
DST_NIGHT_LOCAL = ("2026-03-29T01:30", "2026-03-29T03:30")
PRESET_NOW = datetime(2026, 6, 15, 12, 34, 56, 789000, tzinfo=timezone.utc)
BOX_HALF_DEG = 0.05

_SHORT = ["pos", "id", "user", "device", "tst", "lat", "lon"]
_COLS_SQL = ", ".join('"user"' if c == "user" else ('"trigger"' if c == "trigger" else c) for c in LOCATION_COLUMNS)


def _locs(spark: SparkSession, root: str) -> DataFrame:
    return T.locations(spark, root)


def scan_locations(spark: SparkSession, root: str) -> DataFrame:
    """All stored locations with the 19 public columns; the raw payload is never read."""
    return _locs(spark, root)


SCAN_LOCATIONS_SQL = f"select {_COLS_SQL} from locations"


def users_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every user with the number of their devices and stored locations."""
    return S.users(_locs(spark, root))


USERS_SUMMARY_SQL = """
select "user", count(distinct device) as device_count, count(*) as location_count
from locations group by "user" order by "user"
"""


def devices_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every (user, device) with location count and first and last tst."""
    return S.devices(_locs(spark, root))


DEVICES_SUMMARY_SQL = """
select "user", device, count(*) as location_count, min(tst) as first_tst, max(tst) as last_tst
from locations group by "user", device order by "user", device
"""


def devices_of_user(spark: SparkSession, root: str) -> DataFrame:
    """Devices of the fleet user ('fleetops') with counts and first and last tst."""
    return S.devices(_locs(spark, root), user=FLEET_USER)


DEVICES_OF_USER_SQL = f"""
select "user", device, count(*) as location_count, min(tst) as first_tst, max(tst) as last_tst
from locations where "user" = '{FLEET_USER}' group by "user", device order by device
"""


def store_stats(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary: totals, oldest and newest fix, users and (user, device) pairs."""
    return S.stats(_locs(spark, root), T.messages(spark, root))


STORE_STATS_SQL = """
select (select count(*) from locations) as total_locations,
       (select count(*) from messages) as total_messages,
       (select min(tst) from locations) as oldest_tst,
       (select max(tst) from locations) as newest_tst,
       (select count(distinct "user") from locations) as user_count,
       (select count(*) from (select distinct "user", device from locations)) as device_count
"""


def approx_store_stats(spark: SparkSession, root: str) -> DataFrame:
    """Stats row in one pass: exact totals and range, estimated distinct counts."""
    return S.approx_stats(_locs(spark, root), T.messages(spark, root))


def store_size_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of the files behind the location and message tables."""
    return S.stored_bytes(T.read_table(spark, root, "locations"), T.read_table(spark, root, "messages"))


def latest_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored row (greatest tst) of every (user, device)."""
    return S.latest(_locs(spark, root))


LATEST_PER_DEVICE_SQL = f"""
select {_COLS_SQL} from locations l
where tst = (select max(tst) from locations m where m."user" = l."user" and m.device = l.device)
"""


def latest_of_user(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored row of each device of the fleet user."""
    return S.latest(_locs(spark, root), user=FLEET_USER)


LATEST_OF_USER_SQL = f"select * from ({LATEST_PER_DEVICE_SQL}) where \"user\" = '{FLEET_USER}'"


def latest_by_device_name(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored row of every device named 'phone' (exact case), any user."""
    return S.latest(_locs(spark, root), device=PHONE_DEVICE)


LATEST_BY_DEVICE_NAME_SQL = f"select * from ({LATEST_PER_DEVICE_SQL}) where device = '{PHONE_DEVICE}'"


def bounds_all(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and centre of all stored positions."""
    return S.bounds(_locs(spark, root))


BOUNDS_ALL_SQL = """
select min(lon) as min_lon, min(lat) as min_lat, max(lon) as max_lon, max(lat) as max_lat,
       (min(lon) + max(lon)) / 2 as center_lon, (min(lat) + max(lat)) / 2 as center_lat
from locations
"""


def bounds_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Bounding box and centre of each device's stored positions."""
    return S.bounds(_locs(spark, root), by=["user", "device"]).select(
        "user", "device", "min_lon", "min_lat", "max_lon", "max_lat", "center_lon", "center_lat")


BOUNDS_PER_DEVICE_SQL = """
select "user", device, min(lon) as min_lon, min(lat) as min_lat, max(lon) as max_lon, max(lat) as max_lat,
       (min(lon) + max(lon)) / 2 as center_lon, (min(lat) + max(lat)) / 2 as center_lat
from locations group by "user", device
"""


def density_grid(spark: SparkSession, root: str) -> DataFrame:
    """Number of stored fixes per 0.01-degree cell."""
    return S.density(_locs(spark, root), 0.01)


DENSITY_GRID_SQL = """
select cast(floor(lat / 0.01e0) as bigint) as cell_lat, cast(floor(lon / 0.01e0) as bigint) as cell_lon,
       count(*) as n
from locations group by 1, 2
"""


def density_top_cells(spark: SparkSession, root: str) -> DataFrame:
    """The 100 busiest 0.01-degree cells."""
    return S.top_cells(S.density(_locs(spark, root), 0.01), 100)


DENSITY_TOP_CELLS_SQL = f"""
select row_number() over (order by n desc, cell_lat, cell_lon) as rank, cell_lat, cell_lon, n
from ({DENSITY_GRID_SQL}) order by n desc, cell_lat, cell_lon limit 100
"""


def history_default(spark: SparkSession, root: str) -> DataFrame:
    """The oldest 1,000 stored fixes (default history settings), all 19 columns."""
    return S.history(_locs(spark, root)).select("pos", *LOCATION_COLUMNS)


HISTORY_DEFAULT_SQL = f"""
select row_number() over (order by tst, "user", device) as pos, {_COLS_SQL}
from locations order by tst, "user", device limit 1000
"""


def history_desc_offset(spark: SparkSession, root: str) -> DataFrame:
    """The fleet user's fixes, newest first, ranks 101..600 (offset 100, limit 500)."""
    flt = LocationFilter(user=FLEET_USER)
    return S.history(_locs(spark, root), flt, limit=500, offset=100, order="desc").select(*_SHORT)


HISTORY_DESC_OFFSET_SQL = f"""
select pos - 100 as pos, id, "user", device, tst, lat, lon from (
  select row_number() over (order by tst desc, "user", device) as pos, *
  from locations where "user" = '{FLEET_USER}')
where pos between 101 and 600
"""


def history_day_window(spark: SparkSession, root: str) -> DataFrame:
    """All fixes of 2026-03-01 (UTC, both ends inclusive), oldest first,
    limit 250,000 clamped to the maximum 100,000."""
    flt = LocationFilter(from_tst=MARCH_1_2026[0], to_tst=MARCH_1_2026[1])
    return S.history(_locs(spark, root), flt, limit=250_000).select(*_SHORT)


HISTORY_DAY_WINDOW_SQL = f"""
select * from (
  select row_number() over (order by tst, "user", device) as pos, id, "user", device, tst, lat, lon
  from locations where tst between {MARCH_1_2026[0]} and {MARCH_1_2026[1]})
where pos <= 100000
"""


def history_local_window(spark: SparkSession, root: str) -> DataFrame:
    """Fixes between local 01:30 and 03:30 in Berlin on the night clocks jump
    forward (2026-03-29), limit 100,000, oldest first."""
    lo = local_to_utc(DST_NIGHT_LOCAL[0], BERLIN)
    hi = local_to_utc(DST_NIGHT_LOCAL[1], BERLIN)
    flt = LocationFilter(from_tst=lo, to_tst=hi)
    return S.history(_locs(spark, root), flt, limit=100_000).select("pos", "id", "user", "device", "tst")


HISTORY_LOCAL_WINDOW_SQL = """
select * from (
  select row_number() over (order by tst, "user", device) as pos, id, "user", device, tst
  from locations where tst between 1774744200 and 1774747800)
where pos <= 100000
"""


def history_preset_7d(spark: SparkSession, root: str) -> DataFrame:
    """The 'last 7 days' preset asked from Berlin at 2026-06-15T12:34:56.789Z,
    limit 5,000, oldest first."""
    lo, hi = preset_range("7d", PRESET_NOW, BERLIN)
    flt = LocationFilter(from_tst=lo, to_tst=hi)
    return S.history(_locs(spark, root), flt, limit=5_000).select("pos", "id", "user", "device", "tst")


HISTORY_PRESET_7D_SQL = """
select * from (
  select row_number() over (order by tst, "user", device) as pos, id, "user", device, tst
  from locations where tst between 1780922040 and 1781526840)
where pos <= 5000
"""


def search_box(locs: DataFrame) -> DataFrame:
    """Fixes in a 0.1 x 0.1 degree box around the first stored row, oldest
    first, default box limit (10,000)."""
    a = anchor_row(locs)
    if a is None:
        return S.with_pos(locs.limit(0), [F.col("tst")]).select(*_SHORT)
    return S.bbox(locs, a.lat - BOX_HALF_DEG, a.lon - BOX_HALF_DEG, a.lat + BOX_HALF_DEG,
                  a.lon + BOX_HALF_DEG).select(*_SHORT)


def bbox_search(spark: SparkSession, root: str) -> DataFrame:
    """``search_box`` over the stored locations."""
    return search_box(_locs(spark, root))


_ANCHOR_SQL = "(select * from locations order by id limit 1)"
BBOX_SEARCH_SQL = f"""
select * from (
  select row_number() over (order by l.tst, l."user", l.device) as pos, l.id, l."user", l.device, l.tst, l.lat, l.lon
  from locations l, {_ANCHOR_SQL} a
  where l.lat between a.lat - 0.05e0 and a.lat + 0.05e0 and l.lon between a.lon - 0.05e0 and a.lon + 0.05e0)
where pos <= 10000
"""


def bbox_search_user_desc(spark: SparkSession, root: str) -> DataFrame:
    """The first row's user: newest 100 fixes inside the same box, newest first."""
    locs = _locs(spark, root)
    a = anchor_row(locs)
    if a is None:
        return S.with_pos(locs.limit(0), [F.col("tst")]).select(*_SHORT)
    return S.bbox(locs, a.lat - BOX_HALF_DEG, a.lon - BOX_HALF_DEG, a.lat + BOX_HALF_DEG,
                  a.lon + BOX_HALF_DEG, LocationFilter(user=a.user), limit=100, order="desc").select(*_SHORT)


BBOX_SEARCH_USER_DESC_SQL = f"""
select * from (
  select row_number() over (order by l.tst desc, l."user", l.device) as pos, l.id, l."user", l.device, l.tst, l.lat, l.lon
  from locations l, {_ANCHOR_SQL} a
  where l.lat between a.lat - 0.05e0 and a.lat + 0.05e0 and l.lon between a.lon - 0.05e0 and a.lon + 0.05e0
    and l."user" = a."user")
where pos <= 100
"""


def bbox_across_antimeridian(spark: SparkSession, root: str) -> DataFrame:
    """A box from lon 170 to lon -170: no wrap at +-180, so no row matches."""
    return S.bbox(_locs(spark, root), -90.0, 170.0, 90.0, -170.0).select(*_SHORT)


BBOX_ACROSS_ANTIMERIDIAN_SQL = """
select row_number() over (order by tst, "user", device) as pos, id, "user", device, tst, lat, lon
from locations where lat between -90e0 and 90e0 and lon >= 170e0 and lon <= -170e0
"""

_NEAR = ["pos", "id", "user", "device", "tst", "lat", "lon", "distance_m"]


def search_around(locs: DataFrame) -> DataFrame:
    """Fixes within 5 km of the first stored row, nearest first, limit 1,000."""
    a = anchor_row(locs)
    if a is None:
        return locs.limit(0).select(F.lit(1).cast("bigint").alias("pos"), *_NEAR[1:-1],
                                    F.lit(0.0).alias("distance_m"))
    return S.near(locs, a.lat, a.lon, 5_000.0).select(*_NEAR)


def near_search(spark: SparkSession, root: str) -> DataFrame:
    """``search_around`` over the stored locations."""
    return search_around(_locs(spark, root))


def _near_sql(radius: float, limit: int, extra: str = "", cols: str = 'l.id, l."user", l.device, l.tst, l.lat, l.lon') -> str:
    d = ("2 * 6371000e0 * asin(sqrt(pow(sin((l.lat - a.lat) * (pi() / 180) / 2), 2) "
         "+ cos(a.lat * (pi() / 180)) * cos(l.lat * (pi() / 180)) * pow(sin((l.lon - a.lon) * (pi() / 180) / 2), 2)))")
    box = (f"l.lat between a.lat - {radius}e0 / 111111e0 and a.lat + {radius}e0 / 111111e0 "
           f"and l.lon between a.lon - {radius}e0 / (111111e0 * greatest(cos(a.lat * (pi() / 180)), 1e-6)) "
           f"and a.lon + {radius}e0 / (111111e0 * greatest(cos(a.lat * (pi() / 180)), 1e-6))")
    return f"""
select * from (
  select row_number() over (order by d, tst, "user", device) as pos, {', '.join(c.split('.')[-1] for c in cols.split(', '))},
         round(d * 100) / 100 as distance_m
  from (select {cols}, {d} as d from locations l, {_ANCHOR_SQL} a where {box} {extra})
  where d <= {radius}e0)
where pos <= {limit}
"""


NEAR_SEARCH_SQL = _near_sql(5000, 1000)


def near_search_capped(spark: SparkSession, root: str) -> DataFrame:
    """Radius search (5 km, limit 50) over only the oldest 200 box rows."""
    locs = _locs(spark, root)
    a = anchor_row(locs)
    if a is None:
        return near_search(spark, root)
    return S.near(locs, a.lat, a.lon, 5_000.0, limit=50, candidate_cap=True).select(*_NEAR)


NEAR_SEARCH_CAPPED_SQL = f"""
select * from (
  select row_number() over (order by d, tst, "user", device) as pos, id, "user", device, tst, lat, lon,
         round(d * 100) / 100 as distance_m
  from (select *, 2 * 6371000e0 * asin(sqrt(pow(sin((lat - alat) * (pi() / 180) / 2), 2)
          + cos(alat * (pi() / 180)) * cos(lat * (pi() / 180)) * pow(sin((lon - alon) * (pi() / 180) / 2), 2))) as d
        from (select l.*, a.lat as alat, a.lon as alon from locations l, {_ANCHOR_SQL} a
              where l.lat between a.lat - 5000e0 / 111111e0 and a.lat + 5000e0 / 111111e0
                and l.lon between a.lon - 5000e0 / (111111e0 * greatest(cos(a.lat * (pi() / 180)), 1e-6))
                              and a.lon + 5000e0 / (111111e0 * greatest(cos(a.lat * (pi() / 180)), 1e-6))
              order by l.tst, l."user", l.device limit 200))
  where d <= 5000e0)
where pos <= 50
"""


def near_search_device_window(spark: SparkSession, root: str) -> DataFrame:
    """The first row's device: fixes within 20 km of that row during Q1 2026,
    nearest first, limit 100."""
    locs = _locs(spark, root)
    a = anchor_row(locs)
    if a is None:
        return near_search(spark, root).select("pos", "id", "tst", "lat", "lon", "distance_m")
    flt = LocationFilter(user=a.user, device=a.device, from_tst=Q1_2026[0], to_tst=Q1_2026[1])
    return S.near(locs, a.lat, a.lon, 20_000.0, flt, limit=100).select(
        "pos", "id", "tst", "lat", "lon", "distance_m")


NEAR_SEARCH_DEVICE_WINDOW_SQL = f"""
select pos, id, tst, lat, lon, distance_m from ({_near_sql(
    20000, 100, f'and l."user" = a."user" and l.device = a.device and l.tst between {Q1_2026[0]} and {Q1_2026[1]}')})
"""


def near_latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """Latest position of every device within 20 km of the first stored row,
    nearest first, all of them."""
    locs = _locs(spark, root)
    a = anchor_row(locs)
    cols = ["pos", "user", "device", "tst", "lat", "lon", "distance_m"]
    if a is None:
        return near_search(spark, root).select(*cols)
    latest = S.latest(locs.select("id", "user", "device", "tst", "lat", "lon"))
    return S.near(latest, a.lat, a.lon, 20_000.0, unlimited=True).select(*cols)


NEAR_LATEST_POSITIONS_SQL = f"""
select pos, "user", device, tst, lat, lon, distance_m from ({_near_sql(
    20000, 10**12, "", 'l.id, l."user", l.device, l.tst, l.lat, l.lon').replace(
    "from locations l,", f"from ({LATEST_PER_DEVICE_SQL}) l,")})
"""


def relative_time_points(spark: SparkSession, root: str) -> DataFrame:
    """Every point with t = (tst - first) / max(last - first, 1) of its device."""
    from geotrack.operators.tracks import relative_time_points as rel
    return rel(_locs(spark, root))


RELATIVE_TIME_POINTS_SQL = """
select "user", device, tst, lon, lat,
  (tst - min(tst) over w) / greatest(max(tst) over w - min(tst) over w, 1)::double as t, acc, vel, alt
from locations window w as (partition by "user", device)
"""
