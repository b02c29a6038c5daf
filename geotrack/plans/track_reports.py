"""Reports along device tracks: first points, documents, paths, stops, trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators import clock, places, simplify
from geotrack.operators import stops as ST
from geotrack.operators import tracks as TR
from geotrack.sources import tables as T


def _locs(spark: SparkSession, root: str) -> DataFrame:
    return T.locations(spark, root)


def track_first_points(spark: SparkSession, root: str) -> DataFrame:
    """Every device's first 50,000 fixes in tst order (the track default limit)."""
    pts = TR.first_points(_locs(spark, root).select("user", "device", "id", "tst", "lat", "lon", "alt", "vel"))
    return pts.select("user", "device", "pos", "id", "tst", "lat", "lon", "alt", "vel")


TRACK_FIRST_POINTS_SQL = """
select * from (
  select "user", device, row_number() over (partition by "user", device order by tst) as pos,
         id, tst, lat, lon, alt, vel from locations)
where pos <= 50000
"""


def track_points(spark: SparkSession, root: str) -> DataFrame:
    """Every device's track: ordered points, count, first and last tst."""
    return TR.track_points(_locs(spark, root))


def tracks_geojson(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON LineString feature per device (first 50,000 points)."""
    return TR.tracks_geojson(_locs(spark, root))


def tracks_gpx(spark: SparkSession, root: str) -> DataFrame:
    """One GPX 1.1 document per device (first 50,000 points)."""
    return TR.tracks_gpx(_locs(spark, root))


def track_geojson_empty_window(spark: SparkSession, root: str) -> DataFrame:
    """GeoJSON track of the fleet van on 2025-01-01, before any recorded fix: an empty feature."""
    return TR.track_geojson(_locs(spark, root), "fleetops", "van07", 1_735_689_600, 1_735_775_999)


def path_segments(spark: SparkSession, root: str) -> DataFrame:
    """Whole-path line of every device with at least two points."""
    return TR.path_segments(_locs(spark, root))


PATH_SEGMENTS_SQL = """
select "user", device, min(tst) as start_tst, max(tst) as end_tst, 0e0 as t,
       list([lon, lat] order by tst) as coords
from locations group by "user", device having count(*) >= 2
"""


def stop_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every stored point with its dwell cluster (anchor walk, 100 m)."""
    return ST.stop_clusters(_locs(spark, root)).select("user", "device", "tst", "cluster")


def stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops: clusters of at least two points lasting at least ten minutes."""
    return ST.stops(_locs(spark, root))


def stop_dwell_labels(spark: SparkSession, root: str) -> DataFrame:
    """Dwell label of every stop as the stop report prints it."""
    return ST.with_dwell_label(ST.stops(_locs(spark, root))).select(
        "user", "device", "cluster", "duration_s", "dwell_label")


def point_in_stop(spark: SparkSession, root: str) -> DataFrame:
    """Every stored point, marked when it lies inside a stop of its device."""
    return ST.points_in_stops(ST.stop_clusters(_locs(spark, root))).select("user", "device", "tst", "in_stop")


def trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips: maximal runs of at least two consecutive points outside stops."""
    return ST.trips(_locs(spark, root))


def frequent_places(spark: SparkSession, root: str) -> DataFrame:
    """Places that each device returns to: its stops joined by links of at most 100 m, with total time spent."""
    return places.frequent_places(ST.stops(_locs(spark, root)))


def travel_logbook(spark: SparkSession, root: str) -> DataFrame:
    """Journeys of every device from one place to another, with departure, arrival and distance travelled."""
    return places.travel_logbook(ST.stop_clusters(_locs(spark, root)))


def shared_stops(spark: SparkSession, root: str) -> DataFrame:
    """Stops of two devices at the same place at the same time."""
    return places.shared_stops(ST.stops(_locs(spark, root)))


def simplified_tracks(spark: SparkSession, root: str) -> DataFrame:
    """The points that draw every device's whole track to within 100 m."""
    return simplify.simplified_tracks(_locs(spark, root))


def hourly_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where every device was at every full hour, to replay a fleet or join it with other hourly data."""
    return clock.hourly_positions(_locs(spark, root))


HOURLY_POSITIONS_SQL = """
with steps as (
  select "user", device, tst, lat, lon, lag(tst) over w as a_tst, lag(lat) over w as a_lat, lag(lon) over w as a_lon
  from locations window w as (partition by "user", device order by tst)),
hours as (
  select *, unnest(range((a_tst // 3600 + 1) * 3600, tst, 3600)) as h from steps where tst - a_tst <= 7200)
select "user", device, h as hour_tst, a_lat + (lat - a_lat) * (h - a_tst) / (tst - a_tst) as lat,
       a_lon + (lon - a_lon) * (h - a_tst) / (tst - a_tst) as lon, tst - a_tst as gap_s
from hours
union all
select "user", device, tst, lat, lon, 0 from locations where tst % 3600 = 0
"""


def message_positions(spark: SparkSession, root: str) -> DataFrame:
    """Where its device was when each stored message came, for example when its connection was lost."""
    return clock.message_positions(T.messages(spark, root), _locs(spark, root))


MESSAGE_POSITIONS_SQL = """
select m.id, l.id as location_id, l.tst, l.lat, l.lon, m.received_at - l.tst as age_s
from messages m asof left join locations l
  on m."user" = l."user" and m.device = l.device and m.received_at >= l.tst
"""
