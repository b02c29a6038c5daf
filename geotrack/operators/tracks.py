"""Device tracks: ordered points, whole-path lines, GeoJSON and GPX documents.

Documents are rendered for all devices in one job with built-in
expressions (``to_json`` over structs, ``array_join`` over ``transform``),
one row per (user, device).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.functions.text import seven_decimals, shortest_number_text, xml_escape
from geotrack.functions.time import utc_time_text
from geotrack.operators.sequence import DEFAULT_BUCKET_S, rank_within, relative_time
from geotrack.operators.store import TRACK_DEFAULT_LIMIT, clamp_limit

_KEYS = ["user", "device"]
# GPX 1.1 document frame; the creator attribute names this library.
GPX_HEADER = ('<?xml version="1.0" encoding="UTF-8"?>\n'
              '<gpx version="1.1" creator="geotrack" xmlns="http://www.topografix.com/GPX/1/1">\n'
              '  <trk>\n    <name>')
GPX_TRACK_OPEN = "</name>\n    <trkseg>\n"
GPX_FOOTER = "    </trkseg>\n  </trk>\n</gpx>\n"


def first_points(locs: DataFrame, limit: int | None = None, bucket_s: int = DEFAULT_BUCKET_S) -> DataFrame:
    """Each device's first ``limit`` points in tst order with ``pos`` 1..n
    (the track endpoint's default limit, at most the service maximum)."""
    n = clamp_limit(limit, TRACK_DEFAULT_LIMIT)
    return rank_within(locs, _KEYS, "tst", out="pos", bucket_s=bucket_s, max_rank=n)


def collect_tracks(points: DataFrame, fields: list[str]) -> DataFrame:
    """One row per device: ``points`` = array of structs (tst first) in tst
    order, plus count, first_tst and last_tst."""
    return (points.groupBy(*_KEYS)
            .agg(F.sort_array(F.collect_list(F.struct("tst", *fields))).alias("points"),
                 F.count(F.lit(1)).alias("count"),
                 F.min("tst").alias("first_tst"), F.max("tst").alias("last_tst")))


def track_points(locs: DataFrame) -> DataFrame:
    """Every device's whole track: number of points, first and last tst, and the points in tst order."""
    return collect_tracks(locs, ["lon", "lat", "alt", "vel"]).select(
        "user", "device", F.col("count").alias("n"), "first_tst", "last_tst", "points")


def geojson_doc(user: Column, device: Column, points: Column) -> Column:
    """GeoJSON Feature text of one track (points: array of structs with tst,
    lon, lat, alt in tst order); keys in sorted order, nulls written."""
    coords = F.transform(points, lambda p: F.when(
        p["alt"].isNull(), F.array(p["lon"], p["lat"])).otherwise(F.array(p["lon"], p["lat"], p["alt"])))
    stamps = F.transform(points, lambda p: p["tst"])
    n = F.size(points).cast("bigint")
    feature = F.struct(
        F.struct(coords.alias("coordinates"), F.lit("LineString").alias("type")).alias("geometry"),
        F.struct(n.alias("count"), device.alias("device"),
                 F.get(stamps, 0).alias("from"), stamps.alias("timestamps"),
                 F.get(stamps, F.size(stamps) - 1).alias("to"), user.alias("user")).alias("properties"),
        F.lit("Feature").alias("type"),
    )
    return F.to_json(feature, {"ignoreNullFields": "false"})


def tracks_geojson(locs: DataFrame, limit: int | None = None) -> DataFrame:
    """One GeoJSON Feature (LineString) per device: coordinates [lon, lat] or
    [lon, lat, alt]; properties user, device, count, from, to, timestamps."""
    pts = first_points(locs.select("user", "device", "tst", "lat", "lon", "alt"), limit)
    tracks = collect_tracks(pts, ["lon", "lat", "alt"])
    return tracks.select("user", "device", geojson_doc(F.col("user"), F.col("device"), F.col("points")).alias("doc"))


def track_geojson(locs: DataFrame, user: str, device: str, from_tst: int | None = None,
                  to_tst: int | None = None, limit: int | None = None) -> DataFrame:
    """The GeoJSON track of one named device and window: always one row, an
    empty LineString when the window holds no point."""
    flt = locs.where((F.col("user") == F.lit(user)) & (F.col("device") == F.lit(device)))
    if from_tst is not None:
        flt = flt.where(F.col("tst") >= F.lit(from_tst))
    if to_tst is not None:
        flt = flt.where(F.col("tst") <= F.lit(to_tst))
    n = clamp_limit(limit, TRACK_DEFAULT_LIMIT)
    pts = flt.select("tst", "lon", "lat", "alt").orderBy("tst").limit(n)
    arr = pts.agg(F.sort_array(F.collect_list(F.struct("tst", "lon", "lat", "alt"))).alias("points"))
    empty = F.array().cast("array<struct<tst:bigint,lon:double,lat:double,alt:double>>")
    return arr.select(F.lit(user).alias("user"), F.lit(device).alias("device"),
                      geojson_doc(F.lit(user), F.lit(device), F.coalesce(F.col("points"), empty)).alias("doc"))


def _gpx_point(p: Column) -> Column:
    lat, lon = seven_decimals(p["lat"]), seven_decimals(p["lon"])
    ele = F.when(p["alt"].isNotNull(), F.concat(F.lit("        <ele>"), shortest_number_text(p["alt"]),
                                                 F.lit("</ele>\n"))).otherwise(F.lit(""))
    stamp = utc_time_text(p["tst"])
    when_ = F.when(stamp.isNotNull(), F.concat(F.lit("        <time>"), stamp, F.lit("</time>\n"))).otherwise(F.lit(""))
    speed = F.when(p["vel"].isNotNull(), F.concat(
        F.lit("        <extensions><speed>"), shortest_number_text(p["vel"]),
        F.lit("</speed></extensions>\n"))).otherwise(F.lit(""))
    return F.concat(F.lit('      <trkpt lat="'), lat, F.lit('" lon="'), lon, F.lit('">\n'),
                    ele, when_, speed, F.lit("      </trkpt>\n"))


def gpx_doc(user: Column, device: Column, points: Column) -> Column:
    """GPX 1.1 document of one track (points: array of structs in tst order): a
    single trk/trkseg named 'user/device' (XML-escaped), points with 7-decimal
    lat/lon, ele when alt is known, UTC time, and the speed when vel is known."""
    body = F.array_join(F.transform(points, _gpx_point), "")
    name = xml_escape(F.concat(user, F.lit("/"), device))
    return F.concat(F.lit(GPX_HEADER), name, F.lit(GPX_TRACK_OPEN), body, F.lit(GPX_FOOTER))


def tracks_gpx(locs: DataFrame, limit: int | None = None) -> DataFrame:
    """One GPX document per device over its first ``limit`` points."""
    pts = first_points(locs.select("user", "device", "tst", "lat", "lon", "alt", "vel"), limit)
    tracks = collect_tracks(pts, ["lat", "lon", "alt", "vel"])
    return tracks.select("user", "device", gpx_doc(F.col("user"), F.col("device"), F.col("points")).alias("doc"))


def path_segments(locs: DataFrame) -> DataFrame:
    """The whole path of every device with at least two points: coords
    [lon, lat] in tst order, start and end tst, t = 0 (path start relative
    to the device's own first point)."""
    tracks = (locs.groupBy(*_KEYS)
              .agg(F.sort_array(F.collect_list(F.struct("tst", "lon", "lat"))).alias("_pts"),
                   F.count(F.lit(1)).alias("_n"),
                   F.min("tst").alias("start_tst"), F.max("tst").alias("end_tst"))
              .where(F.col("_n") >= 2))
    span = F.greatest(F.col("end_tst") - F.col("start_tst"), F.lit(1)).cast("double")
    return tracks.select(
        "user", "device", "start_tst", "end_tst",
        ((F.col("start_tst") - F.col("start_tst")).cast("double") / span).alias("t"),
        F.transform(F.col("_pts"), lambda p: F.array(p["lon"], p["lat"])).alias("coords"))


def relative_time_points(locs: DataFrame) -> DataFrame:
    """Map points of every device with t = (tst - first) / max(last - first, 1)."""
    pts = locs.select("user", "device", "tst", "lon", "lat", "acc", "vel", "alt")
    return relative_time(pts, _KEYS).select("user", "device", "tst", "lon", "lat", "t", "acc", "vel", "alt")
