"""Reports over the query-request table: checks, bounds, presets, and the
answers to every valid request of a kind in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators import requests as Q
from geotrack.operators import store as S
from geotrack.operators.tracks import geojson_doc, gpx_doc
from geotrack.operators.sequence import rank_within
from geotrack.operators.view_stops import view_stops
from geotrack.sources import tables as T


def request_bounds_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed from and to bounds of every request, with a flag per bound."""
    return Q.with_bounds(T.area_requests(spark, root)).select(
        "request_id", "from_tst", "from_ok", "to_tst", "to_ok")


def request_validation(spark: SparkSession, root: str) -> DataFrame:
    """Whether each request passes the argument checks, and why not."""
    return Q.with_validation(T.area_requests(spark, root)).select("request_id", "valid", "reason")


def request_preset_windows(spark: SparkSession, root: str) -> DataFrame:
    """UTC bounds of each request's time preset, computed in its time zone."""
    req = T.area_requests(spark, root).where(F.col("preset").isNotNull())
    return Q.with_presets(req).select("request_id", "preset", F.col("preset_from").alias("from_tst"),
                                      F.col("preset_to").alias("to_tst"))


def history_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Rows answering every valid history request: (request_id, pos, id)."""
    return Q.history_for_requests(T.locations(spark, root), T.area_requests(spark, root))


def bbox_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Rows answering every valid box request: (request_id, pos, id)."""
    return Q.bbox_for_requests(T.locations(spark, root), T.area_requests(spark, root))


def near_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Rows answering every valid radius request: (request_id, pos, id, distance_m)."""
    return Q.near_for_requests(T.locations(spark, root), T.area_requests(spark, root))


def latest_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Latest rows answering every valid latest request."""
    return Q.latest_for_requests(S.latest(T.locations(spark, root)), T.area_requests(spark, root))


def devices_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Device summary rows answering every valid device-list request."""
    return Q.devices_for_requests(S.devices(T.locations(spark, root)), T.area_requests(spark, root))


def export_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Export the rows of every valid export request (one folder per request,
    below the checkpoint folder) and report the exported row count of each."""
    from geotrack.schema import LOCATION_COLUMNS
    from geotrack.session import work_dir
    out = work_dir(spark, "export-requests")
    return Q.export_for_requests(T.locations(spark, root).select(*LOCATION_COLUMNS),
                                 T.area_requests(spark, root), out)


def _requested_tracks(spark: SparkSession, root: str, doc) -> DataFrame:
    """``doc(user, device, points)`` of every valid track request, also where no point matches."""
    req = Q.track_requests(T.area_requests(spark, root))
    r = req.select([F.col(c).alias(f"r_{c}") for c in req.columns])
    locs = T.locations(spark, root).select("user", "device", "tst", "lon", "lat", "alt", "vel")
    pairs = locs.join(Q.checked_broadcast(r), (F.col("user") == F.col("r_user")) & (F.col("device") == F.col("r_device"))
                      & (F.col("r_from_tst").isNull() | (F.col("tst") >= F.col("r_from_tst")))
                      & (F.col("r_to_tst").isNull() | (F.col("tst") <= F.col("r_to_tst"))), "inner")
    ranked = rank_within(pairs, ["r_request_id"], "tst", out="_rank")
    kept = ranked.where(F.col("_rank") <= F.col("r_lim"))
    tracks = kept.groupBy("r_request_id").agg(
        F.sort_array(F.collect_list(F.struct("tst", "lon", "lat", "alt", "vel"))).alias("points"))
    empty = F.array().cast("array<struct<tst:bigint,lon:double,lat:double,alt:double,vel:double>>")
    out = r.join(tracks, "r_request_id", "left")
    return out.select(F.col("r_request_id").alias("request_id"),
                      doc(F.col("r_user"), F.col("r_device"), F.coalesce(F.col("points"), empty)).alias("doc"))


def tracks_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """One GeoJSON track document per valid track request, empty when no point matches."""
    return _requested_tracks(spark, root, geojson_doc)


def tracks_gpx_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """One GPX track document per valid track request, an empty track when no point matches."""
    return _requested_tracks(spark, root, gpx_doc)


def stops_for_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stops and trips in the rows that each valid history request returns, all its devices walked together."""
    rows = history_for_requests(spark, root).select("request_id", "id")
    points = T.locations(spark, root).select("id", "user", "device", "tst", "lat", "lon")
    return view_stops(rows.join(points, "id").drop("id"))
