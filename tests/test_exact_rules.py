"""Exact text rules, whole tracks and a store shared by recorder and backfill, against literal values."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from geotrack.functions.text import seven_decimals
from geotrack.functions.time import bound_seconds, parse_bound
from geotrack.functions.topics import matches_filter, topic_user_device
from geotrack.operators import ingest as I
from geotrack.operators.tracks import gpx_doc, track_points
from geotrack.operators.view_stops import view_stops
from geotrack.plans import request_reports, track_reports
from geotrack.sources.logtree import list_log_files, read_log_lines

BOUNDS = {  # text: seconds, None if rejected
    "123": 123, "+5": 5, "123\n": None, " 123": None, "2026-01-01T00:00:00Z": 1767225600, "2026-01-01T00:00:00Z\n": None,
    "2026-01-01T19:00:00+19:00": 1767225600, "2025-12-31T00:01:00-23:59": 1767225600, "2025-12-31T23:59:60Z": 1767225599,
    "2026-13-01T00:00:00Z": None, "2026-01-01": None, "2026-01-01T00:00:61Z": None,
}


def test_bounds(spark):
    value, ok = bound_seconds(F.col("s"))
    df = spark.createDataFrame([(s,) for s in BOUNDS], "s string")
    assert {r["s"]: r["v"] if r["ok"] else None for r in df.select("s", value.alias("v"), ok.alias("ok")).collect()} == BOUNDS
    for text, want in BOUNDS.items():
        try:
            assert parse_bound(text) == want
        except ValueError:
            assert want is None


def test_topics_with_line_feeds(spark):
    df = spark.createDataFrame([("owntracks/a\nb/c",), ("owntracks\n/a/b",), ("owntracks/a/b\n",)], "topic string")
    user, device = topic_user_device(F.col("topic"))
    rows = df.select(user, device, matches_filter(F.col("topic"), "owntracks/#"), matches_filter(F.col("topic"), "owntracks/a/b"))
    assert [tuple(r) for r in rows.collect()] == [("a\nb", "c", True, False), ("", "owntracks\n/a/b", False, False), ("a", "b\n", True, False)]


def test_only_whole_json_is_routed(spark):
    # Made-up bodies: a card of 1 MiB with escapes and text that looks like a huge number, and trailing text.
    location = '{"_type":"location","lat":1.5,"lon":2.5,"tst":5}'
    card = '{"_type":"card","face":"' + 'e999\\"\\\\x' * 100_000 + '"}'
    bodies = {location: "location", card: "message", f" {location}\n": "location", f"{location}] junk": "skipped", '{"a":1}]': "skipped",
              "1] x": "skipped", "1,2": "skipped", '{"a":1e999}': "skipped", '{"a":"1e999"}': "message", "": "skipped"}
    df = spark.createDataFrame([(b,) for b in bodies], "text string")
    got = {r["text"]: r["route"] for r in I.classify(df).select("text", "route").collect()}
    assert {k[:40]: v for k, v in got.items()} == {k[:40]: v for k, v in bodies.items()}


def test_tracks_are_whole(spark, sf001):
    locs = spark.range(100_001).select(F.lit("u").alias("user"), F.lit("d").alias("device"), F.col("id").alias("tst"), F.lit(1.0).alias("lat"),
                                       F.lit(2.0).alias("lon"), F.lit(None).cast("double").alias("alt"), F.lit(3.0).alias("vel"))
    row = track_points(locs).first()
    assert (row["n"], len(row["points"]), row["first_tst"], row["last_tst"]) == (100_001, 100_001, 0, 100_000)
    assert row["points"][7].asDict() == {"tst": 7, "lon": 2.0, "lat": 1.0, "alt": None, "vel": 3.0}
    assert track_points(locs).columns == ["user", "device", "n", "first_tst", "last_tst", "points"]
    assert request_reports.tracks_for_requests(spark, sf001).columns == ["request_id", "doc"]
    empty = track_reports.track_geojson_empty_window(spark, sf001).collect()
    assert [(r["user"], r["device"]) for r in empty] == [("fleetops", "van07")] and '"count":0' in empty[0]["doc"]


def test_seven_decimals(spark):
    rng = random.Random(4)
    values = [-1.64336865, 0.00390625, 0.01171875, -0.0, 0.0, 180.0, -1e-9, 99.99999995, 1e9] + [round(rng.uniform(-180, 180), 8) for _ in range(5000)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", seven_decimals(F.col("x")).alias("text")).collect()
    assert [r["text"] for r in rows] == ["%.7f" % r["x"] for r in rows]
    assert rows[0]["text"] == "-1.6433686"


def test_stops_and_trips_of_a_view(spark, sf001):
    # Two devices at one place for ten minutes, then one drives off; a lone row in between belongs to no trip.
    still = [(1, "u", d, t, 10.0, 20.0) for d, t in (("a", 0), ("b", 300), ("a", 600), ("b", 600))]
    drive = [(1, "u", "a", 1000 + 60 * i, 11.0 + i, 20.0) for i in range(3)]
    rows = spark.createDataFrame(drive + still + [(2, "u", "a", 5, 1.0, 1.0)], "request_id bigint, user string, device string, tst bigint, lat double, lon double")
    assert [tuple(r) for r in view_stops(rows).orderBy("kind").collect()] == [
        (1, "stop", 1, 0, 600, 4, 10.0, 20.0, None), (1, "trip", 1, 1000, 1120, 3, None, None, [[20.0, 11.0], [20.0, 12.0], [20.0, 13.0]])]
    answers = request_reports.stops_for_requests(spark, sf001).collect()
    assert answers and all(r["count"] >= 2 for r in answers)


def test_gpx_for_requests(spark, sf001):
    docs = {r["request_id"]: r["doc"] for r in request_reports.tracks_gpx_for_requests(spark, sf001).collect()}
    plain = {r["request_id"]: r["doc"] for r in request_reports.tracks_for_requests(spark, sf001).collect()}
    assert docs.keys() == plain.keys()
    assert all(docs[i].count("<trkpt") == int(plain[i].split('"count":')[1].split(",")[0]) for i in docs)
    none = F.expr("cast(array() as array<struct<tst:bigint,lon:double,lat:double,alt:double,vel:double>>)")
    empty = spark.range(1).select(gpx_doc(F.lit("u"), F.lit("d"), none)).first()[0]
    assert "<name>u/d</name>\n    <trkseg>\n    </trkseg>\n" in empty


def test_log_files_that_spark_hides_are_named(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{root}/u/d")
    for name, text in (("a.rec", "x\n"), (".rec", "no log file\n")):
        with open(f"{root}/u/d/{name}", "w") as f:
            f.write(text)
    assert [r["line"] for r in read_log_lines(spark, root).collect()] == ["x"]
    with open(f"{root}/u/d/_x.rec", "w") as f:
        f.write("y\n")
    with pytest.raises(ValueError, match="_x.rec"):
        read_log_lines(spark, root)
    assert list_log_files(spark, root).count() >= 2
