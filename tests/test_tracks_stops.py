"""Stops, trips and the skew-balanced sequence helpers against plain walks."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from geotrack.operators.tracks import tracks_geojson, tracks_gpx
from geotrack.plans import track_reports as R
from tests import bruteforce as B
from tests.oracle import data_root


def _expected(locs: pd.DataFrame):
    clusters, stops, trips = {}, set(), set()
    for (u, d), g in locs.groupby(["user", "device"]):
        pts = list(zip(g.tst, g.lat, g.lon))
        for tst, c in B.walk_clusters(pts):
            clusters[(u, d, tst)] = c
        s, t = B.stops_and_trips(pts)
        stops |= {(u, d) + x for x in s}
        trips |= {(u, d) + x for x in t}
    return clusters, stops, trips


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stops_and_trips_equal_plain_walk(spark, scale):
    root = data_root(scale)
    clusters, stops, trips = _expected(pd.read_parquet(f"{root}/locations.parquet"))
    got = R.stop_clusters(spark, root).toPandas()
    assert len(got) == len(clusters)
    assert all(clusters[(r.user, r.device, r.tst)] == r.cluster for r in got.itertuples())
    assert {(r.user, r.device, r.start_tst, r.end_tst, r.count) for r in R.stops(spark, root).toPandas().itertuples()} == stops
    assert {(r.user, r.device, r.start_tst, r.end_tst, r.count) for r in R.trips(spark, root).toPandas().itertuples()} == trips


def test_track_documents(spark, sf001):
    import json
    locs = spark.read.parquet(f"{sf001}/locations.parquet")
    docs = {(r.user, r.device): json.loads(r.doc) for r in tracks_geojson(locs).collect()}
    pdf = pd.read_parquet(f"{sf001}/locations.parquet").sort_values("tst")
    for (u, d), g in pdf.groupby(["user", "device"]):
        doc = docs[(u, d)]
        assert doc["properties"]["count"] == len(g)
        assert doc["properties"]["timestamps"] == list(g.tst)
        first = doc["geometry"]["coordinates"][0]
        assert first[:2] == [g.lon.iloc[0], g.lat.iloc[0]]
        assert len(first) == (2 if pd.isna(g.alt.iloc[0]) else 3)
    gpx = {(r.user, r.device): r.doc for r in tracks_gpx(locs).collect()}
    for (u, d), g in pdf.groupby(["user", "device"]):
        text = gpx[(u, d)]
        assert text.count("<trkpt ") == len(g)
        assert f'lat="{g.lat.iloc[0]:.7f}"' in text
        assert text.startswith('<?xml version="1.0" encoding="UTF-8"?>\n<gpx version="1.1"')


def test_empty_window_track(spark, sf001):
    row = R.track_geojson_empty_window(spark, sf001).collect()
    assert len(row) == 1 and '"coordinates":[]' in row[0].doc and '"count":0' in row[0].doc


def test_deep_history_page_equals_top_k(spark, sf001):
    from geotrack.operators import store as S
    locs = spark.read.parquet(f"{sf001}/locations.parquet")
    a = S.history(locs, limit=50, offset=6900).select("pos", "id").collect()
    saved = S._MAX_TOP_K
    S._MAX_TOP_K = 10
    try:
        b = S.history(locs, limit=50, offset=6900).select("pos", "id").collect()
    finally:
        S._MAX_TOP_K = saved
    assert sorted(a) == sorted(b) and len(a) == 50


def test_gpx_document_text(spark):
    # made-up two-point track of a user whose name needs XML escaping
    rows = [("a<b&'c\"", "d>1", 1772323200, 48.1, 11.0, 350.0, 12.5),
            ("a<b&'c\"", "d>1", 1772323260, 48.12345678, -0.00001, None, None)]
    df = spark.createDataFrame(rows, "user string, device string, tst bigint, lat double, lon double, "
                                     "alt double, vel double")
    doc = tracks_gpx(df).first().doc
    assert doc == (
        '<?xml version="1.0" encoding="UTF-8"?>\n'
        '<gpx version="1.1" creator="geotrack" xmlns="http://www.topografix.com/GPX/1/1">\n'
        "  <trk>\n    <name>a&lt;b&amp;&apos;c&quot;/d&gt;1</name>\n    <trkseg>\n"
        '      <trkpt lat="48.1000000" lon="11.0000000">\n'
        "        <ele>350</ele>\n"
        "        <time>2026-03-01T00:00:00Z</time>\n"
        "        <extensions><speed>12.5</speed></extensions>\n"
        "      </trkpt>\n"
        '      <trkpt lat="48.1234568" lon="-0.0000100">\n'
        "        <time>2026-03-01T00:01:00Z</time>\n"
        "      </trkpt>\n"
        "    </trkseg>\n  </trk>\n</gpx>\n")


def test_number_text(spark):
    from geotrack.functions.text import shortest_number_text
    values = [12.0, 12.5, 1e7, 12345678.9, 0.001, 0.00001, -0.0, 1e21, 1.5e-7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(shortest_number_text(F.col("x")).alias("t")).collect()]
    assert got == ["12", "12.5", "10000000", "12345678.9", "0.001", "0.00001", "-0", "1000000000000000000000",
                   "0.00000015"]


def test_geojson_document_text(spark):
    import json
    # made-up two-point track, altitude known for the second point only
    rows = [("ann", "phone", 100, 48.5, 11.25, None), ("ann", "phone", 160, 48.75, 11.5, 500.0)]
    df = spark.createDataFrame(rows, "user string, device string, tst bigint, lat double, lon double, alt double")
    doc = tracks_geojson(df).first().doc
    assert json.loads(doc) == {
        "geometry": {"coordinates": [[11.25, 48.5], [11.5, 48.75, 500.0]], "type": "LineString"},
        "properties": {"count": 2, "device": "phone", "from": 100, "timestamps": [100, 160], "to": 160,
                       "user": "ann"},
        "type": "Feature"}
    assert doc.index('"geometry"') < doc.index('"properties"') < doc.rindex('"type":"Feature"')
