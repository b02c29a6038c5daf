"""Routing, strict decoding and log-line splitting against plain-Python rules."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from geotrack.operators import ingest as I
from geotrack.plans import ingest_reports as R
from tests import bruteforce as B
from tests.oracle import data_root


def _expected_routes(root):
    bus = pd.read_parquet(f"{root}/bus_messages.parquet").drop_duplicates("seq")
    out = {}
    for r in bus.itertuples():
        text = bytes(r.payload).decode("utf-8", "replace")
        out[r.seq] = (text, B.route(text), B.topic_parts(r.topic))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_route_decode_and_text(spark, scale):
    root = data_root(scale)
    exp = _expected_routes(root)
    got = R.route_payloads(spark, root).toPandas()
    assert len(got) == len(exp)
    for r in got.itertuples():
        e = exp[r.seq][1]
        assert (r.route, r.type if isinstance(r.type, str) else None) == (e[0], e[1]), r.seq
    texts = R.payload_texts(spark, root).toPandas()
    for r in texts.itertuples():
        assert r.text == exp[r.seq][0]
    dec = R.decode_locations_strict(spark, root).toPandas()
    assert len(dec) == sum(1 for v in exp.values() if v[1][0] == "location")
    for r in dec.itertuples():
        fields = exp[r.seq][1][3]
        for k, v in fields.items():
            g = getattr(r, k)
            if v is None:
                assert g is None or pd.isna(g), (r.seq, k)
            else:
                assert g == v, (r.seq, k, g, v)


def test_dedup_first_arrival_matches_rules(spark, sf001):
    exp = _expected_routes(sf001)
    bus = pd.read_parquet(f"{sf001}/bus_messages.parquet").drop_duplicates("seq").set_index("seq")
    keys = {}
    for seq, (text, rt, (user, device)) in sorted(exp.items()):
        if rt[0] != "location":
            continue
        k = (user, device, rt[3]["tst"])
        if k not in keys:
            keys[k] = [seq, int(bus.loc[seq].received_at), rt[3]["lat"], rt[3]["lon"], 0]
        keys[k][4] += 1
    got = R.dedup_first_arrival(spark, sf001).toPandas()
    assert len(got) == len(keys)
    for r in got.itertuples():
        assert [r.seq, r.received_at, r.lat, r.lon, r.n_arrivals] == keys[(r.user, r.device, r.tst)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_split_lines_matches_rules(spark, scale):
    root = data_root(scale)
    lines = pd.read_parquet(f"{root}/rec_lines.parquet")
    got = R.split_rec_lines(spark, root).toPandas().set_index(["path", "line_no"])
    for r in lines.itertuples():
        outcome, ts, _ = B.split_line(r.line)
        g = got.loc[(r.path, r.line_no)]
        assert g.outcome == outcome, r.line
        assert (None if pd.isna(g.received_at) else int(g.received_at)) == ts, r.line


# Hand-made payloads, one per decoding rule (made up for the test).
PAYLOADS = [
    ('{"_type":"location","lat":48.1,"lon":11,"tst":100,"acc":10,"t":"p","p":101.3,"x":1}', "location", None),
    ('{"_type":"lwt","tst":1}', "message", "lwt"),
    ('{"a":1}', "message", None),
    ('{"_type":5}', "message", None),
    ("[1]", "message", None),
    ("null", "message", None),
    ("not json", "skipped", None),
    ("", "skipped", None),
    ('{"_type":"lwt"} x', "skipped", None),
    ('{"_type":"location","lat":"1","lon":2,"tst":101}', "skipped", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":102.0}', "skipped", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":103,"tid":7}', "skipped", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":104,"bs":1.5}', "skipped", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":105,"acc":null,"t":null}', "location", None),
    ('{"_type":"location","lat":1,"tst":106}', "skipped", None),
    ('{"_type":"lwt","_type":"location","lat":1,"lon":2,"tst":107}', "location", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":9223372036854775808}', "skipped", None),
    ('{"_type":"location","lat":1e400,"lon":2,"tst":108}', "skipped", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":109,"bs":1.0}', "skipped", None),
    ('{"_type":"location","lat":1,"lon":2,"tst":110,"vel":true}', "skipped", None),
    ('{"_type":"lwt",\t"a":1}', "message", "lwt"),
    ("{'a':1}", "skipped", None),
    ('{"a":NaN}', "skipped", None),
    ('{"_type":"Location","lat":1,"lon":2,"tst":111}', "message", "Location"),
    ('{"_type":"lwt","a":"\\ud800"}', "skipped", None),
    ('{"_type":"lwt","a":"\\udc00x"}', "skipped", None),
    ('{"_type":"lwt","a":"\\ud83d\\ude00"}', "message", "lwt"),
    ('{"_type":"lwt","a":"\\\\ud800"}', "message", "lwt"),
    ('{"_type":"lwt","a":"\\ud83dx\\ude00"}', "skipped", None),
]


def test_trim_keeps_non_white_space_controls(spark):
    # made-up lines: U+001F is a control character but not white space
    df = spark.createDataFrame([("\u3000\t x \u001f\r",), ("\u00a0\u2003",)], "line string")
    from geotrack.functions.text import trim_unicode
    got = [r.t for r in df.select(trim_unicode(F.col("line")).alias("t")).collect()]
    assert got == ["x \u001f", ""]


def test_hand_made_payloads(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PAYLOADS], "text string")
    got = I.classify(df).select("text", "route", "type").collect()
    by = {r.text: (r.route, r.type) for r in got}
    for text, route, typ in PAYLOADS:
        assert by[text] == (route, typ), text
        assert B.route(text)[:2] == (route, typ), text
    row = I.classify(df).where(F.col("text") == PAYLOADS[0][0]).first()
    assert (row.lat, row.lon, row.tst, row.acc, row.trigger, row.pressure) == (48.1, 11.0, 100, 10.0, "p", 101.3)
