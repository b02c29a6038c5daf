"""Request checks and per-request answers against plain-Python statements."""

import math
import re
import tempfile

import pandas as pd
import pytest

from geotrack.plans import request_reports as R
from tests.bruteforce import haversine, rfc3339
from tests.oracle import data_root


def _bound(b):
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return None, True
    if b == "":
        return None, True
    seconds = int(b) if re.fullmatch(r"[+-]?[0-9]+", b) else rfc3339(b)
    return seconds, seconds is not None


def isnull(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _valid(r):
    f, fok = _bound(r.from_bound)
    t, tok = _bound(r.to_bound)
    if not (fok and tok):
        return False, f, t
    if not isnull(r.sort_order) and r.sort_order not in ("asc", "desc"):
        return False, f, t
    if r.kind == "bbox" and any(isnull(getattr(r, c)) for c in ("min_lat", "min_lon", "max_lat", "max_lon")):
        return False, f, t
    if r.kind == "near" and (any(isnull(getattr(r, c)) for c in ("lat", "lon", "radius_m")) or r.radius_m <= 0):
        return False, f, t
    if r.kind == "track" and (isnull(r.user) or isnull(r.device)):
        return False, f, t
    if r.kind == "export" and (r.from_bound == "" or r.to_bound == ""):
        return False, f, t
    return True, f, t


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validation_and_answers(spark, scale):
    root = data_root(scale)
    req = pd.read_parquet(f"{root}/area_requests.parquet")
    locs = pd.read_parquet(f"{root}/locations.parquet", columns=["id", "user", "device", "tst", "lat", "lon"])
    got_valid = {r.request_id: r.valid for r in R.request_validation(spark, root).collect()}
    expected_hist, expected_near = {}, {}
    for r in req.itertuples():
        ok, f, t = _valid(r)
        assert got_valid[r.request_id] == ok, r.request_id
        if not ok or r.kind not in ("history", "near"):
            continue
        m = locs
        if isinstance(r.user, str):
            m = m[m.user == r.user]
        if isinstance(r.device, str):
            m = m[m.device == r.device]
        if f is not None:
            m = m[m.tst >= f]
        if t is not None:
            m = m[m.tst <= t]
        lim = None if pd.isna(r.row_limit) else int(r.row_limit)
        if r.kind == "history":
            desc = r.sort_order == "desc"
            keys = sorted(m.itertuples(), key=lambda x: ((-x.tst if desc else x.tst), x.user.encode(), x.device.encode()))
            n = min(max(1000 if lim is None else lim, 1), 100_000)
            off = 0 if pd.isna(r.row_offset) else max(int(r.row_offset), 0)
            expected_hist[r.request_id] = [x.id for x in keys[off:off + n]]
        else:
            d = [(haversine(r.lat, r.lon, x.lat, x.lon), x) for x in m.itertuples()]
            lat_deg = r.radius_m / 111111.0
            lon_deg = r.radius_m / (111111.0 * max(math.cos(math.radians(r.lat)), 1e-6))
            d = [(dist, x) for dist, x in d if r.lat - lat_deg <= x.lat <= r.lat + lat_deg
                 and r.lon - lon_deg <= x.lon <= r.lon + lon_deg and dist <= r.radius_m]
            d.sort(key=lambda p: (p[0], p[1].tst, p[1].user.encode(), p[1].device.encode()))
            n = max(1000 if lim is None else lim, 1)
            expected_near[r.request_id] = [x.id for _, x in d[:n]]
    hist = R.history_for_requests(spark, root).toPandas().sort_values(["request_id", "pos"])
    got_hist = {k: list(g.id) for k, g in hist.groupby("request_id")}
    assert {k: v for k, v in expected_hist.items() if v} == got_hist
    near = R.near_for_requests(spark, root).toPandas().sort_values(["request_id", "pos"])
    got_near = {k: list(g.id) for k, g in near.groupby("request_id")}
    assert {k: v for k, v in expected_near.items() if v} == got_near


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_box_latest_and_device_answers(spark, scale):
    root = data_root(scale)
    req = pd.read_parquet(f"{root}/area_requests.parquet")
    locs = pd.read_parquet(f"{root}/locations.parquet", columns=["id", "user", "device", "tst", "lat", "lon"])
    latest = locs.sort_values("tst").groupby(["user", "device"]).tail(1)
    devices = locs.groupby(["user", "device"]).agg(location_count=("id", "size"), first_tst=("tst", "min"),
                                                   last_tst=("tst", "max")).reset_index()
    exp_box, exp_latest, exp_dev = {}, set(), set()
    for r in req.itertuples():
        ok, f, t = _valid(r)
        if not ok:
            continue
        if r.kind == "bbox":
            m = locs[(locs.lat >= r.min_lat) & (locs.lat <= r.max_lat) & (locs.lon >= r.min_lon) & (locs.lon <= r.max_lon)]
            if isinstance(r.user, str):
                m = m[m.user == r.user]
            if isinstance(r.device, str):
                m = m[m.device == r.device]
            if f is not None:
                m = m[m.tst >= f]
            if t is not None:
                m = m[m.tst <= t]
            desc = r.sort_order == "desc"
            keys = sorted(m.itertuples(), key=lambda x: ((-x.tst if desc else x.tst), x.user.encode(), x.device.encode()))
            n = min(max(10_000 if pd.isna(r.row_limit) else int(r.row_limit), 1), 100_000)
            if keys[:n]:
                exp_box[r.request_id] = [x.id for x in keys[:n]]
        elif r.kind == "latest":
            m = latest
            if isinstance(r.user, str):
                m = m[m.user == r.user]
            if isinstance(r.device, str):
                m = m[m.device == r.device]
            exp_latest |= {(r.request_id, x.user, x.device, x.id, x.tst) for x in m.itertuples()}
        elif r.kind == "devices":
            m = devices if not isinstance(r.user, str) else devices[devices.user == r.user]
            exp_dev |= {(r.request_id, x.user, x.device, x.location_count, x.first_tst, x.last_tst)
                        for x in m.itertuples()}
    box = R.bbox_for_requests(spark, root).toPandas().sort_values(["request_id", "pos"])
    assert {k: list(g.id) for k, g in box.groupby("request_id")} == exp_box
    got_latest = {tuple(x) for x in R.latest_for_requests(spark, root).toPandas().itertuples(index=False)}
    assert got_latest == exp_latest
    got_dev = {tuple(x) for x in R.devices_for_requests(spark, root).toPandas().itertuples(index=False)}
    assert got_dev == exp_dev


def test_track_request_documents(spark, sf001):
    import json
    req = pd.read_parquet(f"{sf001}/area_requests.parquet")
    locs = pd.read_parquet(f"{sf001}/locations.parquet", columns=["user", "device", "tst"])
    expected = {}
    for r in req.itertuples():
        ok, f, t = _valid(r)
        if not ok or r.kind != "track":
            continue
        m = locs[(locs.user == r.user) & (locs.device == r.device)]
        if f is not None:
            m = m[m.tst >= f]
        if t is not None:
            m = m[m.tst <= t]
        n = min(max(50_000 if pd.isna(r.row_limit) else int(r.row_limit), 1), 100_000)
        expected[r.request_id] = sorted(m.tst)[:n]
    got = {r.request_id: json.loads(r.doc) for r in R.tracks_for_requests(spark, sf001).collect()}
    assert set(got) == set(expected)
    for rid, stamps in expected.items():
        props = got[rid]["properties"]
        assert props["timestamps"] == stamps and props["count"] == len(stamps)
        assert props["from"] == (stamps[0] if stamps else None)


def test_export_requests(spark, sf001):
    import os
    req = pd.read_parquet(f"{sf001}/area_requests.parquet")
    locs = pd.read_parquet(f"{sf001}/locations.parquet", columns=["user", "device", "tst"])
    expected = {}
    for r in req.itertuples():
        ok, f, t = _valid(r)
        if not ok or r.kind != "export":
            continue
        m = locs
        if isinstance(r.user, str):
            m = m[m.user == r.user]
        if isinstance(r.device, str):
            m = m[m.device == r.device]
        if f is not None:
            m = m[m.tst >= f]
        if t is not None:
            m = m[m.tst <= t]
        expected[r.request_id] = len(m)
    got = {r.request_id: r.rows for r in R.export_for_requests(spark, sf001).collect()}
    assert got == expected
