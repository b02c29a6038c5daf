"""Places, meetings, thinned tracks and the store audit against plain Python."""

import json
import math
import random

import pandas as pd
import pytest

from geotrack.operators.audit import unsound_locations
from geotrack.operators.simplify import simplified_tracks
from geotrack.plans import ingest_reports, track_reports
from geotrack.schema import DECODED_FIELDS
from tests import bruteforce as B
from tests.oracle import data_root

STOPS = "user string, device string, start_tst bigint, end_tst bigint, duration_s bigint, lat double, lon double"


def _places(stops):
    found = set()
    for (user, device), own in stops.groupby(["user", "device"]):
        own = own.sort_values("start_tst").to_dict("records")
        group = list(range(len(own)))
        for i, a in enumerate(own):
            for j, b in enumerate(own[:i]):
                if group[i] != group[j] and B.haversine(a["lat"], a["lon"], b["lat"], b["lon"]) <= 100:
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = [new if g == old else g for g in group]
        for place, g in enumerate(sorted(set(group)), 1):
            rows = [s for s, h in zip(own, group) if h == g]
            found.add((user, device, place, len(rows), sum(r["duration_s"] for r in rows), rows[0]["start_tst"], max(r["end_tst"] for r in rows)))
    return found


def _meetings(stops):
    rows, found = stops.sort_values("start_tst").to_dict("records"), set()
    for i, x in enumerate(rows):
        for y in rows[i + 1:]:
            a, b = sorted((x, y), key=lambda s: (s["user"].encode(), s["device"].encode()))
            start, end = max(a["start_tst"], b["start_tst"]), min(a["end_tst"], b["end_tst"])
            if (a["user"], a["device"]) != (b["user"], b["device"]) and start <= end and B.haversine(a["lat"], a["lon"], b["lat"], b["lon"]) <= 100:
                found.add((a["user"], a["device"], a["start_tst"], b["user"], b["device"], b["start_tst"], start, end))
    return found


def _made_up_stops():
    # Made-up stops around a pole, the antimeridian and a usual town, some lasting for decades.
    rng, rows = random.Random(3), []
    for device in range(8):
        tst = rng.randint(-5000, 5000)
        for _ in range(40):
            lat, lon = rng.choice([(48.1, 11.5), (0.0, 180.0), (0.0, -180.0), (89.9999, 10.0), (89.9999, -170.0), (91.0, 5.0), (89.0, 185.0)])
            length = rng.choice([600, 4000, 200_000, 200_000, 50_000_000, 2_000_000_000])
            rows.append((f"u{device % 3}", f"d{device}", tst, tst + length, length, lat + rng.uniform(-0.002, 0.002), lon + rng.uniform(-0.002, 0.002)))
            tst += length + rng.choice([0, 1, 100_000]) + 1
    return pd.DataFrame(rows, columns=["user", "device", "start_tst", "end_tst", "duration_s", "lat", "lon"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_places_and_meetings_of_stored_tracks(spark, scale):
    root = data_root(scale)
    stops = track_reports.stops(spark, root).toPandas()
    assert {tuple(r)[:7] for r in track_reports.frequent_places(spark, root).collect()} == _places(stops)
    assert {tuple(r) for r in track_reports.shared_stops(spark, root).collect()} == _meetings(stops)


def _journeys(points):
    """{(user, device, number): (from, to, departure, arrival, distance)}, walked point by point."""
    found = {}
    for (user, device), own in points.groupby(["user", "device"]):
        own = own.sort_values("tst").to_dict("records")
        stops, start = [], 0
        for i in range(1, len(own) + 1):
            if i == len(own) or B.haversine(own[start]["lat"], own[start]["lon"], own[i]["lat"], own[i]["lon"]) > 100:
                if i - start >= 2 and own[i - 1]["tst"] - own[start]["tst"] >= 600:
                    stops.append((start, i - 1))
                start = i
        at = [tuple(sum(p[c] for p in own[a:b + 1]) / (b - a + 1) for c in ("lat", "lon")) for a, b in stops]
        place = [0] * len(stops)
        for first in range(len(stops)):
            if not place[first]:
                reached, number = [first], max(place) + 1
                while reached:
                    i = reached.pop()
                    place[i] = number
                    reached += [j for j in range(len(stops)) if not place[j] and B.haversine(*at[i], *at[j]) <= 100]
        moves = [i for i in range(1, len(stops)) if place[i] != place[i - 1]]
        for number, i in enumerate(moves, 1):
            leg = own[stops[i - 1][1]:stops[i][0] + 1]
            length = sum(B.haversine(a["lat"], a["lon"], b["lat"], b["lon"]) for a, b in zip(leg, leg[1:]))
            found[user, device, number] = (place[i - 1], place[i], leg[0]["tst"], leg[-1]["tst"], pytest.approx(length, abs=1e-6))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_logbook_of_stored_tracks(spark, scale):
    root = data_root(scale)
    points = spark.read.parquet(f"{root}/locations.parquet").select("user", "device", "tst", "lat", "lon").toPandas()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in track_reports.travel_logbook(spark, root).collect()}
    assert got == _journeys(points) and len(got) > 10


def _thinned(points, tolerance=100.0):
    def cut(a, b):
        scale = 111_111 * max(math.cos(math.radians(points[a][1])), 1e-6)
        bx, by = (points[b][2] - points[a][2]) * scale, (points[b][1] - points[a][1]) * 111_111
        best, at = tolerance, None
        for i in range(a + 1, b):
            px, py = (points[i][2] - points[a][2]) * scale, (points[i][1] - points[a][1]) * 111_111
            t = min(max((px * bx + py * by) / ((bx * bx + by * by) or 1), 0), 1)
            if (far := math.sqrt((px - t * bx) ** 2 + (py - t * by) ** 2)) > best:
                best, at = far, i
        return cut(a, at) | {at} | cut(at, b) if at else set()
    return {points[i] for i in {0, len(points) - 1} | cut(0, len(points) - 1)}


@pytest.mark.parametrize("task_points", [200_000, 40])
def test_thinned_tracks(spark, task_points):
    # Made-up tracks: a random walk, a round trip, a parked device and a single point.
    rng, lat, walk = random.Random(5), 48.0, []
    for t in range(120):
        lat += rng.uniform(-0.002, 0.003)
        walk.append((t * 7, lat, 11 + math.sin(t / 9) / 50))
    tracks = {"walk": walk, "round": [(1, 1.0, 1.0), (2, 1.5, 1.0), (3, 1.5, 1.0), (9, 1.0, 1.0)], "parked": [(t, 5.0, 5.0) for t in range(20)],
              "one": [(-4, 95.0, 200.0)], "two": [(1, 1.0, 1.0), (2, 1.0, 1.0)]}
    df = spark.createDataFrame([("u", d, *p) for d, track in tracks.items() for p in track], "user string, device string, tst bigint, lat double, lon double")
    got = [tuple(r)[1:] for r in simplified_tracks(df, max_task_points=task_points).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(d, *p) for d, track in tracks.items() for p in _thinned(track)}


def test_thinned_stored_tracks(spark):
    root = data_root("odd")
    locs = pd.read_parquet(f"{root}/locations.parquet")
    want = {(u, d, *p) for (u, d), g in locs.sort_values("tst").groupby(["user", "device"]) for p in _thinned(list(zip(g.tst, g.lat, g.lon)))}
    assert {tuple(r) for r in track_reports.simplified_tracks(spark, root).collect()} == want


def test_audit_names_the_columns_that_disagree(spark):
    body = {"_type": "location", "lat": 1, "lon": 2.5, "tst": 7, "t": "p", "acc": None, "extra": [1]}
    good = dict.fromkeys(DECODED_FIELDS) | {"lat": 1.0, "lon": 2.5, "tst": 7, "trigger": "p"}
    rows = [
        (1, "owntracks/a/b", json.dumps(body), "a", "b", good), (2, "owntracks/a/b", json.dumps(body), "a", "B", good | {"vel": 0.0, "lat": 1.1}),
        (3, "home/x", json.dumps(body) + " x", "", "home/x", good), (4, "home/x", None, "x", "home/x", good | {"lat": 9.0}),
        (5, "home/x", '{"_type": "card"}', "", "home/x", good)]
    schema = "id bigint, topic string, raw string, user string, device string, " + ", ".join(
        f"{c} {'string' if c in ('trigger', 'tid', 'conn') else 'bigint' if c in ('tst', 'bs') else 'double'}" for c in DECODED_FIELDS)
    df = spark.createDataFrame([(*r[:5], *[r[5][c] for c in DECODED_FIELDS]) for r in rows], schema)
    got = {r["id"]: (r["decodable"], r["fields"]) for r in unsound_locations(df).collect()}
    assert got == {2: (True, ["device", "lat", "vel"]), 3: (False, []), 4: (False, ["user"]), 5: (False, [])}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_audit_of_the_store(spark, scale):
    root, want = data_root(scale), {}
    locs = pd.read_parquet(f"{root}/locations.parquet")
    for row in locs.to_dict("records"):
        wrong = [c for c, v in zip(("user", "device"), B.topic_parts(row["topic"])) if row[c] != v]
        route = B.route(row["raw"]) if row["raw"] is not None else ("skipped",)
        decodable = route[0] == "location"
        if decodable:
            read = route[3]
            wrong += [c for c in DECODED_FIELDS if not (row[c] == read[c] or pd.isna(row[c]) and read[c] is None)]
        if wrong or not decodable:
            want[row["id"]] = (decodable, sorted(wrong))
    assert {r["id"]: (r["decodable"], r["fields"]) for r in ingest_reports.store_audit(spark, root).collect()} == want
