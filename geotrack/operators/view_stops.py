"""Stops and trips in what a map client shows: the rows of one answer, all devices together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from geotrack.operators.stops import STOP_MIN_DWELL_S, STOP_MIN_POINTS, STOP_RADIUS_M, TRIP_MIN_POINTS, distance_m

_SCHEMA = ("request_id bigint, kind string, nr bigint, start_tst bigint, end_tst bigint, count bigint, lat double, lon double, "
           "coords array<array<double>>")


def _walk(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["tst", "user", "device"], kind="stable")
    tst, lat, lon = (rows[c].to_numpy() for c in ("tst", "lat", "lon"))
    n, starts = len(rows), [0]
    while starts[-1] < n:  # look ahead in growing steps for the next row too far from the anchor
        anchor = at = starts[-1]
        step = 64
        while at < n:
            far = np.flatnonzero(distance_m(lat[anchor], lon[anchor], lat[at:at + step], lon[at:at + step]) > STOP_RADIUS_M)
            if len(far):
                at += int(far[0])
                break
            at, step = min(at + step, n), step * 2
        starts.append(at)
    request, out = rows["request_id"].iloc[0], []
    stops = [(a, b) for a, b in zip(starts, starts[1:]) if b - a >= STOP_MIN_POINTS and tst[b - 1] - tst[a] >= STOP_MIN_DWELL_S]
    for nr, (a, b) in enumerate(stops, 1):
        out.append((request, "stop", nr, tst[a], tst[b - 1], b - a, lat[a:b].mean(), lon[a:b].mean(), None))
    moving = np.ones(n, dtype=bool)
    for a, b in stops:
        moving[np.searchsorted(tst, tst[a]):np.searchsorted(tst, tst[b - 1], side="right")] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], moving, [False]]).astype(int)))
    trips = [(a, b) for a, b in zip(edges[::2], edges[1::2]) if b - a >= TRIP_MIN_POINTS]
    for nr, (a, b) in enumerate(trips, 1):
        out.append((request, "trip", nr, tst[a], tst[b - 1], b - a, None, None, np.stack([lon[a:b], lat[a:b]], axis=1).tolist()))
    return pd.DataFrame(out, columns=["request_id", "kind", "nr", "start_tst", "end_tst", "count", "lat", "lon", "coords"])


def view_stops(rows: DataFrame) -> DataFrame:
    """One row per stop and per trip of each request.

    ``rows`` has request_id, user, device, tst, lat and lon. A request's rows are
    walked in order of tst, user and device by one task: an answer holds 100,000
    rows at most. Trips are runs of rows whose tst lies in no stop.
    """
    return rows.groupBy("request_id").applyInPandas(_walk, _SCHEMA)
