"""Plain-Python statements of the ingest rules, used as independent checks.

Written from the rules alone (Python's json module with strict hooks), not
from the Spark code, so agreement means both read the rules the same way.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

_I64 = (-(2 ** 63), 2 ** 63 - 1)
_MAX_DOUBLE = 1.7976931348623157e308


class NotJson(Exception):
    pass


def _const(name):
    raise NotJson(name)


def _float(s):
    v = float(s)
    if math.isinf(v):
        raise NotJson(s)
    return v


def _int(s):
    v = int(s)
    if abs(v) > _MAX_DOUBLE:
        raise NotJson(s)
    return v


def _has_surrogate(v) -> bool:
    if isinstance(v, str):
        return any(0xD800 <= ord(c) <= 0xDFFF for c in v)
    if isinstance(v, list):
        return any(_has_surrogate(x) for x in v)
    if isinstance(v, dict):
        return any(_has_surrogate(k) or _has_surrogate(x) for k, x in v.items())
    return False


def _pairs(items):
    # keys are checked too; the last of repeated keys wins, as in a dict
    for k, _ in items:
        if _has_surrogate(k):
            raise NotJson(k)
    return dict(items)


def load(text: str):
    """(ok, value): the whole text must be one JSON value."""
    if text is None:
        return False, None
    try:
        v = json.loads(text, parse_constant=_const, parse_float=_float, parse_int=_int, object_pairs_hook=_pairs)
    except (ValueError, NotJson, RecursionError):
        return False, None
    if _has_surrogate(v):
        return False, None
    return True, v


FIELDS = [("lat", "lat", "number", True), ("lon", "lon", "number", True), ("tst", "tst", "integer", True),
          ("acc", "acc", "number", False), ("alt", "alt", "number", False), ("vel", "vel", "number", False),
          ("cog", "cog", "number", False), ("batt", "batt", "number", False), ("bs", "bs", "integer", False),
          ("t", "trigger", "string", False), ("tid", "tid", "string", False), ("conn", "conn", "string", False),
          ("vac", "vac", "number", False), ("p", "pressure", "number", False)]


def decode(obj: dict):
    """Typed fields of a location object, or None when any field is wrong."""
    out = {}
    for key, name, kind, required in FIELDS:
        v = obj.get(key)
        if v is None:
            if required:
                return None
            out[name] = None
            continue
        if isinstance(v, bool):
            return None
        if kind == "number":
            if not isinstance(v, (int, float)):
                return None
            out[name] = float(v)
        elif kind == "integer":
            if not isinstance(v, int) or not (_I64[0] <= v <= _I64[1]):
                return None
            out[name] = v
        else:
            if not isinstance(v, str):
                return None
            out[name] = v
    return out


def route(text: str):
    """(route, type, reason, fields)."""
    ok, v = load(text)
    if not ok:
        return "skipped", None, "not_json", None
    tag = v.get("_type") if isinstance(v, dict) else None
    tag = tag if isinstance(tag, str) else None
    if tag == "location":
        fields = decode(v)
        if fields is None:
            return "skipped", None, "bad_location", None
        return "location", None, None, fields
    return "message", tag, None, None


def topic_parts(topic: str):
    parts = topic.split("/")
    if len(parts) >= 3 and parts[0].lower() == "owntracks" and parts[0].isascii():
        return parts[1], parts[2]
    return "", topic


_RFC = re.compile(r"^(\d{4}-\d{2}-\d{2})[Tt ](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")


def rfc3339(s: str):
    m = _RFC.match(s)
    if not m:
        return None
    zone = "+00:00" if m.group(4) in "Zz" else m.group(4)
    if int(zone[1:3]) > 23 or int(zone[4:6]) > 59:
        return None
    try:
        return int(datetime.fromisoformat(f"{m.group(1)}T{m.group(2)}{zone}").timestamp())
    except ValueError:
        return None


# Characters with the Unicode White_Space property (what the trim rule removes).
WHITE_SPACE = "".join(chr(c) for c in [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
                                        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def split_line(line: str):
    """(outcome, received_at, payload) of one log line."""
    t = line.strip(WHITE_SPACE)
    if t == "":
        return "blank", None, None
    parts = t.split("\t", 2)
    if len(parts) < 3:
        return "malformed", None, None
    payload = parts[2].strip(WHITE_SPACE)
    ts = rfc3339(parts[0])
    if ts is None:
        return "bad_time", None, payload
    return route(payload)[0], ts, payload


def haversine(lat1, lon1, lat2, lon2):
    r = math.pi / 180.0
    dlat = (lat2 - lat1) * r
    dlon = (lon2 - lon1) * r
    a = math.sin(dlat / 2) ** 2 + math.cos(lat1 * r) * math.cos(lat2 * r) * math.sin(dlon / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(a))


def walk_clusters(points):
    """points: list of (tst, lat, lon) of one device; returns cluster per point (1-based)."""
    out = []
    cluster = 0
    anchor = None
    for tst, lat, lon in sorted(points):
        if anchor is None or haversine(anchor[0], anchor[1], lat, lon) > 100.0:
            cluster += 1
            anchor = (lat, lon)
        out.append((tst, cluster))
    return out


def stops_and_trips(points):
    """Stops (start, end, count) and trips (start, end, count) of one device."""
    clusters = walk_clusters(points)
    by = {}
    for tst, c in clusters:
        by.setdefault(c, []).append(tst)
    stop_ids = {c for c, ts in by.items() if len(ts) >= 2 and max(ts) - min(ts) >= 600}
    stops = sorted((min(by[c]), max(by[c]), len(by[c])) for c in stop_ids)
    trips, run = [], []
    for tst, c in clusters:
        if c in stop_ids:
            if len(run) >= 2:
                trips.append((run[0], run[-1], len(run)))
            run = []
        else:
            run.append(tst)
    if len(run) >= 2:
        trips.append((run[0], run[-1], len(run)))
    return stops, trips
