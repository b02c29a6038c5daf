"""Time bounds, RFC 3339 parsing, local wall clocks and dwell labels.

Times are whole unix seconds (UTC). Query bounds arrive either as integer
seconds or as RFC 3339 text; map clients express ranges in local wall-clock
minutes of the asker's time zone.
"""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Whole texts (matched to their very end). RFC 3339 date-time: date, 'T' (or 't' /
# space), time with seconds up to 60, optional fraction, and 'Z' or a +-hh:mm
# offset (hours up to 23).
RFC3339_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"([Zz]|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
)
INTEGER_PATTERN = r"[+-]?[0-9]+"
_RFC3339_RE = re.compile(RFC3339_PATTERN)
_INTEGER_RE = re.compile(INTEGER_PATTERN)
_I64_MIN, _I64_MAX = -(2 ** 63), 2 ** 63 - 1

# Relative presets of the map client, in hours back from now.
PRESET_HOURS = {"24h": 24, "7d": 7 * 24, "30d": 30 * 24}
PRESETS = ("today", "24h", "7d", "30d", "all")


def rfc3339_seconds(s: Column) -> Column:
    """Unix seconds of an RFC 3339 date-time text, null when it is not one.

    The fraction never changes the whole second (offsets are whole minutes,
    seconds are floored), so it is dropped before parsing. The local time is read
    as UTC and the offset subtracted, as offsets go up to 23:59. A leap second
    (:60) counts as the second before it.
    """
    ok = s.rlike(rf"^{RFC3339_PATTERN}\z")
    date = F.substring(s, 1, 10)
    clock = F.regexp_replace(F.substring(s, 12, 8), ":60$", ":59")
    local = F.unix_seconds(F.try_to_timestamp(F.concat(date, F.lit("T"), clock, F.lit("+00:00")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    offset = F.regexp_extract(s, r"([+-][0-9]{2}:[0-9]{2})$", 1)
    minutes = F.coalesce(F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int"), F.lit(0))
    return F.when(ok, local - F.when(offset.startswith("-"), -minutes).otherwise(minutes) * 60)


def bound_seconds(s: Column) -> tuple[Column, Column]:
    """(seconds, ok) of a query bound: null or '' = no bound (ok);
    a signed 64-bit integer text; else RFC 3339; anything else rejected."""
    empty = s.isNull() | (s == "")
    as_int = F.when(s.rlike(rf"^{INTEGER_PATTERN}\z"), s.try_cast("bigint"))
    value = F.when(empty, F.lit(None).cast("bigint")).otherwise(F.coalesce(as_int, rfc3339_seconds(s)))
    ok = empty | value.isNotNull()
    return value, ok


def parse_bound(text: str | int | None) -> int | None:
    """Driver-side twin of ``bound_seconds`` for literal arguments.

    Raises ValueError for text that is neither form.
    """
    if text is None or text == "":
        return None
    if isinstance(text, int):
        return text
    if _INTEGER_RE.fullmatch(text):
        v = int(text)
        if _I64_MIN <= v <= _I64_MAX:
            return v
    if _RFC3339_RE.fullmatch(text):
        norm = text[:10] + "T" + text[11:17] + text[17:19].replace("60", "59") + ("+00:00" if text[-1] in "Zz" else text[-6:])
        return int(datetime.fromisoformat(norm).timestamp())
    raise ValueError(f"not a timestamp: {text!r}")


def local_to_utc_seconds(local_ts: Column, zone) -> Column:
    """Unix seconds of a local wall-clock time read in a time zone.

    A time skipped by a daylight-saving jump moves forward by the jump; an
    ambiguous time (clocks set back) reads as the earlier instant.
    """
    z = zone if isinstance(zone, Column) else F.lit(zone)
    return F.unix_seconds(F.to_utc_timestamp(local_ts, z))


_ZONE_OFFSET = r"^(?:[+-][0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2})?)?|Z|UTC)$"
_zone_ids: list[str] = []


def known_zone(zone: Column) -> Column:
    """Whether the zone name is one the JVM resolves (region ids, short ids,
    or a fixed offset); unknown names would fail the whole job."""
    if not _zone_ids:
        jvm = SparkSession.getActiveSession().sparkContext._jvm
        ids = set(jvm.java.time.ZoneId.getAvailableZoneIds())
        ids |= set(jvm.java.time.ZoneId.SHORT_IDS.keySet())
        _zone_ids.extend(sorted(ids))
    return zone.isin(*_zone_ids) | zone.rlike(_ZONE_OFFSET)


def preset_bounds(preset: Column, now: Column, zone: Column) -> tuple[Column, Column]:
    """(from, to) unix seconds of a map-client preset at instant ``now``.

    'all' has no bounds; 'today' starts at local midnight; '24h', '7d', '30d'
    start that many hours before now. Both ends are local wall clocks cut
    down to whole minutes and read back in the zone. An unknown zone gives
    no bounds instead of failing the job.
    """
    zone = F.when(known_zone(zone), zone)
    local_now = F.from_utc_timestamp(now, zone)
    to_local = F.date_trunc("minute", local_now)
    start = F.lit(None).cast("timestamp")
    for name, hours in PRESET_HOURS.items():
        start = F.when(preset == name, F.date_trunc(
            "minute", F.from_utc_timestamp(now - F.make_interval(hours=F.lit(hours)), zone))).otherwise(start)
    start = F.when(preset == "today", F.date_trunc("day", local_now)).otherwise(start)
    known = preset.isin(*PRESETS) & (preset != "all")
    from_s = F.when(known, local_to_utc_seconds(start, zone))
    to_s = F.when(known, local_to_utc_seconds(to_local, zone))
    return from_s, to_s


def dwell_label(s: Column) -> Column:
    """Dwell time as the stop report prints it: '45s', '12m', '3h 5m', '2d 4h'.

    Minutes and hours round halves up, so '60m', '1h 60m' and '1d 24h' occur.
    """
    def half_up(x: Column) -> Column:
        return F.floor(x + 0.5).cast("bigint")

    minutes = half_up(s / 60.0)
    h = F.floor(s / 3600).cast("bigint")
    m = half_up((s % 3600) / 60.0)
    d = F.floor(s / 86400).cast("bigint")
    dh = half_up((s % 86400) / 3600.0)
    return (
        F.when(s < 60, F.concat(s.cast("string"), F.lit("s")))
        .when(s < 3600, F.concat(minutes.cast("string"), F.lit("m")))
        .when(s < 86400, F.when(m > 0, F.format_string("%dh %dm", h, m)).otherwise(F.format_string("%dh", h)))
        .otherwise(F.when(dh > 0, F.format_string("%dd %dh", d, dh)).otherwise(F.format_string("%dd", d)))
    )


# Unix seconds of 0001-01-01T00:00:00Z and +262142-12-31T23:59:59Z: the
# instants a track document prints as calendar times.
PRINTABLE_TST = (-62_135_596_800, 8_210_266_876_799)


def utc_date(tst: Column) -> Column:
    """UTC calendar date of unix seconds (no session time zone involved);
    null for values beyond the date range instead of an overflow error."""
    return F.date_from_unix_date(F.floor(tst / 86400).try_cast("int"))


def utc_time_text(tst: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' of unix seconds; null outside ``PRINTABLE_TST``."""
    ok = tst.between(PRINTABLE_TST[0], PRINTABLE_TST[1])
    return F.when(ok, F.date_format(F.timestamp_seconds(F.when(ok, tst)), "yyyy-MM-dd'T'HH:mm:ss'Z'"))


# Fix times outside the years 1970 to 2200 share one day number before and one after.
FIRST_DAY, LAST_DAY = -1, 84_006


def day_number(tst: Column) -> Column:
    """UTC days since 1970 of unix seconds, from ``FIRST_DAY`` to ``LAST_DAY`` (null stays null)."""
    day = F.greatest(F.least(F.floor(tst / 86400), F.lit(LAST_DAY)), F.lit(FIRST_DAY))
    return F.when(tst.isNotNull(), day).cast("bigint")
