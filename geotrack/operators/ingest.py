"""Decode and route incoming messages; split recorder log lines.

One transform serves the live stream and the log-tree backfill: payload
bytes become text, the text is read strictly as JSON, the type tag decides
the route ('location', 'message' or 'skipped'), and location objects are
decoded into typed fields. All of it is column expressions, so a batch of
messages is one narrow stage with no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrack.functions import payload as P
from geotrack.functions.text import is_valid_utf8, payload_text, trim_unicode
from geotrack.functions.time import rfc3339_seconds
from geotrack.functions.topics import topic_user_device
from geotrack.schema import DECODED_FIELDS

ROUTE_LOCATION = "location"
ROUTE_MESSAGE = "message"
ROUTE_SKIPPED = "skipped"
REASON_NOT_JSON = "not_json"
REASON_BAD_LOCATION = "bad_location"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the input arrives in
    at most half as many splits (a few small files). Other inputs are left as
    they are: a shuffle of every row would not even double their tasks."""
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if 2 * df.rdd.getNumPartitions() <= target else df


def distinct_messages(bus: DataFrame) -> DataFrame:
    """One row per ``seq``: rows repeating a seq are copies of one message.

    Planned as an aggregate, so copies collapse map-side before the shuffle
    even when one message was re-read very many times.
    """
    return bus.groupBy("seq").agg(
        F.first("topic").alias("topic"),
        F.first("payload").alias("payload"),
        F.first("received_at").alias("received_at"),
    )


def once_per_message(rows: DataFrame) -> DataFrame:
    """Drop copies of messages from ``rows``, which hold ``seq`` and whatever was derived from the message.

    Only the derived columns are shuffled, and nothing is sorted. Doubles stay out of
    the grouping key, as grouping would turn -0.0 into 0.0.
    """
    doubles = [name for name, kind in rows.dtypes if kind == "double"]
    if not doubles:
        return rows.distinct()
    keys = [c for c in rows.columns if c not in doubles]
    return rows.groupBy(*keys).agg(*[F.first(c).alias(c) for c in doubles]).select(*rows.columns)


def with_text(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add ``text`` (payload as valid UTF-8) and ``valid_utf8``."""
    p = F.col(payload_col)
    return df.withColumn("valid_utf8", is_valid_utf8(p)).withColumn("text", payload_text(p))


def with_topic_parts(df: DataFrame) -> DataFrame:
    user, device = topic_user_device(F.col("topic"))
    return df.withColumn("user", user).withColumn("device", device)


def classify(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Route each text and decode locations.

    Adds ``route``, ``type`` (tag of 'message' rows), ``reason`` (why a row is
    'skipped') and the 14 decoded fields (null unless route is 'location').
    Each text is parsed once; the field checks run once per row.
    """
    t = F.col(text_col)
    items = df.withColumn("_items", P.parse_items(t))
    parsed = items.withColumn("_json_ok", P.is_json_items(F.col("_items"), t))
    parsed = parsed.withColumn("_v", F.when(F.col("_json_ok"), F.get(F.col("_items"), 0))).drop("_items")
    v = F.col("_v")
    tagged = parsed.withColumn("_tag", P.type_tag(v))
    is_loc_tag = F.coalesce(F.col("_tag") == P.LOCATION_TAG, F.lit(False))
    accepted, _ = P.decode_location(v)
    checked = tagged.withColumn("_accepted", F.when(is_loc_tag, accepted))
    ok = F.coalesce(F.col("_accepted"), F.lit(False))
    decoded = checked.select("*", *[F.when(ok, c).alias(name)
                                    for c, name in zip(P.decode_values(v), DECODED_FIELDS)])
    route = (
        F.when(~F.col("_json_ok"), F.lit(ROUTE_SKIPPED))
        .when(is_loc_tag, F.when(ok, F.lit(ROUTE_LOCATION)).otherwise(F.lit(ROUTE_SKIPPED)))
        .otherwise(F.lit(ROUTE_MESSAGE))
    )
    reason = (
        F.when(~F.col("_json_ok"), F.lit(REASON_NOT_JSON))
        .when(is_loc_tag & ~ok, F.lit(REASON_BAD_LOCATION))
    )
    out = decoded.withColumn("route", route).withColumn("reason", reason)
    out = out.withColumn("type", F.when(F.col("route") == ROUTE_MESSAGE, F.col("_tag")))
    return out.drop("_json_ok", "_v", "_tag", "_accepted")


def classify_stream_messages(bus: DataFrame) -> DataFrame:
    """Stream rows -> classified rows with user and device; copies of a message stay."""
    return classify(with_topic_parts(with_text(bus)))


def rows_with_route(classified: DataFrame, route: str) -> DataFrame:
    """Rows of ``classified`` with the given route.

    Written as an explode of a zero- or one-element array instead of a
    filter: a filter on ``route`` would be pushed below the projections
    that parse and check the payload, and Catalyst would then evaluate that
    whole expression a second time inside the filter.
    """
    cols = classified.columns
    one = F.when(F.col("route") == F.lit(route), F.array(F.struct(*[F.col(c) for c in cols])))
    return classified.select(F.explode(one).alias("_r")).select("_r.*")


def decoded_locations(classified: DataFrame) -> DataFrame:
    return rows_with_route(classified, ROUTE_LOCATION)


def first_arrivals(locs: DataFrame, order_col: str = "seq", extra: list[str] | None = None) -> DataFrame:
    """One row per (user, device, tst): the arrival with the smallest ``order_col``.

    Adds ``n_arrivals``. An aggregate (min_by + count) rather than a window, so
    a key that arrived very many times combines map-side. With numbers alone
    in ``extra`` no row is sorted.
    """
    return locs.groupBy("user", "device", "tst").agg(
        F.min(order_col).alias(order_col), *[F.min_by(c, order_col).alias(c) for c in extra or []],
        F.count(F.lit(1)).alias("n_arrivals"))


# ---------------------------------------------------------------- log lines

LINE_BLANK = "blank"
LINE_MALFORMED = "malformed"
LINE_BAD_TIME = "bad_time"


def split_lines(lines: DataFrame) -> DataFrame:
    """Split recorder log lines ``<RFC 3339 time> TAB <label> TAB <payload>``.

    Lines are trimmed of Unicode white space first; a blank line is 'blank';
    fewer than three TAB-separated parts is 'malformed' (the third part keeps
    later TABs); a first part that is not an RFC 3339 date-time with seconds
    and offset is 'bad_time'. Otherwise the trimmed payload is classified and
    ``outcome`` is its route. ``received_at`` is the line time.
    """
    trimmed = trim_unicode(F.col("line"))
    df = spread(lines).withColumn("_trim", trimmed)
    parts = F.split(F.col("_trim"), "\t", 3)
    df = df.withColumn("_parts", parts)
    blank = F.col("_trim") == ""
    malformed = F.size(F.col("_parts")) < 3
    df = df.withColumn("_stage", F.when(blank, F.lit(LINE_BLANK)).when(malformed, F.lit(LINE_MALFORMED)))
    df = df.withColumn("received_at", F.when(F.col("_stage").isNull(), rfc3339_seconds(F.get(F.col("_parts"), 0))))
    df = df.withColumn("_stage", F.when(F.col("_stage").isNull() & F.col("received_at").isNull(),
                                        F.lit(LINE_BAD_TIME)).otherwise(F.col("_stage")))
    df = df.withColumn("payload", F.when(~blank & ~malformed, trim_unicode(F.get(F.col("_parts"), 2))))
    df = df.withColumn("_ptext", F.when(F.col("_stage").isNull(), F.col("payload")))
    df = classify(df, "_ptext")
    outcome = F.coalesce(F.col("_stage"), F.col("route"))
    return (df.withColumn("outcome", outcome)
            .withColumn("route", F.when(F.col("_stage").isNull(), F.col("route")))
            .drop("_trim", "_parts", "_stage", "_ptext"))


def log_file_parts(path: Column, root: str) -> tuple[Column, Column, Column]:
    """(selected, user, device) of a log-tree file path.

    Selected files are ``<root>/<user>/<device>/<name>.rec``: exactly two
    directory levels below the root, non-empty names, extension 'rec'
    (case-sensitive).
    """
    prefix = re.escape(root.rstrip("/")) + "/"
    pattern = "^" + prefix + r"([^/]+)/([^/]+)/([^/]+\.rec)\z"
    selected = path.rlike(pattern)
    user = F.when(selected, F.regexp_extract(path, pattern, 1))
    device = F.when(selected, F.regexp_extract(path, pattern, 2))
    return selected, user, device


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)
