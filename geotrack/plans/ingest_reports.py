"""Reports on incoming data: the message stream and the recorder log tree.

They expose each step of the ingest transform on its own (payload text,
topic parsing, subscription matching, routing, strict decoding, first
arrival per key, log-line splitting, log-file selection) over the whole
input, as one batch job each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.functions.text import is_valid_utf8, payload_text
from geotrack.functions.topics import matches_filter, topic_user_device
from geotrack.operators import audit
from geotrack.operators import ingest as I
from geotrack.schema import DECODED_FIELDS
from geotrack.sources import tables as T

# Subscription filters of the recorder: everything under the prefix (the
# default), device topics, and device event topics.
FILTER_ALL = "owntracks/#"
FILTER_DEVICE = "owntracks/+/+"
FILTER_EVENT = "owntracks/+/+/event"
# Root of the log tree as the rec_lines paths name it.
LOG_ROOT = "store/rec"


def payload_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every message's payload as text (invalid UTF-8 replaced), with a validity flag."""
    msgs = I.distinct_messages(T.bus_messages(spark, root))
    return msgs.select("seq", payload_text(F.col("payload")).alias("text"),
                       is_valid_utf8(F.col("payload")).alias("valid_utf8"))


def parse_topics(spark: SparkSession, root: str) -> DataFrame:
    """User and device of every distinct topic; ('', topic) outside the layout."""
    topics = T.bus_messages(spark, root).select("topic").distinct()
    user, device = topic_user_device(F.col("topic"))
    return topics.select("topic", user.alias("user"), device.alias("device"))


PARSE_TOPICS_SQL = """
select topic,
  case when len(string_split(topic, '/')) >= 3 and lower(string_split(topic, '/')[1]) = 'owntracks'
       then string_split(topic, '/')[2] else '' end as "user",
  case when len(string_split(topic, '/')) >= 3 and lower(string_split(topic, '/')[1]) = 'owntracks'
       then string_split(topic, '/')[3] else topic end as device
from (select distinct topic from bus_messages)
"""


def topic_filter_match(spark: SparkSession, root: str) -> DataFrame:
    """For every distinct topic, whether it matches each recorder subscription filter."""
    topics = T.bus_messages(spark, root).select("topic").distinct()
    t = F.col("topic")
    return topics.select("topic", matches_filter(t, FILTER_ALL).alias("matches_all"),
                         matches_filter(t, FILTER_DEVICE).alias("matches_device"),
                         matches_filter(t, FILTER_EVENT).alias("matches_event"))


TOPIC_FILTER_MATCH_SQL = """
select topic,
  topic = 'owntracks' or starts_with(topic, 'owntracks/') as matches_all,
  len(string_split(topic, '/')) = 3 and string_split(topic, '/')[1] = 'owntracks' as matches_device,
  len(string_split(topic, '/')) = 4 and string_split(topic, '/')[1] = 'owntracks'
      and string_split(topic, '/')[4] = 'event' as matches_event
from (select distinct topic from bus_messages)
"""


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return I.classify_stream_messages(I.spread(T.bus_messages(spark, root)))


def route_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Route of every message: 'location', 'message' (with its type tag) or 'skipped'."""
    return I.once_per_message(_classified(spark, root).select("seq", "route", "type"))


def decode_locations_strict(spark: SparkSession, root: str) -> DataFrame:
    """The typed fields of every location message that decodes strictly."""
    return I.once_per_message(I.decoded_locations(_classified(spark, root)).select("seq", *DECODED_FIELDS))


def dedup_first_arrival(spark: SparkSession, root: str) -> DataFrame:
    """One decoded stream location per (user, device, tst): the smallest seq,
    with the number of distinct arrivals of that key."""
    locs = I.once_per_message(I.decoded_locations(_classified(spark, root)).select(
        "user", "device", "tst", "seq", "received_at", "lat", "lon"))
    return I.first_arrivals(locs, "seq", ["received_at", "lat", "lon"]).select(
        "user", "device", "tst", "seq", "received_at", "lat", "lon", "n_arrivals")


def stream_duplicates_of_store(spark: SparkSession, root: str) -> DataFrame:
    """Stream keys already stored: stored id, first seq, and whether the first
    arrival's position equals the stored one."""
    first = dedup_first_arrival(spark, root)
    stored = T.locations(spark, root).select(
        "user", "device", "tst", F.col("id").alias("stored_id"),
        F.col("lat").alias("_slat"), F.col("lon").alias("_slon"))
    joined = first.join(stored, on=["user", "device", "tst"], how="inner")
    same = (F.col("lat") == F.col("_slat")) & (F.col("lon") == F.col("_slon"))
    return joined.select("user", "device", "tst", "stored_id", F.col("seq").alias("first_seq"),
                         same.alias("same_position"))


def store_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored locations whose columns disagree with the message body kept with them."""
    return audit.unsound_locations(T.locations(spark, root, with_raw=True))


def split_rec_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every log line's outcome ('blank', 'malformed', 'bad_time', or its route),
    arrival time and trimmed payload."""
    return I.split_lines(T.rec_lines(spark, root)).select(
        "path", "line_no", "outcome", "received_at", "payload")


def log_tree_files(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct path: selected by the backfill or not, its user and device,
    and its number of lines."""
    lines = T.rec_lines(spark, root)
    per_path = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n_lines"))
    selected, user, device = I.log_file_parts(F.col("path"), LOG_ROOT)
    return per_path.select("path", selected.alias("selected"), user.alias("user"),
                           device.alias("device"), "n_lines")


LOG_TREE_FILES_SQL = """
select path,
  regexp_matches(path, '^store/rec/[^/]+/[^/]+/[^/]+\\.rec$') as selected,
  case when regexp_matches(path, '^store/rec/[^/]+/[^/]+/[^/]+\\.rec$') then string_split(path, '/')[3] end as "user",
  case when regexp_matches(path, '^store/rec/[^/]+/[^/]+/[^/]+\\.rec$') then string_split(path, '/')[4] end as device,
  count(*) as n_lines
from rec_lines group by path
"""
