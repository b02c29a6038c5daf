"""Fixed schemas of the stores and inputs. Never inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 19 public columns of a stored location, in their published order.
LOCATION_COLUMNS = [
    "id", "topic", "user", "device", "tst", "received_at", "lat", "lon",
    "acc", "alt", "vel", "cog", "batt", "bs", "trigger", "tid", "conn",
    "vac", "pressure",
]

# The 14 fields decoded from a location payload (JSON key -> column).
DECODED_FIELDS = [
    "lat", "lon", "tst", "acc", "alt", "vel", "cog", "batt", "bs",
    "trigger", "tid", "conn", "vac", "pressure",
]

LOCATION_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("topic", StringType(), False),
    StructField("user", StringType(), False),
    StructField("device", StringType(), False),
    StructField("tst", LongType(), False),
    StructField("received_at", LongType(), False),
    StructField("lat", DoubleType(), False),
    StructField("lon", DoubleType(), False),
    StructField("acc", DoubleType(), True),
    StructField("alt", DoubleType(), True),
    StructField("vel", DoubleType(), True),
    StructField("cog", DoubleType(), True),
    StructField("batt", DoubleType(), True),
    StructField("bs", LongType(), True),
    StructField("trigger", StringType(), True),
    StructField("tid", StringType(), True),
    StructField("conn", StringType(), True),
    StructField("vac", DoubleType(), True),
    StructField("pressure", DoubleType(), True),
    StructField("raw", StringType(), False),
])

MESSAGE_SCHEMA = StructType([
    StructField("id", LongType(), False),
    StructField("topic", StringType(), False),
    StructField("user", StringType(), False),
    StructField("device", StringType(), False),
    StructField("type", StringType(), True),
    StructField("received_at", LongType(), False),
    StructField("payload", StringType(), False),
])

BUS_MESSAGE_SCHEMA = StructType([
    StructField("seq", LongType(), False),
    StructField("topic", StringType(), False),
    StructField("payload", BinaryType(), False),
    StructField("received_at", LongType(), False),
])
