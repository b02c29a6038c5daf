"""Read the tables of a table folder (``<root>/<name>.parquet``).

Every reader selects columns by name, so Parquet column pruning and filter
pushdown reach the scan. The raw payload of stored locations is only read
by jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrack.schema import LOCATION_COLUMNS
from geotrack.session import ensure_conf


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_conf(spark)
    return spark.read.parquet(table_path(root, name))


def locations(spark: SparkSession, root: str, with_raw: bool = False) -> DataFrame:
    """Stored locations: the 19 public columns (plus ``raw`` on request)."""
    cols = LOCATION_COLUMNS + (["raw"] if with_raw else [])
    return read_table(spark, root, "locations").select(*cols)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages").select(
        "id", "topic", "user", "device", "type", "received_at", "payload")


def bus_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw message stream as a batch table (seq, topic, payload, received_at)."""
    return read_table(spark, root, "bus_messages").select(
        "seq", "topic", "payload", "received_at")


def rec_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the recorder log tree as (path, line_no, line)."""
    return read_table(spark, root, "rec_lines").select("path", "line_no", "line")


def area_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "area_requests")
