"""Check stored locations against the message body kept with them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.functions.topics import topic_user_device
from geotrack.operators.ingest import ROUTE_LOCATION, classify, spread
from geotrack.schema import DECODED_FIELDS


def unsound_locations(locs: DataFrame) -> DataFrame:
    """Stored locations that differ from what the recorder takes from their message.

    Returns id, decodable (whether ``raw`` is a location that decodes strictly) and
    fields (names of the columns that disagree, ascending). User and device are
    compared with the topic, the decoded columns only where ``raw`` is decodable.
    """
    user, device = topic_user_device(F.col("topic"))
    stored = spread(locs.select("id", "topic", "raw", *[F.col(c).alias(f"stored_{c}") for c in ("user", "device", *DECODED_FIELDS)]))
    read = (classify(stored, "raw").withColumn("decodable", F.col("route") == ROUTE_LOCATION)
            .withColumn("user", user).withColumn("device", device))

    def differs(name: str):
        return ~F.col(f"stored_{name}").eqNullSafe(F.col(name))

    wrong = [F.when(differs(c), F.lit(c)) for c in ("user", "device")]
    wrong += [F.when(F.col("decodable") & differs(c), F.lit(c)) for c in DECODED_FIELDS]
    checked = read.select("id", "decodable", F.array_sort(F.array_compact(F.array(*wrong))).alias("fields"))
    # An explode instead of a filter, which would be pushed down and parse every body twice.
    unsound = ~F.col("decodable") | (F.size("fields") > 0)
    return checked.select(F.explode(F.when(unsound, F.array(F.struct("id", "decodable", "fields")))).alias("r")).select("r.*")
