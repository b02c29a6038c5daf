"""Where devices were at given moments: at every full hour, or when a message came."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrack.operators.sequence import previous_values

HOUR_S = 3_600
# Longest silence that is bridged by a straight line.
MAX_GAP_S = 2 * HOUR_S
# Time span in which a device's positions and messages meet in one task.
_SPAN_S = 86_400
_KEYS = ["user", "device"]


def hourly_positions(locs: DataFrame) -> DataFrame:
    """Position of every device at every full UTC hour: (user, device, hour_tst, lat, lon, gap_s).

    Between two stored positions at most MAX_GAP_S apart, the device is taken to move
    evenly along a straight line in degrees; ``gap_s`` is the time between them. A
    position stored at the full hour itself is taken as it is, with a gap of 0.
    Longer silences give no rows.
    """
    steps = previous_values(locs.select(*_KEYS, "tst", "lat", "lon"), _KEYS, "tst", ["tst", "lat", "lon"])
    # No more than two full hours lie after one position and up to the next. Times at the ends of the number range overflow to null.
    latest = F.expr(f"try_subtract(tst, pmod(tst, {HOUR_S}L))")
    steps = steps.withColumn("gap_s", F.expr("try_subtract(tst, prev_tst)")).withColumn("latest", latest)
    hours = steps.withColumn("hour_tst", F.explode(F.array("latest", F.expr(f"try_subtract(latest, {HOUR_S}L)"))))
    exact = F.col("hour_tst") == F.col("tst")
    hours = hours.where(exact | ((F.col("hour_tst") > F.col("prev_tst")) & (F.col("gap_s") <= MAX_GAP_S)))

    def at_hour(name: str):
        before = F.col(f"prev_{name}")
        between = before + (F.col(name) - before) * (F.col("hour_tst") - F.col("prev_tst")) / F.col("gap_s")
        return F.when(exact, F.col(name)).otherwise(between).alias(name)

    return hours.select(*_KEYS, "hour_tst", at_hour("lat"), at_hour("lon"), F.when(exact, F.lit(0).cast("bigint")).otherwise(F.col("gap_s")).alias("gap_s"))


def message_positions(messages: DataFrame, locs: DataFrame) -> DataFrame:
    """The last position of its device up to the arrival of each message: (id, location_id, tst, lat, lon, age_s).

    One row per message. The position may be of any age, and its columns are null if
    there is none. Positions and messages are lined up per device and day, and
    each day hands its last position on to later ones, so a busy device is spread
    over many tasks.
    """
    place = F.struct(F.col("id").alias("location_id"), "tst", "lat", "lon")
    none = F.lit(None).cast("bigint")
    rows = (locs.select(*_KEYS, F.col("tst").alias("at"), place.alias("place"), none.alias("id"), F.lit(False).alias("is_message"))
            .unionByName(messages.select(*_KEYS, F.col("received_at").alias("at"), "id", F.lit(True).alias("is_message")), allowMissingColumns=True)
            .withColumn("span", F.expr(f"at div {_SPAN_S}L - int(at % {_SPAN_S}L < 0)")))
    # A position of the same second counts, so positions go first.
    so_far = Window.partitionBy(*_KEYS, "span").orderBy("at", "is_message").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("here", F.last("place", ignorenulls=True).over(so_far)).where("is_message")
    earlier = Window.partitionBy(*_KEYS).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy(*_KEYS, "span").agg(F.max_by("place", F.col("place.tst")).alias("last"))
             .select(*_KEYS, "span", F.last("last", ignorenulls=True).over(earlier).alias("before")))
    found = placed.join(spans, [*_KEYS, "span"]).withColumn("p", F.coalesce("here", "before"))
    return found.select("id", "p.*", (F.col("at") - F.col("p.tst")).alias("age_s"))
