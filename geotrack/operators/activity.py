"""Active users and devices of any run of days, from one small summary per day.

A summary holds the day's number of locations and two sketches, of its users and
of its devices. Sketches of several days merge into that of the whole period, so
someone seen on many days counts once and locations are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.functions.time import utc_date

SKETCH_BITS = 14  # 2 ** 14 registers: a standard error of 0.8 %


def daily_summaries(locs: DataFrame) -> DataFrame:
    """One row per UTC date of the fixes: tst_date, location_count, users and devices (sketches)."""
    # Sketches leave out empty texts, so they get hashes.
    dated = locs.select(utc_date(F.col("tst")).alias("tst_date"), F.xxhash64("user").alias("user"), F.xxhash64("user", "device").alias("pair"))
    return dated.where("tst_date is not null").groupBy("tst_date").agg(
        F.count(F.lit(1)).alias("location_count"), F.hll_sketch_agg("user", SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("pair", SKETCH_BITS).alias("devices"))


def active_by_period(summaries: DataFrame, periods: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Locations (exact), users and devices (estimates) of the days up to each summarised date.

    Returns one row per date and length of period in days. Several summaries of a
    date, as from late arrivals added later, count together.
    """
    days = F.explode(F.array(*(F.lit(p).cast("bigint") for p in periods))).alias("days")
    dates = summaries.select(F.col("tst_date").alias("date")).distinct()
    # Every summary goes to the dates whose period holds its day.
    sent = (summaries.select("*", days).withColumn("ahead", F.explode(F.sequence(F.lit(0), (F.col("days") - 1).cast("int"))))
            .withColumn("date", F.date_add("tst_date", F.col("ahead"))).drop("tst_date", "ahead"))
    return (sent.join(dates, "date").groupBy(F.col("date").alias("tst_date"), "days").agg(
        F.sum("location_count").alias("location_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("user_count"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("device_count")))
