"""Spatial order of the store, heat tiles and activity summaries."""

import glob
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from geotrack.operators import activity, heat_map
from geotrack.operators import store as S
from geotrack.plans import map_reports
from geotrack.sources import tables as T
from geotrack.sources.area_store import curve_position, read_by_area, write_by_area


def _row_groups(folder, box):
    """Row groups of a folder, and those whose minima and maxima touch a box."""
    groups = []
    for path in glob.glob(f"{folder}/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        names = [meta.schema.column(i).path for i in range(meta.num_columns)]
        for i in range(meta.num_row_groups):
            lat, lon = (meta.row_group(i).column(names.index(c)).statistics for c in ("lat", "lon"))
            groups.append(lat.max >= box[0] and lat.min <= box[2] and lon.max >= box[1] and lon.min <= box[3])
    return len(groups), sum(groups)


def test_small_box_skips_most_row_groups(spark, tmp_path):
    # Made-up fixes all over Europe, a third of them at one place.
    spread = (F.xxhash64(F.lit("lat"), "id") % 10**6 / 1e5, F.xxhash64(F.lit("lon"), "id") % 10**6 / 5e4)
    rows = spark.range(60_000).select(
        "id", F.lit("ana").alias("user"), F.lit("phone").alias("device"), F.col("id").alias("tst"),
        F.when(F.col("id") % 3 == 0, 50.0).otherwise(50 + spread[0]).alias("lat"),
        F.when(F.col("id") % 3 == 0, 10.0).otherwise(10 + spread[1]).alias("lon"))
    plain, by_area = str(tmp_path / "plain"), str(tmp_path / "area")
    rows.write.option("parquet.block.size", 50_000).parquet(plain)
    write_by_area(rows.repartition(8), by_area, row_group_bytes=50_000)
    box = (53.0, 15.0, 53.1, 15.1)
    total, touched = _row_groups(by_area, box)
    assert total >= 20 and touched <= total / 8
    assert len(set(_row_groups(plain, box))) == 1  # the order of arrival skips nothing
    found = [S.bbox(t.select("id", "user", "device", "tst", "lat", "lon"), *box).collect() for t in (rows, read_by_area(spark, by_area))]
    assert found[0] == found[1] and found[0]


def test_curve_takes_any_coordinate(spark):
    rows = spark.createDataFrame([(-90.0, -180.0), (90.0, 180.0), (float("inf"), float("-inf")), (None, None), (0.0, 0.0), (95.0, 400.0)],
                                 "lat double, lon double")
    got = [r[0] for r in rows.select(curve_position(F.col("lat"), F.col("lon"))).collect()]
    top = (1 << 48) - 1
    assert got[:2] == [0, top] and got[3] == 0 and got[4] == 3 << 46 and got[5] == top


def test_every_zoom_counts_all_positions(spark, sf001):
    tiles = map_reports.heat_map_tiles(spark, sf001)
    totals = {r["n"] for r in tiles.groupBy("zoom").agg(F.sum("n").alias("n")).collect()}
    assert len(totals) == 1
    assert heat_map.between(heat_map.RADIUS_PIXELS, 12) == 18.5
    assert heat_map.heat_map_tiles(T.locations(spark, sf001).limit(0)).count() == 0


def test_activity_of_periods(spark, sf001):
    got = map_reports.active_devices_by_period(spark, sf001).toPandas()
    rows = T.locations(spark, sf001).select("user", "device", (F.floor(F.col("tst") / 86400)).alias("day")).toPandas()
    days = sorted(rows.day.unique())
    assert len(got) == 3 * len(days)
    off = []
    for r in got.itertuples():
        day = (r.tst_date - date(1970, 1, 1)).days
        part = rows[(rows.day > day - r.days) & (rows.day <= day)]
        assert r.location_count == len(part)
        off += [abs(r.user_count / part.user.nunique() - 1), abs(r.device_count / len(part[["user", "device"]].drop_duplicates()) - 1)]
    assert max(off) <= 0.06 and sum(o <= 0.02 for o in off) >= 0.95 * len(off)


def test_many_users_merge_within_two_percent(spark):
    users = spark.range(100_000).select(F.concat(F.lit("u"), F.col("id") % 60_000).alias("user"), F.lit("d").alias("device"),
                                        (F.col("id") % 20 * 86_400).alias("tst"))
    half = [activity.daily_summaries(users.where(f"tst % 172800 = {i * 86400}")) for i in (0, 1)]
    last = activity.active_by_period(half[0].unionByName(half[1])).where("days = 30").orderBy(F.desc("tst_date")).first()
    assert last["location_count"] == 100_000 and abs(last["user_count"] / 60_000 - 1) < 0.02
