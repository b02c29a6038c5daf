"""Physical plans: filters reach the Parquet scan, few shuffles, no Python in
relational reports."""

from pyspark.sql import functions as F

from geotrack.operators.ingest import spread
from geotrack.plans import ingest_reports, request_reports, store_reports, track_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_box_and_time_filters_are_pushed(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = _plan(store_reports.bbox_search(spark, sf001))
    assert "PushedFilters: [" in plan and "GreaterThanOrEqual(lat" in plan and "LessThanOrEqual(lon" in plan
    plan = _plan(store_reports.history_day_window(spark, sf001))
    assert "GreaterThanOrEqual(tst,1772323200)" in plan and "LessThanOrEqual(tst,1772409600)" in plan
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(store_reports.density_grid(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<lat:double,lon:double>" in scan
    plan = _plan(store_reports.scan_locations(spark, sf001))
    assert "raw" not in [line for line in plan.splitlines() if "ReadSchema" in line][0].split("ReadSchema")[1]


def test_latest_sorts_no_stored_rows(spark, sf001):
    plan = _plan(store_reports.latest_per_device(spark, sf001))
    assert "partial_max(tst" in plan
    assert "SortAggregate" not in plan and "SortMergeJoin" not in plan


def test_python_only_in_stop_walk(spark, sf001):
    for df in (ingest_reports.route_payloads(spark, sf001), track_reports.tracks_gpx(spark, sf001),
               store_reports.near_search(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_time_bounds_prune_date_partitions(spark, sf001):
    from geotrack.operators.store import LocationFilter, history
    from geotrack.plans import export_jobs
    from pyspark.sql import functions as F
    export_jobs.store_by_date_partitions(spark, sf001).collect()
    # the rewritten store is the newest by-date folder under the checkpoint root
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = sorted((st.getModificationTime(), st.getPath().toString()) for st in fs.listStatus(root)
                     if "by-date" in st.getPath().getName())
    table = spark.read.parquet(folders[-1][1])
    flt = LocationFilter(from_tst=1772323200, to_tst=1772409600)
    df = history(table, flt, limit=100_000)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(tst_date" in plan and "tst_date#" in plan
    plain = history(spark.read.parquet(f"{sf001}/locations.parquet"), flt, limit=100_000)
    assert sorted(r.id for r in df.collect()) == sorted(r.id for r in plain.collect())
    assert table.where(F.col("tst_date").isNull()).count() == 0


def test_approximate_stats_within_two_percent(spark):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    exact = store_reports.store_stats(spark, root).first()
    approx = store_reports.approx_store_stats(spark, root).first()
    for c in ("total_locations", "total_messages", "oldest_tst", "newest_tst"):
        assert approx[c] == exact[c]
    for c in ("user_count", "device_count"):
        assert abs(approx[c] - exact[c]) <= 0.02 * exact[c] and approx[c] >= 0


def test_stored_bytes_equal_file_sizes(spark, sf001):
    import os
    got = store_reports.store_size_bytes(spark, sf001).first().db_size_bytes
    want = sum(os.path.getsize(os.path.join(sf001, f"{t}.parquet")) for t in ("locations", "messages"))
    assert got == want


def test_requests_meet_rows_through_equalities(spark, sf001):
    for report in (request_reports.history_for_requests, request_reports.bbox_for_requests, request_reports.near_for_requests):
        plan = _plan(report(spark, sf001))
        assert "HashJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


def test_messages_are_told_apart_without_sorting(spark, sf001):
    for report in (ingest_reports.route_payloads, ingest_reports.dedup_first_arrival, ingest_reports.decode_locations_strict):
        assert "SortAggregate" not in _plan(report(spark, sf001))


def test_only_scans_with_few_splits_are_spread(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in _plan(spread(spark.range(0, 10, 1, cores - 1)))
    assert spread(spark.range(0, 10, 1, 1)).rdd.getNumPartitions() == cores
