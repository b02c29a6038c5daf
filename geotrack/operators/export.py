"""Parquet export of stored locations and the date-partitioned store rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from geotrack.functions.time import utc_date
from geotrack.operators.store import LocationFilter
from geotrack.schema import LOCATION_COLUMNS

EXPORT_ORDER = ["user", "device", "tst"]


def export_parquet(locs: DataFrame, out_path: str, flt: LocationFilter = LocationFilter(),
                   max_records_per_file: int = 0) -> int:
    """Write the filtered rows (19 columns, no raw) ZSTD-compressed, ordered by
    user, device, tst, and return the row count.

    Range partitioning on the order keys gives balanced tasks even when one
    device holds many rows; each task sorts its range and writes its own
    files, so the files, read in name order, follow the order. The count is
    observed during the write, without a second pass.
    """
    rows = flt.apply(locs).select(*LOCATION_COLUMNS)
    obs = Observation("export")
    ordered = (rows.repartitionByRange(*EXPORT_ORDER).sortWithinPartitions(*EXPORT_ORDER)
               .observe(obs, F.count(F.lit(1)).alias("rows")))
    writer = ordered.write.mode("errorifexists").option("compression", "zstd")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(out_path)
    return int(obs.get["rows"])


def rewrite_by_date(locs_with_raw: DataFrame, out_path: str) -> DataFrame:
    """Write every stored row (20 columns) under its UTC date ``tst_date``.

    Rows are range-partitioned by (tst_date, user, device, tst), so a busy
    date is split over several tasks and each date's files are sorted by the
    key, which lets later key lookups skip row groups.
    """
    out = locs_with_raw.withColumn("tst_date", utc_date(F.col("tst")))
    (out.repartitionByRange("tst_date", "user", "device", "tst")
        .sortWithinPartitions("tst_date", "user", "device", "tst")
        .write.mode("errorifexists").option("compression", "zstd")
        .partitionBy("tst_date").parquet(out_path))
    return locs_with_raw.sparkSession.read.schema(out.schema).parquet(out_path)
