"""Export and store-layout jobs. Output folders are new folders below the
session's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrack.operators.erase import erase_user
from geotrack.operators.export import export_parquet, rewrite_by_date
from geotrack.operators.store import LocationFilter
from geotrack.session import ensure_conf, work_dir
from geotrack.sources import tables as T

FLEET_USER = "fleetops"
LOG_ROOT = "store/rec"
MARCH_2026 = (1772323200, 1775001599)   # 2026-03-01T00:00:00Z .. 2026-03-31T23:59:59Z


def _export(spark: SparkSession, root: str, flt: LocationFilter) -> DataFrame:
    ensure_conf(spark)
    out = work_dir(spark, "export")
    exported = export_parquet(T.locations(spark, root), out, flt)
    back = spark.read.parquet(out)
    if back.count() != exported:
        raise RuntimeError(f"export wrote {exported} rows but {out} holds a different number")
    return back


def export_locations_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Export every stored location; returns the exported rows as read back."""
    return _export(spark, root, LocationFilter())


def export_locations_window(spark: SparkSession, root: str) -> DataFrame:
    """Export the fleet user's locations of March 2026; returns the exported rows."""
    return _export(spark, root, LocationFilter(user=FLEET_USER, from_tst=MARCH_2026[0], to_tst=MARCH_2026[1]))


_EXPORT_COLS = ('id, topic, "user", device, tst, received_at, lat, lon, acc, alt, vel, cog, batt, bs, '
                '"trigger", tid, conn, vac, pressure')
EXPORT_LOCATIONS_PARQUET_SQL = f"select {_EXPORT_COLS} from locations"
EXPORT_LOCATIONS_WINDOW_SQL = (f"select {_EXPORT_COLS} from locations where \"user\" = '{FLEET_USER}' "
                               f"and tst between {MARCH_2026[0]} and {MARCH_2026[1]}")
STORE_BY_DATE_PARTITIONS_SQL = """
select date '1970-01-01' + cast(floor(tst / 86400) as integer) as tst_date, count(*) as n from locations group by 1
"""


def store_by_date_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the store partitioned by UTC date; rows per date of the written table."""
    ensure_conf(spark)
    written = rewrite_by_date(T.locations(spark, root, with_raw=True), work_dir(spark, "by-date"))
    return written.groupBy("tst_date").agg(F.count(F.lit(1)).alias("n"))


def erase_fleet_user(spark: SparkSession, root: str) -> DataFrame:
    """Erase the fleet user from locations, messages and log tree; rows removed and kept per table."""
    tables = [T.read_table(spark, root, name) for name in ("locations", "messages", "rec_lines")]
    return erase_user(*tables, FLEET_USER, LOG_ROOT, work_dir(spark, "erased"))


ERASE_FLEET_USER_SQL = f"""
select 'locations' as table_name, count(*) filter ("user" = '{FLEET_USER}') as removed, count(*) filter ("user" <> '{FLEET_USER}') as kept from locations
union all
select 'messages', count(*) filter ("user" = '{FLEET_USER}'), count(*) filter ("user" <> '{FLEET_USER}') from messages
union all
select 'rec_lines', count(*) filter (path like '{LOG_ROOT}/{FLEET_USER}/%'), count(*) filter (path not like '{LOG_ROOT}/{FLEET_USER}/%') from rec_lines
"""
