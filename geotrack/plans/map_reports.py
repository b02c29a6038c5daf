"""Jobs that prepare the location store for maps and dashboards: a copy in spatial order, heat tiles, daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geotrack.operators import activity, heat_map
from geotrack.plans import store_reports
from geotrack.session import work_dir
from geotrack.sources import tables as T
from geotrack.sources.area_store import read_by_area, write_by_area


def _by_area(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "by-area")
    write_by_area(T.locations(spark, root, with_raw=True), folder)
    return read_by_area(spark, folder)


def bbox_search_by_area(spark: SparkSession, root: str) -> DataFrame:
    """``bbox_search`` on a copy of the store in spatial order, of which only row groups near the box are read."""
    return store_reports.search_box(_by_area(spark, root))


def near_search_by_area(spark: SparkSession, root: str) -> DataFrame:
    """``near_search`` on a copy of the store in spatial order, of which only row groups near the point are read."""
    return store_reports.search_around(_by_area(spark, root))


BBOX_SEARCH_BY_AREA_SQL = store_reports.BBOX_SEARCH_SQL
NEAR_SEARCH_BY_AREA_SQL = store_reports.NEAR_SEARCH_SQL


def heat_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Heat of every map cell at zoom levels 0 to 15."""
    return heat_map.heat_map_tiles(T.locations(spark, root).select("lat", "lon"))


HEAT_MAP_TILES_SQL = """
with z as (
    select zoom::int as zoom, case when zoom <= 9 then 2 + 10 * zoom / 9e0 else 12 + 13 * (zoom - 9) / 6e0 end as r, 1 + 2 * zoom / 15e0 as i
    from range(16) t(zoom)
), points as (
    select (lon + 180) / 360 as x, (1 - asinh(tan(radians(lat))) / pi()) / 2 as y from locations where abs(lat) < 90
), cells as (
    select zoom, floor(x * 64 * 2 ** zoom)::bigint as x, floor(y * 64 * 2 ** zoom)::bigint as y, count(*) as n
    from points, z where x >= 0 and x < 1 and y >= 0 and y < 1 group by all
), warm as (
    select c.zoom, c.x + dx as x, c.y + dy as y, sum(if(dx = 0 and dy = 0, n, 0)) as n,
           sum(i * n * exp(-4.5 * 64 * (dx * dx + dy * dy) / (r * r))) as heat
    from cells c join z using (zoom), range(-4, 5) a(dx), range(-4, 5) b(dy)
    where 8 * sqrt(dx * dx + dy * dy) <= r group by all
)
select zoom, x // 64 as tile_x, y // 64 as tile_y, x % 64 as cell_x, y % 64 as cell_y, n::bigint as n, heat
from warm where x between 0 and 64 * 2 ** zoom - 1 and y between 0 and 64 * 2 ** zoom - 1
"""


def active_devices_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Users and devices active in the day, week and month up to each date, from written daily summaries."""
    folder = work_dir(spark, "daily")
    activity.daily_summaries(T.locations(spark, root)).write.parquet(folder)
    return activity.active_by_period(spark.read.parquet(folder))
