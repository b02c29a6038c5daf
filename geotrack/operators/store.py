"""Questions answered from the location store.

Summaries, latest positions, filtered history, box and radius search,
bounds and density grids. Every function takes DataFrames and returns a
DataFrame; literal arguments become literal predicates so Catalyst pushes
them into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrack.functions.geo import box_around, haversine_m, in_box, round_centi
from geotrack.functions.time import parse_bound, utc_date
from geotrack.operators.ids import assign_ids
from geotrack.schema import LOCATION_COLUMNS

# Row limits of the service: default history, box and track limits, and the
# largest limit a request may ask for.
HISTORY_DEFAULT_LIMIT = 1_000
BBOX_DEFAULT_LIMIT = 10_000
TRACK_DEFAULT_LIMIT = 50_000
NEAR_DEFAULT_LIMIT = 1_000
MAX_LIMIT = 100_000
# Candidate rows per requested row when the service caps radius search.
NEAR_CANDIDATE_FACTOR = 4
SORT_ORDERS = ("asc", "desc")
# Largest offset + limit answered as a top-k; deeper pages are ranked fully.
_MAX_TOP_K = 1_000_000


@dataclass(frozen=True)
class LocationFilter:
    """Optional user, device and inclusive tst bounds (seconds or RFC 3339)."""

    user: str | None = None
    device: str | None = None
    from_tst: int | str | None = None
    to_tst: int | str | None = None

    def predicates(self) -> list[Column]:
        preds = []
        if self.user is not None:
            preds.append(F.col("user") == F.lit(self.user))
        if self.device is not None:
            preds.append(F.col("device") == F.lit(self.device))
        lo = parse_bound(self.from_tst)
        hi = parse_bound(self.to_tst)
        if lo is not None:
            preds.append(F.col("tst") >= F.lit(lo))
        if hi is not None:
            preds.append(F.col("tst") <= F.lit(hi))
        return preds

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter ``df``. On a store partitioned by ``tst_date`` the time bounds
        are also stated on the date, so whole date partitions are skipped
        (the optimizer does not derive that predicate from tst)."""
        for p in self.predicates():
            df = df.where(p)
        if "tst_date" in df.columns:
            lo = parse_bound(self.from_tst)
            hi = parse_bound(self.to_tst)
            if lo is not None:
                df = df.where(F.col("tst_date") >= utc_date(F.lit(lo)))
            if hi is not None:
                df = df.where(F.col("tst_date") <= utc_date(F.lit(hi)))
        return df


def clamp_limit(limit: int | None, default: int, upper: int | None = MAX_LIMIT) -> int:
    n = default if limit is None else int(limit)
    n = max(n, 1)
    return min(n, upper) if upper is not None else n


def check_order(order: str | None) -> bool:
    """True for descending. Only 'asc' and 'desc' (exact case) are accepted."""
    if order is None:
        return False
    if order not in SORT_ORDERS:
        raise ValueError(f"unknown sort order: {order!r}")
    return order == "desc"


def time_order(descending: bool) -> list[Column]:
    """Rank by tst in the given direction, ties by user then device ascending."""
    t = F.col("tst").desc() if descending else F.col("tst").asc()
    return [t, F.col("user").asc(), F.col("device").asc()]


def with_pos(top: DataFrame, order: list[Column], start: int = 1) -> DataFrame:
    """Number an already limited result 1..n in ``order``.

    Only used after a limit (at most the service maximum of rows), so the
    single-partition window is bounded.
    """
    w = Window.orderBy(*order)
    return top.withColumn("pos", (F.row_number().over(w) + F.lit(start - 1)).cast("bigint"))


# ---------------------------------------------------------------- summaries

def side_by_side(*rows: DataFrame) -> DataFrame:
    """Put one-row results next to each other (each input is a global
    aggregate, so exactly one row); joined on a constant key."""
    out = rows[0].withColumn("_one", F.lit(1))
    for r in rows[1:]:
        out = out.join(F.broadcast(r.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def users(locs: DataFrame) -> DataFrame:
    """Every user with the number of their devices and of their locations."""
    per_device = locs.groupBy("user", "device").agg(F.count(F.lit(1)).alias("n"))
    return (per_device.groupBy("user")
            .agg(F.count(F.lit(1)).alias("device_count"), F.sum("n").cast("bigint").alias("location_count"))
            .orderBy("user"))


def devices(locs: DataFrame, user: str | None = None) -> DataFrame:
    """Every (user, device) with location count and first and last tst."""
    if user is not None:
        locs = locs.where(F.col("user") == F.lit(user))
    return (locs.groupBy("user", "device")
            .agg(F.count(F.lit(1)).alias("location_count"),
                 F.min("tst").alias("first_tst"), F.max("tst").alias("last_tst"))
            .orderBy("user", "device"))


def stats(locs: DataFrame, msgs: DataFrame) -> DataFrame:
    """One row: totals, time range, distinct users and (user, device) pairs.

    Distinct counts go through one (user, device) aggregate, so the store is
    shuffled once, already combined map-side, instead of once per distinct.
    """
    per_device = locs.groupBy("user", "device").agg(
        F.count(F.lit(1)).alias("n"), F.min("tst").alias("lo"), F.max("tst").alias("hi"))
    loc_row = per_device.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_locations"),
        F.min("lo").alias("oldest_tst"), F.max("hi").alias("newest_tst"),
        F.count_distinct("user").alias("user_count"),
        F.count(F.lit(1)).alias("device_count"))
    msg_row = msgs.agg(F.count(F.lit(1)).alias("total_messages"))
    return side_by_side(loc_row, msg_row).select(
        "total_locations", "total_messages", "oldest_tst", "newest_tst", "user_count", "device_count")


def approx_stats(locs: DataFrame, msgs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Stats row with HyperLogLog++ estimates for the two distinct counts.

    One pass, no shuffle of rows: exact totals and time range, estimated
    users and (user, device) pairs with relative standard deviation ``rsd``.
    """
    loc_row = locs.agg(
        F.count(F.lit(1)).alias("total_locations"),
        F.min("tst").alias("oldest_tst"), F.max("tst").alias("newest_tst"),
        F.approx_count_distinct("user", rsd).alias("user_count"),
        F.approx_count_distinct(F.struct("user", "device"), rsd).alias("device_count"))
    msg_row = msgs.agg(F.count(F.lit(1)).alias("total_messages"))
    return side_by_side(loc_row, msg_row).select(
        "total_locations", "total_messages", "oldest_tst", "newest_tst", "user_count", "device_count")


def stored_bytes(*tables: DataFrame) -> DataFrame:
    """Bytes of the files behind the given Parquet tables (one row).

    Reads only file metadata columns, so no data pages are decoded.
    """
    total = None
    for t in tables:
        files = t.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("s")).distinct()
        part = files.agg(F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("b"))
        total = part if total is None else side_by_side(total, part.withColumnRenamed("b", "b2")).select(
            (F.col("b") + F.col("b2")).alias("b"))
    return total.select(F.col("b").alias("db_size_bytes"))


# ---------------------------------------------------------------- latest

def latest(locs: DataFrame, user: str | None = None, device: str | None = None) -> DataFrame:
    """The row with the greatest tst of every (user, device), optionally filtered.

    The newest tst of each device is a small hash aggregate; joining it back on
    the row's key picks the rows without sorting any. Stored rows are unique on
    (user, device, tst).
    """
    if user is not None:
        locs = locs.where(F.col("user") == F.lit(user))
    if device is not None:
        locs = locs.where(F.col("device") == F.lit(device))
    newest = locs.groupBy("user", "device").agg(F.max("tst").alias("tst"))
    out = locs.join(newest, ["user", "device", "tst"])
    cols = [c for c in LOCATION_COLUMNS if c in out.columns] + [c for c in out.columns if c not in LOCATION_COLUMNS]
    return out.select(*cols).orderBy("user", "device")


# ---------------------------------------------------------------- history

def history(locs: DataFrame, flt: LocationFilter = LocationFilter(), limit: int | None = None,
            offset: int | None = None, order: str | None = None,
            default_limit: int = HISTORY_DEFAULT_LIMIT) -> DataFrame:
    """Filtered, ordered, paged rows with ``pos`` 1..n after the offset.

    Plans as a top-k (TakeOrderedAndProject): each task keeps only its best
    offset + limit rows before the single merge.
    """
    desc = check_order(order)
    n = clamp_limit(limit, default_limit)
    skip = max(int(offset or 0), 0)
    order_cols = time_order(desc)
    rows = flt.apply(locs)
    if skip + n > _MAX_TOP_K:
        # deep pages: number all rows in order (range-partitioned, no single
        # partition) and keep the page
        ranked = assign_ids(rows, order_cols, start=-skip, out="pos")
        return ranked.where((F.col("pos") >= 1) & (F.col("pos") <= n))
    top = rows.orderBy(*order_cols).limit(skip + n)
    ranked = with_pos(top, order_cols, start=1 - skip)
    return ranked.where(F.col("pos") >= 1)


def bbox(locs: DataFrame, min_lat: float, min_lon: float, max_lat: float, max_lon: float,
         flt: LocationFilter = LocationFilter(), limit: int | None = None,
         order: str | None = None) -> DataFrame:
    """Rows inside an inclusive box (no wrap at +-180), ordered by tst, limited."""
    desc = check_order(order)
    n = clamp_limit(limit, BBOX_DEFAULT_LIMIT)
    inside = flt.apply(locs).where(in_box(F.col("lat"), F.col("lon"), min_lat, max_lat, min_lon, max_lon))
    order_cols = time_order(desc)
    return with_pos(inside.orderBy(*order_cols).limit(n), order_cols)


def near(locs: DataFrame, lat: float, lon: float, radius_m: float,
         flt: LocationFilter = LocationFilter(), limit: int | None = None,
         candidate_cap: bool = False, unlimited: bool = False) -> DataFrame:
    """Rows within ``radius_m`` of a point, nearest first, with ``distance_m``.

    The literal search box is applied first (pushed to the scan), then the
    exact great-circle distance. Ranked by unrounded distance, then tst,
    user, device. With ``candidate_cap`` only the oldest 4 x limit box rows
    are considered, as the service does. ``unlimited`` returns every
    qualifying row (for small inputs such as one row per device).
    """
    if radius_m is None or not radius_m > 0:
        raise ValueError("radius_m must be > 0")
    n = clamp_limit(limit, NEAR_DEFAULT_LIMIT, upper=None)
    min_lat, max_lat, min_lon, max_lon = box_around(lat, lon, radius_m)
    cand = flt.apply(locs).where(in_box(F.col("lat"), F.col("lon"), min_lat, max_lat, min_lon, max_lon))
    if candidate_cap:
        cap = clamp_limit(None if limit is None else n * NEAR_CANDIDATE_FACTOR, BBOX_DEFAULT_LIMIT)
        cand = cand.orderBy(*time_order(False)).limit(cap)
    d = haversine_m(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon"))
    within = cand.withColumn("_d", d).where(F.col("_d") <= F.lit(float(radius_m)))
    order_cols = [F.col("_d").asc()] + time_order(False)
    if unlimited or n > _MAX_TOP_K:
        # number every qualifying row without a single-partition window
        ranked = assign_ids(within, order_cols, start=0, out="pos")
        if not unlimited:
            ranked = ranked.where(F.col("pos") <= F.lit(n))
    else:
        ranked = with_pos(within.orderBy(*order_cols).limit(n), order_cols)
    return ranked.withColumn("distance_m", round_centi(F.col("_d"))).drop("_d")


# ---------------------------------------------------------------- geometry summaries

def bounds(locs: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Extremes of lon and lat and the centre, overall or per group."""
    aggs = [F.min("lon").alias("min_lon"), F.min("lat").alias("min_lat"),
            F.max("lon").alias("max_lon"), F.max("lat").alias("max_lat")]
    out = locs.groupBy(*by).agg(*aggs) if by else locs.agg(*aggs)
    return out.withColumn("center_lon", (F.col("min_lon") + F.col("max_lon")) / 2.0) \
              .withColumn("center_lat", (F.col("min_lat") + F.col("max_lat")) / 2.0)


def density(locs: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Number of points per grid cell of ``cell_deg`` degrees (heat-map data)."""
    cell_lat = F.floor(F.col("lat") / F.lit(cell_deg)).cast("bigint")
    cell_lon = F.floor(F.col("lon") / F.lit(cell_deg)).cast("bigint")
    return (locs.select(cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))
            .groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n")))


def top_cells(grid: DataFrame, k: int = 100) -> DataFrame:
    """The k busiest cells, ranked by n descending, ties by cell_lat, cell_lon."""
    order = [F.col("n").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()]
    top = grid.orderBy(*order).limit(k)
    return with_pos(top, order).withColumnRenamed("pos", "rank").select("rank", "cell_lat", "cell_lon", "n")
