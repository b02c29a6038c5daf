"""Compare a Spark result with the same report stated in SQL (run in DuckDB)."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["locations", "messages", "bus_messages", "rec_lines", "area_requests"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) and v.tzinfo is None else v
    if isinstance(v, dt.date):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, sql: str, root: str, tol: float = 1e-9) -> int:
    """Rows of the Spark DataFrame equal the SQL rows (as multisets)."""
    got = spark_df.toPandas()
    want = duck(root).execute(sql).fetchdf()
    cols = list(got.columns)
    assert list(want.columns) == cols, f"columns {list(want.columns)} != {cols}"
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert _close(a, b, tol), f"row {i}: {a} != {b}"
    return len(g)
