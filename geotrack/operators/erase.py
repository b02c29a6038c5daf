"""Erase one person from everything that is recorded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def log_lines_of(user: str, log_root: str) -> Column:
    """Whether a line of the log tree lies below the user's own folder."""
    return F.col("path").startswith(f"{log_root.rstrip('/')}/{user}/")


def erase_user(locations: DataFrame, messages: DataFrame, log_lines: DataFrame, user: str, log_root: str, out: str) -> DataFrame:
    """Write the three tables without the rows of ``user`` below ``out``, and count what went and what stayed.

    Other rows keep all their columns. The name must match exactly. Of the log tree,
    everything below the user's folder goes, so that a later backfill brings nothing
    back. Returns (table_name, removed, kept). The given tables are not changed:
    put the written ones in their place.
    """
    spark = locations.sparkSession
    counts = []
    for name, rows, theirs in (("locations", locations, F.col("user") == user), ("messages", messages, F.col("user") == user),
                               ("rec_lines", log_lines, log_lines_of(user, log_root))):
        path = f"{out}/{name}.parquet"
        rows.where(~F.coalesce(theirs, F.lit(False))).write.parquet(path)
        kept = spark.read.schema(rows.schema).parquet(path).count()
        counts.append((name, rows.count() - kept, kept))
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")
