"""Give rows their results where several rows may be equal.

Ids and texts may repeat, so a plain join would hand every copy the results of all.
Here the results of equal rows form a list, and each copy takes one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_results(rows: DataFrame, key: Column, results: DataFrame, names: list[str]) -> DataFrame:
    """Columns ``row`` (all columns of the row) and ``result`` (the named columns of ``results``).

    ``key`` tells rows apart as far as their results depend on them; ``results`` has
    one row with the same value in its column ``key`` for each of them.
    """
    lists = results.groupBy("key").agg(F.collect_list(F.struct(*names)).alias("results"))
    row = F.struct(*[rows[c].alias(c) for c in rows.columns])
    joined = rows.select(row.alias("row"), key.alias("key")).join(lists, "key")
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return joined.withColumn("copy", copy).select("row", F.element_at("results", F.col("copy")).alias("result"))
