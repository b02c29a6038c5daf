"""Exact nearest vectors by inner product, in tiles.

Queries and candidates are both cut into blocks. Each pair of blocks is one
matrix product that keeps only the best candidates of every query; these lists
are merged level by level.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrack.session import checkpoint_root

QUERY_ROWS, SHARD_ROWS = 1024, 4096  # a tile's scores take 32 MB
FAN_IN = 32                          # lists merged at once
EXACT_PRODUCT = 2.0**49              # below it, floating-point products are exact and leave room for a rank


def _grid(vectors: pa.ChunkedArray) -> np.ndarray:
    vectors = vectors.combine_chunks()
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.chunk(0)
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _best(queries: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """The k best candidates of each query in one tile; ties go to the smaller id."""
    shard = shard.sort_by("vec_id")
    names = ["query_id", "block", "vec_id", "score"]
    if not queries.num_rows or not shard.num_rows:
        return pa.table({n: pa.array([], pa.int64()) for n in names})
    ids, query_ids = shard.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    left, right = _grid(queries.column("vector")), _grid(shard.column("vector"))
    n, kept = len(ids), min(k, len(ids))
    small = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < EXACT_PRODUCT
    if small:
        scores = (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
        rank = scores * n + (n - 1 - np.arange(n))  # unique, and larger for smaller ids
    else:  # whole numbers throughout, without room for the id in the rank
        scores = left @ right.T
        rank = scores.copy()
    own, end = np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, side="right")
    for i in np.flatnonzero(own < end):  # the query itself comes last, however often it is there
        rank[i, own[i]:end[i]] = np.iinfo(np.int64).min
    top = np.argpartition(rank, n - kept, axis=1)[:, n - kept:] if small else np.argsort(~rank, axis=1, kind="stable")[:, :kept]
    row = np.repeat(np.arange(len(query_ids)), kept)
    column = top.ravel()
    other = ids[column] != query_ids[row]
    row, column = row[other], column[other]
    return pa.table({"query_id": query_ids[row], "block": np.full(len(row), shard.column("shard")[0].as_py(), dtype=np.int64),
                     "vec_id": ids[column], "score": scores[row, column]})


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k candidates with the largest inner product for every query.

    Both inputs have ``id_col`` (bigint) and ``vector_col``, arrays of whole numbers
    whose products sum to less than 2**63. Returns query_id, rank (from 1), vec_id
    and score; equal scores go to the smaller id. A query never finds its own id.
    Rows with a null id, a null or empty vector or a null component take no part,
    and vectors of different length are not compared. Repeated candidates count
    once each, repeated queries once together.
    """
    checkpoint_root(queries.sparkSession)

    def clean(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
                .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", lambda x: x.isNull()))
                .withColumn("length", F.size("vector")))

    queries, candidates = clean(queries).dropDuplicates(["vec_id"]).checkpoint(), clean(candidates)
    query_blocks = max(1, ceil(queries.count() / QUERY_ROWS))
    shards = max(1, ceil(candidates.count() / SHARD_ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint")))))

    keys = ["length", "query_block", "shard"]
    left = dealt(queries, "query_block", query_blocks, "shard", shards).groupBy(*keys)
    right = dealt(candidates, "shard", shards, "query_block", query_blocks).groupBy(*keys)

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        return _best(a, b, k)

    lists = left.cogroup(right).applyInArrow(tile, "query_id bigint, block bigint, vec_id bigint, score bigint")
    while True:
        shards = ceil(shards / FAN_IN)
        lists = lists.withColumn("block", F.expr(f"block div {FAN_IN}"))
        order = Window.partitionBy("query_id", "block").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return lists.select("query_id", "rank", "vec_id", "score")
        lists = lists.drop("rank")
