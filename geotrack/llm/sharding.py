"""Split records into shards of near equal size by sampled splitters.

Records are ordered by the hash of their text. A sample drawn in proportion to
size gives the quantiles that cut this order into many small ranges; ranges that
still hold too much (many copies of a text) are subdivided. The ranges are then
dealt to the shards, largest first.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrack.llm.row_results import with_results
from geotrack.session import checkpoint_root

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
HEAD_BITS = 10
OVERFULL = 8  # fair ranges that one range may hold, an eighth of a shard


def assign_shards(records: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal every record to a shard so that all shards hold nearly the same number of bytes.

    Returns ``id_col``, size (UTF-8 bytes of the text plus 1; null text: 1),
    text_crc32 (null text: as empty), shard (from 0) and slot (place inside the
    shard, from 0 without gaps). Equal texts share a shard unless they exceed
    OVERFULL fair ranges. Repeated rows are records of their own, split like the
    others; null ids are allowed. Other columns are not read.
    """
    return _placed(records, shards, id_col, text_col).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot")


def sharded_records(records: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The records with all their columns, and the ``shard`` and ``slot`` that ``assign_shards`` gives them.

    Columns of the records that are named so are replaced.
    """
    placed = _placed(records, shards, id_col, text_col).select(F.xxhash64("key", "sub_key").alias("key"), "shard", "slot")
    own = F.xxhash64(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.xxhash64(F.lit("sub"), F.col(id_col)))
    kept = [F.col("row")[c].alias(c) for c in records.columns if c not in ("shard", "slot")]
    return with_results(records, own, placed, ["shard", "slot"]).select(*kept, "result.shard", "result.slot")


def _placed(records: DataFrame, shards: int, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``assign_shards`` with the hashes of text and id that order them."""
    checkpoint_root(records.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = records.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"),
        F.xxhash64(F.lit("sub"), F.col(id_col)).alias("sub_key"), F.monotonically_increasing_id().alias("row")).checkpoint()

    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = shards * RANGES_PER_SHARD
    # A record is drawn size * rate times, rounded up or down by its hashes, which serve as the random number.
    rate = ranges * SAMPLES_PER_RANGE / max(total, 1)
    chance = F.pmod(F.xxhash64("key", "sub_key"), F.lit(1 << 30)) / (1 << 30)
    sample = (keys.select("key", F.floor(F.col("size") * rate + chance).alias("draws")).where("draws > 0")
              .groupBy("key").agg(F.sum("draws").alias("draws")).collect())
    splitters, drawn = [], 0
    for row in sorted(sample):
        if drawn // SAMPLES_PER_RANGE < (drawn + row["draws"]) // SAMPLES_PER_RANGE and drawn:
            splitters.append(row["key"])
        drawn += row["draws"]

    # A key's range is the number of splitters up to it. The keys' first bits find the few splitters to compare with.
    heads = [(head, bisect_left(splitters, head << shift), bisect_left(splitters, (head + 1) << shift))
             for shift in [64 - HEAD_BITS] for head in range(-1 << (HEAD_BITS - 1), 1 << (HEAD_BITS - 1))]
    near = records.sparkSession.createDataFrame([(head, low, splitters[low:high]) for head, low, high in heads],
                                                "head bigint, low int, near array<bigint>")
    placed = (keys.withColumn("head", F.shiftright("key", 64 - HEAD_BITS)).join(F.broadcast(near), "head")  # 2 ** HEAD_BITS rows
              .withColumn("range", F.col("low") + F.size(F.filter("near", lambda x: x <= F.col("key")))).drop("head", "low", "near"))
    fair = max(total / ranges, 1)
    parts = (placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
             .select("range", F.when(F.col("bytes") > OVERFULL * fair, F.least(F.ceil(F.col("bytes") / fair), "n"))
                     .otherwise(1).cast("int").alias("parts")))
    placed = (placed.join(F.broadcast(parts), "range")  # one row per range
              .withColumn("part", F.pmod(F.xxhash64("sub_key", "row"), "parts").cast("int")).drop("parts")).checkpoint()

    # Fewer than 3 * ranges rows: each range once, and one more per fair share in overfull ones.
    loads = placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n")).collect()
    heap, plan = [(0, shard, 0) for shard in range(shards)], []
    for load in sorted(loads, key=lambda r: (-r["bytes"], r["range"], r["part"])):
        filled, shard, n = heapq.heappop(heap)
        plan.append((load["range"], load["part"], shard, n))
        heapq.heappush(heap, (filled + load["bytes"], shard, n + load["n"]))
    deal = records.sparkSession.createDataFrame(plan, "range int, part int, shard int, first bigint")
    order = Window.partitionBy("range", "part").orderBy("key", "sub_key", "id")
    return (placed.withColumn("at", F.row_number().over(order)).join(F.broadcast(deal), ["range", "part"])
            .withColumn("slot", F.col("first") + F.col("at") - 1))
