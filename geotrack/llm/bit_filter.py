"""A filter of fixed size that tells which hashes can occur in a table.

It never grows with the table: the more hashes it holds, the more others pass
too, so it only spares work and never decides a result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # 2 MB


def bit_filter(df: DataFrame, column: str) -> np.ndarray:
    """Bit map of the 64-bit hashes in ``column``; at most BITS / 64 rows reach the driver."""
    slot = F.col(column).bitwiseAND(F.lit(BITS - 1))
    rows = (df.select(F.shiftright(slot, 6).alias("word"),
                      F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).collect())
    bits = np.zeros(BITS // 64, dtype=np.int64)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return bits.view(np.uint64)


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes may be in the table."""
    slot = hashes & np.uint64(BITS - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
