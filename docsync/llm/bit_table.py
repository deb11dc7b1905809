"""A bit table of fixed size that tells which hashes are worth sending.

It only ever spares work: a set bit may be shared by several hashes, so whatever passes is
decided exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 1 << 27


def repeated_bits(hashes: DataFrame, bits: int = TABLE_BITS) -> np.ndarray:
    """Bits of the hashes whose counts ``n`` add up to two or more, as ``bits / 64`` words.

    ``hashes`` has columns ``hash, n``. At most ``bits / 64`` pairs of numbers reach the
    driver, whatever the number of rows.
    """
    repeated = hashes.groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1")
    slot = F.pmod(F.col("hash"), F.lit(bits))
    rows = (repeated.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).toArrow())
    table = np.zeros(bits // 64, np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return table


def has_bit(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit hash has its bit set; the table's size is a power of two."""
    slot = hashes & np.uint64(len(table) * 64 - 1)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
