"""Stable sharding by jump consistent hashing.

Each key draws its own sequence of jumps from a hash chain and lands on the last shard
below the shard count. There is no ring table, and appending a shard moves only the keys
whose next jump lands on it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.staging import whole_text

# Jumps tried before the exact remainder; a key needs about ln(shards) of them.
USUAL_JUMPS = 48


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``, as int; equal keys (nulls too) share a shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(state["chain"], 33) + 1) / F.lit(float(1 << 31))
        reached = F.floor(F.least((state["next"] + 1) / draw, F.lit(float(shards)))).cast("long")
        moved = F.struct(state["next"].alias("shard"), reached.alias("next"),
                         F.xxhash64(state["chain"]).alias("chain"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"),
                     F.xxhash64(key).alias("chain"))
    steps = min(shards, USUAL_JUMPS)
    state = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)
    if shards > steps:  # every jump moves forward, so this many always suffice
        rest = F.aggregate(F.sequence(F.lit(1), F.lit(shards)), state, jump)
        state = F.when(state["next"] < shards, rest).otherwise(state)
    return state["shard"].cast("int")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                  rows_per_block: int = 1000) -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot, grown_shard``.

    ``size`` is the UTF-8 length of the text plus 8 (a null text has none); ``slot`` counts
    from 0 without gaps in each shard; ``grown_shard`` is the shard with one shard more.
    Slots come from blocks of about ``rows_per_block`` rows and the blocks' offsets, so no
    task holds a whole shard. Rows that repeat an id go to the same shard, each with its own
    slot. Empty tables give no rows; other columns are ignored.
    """
    blocks = max(1, math.ceil(docs.count() / (shards * rows_per_block)))
    key = F.col(id_col)
    text = whole_text(F.col(text_col))
    placed = [jump_shard(key, shards).alias("shard"),
              F.pmod(F.xxhash64(key, F.lit("slot")), F.lit(blocks)).alias("block")]
    counts = docs.select(*placed).groupBy("shard", "block").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = docs.select(key.alias("doc_id"), (F.octet_length(text).cast("long") + 8).alias("size"),
                       F.crc32(text).alias("text_crc32"), *placed,
                       jump_shard(key, shards + 1).alias("grown_shard"))
    in_block = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    rows = rows.withColumn("rank", F.row_number().over(in_block).cast("long") - 1)
    return rows.join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("rank")).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write the documents as Parquet below ``path``, one folder per shard."""
    (docs.withColumn("_shard", jump_shard(F.col(id_col), shards))
     .write.partitionBy("_shard").parquet(path))
