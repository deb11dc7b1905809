"""Consecutive ranks over a whole DataFrame without a single-partition sort.

A window ordered over all rows would pull every row into one task. Instead the rows are
range-partitioned and sorted within their partitions, each row takes its partition
number and its offset inside it, and a per-partition count (one row per partition)
gives each partition's starting rank. The staged rows are checkpointed to the shared
checkpoint folder first so that a retried task sees exactly the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row offset in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """``df`` plus a 1-based ``rank_col`` following ``order``, which must be total."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return global_index(df.repartitionByRange(n, *order).sortWithinPartitions(*order), rank_col)


def global_index(df: DataFrame, index_col: str = "rank") -> DataFrame:
    """``df`` plus consecutive 1-based numbers in its current partition order."""
    spark = df.sparkSession
    shared_dir(spark)
    rank_col = index_col
    staged = df.withColumn("__mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("__mid"), _LOCAL_BITS)
    local = F.col("__mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = staged.groupBy(part.alias("__part")).count()
    # One row per partition: a bounded input for this small ordered window.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__off"))
    ranked = staged.join(F.broadcast(offsets), part == F.col("__part"))
    return ranked.withColumn(rank_col, F.col("__off") + local + 1).drop("__mid", "__part", "__off")
