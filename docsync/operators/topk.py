"""Top-k rows per group without pulling a large group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 32


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank",
          salt_cols: list[str] | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must be total), ranked from 1.

    Each group is first cut into ``buckets`` hash buckets of ``salt_cols`` and reduced to
    its top ``k`` per bucket; the final ranking then sees at most ``k * buckets`` rows per
    group, however large the group was.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_cols or [])]), F.lit(buckets)) if salt_cols else F.lit(0)
    staged = df.withColumn("__salt", salt)
    first = Window.partitionBy(*group, "__salt").orderBy(*order)
    reduced = staged.withColumn("__r", F.row_number().over(first)).where(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(*group).orderBy(*order)
    return reduced.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)
