"""Joins that stay balanced when one key carries a large share of the rows.

A link table may point a third of its rows at one key (a placeholder person, one big
genre). A plain shuffle join sends all those rows to one task. ``keyed_join`` finds such
hot keys from a bounded sample, joins their rows against a broadcast of just the matching
dimension rows, and shuffles only the rest. The broadcast side is provably small: a key
qualifies only with at least ``hot_share`` of the sampled rows, so at most
``1 / hot_share`` keys qualify.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows are broadcast whole (size checked by a count).
MAX_BROADCAST_ROWS = 200_000
# A key is hot when it holds at least this share of the sampled link rows.
HOT_SHARE = 0.01
# Rows sampled to find hot keys; sampling keeps the search cheap at any size.
SAMPLE_ROWS = 2_000_000
# Bits that tell which keys a set holds: at most a million rows of 64 bits.
KEY_BITS = 1 << 26

# Bytes per row assumed when turning the planner's size estimate into a row estimate.
_ROW_BYTES = 64


def estimated_rows(df: DataFrame) -> int:
    """A planner estimate of ``df``'s rows (from file sizes); used only to size samples."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    size = int(size if isinstance(size, int) else size.toString())
    return max(1, size // _ROW_BYTES)


def hot_keys(df: DataFrame, key: str, hot_share: float = HOT_SHARE,
             sample_rows: int = SAMPLE_ROWS, seed: int = 17) -> list:
    """Keys holding at least ``hot_share`` of a sample of ``df``; at most 1/hot_share keys.

    The sample fraction comes from the planner's size estimate; the threshold is taken
    against the rows actually sampled, so the bound on the number of keys holds however
    rough the estimate is.
    """
    keys = df.select(key).where(F.col(key).isNotNull())

    def take(fraction: float):
        sample = keys.sample(fraction=fraction, seed=seed) if fraction < 1.0 else keys
        return sample, sample.count()

    fraction = min(1.0, sample_rows / estimated_rows(df))
    sample, sampled = take(fraction)
    if fraction < 1.0 and sampled < sample_rows // 10:
        # The estimate was far too high (unknown statistics): size the sample by a count.
        sample, sampled = take(min(1.0, sample_rows / max(1, keys.count())))
    if sampled == 0:
        return []
    threshold = max(1, int(hot_share * sampled))
    rows = (sample.groupBy(key).count().where(F.col("count") >= threshold)
            .select(key).limit(int(1 / hot_share) + 1).collect())
    return [r[0] for r in rows]


def keyed_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               how: str = "left", hot: list | None = None,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS,
               find_hot: bool = True, hot_in: DataFrame | None = None) -> DataFrame:
    """Join a large, possibly skewed ``left`` to a dimension ``right`` keyed by ``right_key``.

    ``right`` must hold each key at most once. A ``right`` of at most
    ``max_broadcast_rows`` rows (counted) is broadcast. Otherwise the hot keys of
    ``left`` are joined against a broadcast of their few ``right`` rows and all other
    rows through a shuffle join, and the two parts are put together. Where ``left`` is itself a
    join, ``hot_in`` names the stored table that its rows come from: hot keys are then looked up
    there, which does not run that join.
    """
    cond = left[left_key] == right[right_key]
    if max_broadcast_rows and right.count() <= max_broadcast_rows:
        return left.join(F.broadcast(right), cond, how)
    if hot is None:
        hot = hot_keys(left if hot_in is None else hot_in, left_key) if find_hot else []
    if not hot:
        return left.join(right, cond, how)
    is_hot = F.col(left_key).isin(hot)
    left_hot = left.where(is_hot)
    left_cold = left.where(~is_hot | F.col(left_key).isNull())
    right_hot = right.where(F.col(right_key).isin(hot))
    right_cold = right.where(~F.col(right_key).isin(hot))
    hot_part = left_hot.join(F.broadcast(right_hot), left_hot[left_key] == right_hot[right_key], how)
    cold_part = left_cold.join(right_cold, left_cold[left_key] == right_cold[right_key], how)
    return hot_part.unionByName(cold_part)


def _by_bits(df: DataFrame, keys: DataFrame, df_key: str, keys_key: str, how: str) -> DataFrame:
    """``df`` semi or anti joined to the bits of ``keys``, without a shuffle of ``df``.

    Each key sets one of ``KEY_BITS`` bits by its hash; the bits are broadcast, 64 to a row, so their size is bounded
    however many keys there are. A key that shares its bit with another one counts as held.
    """
    def slot(key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(KEY_BITS))

    bits = (keys.where(F.col(keys_key).isNotNull()).select(slot(keys_key).alias("s")).groupBy(F.shiftright("s", 6).alias("__word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(s % 64 as int))")).alias("__bits")))
    held = (F.shiftright(slot(df_key), 6) == F.col("__word")) & (F.getbit("__bits", (slot(df_key) % 64).cast("int")) == 1)
    return df.join(F.broadcast(bits), held & F.col(df_key).isNotNull(), how)


def likely_in(df: DataFrame, keys: DataFrame, df_key: str, keys_key: str = "id") -> DataFrame:
    """All rows of ``df`` whose ``df_key`` is in ``keys``, and a few others, without a shuffle of ``df``."""
    return _by_bits(df, keys, df_key, keys_key, "left_semi")


def without_keys(df: DataFrame, keys: DataFrame, key: str = "id") -> DataFrame:
    """Rows of wide ``df`` whose ``key`` is not in ``keys``, as an anti join gives them.

    Only the keys are shuffled, and the few rows that the bits of the keys to drop and of those to keep leave undecided.
    """
    drop = keys.select(key)
    keep = df.select(key).join(drop, key, "left_anti")
    undecided = likely_in(likely_in(df, drop, key, key), keep, key, key)
    return _by_bits(df, drop, key, key, "left_anti").unionByName(undecided.join(drop, key, "left_anti"))


def restrict_to_keys(df: DataFrame, keys: DataFrame, df_key: str, keys_key: str = "id") -> DataFrame:
    """Rows of ``df`` whose ``df_key`` is in ``keys`` (a semi join; never collected).

    Adaptive execution broadcasts the key set at run time when it turns out small and
    otherwise shuffles both sides on the key.
    """
    k = keys.select(F.col(keys_key).alias("__key")).where(F.col("__key").isNotNull())
    return df.join(k, df[df_key] == k["__key"], "left_semi")
