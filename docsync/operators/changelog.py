"""Jobs over the change log: redelivery removal, newest versions, late rows, lag, volume.

The log names, in commit order, the version each catalogue row took. Every per-key
reduction here is a ``max`` over a struct, which Spark aggregates partially on the map
side, so a key with a huge number of versions costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.session import shared_dir

LOG_COLUMNS = ["change_id", "source", "entity_id", "op", "updated_at", "committed_at"]


def dedup(change_log: DataFrame) -> DataFrame:
    """One row per change_id (rows sharing a change_id are the same change)."""
    return change_log.dropDuplicates(["change_id"]).select(*LOG_COLUMNS)


def latest_per_key(change_log: DataFrame) -> DataFrame:
    """Per (source, entity_id) the change with the greatest updated_at, then change_id."""
    top = (change_log.groupBy("source", "entity_id")
           .agg(F.max(F.struct("updated_at", "change_id", "op", "committed_at")).alias("m")))
    return top.select(F.col("m.change_id").alias("change_id"), "source", "entity_id",
                      F.col("m.op").alias("op"), F.col("m.updated_at").alias("updated_at"),
                      F.col("m.committed_at").alias("committed_at"))


def late_changes(change_log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Upserts that an (updated_at, id) cursor would skip, because a greater version of the
    same source was committed before them.

    A running maximum over commit order is computed without a one-partition window: the
    rows are range-partitioned on (committed_at, change_id) and checkpointed; each
    partition takes a running maximum of its own rows, and a carry-in from all earlier
    partitions comes from a small table of per-partition maxima.
    """
    spark = change_log.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = dedup(change_log.where(F.col("op") == "upsert"))
    version = F.struct(F.col("updated_at"), F.col("entity_id"))
    staged = (rows.select("change_id", "source", "entity_id", "updated_at", "committed_at")
              .repartitionByRange(n, "committed_at", "change_id")
              .withColumn("__part", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = (Window.partitionBy("__part", "source").orderBy("committed_at", "change_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = staged.withColumn("__local", F.max(version).over(earlier))
    part_max = staged.groupBy("__part", "source").agg(F.max(version).alias("__pmax"))
    # At most (partitions x sources) rows: a bounded table for this window and broadcast.
    before = Window.partitionBy("source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select("__part", "source", F.max("__pmax").over(before).alias("__carry"))
    joined = local.join(F.broadcast(carry), ["__part", "source"], "left")
    seen = F.greatest(F.col("__carry"), F.col("__local"))
    out = joined.withColumn("__seen", seen).where(F.col("__seen").isNotNull() & (version <= F.col("__seen")))
    return out.select("change_id", "source", "entity_id", "updated_at", "committed_at",
                      F.col("__seen.updated_at").alias("seen_updated_at"))


def lag_quantiles(change_log: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate p50, p90 and p99 of commit lag in seconds per source.

    ``percentile_approx`` merges bounded quantile sketches per task, so a source with most
    of the rows is still reduced map-side.
    """
    lag = (F.unix_micros("committed_at") - F.unix_micros("updated_at")) / F.lit(1_000_000.0)
    rows = dedup(change_log).select("source", lag.alias("lag"))
    q = rows.groupBy("source").agg(F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("source", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def affected_per_upsert(change_log: DataFrame, film_work: DataFrame, person_film_work: DataFrame,
                        genre_film_work: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """(film id, cause, *extra) for every upsert: the films its change requires to rebuild.

    Film upserts reach their own id, person and genre upserts every film linked to them
    (any role). Only ids present in ``film_work`` are kept; deletes reach nothing. Rows
    may repeat (repeated links); callers count distinct ids or deduplicate after the
    join, which is far smaller than the link tables.
    """
    out = _reached(change_log, person_film_work, genre_film_work, extra or [])
    films = film_work.select(F.col("id").alias("__fid"))
    return out.join(films, F.col("id") == F.col("__fid"), "left_semi")


def films_to_rebuild(change_log: DataFrame, film_work: DataFrame, person_film_work: DataFrame,
                     genre_film_work: DataFrame) -> DataFrame:
    """(id): every film that an upsert requires to rebuild, as often as ``film_work`` holds it."""
    reached = _reached(change_log, person_film_work, genre_film_work, []).select(F.col("id").alias("__fid"))
    return film_work.select("id").join(reached, F.col("id") == F.col("__fid"), "left_semi")


def _reached(change_log: DataFrame, person_film_work: DataFrame, genre_film_work: DataFrame, extra: list[str]) -> DataFrame:
    """(film id, cause, *extra) for every upsert, films that no longer exist included."""
    ups = change_log.where(F.col("op") == "upsert").select("source", "entity_id", *extra).distinct()
    direct = ups.where(F.col("source") == "film_work").select(
        F.col("entity_id").alias("id"), F.lit("film").alias("cause"), *extra)
    parts = [direct]
    for source, links, key, cause in (("person", person_film_work, "person_id", "person"),
                                      ("genre", genre_film_work, "genre_id", "genre")):
        ents = ups.where(F.col("source") == source)
        lk = links.select(F.col(key).alias("entity_id"), F.col("film_work_id").alias("id"))
        parts.append(ents.join(lk, "entity_id").select("id", F.lit(cause).alias("cause"), *extra))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_affected_per_day(change_log: DataFrame, film_work: DataFrame, person_film_work: DataFrame,
                            genre_film_work: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per UTC commit day, the approximate number of distinct films its upserts reach."""
    # The UTC day from epoch microseconds, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_micros("committed_at") / F.lit(86_400_000_000)).cast("int"))
    log = dedup(change_log).withColumn("day", utc_day)
    reached = affected_per_upsert(log, film_work, person_film_work, genre_film_work, ["day"])
    days = log.where(F.col("op") == "upsert").select("day").distinct()
    counts = reached.groupBy("day").agg(F.approx_count_distinct("id", rsd).alias("films"))
    return (days.join(counts, "day", "left")
            .select("day", F.coalesce(F.col("films"), F.lit(0)).cast("double").alias("films")))
