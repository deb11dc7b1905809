"""Data checks of the catalogue and of the index against it.

Each check is a grouping or an anti/semi join over whole tables, reporting the rows that
explain a surprise in the documents: namesakes, dangling and repeated links, roles that
documents leave out, index documents that drifted or lost their film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators.documents import DOCUMENT_COLUMNS, ROLES
from docsync.operators.joins import MAX_BROADCAST_ROWS, hot_keys, keyed_join
from docsync.sources.catalog import Catalogue


def namesakes(person: DataFrame) -> DataFrame:
    """Non-null names carried by two or more people, with their sorted ids."""
    named = person.where(F.col("full_name").isNotNull())
    grouped = named.groupBy("full_name").agg(F.count("*").alias("people"), F.collect_list("id").alias("ids"))
    return grouped.where(F.col("people") >= 2).select(
        "full_name", F.col("people").cast("bigint"), F.array_sort("ids").alias("ids"))


def _link_rows(catalogue: Catalogue) -> list[tuple[str, DataFrame, DataFrame, str]]:
    pfw = catalogue.person_film_work.select(
        "film_work_id", F.col("person_id").alias("target_id"), "role")
    gfw = catalogue.genre_film_work.select(
        "film_work_id", F.col("genre_id").alias("target_id"), F.lit(None).cast("string").alias("role"))
    return [("person_film_work", pfw, catalogue.person, "person"),
            ("genre_film_work", gfw, catalogue.genre, "genre")]


def duplicate_links(catalogue: Catalogue) -> DataFrame:
    """Distinct link rows that occur two or more times, with their number of copies."""
    out = None
    for name, links, _, _ in _link_rows(catalogue):
        counted = links.groupBy("film_work_id", "target_id", "role").count().where(F.col("count") >= 2)
        part = counted.select(F.lit(name).alias("link_table"), "film_work_id", "target_id", "role",
                              F.col("count").cast("bigint").alias("copies"))
        out = part if out is None else out.unionByName(part)
    return out


def dangling_links(catalogue: Catalogue) -> DataFrame:
    """Distinct link rows whose film or target does not exist, with the missing sides."""
    films = catalogue.film_work.select(F.col("id").alias("__fid"))
    out = None
    for name, links, targets, _ in _link_rows(catalogue):
        counted = links.groupBy("film_work_id", "target_id", "role").agg(F.count("*").alias("copies"))
        with_film = counted.join(films, F.col("film_work_id") == F.col("__fid"), "left")
        tid = targets.select(F.col("id").alias("__tid"))
        # Hot targets are found on the raw link rows, not on the aggregated ones.
        hot = hot_keys(links, "target_id") if tid.count() > MAX_BROADCAST_ROWS else []
        checked = keyed_join(with_film, tid, "target_id", "__tid", "left", hot=hot)
        missing = F.filter(F.array(F.when(F.col("__fid").isNull(), F.lit("film")),
                                   F.when(F.col("__tid").isNull(), F.lit("target"))),
                           lambda x: x.isNotNull())
        part = (checked.select(F.lit(name).alias("link_table"), "film_work_id", "target_id", "role",
                               missing.alias("missing"), F.col("copies").cast("bigint"))
                .where(F.size("missing") > 0))
        out = part if out is None else out.unionByName(part)
    return out


def unlisted_roles(person_film_work: DataFrame) -> DataFrame:
    """Role values other than exactly actor, writer and director (null included)."""
    other = person_film_work.where(F.col("role").isNull() | ~F.col("role").isin(list(ROLES)))
    return other.groupBy("role").agg(
        F.count("*").alias("links"),
        F.countDistinct("film_work_id").alias("films"),
        F.countDistinct("person_id").alias("people"))


def index_coverage(movie_index: DataFrame, film_work: DataFrame) -> DataFrame:
    """Films missing from the index ('missing') and documents without a film ('orphan')."""
    films = film_work.select("id")
    docs = movie_index.select("id")
    missing = films.join(docs, "id", "left_anti").select("id", F.lit("missing").alias("status"))
    orphan = docs.join(films, "id", "left_anti").select("id", F.lit("orphan").alias("status"))
    return missing.unionByName(orphan)


def _as_set(c):
    """An array as a canonical set: distinct elements in a fixed order; null stays null."""
    return F.array_sort(F.array_distinct(c))


def stale_documents(movie_index: DataFrame, fresh: DataFrame) -> DataFrame:
    """Index documents that differ from the freshly built ones, with the differing fields."""
    return renewed_documents(movie_index, fresh).select("id", "fields")


def renewed_documents(movie_index: DataFrame, fresh: DataFrame) -> DataFrame:
    """The fresh documents that differ from those of the index, with the differing ``fields``."""
    fields = [c for c in DOCUMENT_COLUMNS if c != "id"]
    arrays = {"genres", "directors_names", "actors_names", "writers_names", "directors", "actors", "writers"}
    old = movie_index.select(*[F.col(c).alias(f"o_{c}") for c in DOCUMENT_COLUMNS])
    new = fresh.select(*[F.col(c).alias(f"n_{c}") for c in DOCUMENT_COLUMNS])
    both = old.join(new, F.col("o_id") == F.col("n_id"))
    flags = []
    for f in sorted(fields):
        o, n = F.col(f"o_{f}"), F.col(f"n_{f}")
        if f in arrays:
            o, n = _as_set(o), _as_set(n)
        flags.append(F.when(~o.eqNullSafe(n), F.lit(f)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    out = both.select(*[F.col(f"n_{c}").alias(c) for c in DOCUMENT_COLUMNS], differing.alias("fields"))
    return out.where(F.size("fields") > 0)


def repair_targets(movie_index: DataFrame, fresh: DataFrame) -> DataFrame:
    """(id, reason) of the documents to resend: 'stale' when the index copy differs from the
    fresh one, 'missing' when the film has no index document."""
    stale = stale_documents(movie_index, fresh).select("id", F.lit("stale").alias("reason"))
    missing = fresh.select("id").join(movie_index.select("id"), "id", "left_anti").select(
        "id", F.lit("missing").alias("reason"))
    return stale.unionByName(missing)


def index_lag(movie_index: DataFrame, film_work: DataFrame) -> DataFrame:
    """(id, indexed_at, updated_at, behind_seconds) of index documents whose film row was
    updated after the document was indexed: they are due for a rebuild."""
    docs = movie_index.select("id", "indexed_at")
    films = film_work.select("id", "updated_at")
    behind = (F.unix_micros("updated_at") - F.unix_micros("indexed_at")) / F.lit(1_000_000.0)
    return (docs.join(films, "id").where(F.col("updated_at") > F.col("indexed_at"))
            .select("id", "indexed_at", "updated_at", behind.alias("behind_seconds")))
