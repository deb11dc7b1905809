"""Change capture: what changed since the cursors, and which films that reaches.

A cursor ``(t, last_id)`` per source marks the newest change already delivered. A row is
new when ``updated_at > t``, or ``updated_at = t`` and ``id > last_id`` (binary order)
when ``last_id`` is set; a null ``updated_at`` is never new, and a source without a
cursor takes all rows (a full load). Cursor values are the only data brought to the
driver: they become literal predicates that reach the parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.operators.joins import keyed_join, restrict_to_keys
from docsync.operators.ordering import global_rank
from docsync.sources.catalog import SOURCES, Catalogue

Cursor = tuple  # (updated_at: datetime | None, last_id: str | None)

PAGE_SIZE = 100
BATCH_SIZE = 100


def read_cursors(cursor_table: DataFrame | None) -> dict[str, Cursor]:
    """The cursor table (source, updated_at, last_id) as a small dict, one entry per source.

    The table holds at most one row per source, so collecting it is bounded.
    """
    if cursor_table is None:
        return {}
    rows = cursor_table.select("source", "updated_at", "last_id").collect()
    return {r["source"]: (r["updated_at"], r["last_id"]) for r in rows}


def newer_than(cursor: Cursor | None, ts: str = "updated_at", key: str = "id",
               lookback: dt.timedelta | None = None) -> Column:
    """Predicate: the row is newer than ``cursor`` (see module docstring).

    With ``lookback`` the bound is widened to ``updated_at > t - lookback`` and the id
    tie-break is dropped, re-reading rows that committed late with an older stamp.
    """
    if cursor is None or cursor[0] is None:
        return F.col(ts).isNotNull()
    t, last_id = cursor
    if lookback is not None:
        return F.col(ts) > F.lit(t - lookback)
    pred = F.col(ts) > F.lit(t)
    if last_id is not None:
        pred = pred | ((F.col(ts) == F.lit(t)) & (F.col(key) > F.lit(last_id)))
    return pred


def new_rows(table: DataFrame, cursor: Cursor | None, lookback: dt.timedelta | None = None) -> DataFrame:
    """(id, updated_at) of the rows of one source newer than its cursor."""
    return table.select("id", "updated_at").where(newer_than(cursor, lookback=lookback))


def changed_rows(catalogue: Catalogue, cursors: dict[str, Cursor]) -> DataFrame:
    """(source, id, updated_at) of every new film, person and genre row."""
    parts = [new_rows(catalogue.table(s), cursors.get(s)).select(F.lit(s).alias("source"), "id", "updated_at")
             for s in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_page(table: DataFrame, cursor: Cursor | None, size: int = PAGE_SIZE) -> DataFrame:
    """The first ``size`` new rows in (updated_at, id) order, with ``pos`` from 1.

    Sort-and-limit runs as a distributed top-k; the numbering then works on at most
    ``size`` rows.
    """
    page = new_rows(table, cursor).orderBy("updated_at", "id").limit(size)
    return page.withColumn("pos", F.row_number().over(Window.orderBy("updated_at", "id")).cast("int"))


def change_drain(table: DataFrame, cursor: Cursor | None, size: int = PAGE_SIZE) -> DataFrame:
    """Every new row with its page (from 1) and position in the page (1..size).

    Equal to reading page after page, each starting after the last (updated_at, id) of
    the one before, but computed as one distributed ranking.
    """
    ranked = global_rank(new_rows(table, cursor), [F.col("updated_at"), F.col("id")], "r")
    page = F.floor((F.col("r") - 1) / size) + 1
    return ranked.select("id", "updated_at", page.cast("int").alias("page"),
                         (F.col("r") - (page - 1) * size).cast("int").alias("pos"))


def high_water_mark(catalogue: Catalogue, cursor_table: DataFrame) -> DataFrame:
    """Next cursor per cursor-table row: the greatest new (updated_at, id), else unchanged."""
    cursors = read_cursors(cursor_table)
    newest = newest_per_source(changed_rows(catalogue, cursors))
    return advance_cursors(cursor_table, newest, add_sources=False)


def newest_per_source(changes: DataFrame) -> DataFrame:
    """(source, updated_at, last_id): the greatest (updated_at, id) per source.

    ``max`` over a struct is a partial aggregate, so even a source holding most rows is
    reduced map-side before the shuffle.
    """
    top = changes.groupBy("source").agg(F.max(F.struct("updated_at", "id")).alias("m"))
    return top.select("source", F.col("m.updated_at").alias("updated_at"), F.col("m.id").alias("last_id"))


def advance_cursors(old: DataFrame | None, newest: DataFrame, add_sources: bool = True) -> DataFrame:
    """Merge the newest changes into the cursor table; cursors never move back.

    With ``add_sources`` a source that had no cursor (a full load) gets one.
    """
    if old is None:
        return newest
    o = old.select("source", F.col("updated_at").alias("o_ts"), F.col("last_id").alias("o_id"))
    n = newest.select("source", F.col("updated_at").alias("n_ts"), F.col("last_id").alias("n_id"))
    merged = o.join(n, "source", "full" if add_sources else "left")
    take_new = F.col("o_ts").isNull() | (F.col("n_ts").isNotNull() & (
        F.struct(F.col("n_ts"), F.col("n_id")) > F.struct(F.col("o_ts"), F.col("o_id"))))
    return merged.select(
        "source",
        F.when(take_new, F.col("n_ts")).otherwise(F.col("o_ts")).alias("updated_at"),
        F.when(take_new, F.col("n_id")).otherwise(F.col("o_id")).alias("last_id"))


def merge_cursor_values(old: dict[str, Cursor], newest: dict[str, Cursor | None],
                        add_sources: bool = True) -> dict[str, Cursor]:
    """``advance_cursors`` for cursor values already on the driver (one per source)."""
    out = dict(old)
    for source, new in newest.items():
        if new is None or new[0] is None:
            continue
        if source not in out:
            if add_sources:
                out[source] = new
            continue
        cur = out[source]
        # (t, None) sorts before every (t, id): a null last_id means no row at t was read.
        if cur[0] is None or (new[0], new[1] is not None, new[1]) > (cur[0], cur[1] is not None, cur[1]):
            out[source] = new
    return out


def cursor_frame(spark, cursors: dict[str, Cursor]) -> DataFrame:
    """A cursor table from cursor values (at most one row per source)."""
    if not cursors:
        return spark.createDataFrame([], "source string, updated_at timestamp, last_id string")
    rows = [F.struct(F.lit(s).alias("source"), F.lit(t).cast("timestamp").alias("updated_at"), F.lit(i).cast("string").alias("last_id"))
            for s, (t, i) in sorted(cursors.items())]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def linked_films(links: DataFrame, entities: DataFrame, link_key: str) -> DataFrame:
    """film_work_id of link rows whose ``link_key`` is an ``entities.id``.

    The semi join is skew-aware: a changed entity linked to a large share of the films
    (a placeholder person, a big genre) is matched through a broadcast of that entity.
    """
    ent = entities.select(F.col("id").alias("__eid"))
    return keyed_join(links, ent, link_key, "__eid", "left_semi").select("film_work_id")


def person_fanout(catalogue: Catalogue, cursor: Cursor | None) -> DataFrame:
    """(id, updated_at) of the films linked, in any role, to people newer than the cursor."""
    changed = new_rows(catalogue.person, cursor)
    return films_present(catalogue, linked_films(catalogue.person_film_work, changed, "person_id"))


def genre_fanout(catalogue: Catalogue, cursor: Cursor | None) -> DataFrame:
    """(id, updated_at) of the films linked to genres newer than the cursor."""
    changed = new_rows(catalogue.genre, cursor)
    return films_present(catalogue, linked_films(catalogue.genre_film_work, changed, "genre_id"))


def films_present(catalogue: Catalogue, film_ids: DataFrame, key: str = "film_work_id") -> DataFrame:
    """(id, updated_at) of the film rows named in ``film_ids``, each once."""
    return restrict_to_keys(catalogue.film_work.select("id", "updated_at"), film_ids, "id", key)


def affected_films(catalogue: Catalogue, cursors: dict[str, Cursor],
                   lookback=None) -> DataFrame:
    """(id, causes): every film to rebuild in one cycle, with its sorted distinct causes."""
    direct = new_rows(catalogue.film_work, cursors.get("film_work"), lookback).select("id", F.lit("film").alias("cause"))
    by_person = films_present(catalogue, linked_films(
        catalogue.person_film_work, new_rows(catalogue.person, cursors.get("person"), lookback), "person_id"))
    by_genre = films_present(catalogue, linked_films(
        catalogue.genre_film_work, new_rows(catalogue.genre, cursors.get("genre"), lookback), "genre_id"))
    causes = (direct
              .unionByName(by_person.select("id", F.lit("person").alias("cause")))
              .unionByName(by_genre.select("id", F.lit("genre").alias("cause"))))
    return causes.groupBy("id").agg(F.array_sort(F.collect_set("cause")).alias("causes"))


def ordered_batches(catalogue: Catalogue, affected: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """(id, updated_at, batch): affected films in (updated_at nulls last, id) order, cut in batches."""
    films = films_present(catalogue, affected, "id")
    ranked = global_rank(films, [F.col("updated_at").asc_nulls_last(), F.col("id")], "r")
    return ranked.select("id", "updated_at", F.floor((F.col("r") - 1) / size).cast("bigint").alias("batch"))


def fanout_sizes(catalogue: Catalogue, cursors: dict[str, Cursor]) -> DataFrame:
    """(source, entity_id, films): how many present films each new person or genre reaches."""
    films = catalogue.film_work.select(F.col("id").alias("fid"))
    out = None
    for source, table, links, key in (
            ("person", catalogue.person, catalogue.person_film_work, "person_id"),
            ("genre", catalogue.genre, catalogue.genre_film_work, "genre_id")):
        changed = new_rows(table, cursors.get(source)).select(F.col("id").alias("__eid"))
        pairs = keyed_join(links.select(key, "film_work_id"), changed, key, "__eid", "left_semi")
        pairs = pairs.join(films, F.col("film_work_id") == F.col("fid"), "left_semi").distinct()
        counts = pairs.groupBy(key).count()
        sized = (changed.join(counts, changed["__eid"] == counts[key], "left")
                 .select(F.lit(source).alias("source"), F.col("__eid").alias("entity_id"),
                         F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("films")))
        out = sized if out is None else out.unionByName(sized)
    return out


def film_changes(change_log: DataFrame) -> DataFrame:
    return change_log.where((F.col("source") == "film_work") & (F.col("op") == "upsert"))


def skip_processed(change_log: DataFrame, cursor: Cursor | None) -> DataFrame:
    """Film ids with a change committed after the cursor time whose version is not handled yet.

    Handled versions are the (entity_id, updated_at) pairs committed at or before the
    cursor time; repeated rows and pairs count once.
    """
    films = film_changes(change_log).select("entity_id", "updated_at", "committed_at")
    if cursor is None or cursor[0] is None:
        candidates = films
        handled = films.limit(0)
    else:
        t = F.lit(cursor[0])
        candidates = films.where(F.col("committed_at") > t)
        handled = films.where(F.col("committed_at") <= t)
    pending = candidates.select("entity_id", "updated_at").join(
        handled.select("entity_id", "updated_at"), ["entity_id", "updated_at"], "left_anti")
    return pending.select(F.col("entity_id").alias("id")).distinct()


def restrict_by_keys(film_work: DataFrame, change_log: DataFrame) -> DataFrame:
    """film_work rows whose id is named by a film_work row of the change log."""
    keys = change_log.where(F.col("source") == "film_work").select(F.col("entity_id").alias("id"))
    return restrict_to_keys(film_work, keys, "id")


LINK_TABLES = ("genre_film_work", "person_film_work")


def new_link_changes(link_change: DataFrame, cursors: dict[str, Cursor]) -> DataFrame:
    """Link changes newer than the cursor of their link table; a table without one is read whole.

    ``cursors`` holds (committed_at, last change_id) by link table.
    """
    new = F.lit(False)
    for source in LINK_TABLES:
        new = new | ((F.col("source") == source) & newer_than(cursors.get(source), "committed_at", "change_id"))
    return link_change.where(new)


def relinked_films(link_change: DataFrame, cursors: dict[str, Cursor], film_work: DataFrame) -> DataFrame:
    """(id, sources): films with link rows newer than the cursor of their link table.

    Links of films that ``film_work`` lacks are left out.
    """
    films = new_link_changes(link_change, cursors).groupBy(F.col("film_work_id").alias("id")).agg(
        F.array_sort(F.collect_set("source")).alias("sources"))
    return films.join(film_work.select("id"), "id", "left_semi")
