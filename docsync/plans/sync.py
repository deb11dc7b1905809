"""Sync cycles: find what changed, rebuild the affected documents, upsert, move cursors.

One cycle is a handful of Spark jobs: a small one that fixes the upper bound of each
source (so a source that keeps moving cannot push a cursor past what was written), the
document rebuild of the affected films, their documents written as one update, and last
the cursor table. Only cursor values reach the driver.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators import bulk, changes
from docsync.operators.changes import Cursor, newer_than
from docsync.operators.documents import build_documents
from docsync.plans.maintenance import deleted_films
from docsync.plans.store import LINK_CURSOR_SCHEMA, IndexStore
from docsync.sources.catalog import SOURCES, Catalogue
from docsync.sources.store import MARKER, SnapshotTable, exists


class StopRequested(RuntimeError):
    """Raised by the fault hook to stop a cycle at a chosen point."""


def _not_after(bound: Cursor | None, time: str = "updated_at", key: str = "id") -> F.Column:
    """Rows at or before ``bound`` = (time, key)."""
    if bound is None:
        return F.lit(False)
    t, last = bound
    return (F.col(time) < F.lit(t)) | ((F.col(time) == F.lit(t)) & (F.col(key) <= F.lit(last)))


def fix_bounds(catalogue: Catalogue, cursors: dict[str, Cursor]) -> dict[str, Cursor | None]:
    """The greatest new (updated_at, id) of each source now: the cycle reads up to it."""
    newest = changes.newest_per_source(changes.changed_rows(catalogue, cursors)).collect()
    found = {r["source"]: (r["updated_at"], r["last_id"]) for r in newest}
    return {s: found.get(s) for s in SOURCES}


def affected_in_cycle(catalogue: Catalogue, cursors: dict[str, Cursor],
                      bounds: dict[str, Cursor | None], lookback: dt.timedelta | None = None) -> DataFrame:
    """(id, causes) of the films a cycle rebuilds.

    Changed entities are those newer than the cursor and not after the cycle's bound (or,
    with ``lookback``, newer than cursor time minus the look-back); their films are looked
    up in the full catalogue.
    """
    def changed(source: str) -> DataFrame:
        cur = cursors.get(source)
        proper = newer_than(cur) & _not_after(bounds.get(source))
        if lookback is not None:
            # Re-read the look-back window: rows older than the cursor are never past the bound.
            cond = newer_than(cur, lookback=lookback) & (~newer_than(cur) | _not_after(bounds.get(source)))
        else:
            cond = proper
        return catalogue.table(source).select("id", "updated_at").where(cond)

    direct = changed("film_work").select("id", F.lit("film").alias("cause"))
    by_person = changes.films_present(catalogue, changes.linked_films(
        catalogue.person_film_work, changed("person"), "person_id"))
    by_genre = changes.films_present(catalogue, changes.linked_films(
        catalogue.genre_film_work, changed("genre"), "genre_id"))
    causes = (direct.unionByName(by_person.select("id", F.lit("person").alias("cause")))
              .unionByName(by_genre.select("id", F.lit("genre").alias("cause"))))
    return causes.groupBy("id").agg(F.array_sort(F.collect_set("cause")).alias("causes"))


def next_cursors(old: DataFrame | None, bounds: dict[str, Cursor | None], spark) -> DataFrame:
    """The cursor table after a cycle: each source moved to its bound, never back."""
    return changes.cursor_frame(spark, changes.merge_cursor_values(changes.read_cursors(old), bounds))


def run_cycle(store: IndexStore, catalogue: Catalogue, lookback: dt.timedelta | None = None,
              stop_at: str | None = None) -> DataFrame:
    """One incremental cycle over ``store``; returns the document table afterwards.

    ``stop_at`` ("before_documents", "during_documents", "after_documents") stops the
    cycle at that point with ``StopRequested``, leaving the store as a crash would.
    """
    spark = store.spark
    old_cursor_table = store.read_cursors()
    cursors = changes.read_cursors(old_cursor_table)
    bounds = fix_bounds(catalogue, cursors)
    # Materialised once: the fan-out feeds three semi joins and the upsert.
    ids = affected_in_cycle(catalogue, cursors, bounds, lookback).select("id").checkpoint(eager=True)
    rebuilt = build_documents(catalogue, films=ids)
    if stop_at == "before_documents":
        raise StopRequested(stop_at)
    if stop_at == "during_documents":
        _remove_marker(store.updates, store.update(rebuilt))
        raise StopRequested(stop_at)
    if not ids.isEmpty():
        store.update(rebuilt)
    if stop_at == "after_documents":
        raise StopRequested(stop_at)
    store.write_cursors(next_cursors(old_cursor_table, bounds, spark))
    return store.read_documents()


def _remove_marker(table: SnapshotTable, version: int) -> None:
    """Leave a version as a crash during its write would: files without the commit marker."""
    jvm = table.spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{table.path(version)}/{MARKER}")
    marker.getFileSystem(table.spark.sparkContext._jsc.hadoopConfiguration()).delete(marker, False)


def link_bounds(link_change: DataFrame, cursors: dict[str, Cursor]) -> dict[str, Cursor]:
    """The greatest new (committed_at, change_id) of each link table; tables without new rows are absent."""
    newest = changes.new_link_changes(link_change, cursors).groupBy("source").agg(
        F.max(F.struct("committed_at", "change_id")).alias("m"))
    return {r["source"]: tuple(r["m"]) for r in newest.collect()}


def run_complete_cycle(store: IndexStore, catalogue: Catalogue, change_log: DataFrame, link_change: DataFrame,
                       stop_at: str | None = None) -> DataFrame:
    """One cycle that follows edited rows, link-only edits and deleted films; returns the index afterwards.

    All changes up to bounds fixed at the start are read, then the documents are written, then the
    cursors of the catalogue tables and of the link tables. ``stop_at`` ("before_documents",
    "after_documents", "between_cursors") stops the cycle there with ``StopRequested``; as no
    cursor ever runs ahead of the documents, the next cycle makes up for what is missing.
    """
    spark = store.spark
    old_cursor_table = store.read_cursors()
    cursors = changes.read_cursors(old_cursor_table)
    bounds = fix_bounds(catalogue, cursors)
    old_links = store.read_link_cursors()
    links = {} if old_links is None else changes.read_cursors(old_links.toDF("source", "updated_at", "last_id"))
    linked_until = link_bounds(link_change, links)

    seen = F.lit(False)
    for source, bound in linked_until.items():
        seen = seen | ((F.col("source") == source) & _not_after(bound, "committed_at", "change_id"))
    relinked = changes.relinked_films(link_change.where(seen), links, catalogue.film_work)
    ids = (affected_in_cycle(catalogue, cursors, bounds).select("id").union(relinked.select("id"))
           .distinct().checkpoint(eager=True))
    # Only documents that the index still holds need to go, however many films were ever deleted.
    gone = (store.read_documents().select("id")
            .join(deleted_films(change_log, catalogue.film_work), "id", "left_semi").checkpoint(eager=True))
    if stop_at == "before_documents":
        raise StopRequested(stop_at)
    if not (ids.isEmpty() and gone.isEmpty()):
        store.update(build_documents(catalogue, films=ids), deleted=gone)
    if stop_at == "after_documents":
        raise StopRequested(stop_at)
    store.write_cursors(next_cursors(old_cursor_table, bounds, spark))
    if stop_at == "between_cursors":
        raise StopRequested(stop_at)
    moved = changes.merge_cursor_values(links, linked_until)
    store.write_link_cursors(spark.createDataFrame([(s, *c) for s, c in sorted(moved.items())], LINK_CURSOR_SCHEMA))
    return store.read_documents()


def run_periodic(store: IndexStore, load_catalogue, interval_seconds: float = 30.0,
                 max_cycles: int | None = None, should_stop=None, compact_after: int = 100) -> DataFrame:
    """Run cycles with a pause between them until ``should_stop()`` or ``max_cycles``.

    ``load_catalogue()`` is called for each cycle, so every cycle sees the tables as they
    are then. Cursors and documents persist in ``store`` between cycles and restarts. After
    ``compact_after`` updates the index is written whole, so that readers merge no more than that.
    """
    cycles = 0
    docs = store.read_documents()
    while True:
        docs = run_cycle(store, load_catalogue())
        if len(store.pending_updates()) >= compact_after:
            store.compact()
            docs = store.read_documents()
        cycles += 1
        if (max_cycles is not None and cycles >= max_cycles) or (should_stop and should_stop()):
            return docs
        time.sleep(interval_seconds)


def run_pass(store: IndexStore, catalogue: Catalogue, source: str,
             deliver_dir: str | None = None, batch_size: int = bulk.BATCH_SIZE) -> DataFrame:
    """One pass for a person or genre change: rebuild the films its changes reach, upsert,
    then move only that source's cursor. Returns the rebuilt documents.

    With ``deliver_dir`` the rebuilt documents are also delivered as NDJSON bulk files in
    batches of ``batch_size``, in (updated_at nulls last, id) order.
    """
    spark = store.spark
    old_cursor_table = store.read_cursors()
    cursors = changes.read_cursors(old_cursor_table)
    bound = fix_bounds(catalogue, cursors)[source]
    table = catalogue.table(source)
    changed = table.select("id", "updated_at").where(newer_than(cursors.get(source)) & _not_after(bound))
    links, key = ((catalogue.person_film_work, "person_id") if source == "person"
                  else (catalogue.genre_film_work, "genre_id"))
    # Ids of missing films may be among these; building the documents drops them.
    films = changes.linked_films(links, changed, key).select(F.col("film_work_id").alias("id")).distinct().checkpoint(eager=True)
    written = store.read_updated([] if films.isEmpty() else [store.update(build_documents(catalogue, films=films))])
    if deliver_dir is not None:
        # What was just written is delivered, so the documents are built once.
        batches = changes.ordered_batches(catalogue, films, batch_size)
        bulk.export_batches(written.join(batches.select("id", "batch", "updated_at"), "id"), deliver_dir)
    store.write_cursors(next_cursors(old_cursor_table, {source: bound}, spark))
    return written


def run_film_pass(store: IndexStore, catalogue: Catalogue, page_size: int = changes.PAGE_SIZE,
                  pages_per_commit: int = 1) -> DataFrame:
    """Rebuild changed films page by page in (updated_at, id) order.

    Pages are numbered once (one distributed ranking); each group of
    ``pages_per_commit`` pages is rebuilt and upserted, then the film cursor moves to the
    last row of that group, so a stop loses nothing and a restart continues after it.
    Returns the documents of all films read.
    """
    cursors = changes.read_cursors(store.read_cursors())
    bound = fix_bounds(catalogue, cursors)["film_work"]
    first = max(store.next_version(), store.updates.free_version(), store.cursors.free_version())
    drained = changes.change_drain(catalogue.film_work.where(_not_after(bound)), cursors.get("film_work"), page_size)
    version = (F.floor((F.col("page") - 1) / max(1, pages_per_commit)) + first).alias("version")
    drained = drained.select("id", "updated_at", version).checkpoint(eager=True)
    last = drained.agg(F.max("version")).first()[0]
    if last is not None:
        # The documents of all pages are built in one job; each commit then only publishes its own.
        built = build_documents(catalogue, films=drained.select("id")).join(drained.select("id", "version"), "id")
        documents = store.updates.stage(built.withColumn("deleted", F.lit(False)), "version")
        ends = store.cursors.stage(cursor_series(drained, cursors, "film_work"), "version")
        for number in range(first, last + 1):
            store.updates.publish(documents, number)
            store.cursors.publish(ends, number)
    return store.read_updated([] if last is None else list(range(first, last + 1)))


def cursor_series(rows: DataFrame, cursors: dict[str, Cursor], source: str) -> DataFrame:
    """(version, source, updated_at, last_id): the cursor table after each version of ``rows``.

    ``source`` moves to the last row of the version, the other cursors stay.
    """
    def entry(name: str, time: F.Column, key: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("source"), time.cast("timestamp").alias("updated_at"), key.cast("string").alias("last_id"))

    ends = rows.groupBy("version").agg(F.max(F.struct("updated_at", "id")).alias("end"))
    table = [entry(s, F.lit(t), F.lit(i)) for s, (t, i) in sorted(cursors.items()) if s != source]
    return ends.select("version", F.inline(F.array(*table, entry(source, F.col("end.updated_at"), F.col("end.id")))))


def full_reindex(store: IndexStore, catalogue: Catalogue, export_dir: str) -> DataFrame:
    """Rebuild every document, write the document table and the NDJSON export, then the
    cursors: per source the greatest (updated_at, id), null when no row has a time."""
    spark = store.spark
    # Cursors first: a row that arrives during the rebuild is then new to the next cycle.
    parts = []
    for s in SOURCES:
        top = (catalogue.table(s).where(F.col("updated_at").isNotNull())
               .agg(F.max(F.struct("updated_at", "id")).alias("m")))
        parts.append(top.select(F.lit(s).alias("source"), F.col("m.updated_at").alias("updated_at"),
                                F.col("m.id").alias("last_id")))
    cursors = parts[0].unionByName(parts[1]).unionByName(parts[2]).checkpoint(eager=True)
    docs = build_documents(catalogue)
    store.write_documents(docs)
    bulk.export(store.read_documents(), export_dir)
    store.write_cursors(cursors)
    return store.read_documents()


def read_pages(store_root: str, spark, source_tables: dict[str, DataFrame], cursor_table: DataFrame | None,
               page_size: int = changes.PAGE_SIZE, stop_after_pages: int | None = None) -> int:
    """Read every new row of each source page by page, saving the cursor after each page.

    The new rows of a source are cut into pages and written in one job, out of sight. Then each page is
    published, and after it the cursor table of the same number. A stop at any point and a new call
    continue from the saved cursors; a page without its cursor table does not count, so no row is kept
    twice. Each source is read again for rows that came meanwhile, until there are none. Returns
    the pages read in this call.
    """
    saved = SnapshotTable(spark, f"{store_root}/cursors")
    if saved.latest_version() is None and cursor_table is not None:
        saved.write(cursor_table.select("source", "updated_at", "last_id"), 0)
    cursors = changes.read_cursors(saved.read(schema="source string, updated_at timestamp, last_id string"))
    stores = {s: SnapshotTable(spark, f"{store_root}/pages/source={s}") for s in source_tables}
    version = max(1, saved.free_version(), *[s.free_version() for s in stores.values()])
    pages = 0
    for source, table in source_tables.items():
        while True:
            drained = changes.change_drain(table, cursors.get(source), page_size)
            drained = drained.select("id", "updated_at", "pos", (F.col("page") + (version - 1)).alias("version")).checkpoint(eager=True)
            newest = drained.agg(F.max("version"), F.max(F.struct("updated_at", "id"))).first()
            if newest[0] is None:
                break
            rows = stores[source].stage(drained, "version")
            ends = saved.stage(cursor_series(drained, cursors, source), "version")
            for number in range(version, newest[0] + 1):
                stores[source].publish(rows, number)
                saved.publish(ends, number)
                pages += 1
                if stop_after_pages is not None and pages >= stop_after_pages:
                    return pages
            version = newest[0] + 1
            cursors = changes.merge_cursor_values(cursors, {source: tuple(newest[1])})
    return pages


def pages_read(spark, store_root: str) -> DataFrame:
    """(source, id, updated_at) of every row read by ``read_pages``."""
    schema = "id string, updated_at timestamp, source string, v int"
    if not exists(spark, f"{store_root}/pages"):
        return spark.createDataFrame([], schema).select("source", "id", "updated_at")
    saved = spark.createDataFrame([(v,) for v in SnapshotTable(spark, f"{store_root}/cursors").versions()], "v int")
    rows = spark.read.schema(schema).option("basePath", f"{store_root}/pages").parquet(f"{store_root}/pages/source=*/v=*")
    return rows.join(saved, "v", "left_semi").select("source", "id", "updated_at")
