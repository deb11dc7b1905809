"""One function per named job, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Every function reads whole
tables (no sampling, no row caps) and returns a lazy DataFrame; jobs that keep state
write it below the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import analysis, bulk, changelog, changes, checks, search, spelling, textsearch, topk, validation
from docsync.operators import documents as docs_ops
from docsync.plans import delivery, maintenance, sync
from docsync.plans.store import IndexStore, index_documents
from docsync.session import new_work_dir
from docsync.sources.catalog import Catalogue, read_table, split_by_key_ranges, table_path
from docsync.streaming import changes as stream_changes


def film_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested search document of every film."""
    return docs_ops.build_documents(Catalogue.from_parquet(spark, data_dir))


def role_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (film, role, name) rows for actors, writers and directors."""
    return docs_ops.role_name_rows(Catalogue.from_parquet(spark, data_dir))


def role_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (film, role, person id, name) rows for actors, writers and directors."""
    return docs_ops.role_object_rows(Catalogue.from_parquet(spark, data_dir))


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (film, genre name) rows, null for a missing genre or no genre at all."""
    return docs_ops.genre_name_rows(Catalogue.from_parquet(spark, data_dir))


def field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film documents with empty name lists and a placeholder description filled in."""
    return docs_ops.apply_field_defaults(film_documents(spark, data_dir))


# ---------------------------------------------------------------- change capture

def _cursors(spark: SparkSession, data_dir: str) -> dict:
    return changes.read_cursors(read_table(spark, data_dir, "sync_state"))


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film, person and genre rows newer than their source's cursor."""
    return changes.changed_rows(Catalogue.from_parquet(spark, data_dir), _cursors(spark, data_dir))


def change_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first page of 100 new films after the film cursor, oldest first."""
    cat = Catalogue.from_parquet(spark, data_dir)
    return changes.change_page(cat.film_work, _cursors(spark, data_dir).get("film_work"))


def change_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """All new films, numbered into pages of 100 as a page-by-page read would deliver them."""
    cat = Catalogue.from_parquet(spark, data_dir)
    return changes.change_drain(cat.film_work, _cursors(spark, data_dir).get("film_work"))


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next cursor of each source after reading all its new rows."""
    return changes.high_water_mark(Catalogue.from_parquet(spark, data_dir),
                                   read_table(spark, data_dir, "sync_state"))


def person_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films linked in any role to people changed since the person cursor."""
    return changes.person_fanout(Catalogue.from_parquet(spark, data_dir), _cursors(spark, data_dir).get("person"))


def genre_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films linked to genres changed since the genre cursor."""
    return changes.genre_fanout(Catalogue.from_parquet(spark, data_dir), _cursors(spark, data_dir).get("genre"))


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films to rebuild in one cycle, each once with its causes."""
    return changes.affected_films(Catalogue.from_parquet(spark, data_dir), _cursors(spark, data_dir))


def ordered_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affected films in updated_at order, cut into consecutive batches of 100."""
    cat = Catalogue.from_parquet(spark, data_dir)
    return changes.ordered_batches(cat, changes.affected_films(cat, _cursors(spark, data_dir)))


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film ids whose logged change is neither handled already nor a repeat."""
    return changes.skip_processed(read_table(spark, data_dir, "change_log"),
                                  _cursors(spark, data_dir).get("film_work"))


def restrict_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """film_work rows whose id the change log names."""
    return changes.restrict_by_keys(read_table(spark, data_dir, "film_work"),
                                    read_table(spark, data_dir, "change_log"))


def fanout_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many films each changed person and genre reaches."""
    return changes.fanout_sizes(Catalogue.from_parquet(spark, data_dir), _cursors(spark, data_dir))


# ---------------------------------------------------------------- change log

def change_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log with redelivered rows removed."""
    return changelog.dedup(read_table(spark, data_dir, "change_log"))


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest logged version of each catalogue row."""
    return changelog.latest_per_key(read_table(spark, data_dir, "change_log"))


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes a (updated_at, id) cursor would miss because a newer one committed first."""
    return changelog.late_changes(read_table(spark, data_dir, "change_log"))


def sync_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 commit lag per source."""
    return changelog.lag_quantiles(read_table(spark, data_dir, "change_log"))


def approx_affected_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct films each commit day's changes require to rebuild."""
    cat = Catalogue.from_parquet(spark, data_dir)
    return changelog.approx_affected_per_day(read_table(spark, data_dir, "change_log"), cat.film_work,
                                             cat.person_film_work, cat.genre_film_work)


# ---------------------------------------------------------------- checks

def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several people."""
    return checks.namesakes(read_table(spark, data_dir, "person"))


def dangling_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows pointing to a missing film, person or genre."""
    return checks.dangling_links(Catalogue.from_parquet(spark, data_dir))


def duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows occurring more than once."""
    return checks.duplicate_links(Catalogue.from_parquet(spark, data_dir))


def unlisted_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role values that documents leave out."""
    return checks.unlisted_roles(read_table(spark, data_dir, "person_film_work"))


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films missing from the index and index documents without a film."""
    return checks.index_coverage(read_table(spark, data_dir, "movie_index"), read_table(spark, data_dir, "film_work"))


def stale_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents that no longer match the catalogue, with the differing fields."""
    return checks.stale_documents(read_table(spark, data_dir, "movie_index"), film_documents(spark, data_dir))


# ---------------------------------------------------------------- lookups

def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drama documents rated 7.0 to 9.0."""
    docs = docs_ops.build_documents(Catalogue.from_parquet(spark, data_dir), with_people=False)
    return search.keyword_filter(docs)


def title_exact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose raw title equals a search request exactly."""
    return search.title_exact_lookup(read_table(spark, data_dir, "search_request"),
                                     read_table(spark, data_dir, "film_work"))


def sort_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents ranked by raw title."""
    return search.sort_by_title(read_table(spark, data_dir, "film_work").select("id", "title"))


def genre_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of documents per genre name."""
    return search.genre_facets(docs_ops.genre_name_rows(Catalogue.from_parquet(spark, data_dir)))


# ---------------------------------------------------------------- bulk payloads

def bulk_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action and source lines of every film document."""
    return bulk.encode(film_documents(spark, data_dir))


def bulk_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document as NDJSON bulk files in batches of 100; return what was written."""
    out_dir = out_dir or new_work_dir(spark, "bulk_export")
    return bulk.export(film_documents(spark, data_dir), out_dir)


def bulk_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as NDJSON, then parse the files back into documents."""
    out_dir = new_work_dir(spark, "bulk_readback")
    bulk.export(film_documents(spark, data_dir), out_dir)
    return bulk.read_back(spark, out_dir)


def bulk_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed items by error type, and wholly failed responses."""
    return bulk.error_report(read_table(spark, data_dir, "bulk_response"))


# ---------------------------------------------------------------- validation

def strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict and reason for every submitted document."""
    return validation.verdicts(read_table(spark, data_dir, "doc_submission"))


def validation_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submissions and distinct documents per validation outcome."""
    return validation.reject_summary(strict_validation(spark, data_dir))


# ---------------------------------------------------------------- sync jobs

def _store(spark: SparkSession, data_dir: str, name: str) -> IndexStore:
    """A fresh index store that starts from the index export and the sync state."""
    return IndexStore(spark, new_work_dir(spark, name),
                      base_documents=index_documents(read_table(spark, data_dir, "movie_index")),
                      base_cursors=read_table(spark, data_dir, "sync_state"),
                      base_link_cursors=read_table(spark, data_dir, "link_state"))


def incremental_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cycle: changes since the cursors, rebuild affected documents, upsert, new cursors."""
    store = _store(spark, data_dir, "incremental_sync")
    return sync.run_cycle(store, Catalogue.from_parquet(spark, data_dir))


def lookback_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cycle that also re-reads the hour before each cursor, for late commits."""
    store = _store(spark, data_dir, "lookback_sync")
    return sync.run_cycle(store, Catalogue.from_parquet(spark, data_dir), lookback=dt.timedelta(hours=1))


def sync_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A cycle stopped while writing its documents, then run again from the stored state."""
    store = _store(spark, data_dir, "sync_restart")
    catalogue = Catalogue.from_parquet(spark, data_dir)
    try:
        sync.run_cycle(store, catalogue, stop_at="during_documents")
    except sync.StopRequested:
        pass
    return sync.run_cycle(store, catalogue)


def periodic_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service loop, here stopped after two cycles with no pause between them."""
    store = _store(spark, data_dir, "periodic_sync")
    return sync.run_periodic(store, lambda: Catalogue.from_parquet(spark, data_dir),
                             interval_seconds=0, max_cycles=2)


def person_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the films of changed people, upsert, advance the person cursor."""
    store = _store(spark, data_dir, "person_pass")
    return sync.run_pass(store, Catalogue.from_parquet(spark, data_dir), "person")


def genre_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the films of changed genres, delivered in batches of 100, then the genre cursor."""
    store = _store(spark, data_dir, "genre_pass")
    return sync.run_pass(store, Catalogue.from_parquet(spark, data_dir), "genre",
                         deliver_dir=f"{store.root}/delivered")


def film_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild changed films page by page of 100, moving the film cursor after each page."""
    store = _store(spark, data_dir, "film_pass")
    return sync.run_film_pass(store, Catalogue.from_parquet(spark, data_dir))


def full_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every document, write the table and the NDJSON export, then the cursors."""
    store = IndexStore(spark, new_work_dir(spark, "full_reindex"))
    return sync.full_reindex(store, Catalogue.from_parquet(spark, data_dir), f"{store.root}/export")


def cursor_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all new rows in pages with a saved cursor, stopping once and resuming."""
    root = new_work_dir(spark, "cursor_resume")
    cat = Catalogue.from_parquet(spark, data_dir)
    tables = {s: cat.table(s) for s in ("film_work", "person", "genre")}
    state = read_table(spark, data_dir, "sync_state")
    sync.read_pages(root, spark, tables, state, stop_after_pages=1)
    sync.read_pages(root, spark, tables, state)
    return sync.pages_read(spark, root)


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents after replacing those of films changed since the film cursor."""
    cat = Catalogue.from_parquet(spark, data_dir)
    return maintenance.document_upsert(read_table(spark, data_dir, "movie_index"), cat,
                                       _cursors(spark, data_dir).get("film_work"))


def apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index without the documents of films the log reports deleted."""
    store = _store(spark, data_dir, "apply_deletes")
    return maintenance.apply_deletes(store, read_table(spark, data_dir, "change_log"),
                                     read_table(spark, data_dir, "film_work"))


def submission_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate submissions, quarantine rejects, upsert the latest valid document per id."""
    store = _store(spark, data_dir, "submission_intake")
    return maintenance.submission_intake(store, read_table(spark, data_dir, "doc_submission"),
                                         f"{store.root}/quarantine")


def relational_scan(spark: SparkSession, data_dir: str, splits: int = 4) -> DataFrame:
    """Rows of each catalogue table, read with its fixed schema in key ranges.

    Each range is a read of its own that takes the key column only, as a split database read
    would be; the ranges' counts add up to the table's rows.
    """
    keys = {"film_work": "id", "person": "id", "genre": "id",
            "person_film_work": "film_work_id", "genre_film_work": "film_work_id"}
    parts = [part.select(F.lit(name).alias("table_name"))
             for name, key in keys.items()
             for part in split_by_key_ranges(read_table(spark, data_dir, name).select(key), key, splits)]
    return reduce(DataFrame.unionAll, parts).groupBy("table_name").agg(F.count("*").alias("row_count"))


# ---------------------------------------------------------------- text analysis and search

def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase word tokens of film titles and descriptions, with positions."""
    return analysis.film_tokens(read_table(spark, data_dir, "film_work"))


def stopword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film tokens without English and Russian stop words, positions kept."""
    tokens = analysis.film_tokens(read_table(spark, data_dir, "film_work"))
    return tokens.where(analysis.drop_english_stop(F.col("token")) & analysis.drop_russian_stop(F.col("token")))


def stem_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct film-text token with its Porter stem."""
    vocab = analysis.distinct_tokens(read_table(spark, data_dir, "film_work"))
    return vocab.select("token", analysis.porter_stem("token").alias("stem"))


def strip_possessive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct film-text token without a final possessive 's."""
    vocab = analysis.distinct_tokens(read_table(spark, data_dir, "film_work"))
    return vocab.select("token", analysis.strip_possessive(F.col("token")).alias("stripped"))


def stem_russian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct film-text token with its Snowball Russian stem."""
    vocab = analysis.distinct_tokens(read_table(spark, data_dir, "film_work"))
    return vocab.select("token", analysis.russian_stem("token").alias("stem"))


def _term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.term_table(film_documents(spark, data_dir))


def term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequencies per field, term and document over the eight analysed fields."""
    return _term_table(spark, data_dir)


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and total occurrences per field and term."""
    return _term_table(spark, data_dir).groupBy("field", "term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("cf"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 terms of each field found in the most documents."""
    dfs = _term_table(spark, data_dir).groupBy("field", "term").agg(F.count("*").cast("double").alias("df"))
    top = topk.top_k(dfs, ["field"], [F.col("df").desc(), F.col("term")], 100, "r", ["term"])
    return top.select("field", "term", "df")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct terms per field."""
    return _term_table(spark, data_dir).groupBy("field").agg(
        F.approx_count_distinct("term", 0.004).cast("double").alias("terms"))


def query_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of every search request, in order."""
    return analysis.query_terms(read_table(spark, data_dir, "search_request"))


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.query_terms(read_table(spark, data_dir, "search_request"))


def _title_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title rows of the term table; titles need no people, so none are joined."""
    docs = docs_ops.build_documents(Catalogue.from_parquet(spark, data_dir), with_people=False)
    return analysis.term_table(docs.select("id", "title"), fields=("title",))


def text_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best title matches per search request by BM25."""
    return textsearch.text_match(_queries(spark, data_dir), _title_terms(spark, data_dir))


def multi_field_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten best documents per request, each scored by its best field."""
    return textsearch.multi_field_match(_queries(spark, data_dir), _term_table(spark, data_dir))


def search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 Drama title matches per request, by rating."""
    docs = docs_ops.build_documents(Catalogue.from_parquet(spark, data_dir), with_people=False)
    terms = analysis.term_table(docs.select("id", "title"), fields=("title",))
    return textsearch.search_page(_queries(spark, data_dir), terms, docs)


def phrase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose description holds a request's words as a phrase."""
    return textsearch.phrase_match(_queries(spark, data_dir), read_table(spark, data_dir, "film_work"))


def nested_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents where one actor's name holds every term of a request."""
    return textsearch.nested_match(_queries(spark, data_dir), film_documents(spark, data_dir))


# ---------------------------------------------------------------- streaming

def _log_path(data_dir: str) -> str:
    return table_path(data_dir, "change_log")


def streaming_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each catalogue row, maintained from the change log as a stream."""
    w = new_work_dir(spark, "streaming_latest_changes")
    return stream_changes.latest_changes(spark, _log_path(data_dir), f"{w}/out", f"{w}/checkpoint")


def streaming_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-water mark of each source, maintained from the change log as a stream."""
    w = new_work_dir(spark, "streaming_cursor")
    return stream_changes.stream_cursor(spark, _log_path(data_dir), f"{w}/out", f"{w}/checkpoint")


def streaming_affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every film the streamed changes require to rebuild, with causes."""
    w = new_work_dir(spark, "streaming_affected_films")
    return stream_changes.affected_films(spark, _log_path(data_dir), Catalogue.from_parquet(spark, data_dir),
                                         f"{w}/out", f"{w}/checkpoint")


def streaming_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index kept current from the change log read as a stream."""
    store = _store(spark, data_dir, "streaming_sync")
    return stream_changes.sync(spark, _log_path(data_dir), lambda: Catalogue.from_parquet(spark, data_dir),
                               store, f"{store.root}/checkpoint")


# ---------------------------------------------------------------- repair

def repair_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk lines that repair the index: fresh documents of stale or missing films."""
    fresh = film_documents(spark, data_dir)
    targets = checks.repair_targets(read_table(spark, data_dir, "movie_index"), fresh)
    lines = bulk.encode(fresh.join(targets.select("id"), "id", "left_semi"))
    return lines.join(targets, "id").select("id", "reason", "action_line", "source_line")


def film_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 14-field record of every film, bound by column name."""
    return docs_ops.film_records(Catalogue.from_parquet(spark, data_dir))


def document_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film records projected to the document shape."""
    return docs_ops.project_documents(film_record(spark, data_dir))


def film_person_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with their people and roles, keeping films with nobody."""
    return docs_ops.film_person_rows(Catalogue.from_parquet(spark, data_dir))


def film_genre_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with their genres, keeping films with none."""
    return docs_ops.film_genre_rows(Catalogue.from_parquet(spark, data_dir))


def index_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents older than their film's last update, and by how much."""
    return checks.index_lag(read_table(spark, data_dir, "movie_index"), read_table(spark, data_dir, "film_work"))


def bridge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose links to people or genres changed since the last cycle."""
    state = read_table(spark, data_dir, "link_state").toDF("source", "updated_at", "last_id")
    return changes.relinked_films(read_table(spark, data_dir, "link_change"), changes.read_cursors(state),
                                  read_table(spark, data_dir, "film_work"))


def bulk_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents to send again because their last bulk load failed, with the types of failure."""
    return bulk.retry_plan(read_table(spark, data_dir, "bulk_request"), read_table(spark, data_dir, "bulk_response"))


def bulk_delete_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write NDJSON delete actions for index documents whose film was deleted; return them."""
    deleted = maintenance.deleted_films(read_table(spark, data_dir, "change_log"), read_table(spark, data_dir, "film_work"))
    ids = read_table(spark, data_dir, "movie_index").select("id").join(deleted, "id", "left_semi")
    return bulk.export_deletes(ids, new_work_dir(spark, "bulk_delete_export"))


def stale_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The index after rebuilding only the documents that no longer match the catalogue."""
    return maintenance.repair_stale(_store(spark, data_dir, "stale_repair"), Catalogue.from_parquet(spark, data_dir))


def nested_person_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index documents where one person object has the id and the name that a request asks for."""
    return textsearch.person_lookup(read_table(spark, data_dir, "search_request"), read_table(spark, data_dir, "person"),
                                    index_documents(read_table(spark, data_dir, "movie_index")))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each searched word that no film title contains, the closest title word."""
    return spelling.unknown_words(read_table(spark, data_dir, "search_request"), read_table(spark, data_dir, "film_work"))


def complete_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cycle that follows edited rows, link-only edits and deleted films, then moves all cursors."""
    return sync.run_complete_cycle(_store(spark, data_dir, "complete_sync"), Catalogue.from_parquet(spark, data_dir),
                                   read_table(spark, data_dir, "change_log"), read_table(spark, data_dir, "link_change"))


def failed_load_recovery(spark: SparkSession, data_dir: str, sender=bulk.accept_all) -> DataFrame:
    """Send again, from today's catalogue, the documents whose last bulk load failed; keep all responses.

    By default nothing is contacted and every request counts as accepted; pass a ``sender`` to deliver.
    """
    log = delivery.DeliveryLog(spark, new_work_dir(spark, "deliveries"), read_table(spark, data_dir, "bulk_request"),
                               read_table(spark, data_dir, "bulk_response"))
    return delivery.resend_failed(log, Catalogue.from_parquet(spark, data_dir), sender)
