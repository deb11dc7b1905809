"""Index maintenance outside the cycle: direct upserts, deletes, submitted documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators import checks, validation
from docsync.operators.changes import Cursor, new_rows
from docsync.operators.documents import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, build_documents
from docsync.plans.store import IndexStore, upsert_with_state
from docsync.sources.catalog import Catalogue


def document_upsert(index_docs: DataFrame, catalogue: Catalogue, cursor: Cursor | None) -> DataFrame:
    """Documents of films newer than the film cursor replace or join the index, with state."""
    changed = new_rows(catalogue.film_work, cursor).select("id")
    fresh = build_documents(catalogue, films=changed)
    return upsert_with_state(index_docs.select(*DOCUMENT_COLUMNS), fresh)


def deleted_films(change_log: DataFrame, film_work: DataFrame) -> DataFrame:
    """Ids the log reports deleted that film_work no longer holds."""
    deletes = (change_log.where((F.col("source") == "film_work") & (F.col("op") == "delete"))
               .select(F.col("entity_id").alias("id")).distinct())
    return deletes.join(film_work.select("id"), "id", "left_anti")


def apply_deletes(store: IndexStore, change_log: DataFrame, film_work: DataFrame) -> DataFrame:
    """Remove the documents of deleted films from the index; return it."""
    store.update(deleted=store.read_documents().select("id").join(deleted_films(change_log, film_work), "id", "left_semi"))
    return store.read_documents()


def repair_stale(store: IndexStore, catalogue: Catalogue) -> DataFrame:
    """Rebuild the documents that no longer match the catalogue; return the index with ``repaired``.

    All other documents stay as stored, and no cursor moves.
    """
    # The comparison has the fresh documents already, so they are written from there.
    version = store.update(checks.renewed_documents(store.read_documents(), build_documents(catalogue)))
    stale = store.updates.read(version, DOCUMENT_SCHEMA).select("id")
    marked = stale.withColumn("repaired", F.lit(True))
    return store.read_documents().join(marked, "id", "left").withColumn("repaired", F.coalesce("repaired", F.lit(False)))


def submission_intake(store: IndexStore, submissions: DataFrame, quarantine_dir: str) -> DataFrame:
    """Validate submissions, quarantine the rejects with their reason, upsert the latest
    valid document per id; return the index afterwards."""
    judged = validation.validate(submissions).checkpoint(eager=True)
    (judged.where(~F.col("valid")).select("submission_id", "payload", "reason")
     .write.mode("overwrite").parquet(quarantine_dir))
    store.update(validation.latest_valid_documents(judged))
    return store.read_documents()
