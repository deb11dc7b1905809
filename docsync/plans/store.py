"""The index: whole snapshots of the documents, the updates since then, and the cursors.

A cycle writes only the documents that it changed, as one update; a reader takes the newest
whole snapshot and lets later updates replace its documents. Documents are written first and
cursors last: if a cycle stopped between the two, the next one sees the same changes again
and, since documents are replaced whole, reaches the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators.documents import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from docsync.operators.joins import without_keys
from docsync.sources.store import SnapshotTable

CURSOR_SCHEMA = "source string, updated_at timestamp, last_id string"
LINK_CURSOR_SCHEMA = "source string, committed_at timestamp, last_change_id bigint"


class IndexStore:
    """Documents, updates and cursors below one root folder.

    ``base_documents`` and the base cursors (an existing index export and its cursor tables)
    stand in until the first snapshot is written, so starting from them copies nothing.
    Snapshots and updates share one series of version numbers. An update counts once it is
    complete and may be written again under its number, which changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, base_documents: DataFrame | None = None,
                 base_cursors: DataFrame | None = None, base_link_cursors: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.documents = SnapshotTable(spark, f"{self.root}/documents")
        self.updates = SnapshotTable(spark, f"{self.root}/updates")
        self.cursors = SnapshotTable(spark, f"{self.root}/cursors")
        self.link_cursors = SnapshotTable(spark, f"{self.root}/link_cursors")
        self.base_documents = None if base_documents is None else base_documents.select(*DOCUMENT_COLUMNS)
        self.base_cursors = None if base_cursors is None else base_cursors.select("source", "updated_at", "last_id")
        self.base_link_cursors = base_link_cursors

    def seed(self, documents: DataFrame | None, cursors: DataFrame | None) -> None:
        """Start the store from an existing index and cursor table (either may be None)."""
        if documents is not None and self.documents.latest_version() is None:
            self.documents.write(documents.select(*DOCUMENT_COLUMNS), 0)
        if cursors is not None and self.cursors.latest_version() is None:
            self.write_cursors(cursors)

    def next_version(self) -> int:
        return 1 + max([-1, *self.documents.versions(), *self.updates.versions()])

    def pending_updates(self) -> list[int]:
        """Versions of the updates that the newest snapshot does not hold yet."""
        whole = self.documents.latest_version()
        return [v for v in self.updates.versions() if whole is None or v > whole]

    def read_documents(self) -> DataFrame:
        docs = self.documents.read(schema=DOCUMENT_SCHEMA)
        if docs is None:
            docs = self.starting_documents()
        versions = self.pending_updates()
        if not versions:
            return docs
        rows = self._merged(versions)
        return without_keys(docs, rows).unionByName(
            rows.where("not deleted").select(*DOCUMENT_COLUMNS))

    def read_updated(self, versions: list[int]) -> DataFrame:
        """The documents that these updates replaced or inserted, without reading the rest of the index."""
        if not versions:
            return self.spark.createDataFrame([], DOCUMENT_SCHEMA)
        return self._merged(versions).where("not deleted").select(*DOCUMENT_COLUMNS)

    def _merged(self, versions: list[int]) -> DataFrame:
        """The rows of some updates, of each id only the newest."""
        rows = (self.spark.read.schema(DOCUMENT_SCHEMA + ", deleted boolean, v int").option("basePath", self.updates.root)
                .parquet(*[self.updates.path(v) for v in versions]))
        if len(versions) > 1:
            newest = F.max_by(F.struct(*rows.columns), "v").alias("r")
            rows = rows.groupBy("id").agg(newest).select("r.*")
        return rows

    def starting_documents(self) -> DataFrame:
        """The index before any snapshot."""
        if self.base_documents is not None:
            return self.base_documents
        return self.spark.createDataFrame([], DOCUMENT_SCHEMA)

    def write_documents(self, docs: DataFrame) -> int:
        """Write the whole index anew."""
        return self.documents.write(docs.select(*DOCUMENT_COLUMNS), self.next_version())

    def compact(self) -> None:
        """Write the index with its updates as a new snapshot, which spares later readers the merge."""
        self.write_documents(self.read_documents())

    def update(self, rebuilt: DataFrame | None = None, deleted: DataFrame | None = None, version: int | None = None) -> int:
        """Replace whole, or insert, the documents ``rebuilt`` and remove those of the ids ``deleted``.

        No id may be in both. Only these documents are written.
        """
        rows = self.spark.createDataFrame([], DOCUMENT_SCHEMA) if rebuilt is None else rebuilt.select(*DOCUMENT_COLUMNS)
        rows = rows.withColumn("deleted", F.lit(False))
        if deleted is not None:
            rows = rows.unionByName(deleted.select("id", F.lit(True).alias("deleted")), allowMissingColumns=True)
        return self.updates.write(rows, self.next_version() if version is None else version)

    def read_cursors(self) -> DataFrame | None:
        cursors = self.cursors.read(schema=CURSOR_SCHEMA)
        return self.base_cursors if cursors is None else cursors

    def write_cursors(self, cursors: DataFrame) -> int:
        # One row per source at most, so a single file.
        return self.cursors.write(cursors.select("source", "updated_at", "last_id").coalesce(1))

    def read_link_cursors(self) -> DataFrame | None:
        cursors = self.link_cursors.read(schema=LINK_CURSOR_SCHEMA)
        return self.base_link_cursors if cursors is None else cursors

    def write_link_cursors(self, cursors: DataFrame) -> int:
        return self.link_cursors.write(cursors.coalesce(1))


def index_documents(movie_index: DataFrame) -> DataFrame:
    """An index export in the document shape (its export time dropped)."""
    return movie_index.select(*DOCUMENT_COLUMNS)


def upsert_with_state(old: DataFrame, new: DataFrame) -> DataFrame:
    """Documents of ``new`` replace those of ``old``, with ``state``: replaced, inserted or kept."""
    old_ids = old.select("id", F.lit(True).alias("__had"))
    fresh = (new.join(old_ids, "id", "left")
             .withColumn("state", F.when(F.col("__had"), F.lit("replaced")).otherwise(F.lit("inserted")))
             .drop("__had"))
    kept = without_keys(old, new).withColumn("state", F.lit("kept"))
    return kept.unionByName(fresh.select(*kept.columns))
