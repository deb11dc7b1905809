"""Streaming jobs over the change log, each restartable from its checkpoint.

The change log is read with the file stream source; the checkpoint records which files
were consumed, so a restart resumes after the last committed micro-batch and a second
run on a finished checkpoint reads nothing. Each micro-batch writes its output through
``foreachBatch`` into a folder named by the batch id (overwritten if the batch is
replayed), so the sinks are exactly-once. Results are read back by merging the
committed batch folders with partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import changelog
from docsync.operators.documents import build_documents
from docsync.plans.store import IndexStore
from docsync.sources.catalog import SCHEMAS, Catalogue
from docsync.sources.store import SnapshotTable


class BatchLog:
    """Append-only output of a stream: one committed folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = SnapshotTable(spark, root)
        self.spark = spark

    def write(self, df: DataFrame, batch_id: int) -> None:
        self.table.write(df, batch_id)

    def read(self, schema: str) -> DataFrame:
        paths = [self.table.path(v) for v in self.table.versions()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


def change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log as a stream: ``path`` is a folder of parquet files, or one file
    (then its folder is watched for files of that name only)."""
    reader = spark.readStream.schema(SCHEMAS["change_log"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def run(stream: DataFrame, handle_batch, checkpoint: str, output_mode: str = "append",
        processing_time: str | None = None, available_now: bool = True):
    """Start ``stream`` with ``foreachBatch(handle_batch)``.

    With ``available_now`` the query consumes what is there and stops (and is awaited);
    otherwise it runs on a ``processing_time`` trigger until stopped by the caller.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(handle_batch))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "30 seconds").start()


LATEST_SCHEMA = ("source string, entity_id string, change_id bigint, op string, "
                 "updated_at timestamp, committed_at timestamp")


def latest_changes(spark: SparkSession, log_path: str, out_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest version of each catalogue row from the streamed change log.

    A streaming aggregation (state kept in the checkpoint's state store) holds the
    greatest (updated_at, change_id) per key; each micro-batch appends the keys it
    updated. Late rows update nothing unless newer; redeliveries change nothing.
    """
    stream = change_stream(spark, log_path, max_files_per_trigger)
    agg = stream.groupBy("source", "entity_id").agg(
        F.max(F.struct("updated_at", "change_id", "op", "committed_at")).alias("m"))
    log = BatchLog(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("source", "entity_id", "m.change_id", "m.op", "m.updated_at",
                               "m.committed_at"), batch_id)

    run(agg, handle, checkpoint, output_mode="update")
    return read_latest_changes(spark, out_root)


def read_latest_changes(spark: SparkSession, out_root: str) -> DataFrame:
    rows = BatchLog(spark, out_root).read(LATEST_SCHEMA)
    return changelog.latest_per_key(rows)


def stream_cursor(spark: SparkSession, log_path: str, out_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the high-water mark of each source: its greatest upsert (updated_at, entity_id).

    The cursor rows updated by each micro-batch are written with that batch.
    """
    stream = change_stream(spark, log_path, max_files_per_trigger).where(F.col("op") == "upsert")
    agg = stream.groupBy("source").agg(F.max(F.struct("updated_at", "entity_id")).alias("m"))
    log = BatchLog(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.select("source", F.col("m.updated_at").alias("updated_at"),
                               F.col("m.entity_id").alias("last_id")), batch_id)

    run(agg, handle, checkpoint, output_mode="update")
    return read_cursor(spark, out_root)


def read_cursor(spark: SparkSession, out_root: str) -> DataFrame:
    rows = BatchLog(spark, out_root).read("source string, updated_at timestamp, last_id string")
    top = rows.groupBy("source").agg(F.max(F.struct("updated_at", "last_id")).alias("m"))
    return top.select("source", F.col("m.updated_at").alias("updated_at"), F.col("m.last_id").alias("last_id"))


def affected_films(spark: SparkSession, log_path: str, catalogue: Catalogue, out_root: str,
                   checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Collect every film the streamed upserts require to rebuild, with its causes.

    Each micro-batch joins its upserts to the current film and link tables and appends
    the distinct (film id, cause) pairs it finds; reading groups them per film.
    """
    stream = change_stream(spark, log_path, max_files_per_trigger)
    log = BatchLog(spark, out_root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reached = changelog.affected_per_upsert(batch, catalogue.film_work, catalogue.person_film_work,
                                                catalogue.genre_film_work)
        log.write(reached.distinct(), batch_id)

    run(stream, handle, checkpoint)
    return read_affected(spark, out_root)


def read_affected(spark: SparkSession, out_root: str) -> DataFrame:
    rows = BatchLog(spark, out_root).read("id string, cause string")
    return rows.groupBy("id").agg(F.array_sort(F.collect_set("cause")).alias("causes"))


def without_repeats(changes: DataFrame, remember: str = "7 days") -> DataFrame:
    """The streamed log without changes delivered again, in the same batch or a later one.

    Change ids are kept as state for ``remember`` after they arrive. Time of arrival decides, not that
    of the change, so no late change is taken for an old one.
    """
    arrived = changes.withColumn("arrived", F.current_timestamp()).withWatermark("arrived", remember)
    return arrived.dropDuplicatesWithinWatermark(["change_id"]).drop("arrived")


def sync(spark: SparkSession, log_path: str, load_catalogue, store: IndexStore, checkpoint: str,
         max_files_per_trigger: int | None = None, available_now: bool = True,
         processing_time: str | None = None):
    """Keep the index current from the streamed change log; repeated deliveries rebuild nothing."""
    stream = without_repeats(change_stream(spark, log_path, max_files_per_trigger))
    return follow(stream, load_catalogue, store, checkpoint, available_now, processing_time)


def follow(changes: DataFrame, load_catalogue, store: IndexStore, checkpoint: str, available_now: bool = True,
           processing_time: str | None = None):
    """Keep the index current from a stream of changes (source, entity_id, op, updated_at).

    Each micro-batch finds the films its upserts reach, rebuilds their documents from
    the catalogue as it is then (``load_catalogue()``), and writes only those, as update
    ``batch_id + 1``, so a replayed batch writes the same update again. Deletes are ignored;
    late rows count like any other.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # A stream that remembers change ids ends with a batch without rows: the links are not read for it.
        changed = batch.select("source", "entity_id", "op").distinct().checkpoint(eager=True)
        if changed.isEmpty():
            return
        catalogue = load_catalogue()
        reached = changelog.films_to_rebuild(changed, catalogue.film_work, catalogue.person_film_work,
                                             catalogue.genre_film_work).distinct().checkpoint(eager=True)
        if not reached.isEmpty():
            store.update(build_documents(catalogue, films=reached), version=batch_id + 1)

    query = run(changes, handle, checkpoint, available_now=available_now, processing_time=processing_time)
    return store.read_documents() if available_now else query
