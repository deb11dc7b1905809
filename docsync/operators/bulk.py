"""Bulk index payloads: NDJSON encoding, batched export, read-back and response reports.

Each document becomes an action line ``{"index": {"_index": ..., "_id": ...}}`` and a
source line with all eleven fields, nulls written out. The pair is carried as one text
row so that no file split can separate the two lines.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators.documents import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from docsync.operators.json_text import parsed_json
from docsync.operators.ordering import global_index
from docsync.sources.catalog import SCHEMAS

INDEX_NAME = "movies"
BATCH_SIZE = 100
FILE_BATCHES = 1000
ACTION = '{"index":'
RESPONSE_FAILED = "response_failed"
NO_ANSWER = 0


def encode(docs: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """(id, action_line, source_line) per document."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in DOCUMENT_COLUMNS]), {"ignoreNullFields": "false"})
    return docs.select("id", action.alias("action_line"), source.alias("source_line"))


def export(docs: DataFrame, path: str, batch_size: int = BATCH_SIZE, index: str = INDEX_NAME,
           file_batches: int = FILE_BATCHES) -> DataFrame:
    """Write NDJSON bulk files of whole batches, each of at most ``batch_size`` documents.

    Documents are numbered consecutively (per-partition counts, no global sort), so
    every batch but the last holds exactly ``batch_size`` documents. A file holds up to
    ``file_batches`` batches. Returns (id, batch, action_line, source_line).
    """
    numbered = global_index(encode(docs, index), "__n")
    batched = numbered.select("id", (F.floor((F.col("__n") - 1) / batch_size)).cast("bigint").alias("batch"),
                              F.col("__n").alias("__order"), "action_line", "source_line")
    _write_batches(batched, path, file_batches)
    return batched.drop("__order")


def export_batches(docs: DataFrame, path: str, index: str = INDEX_NAME, file_batches: int = FILE_BATCHES) -> DataFrame:
    """Write documents that already carry a ``batch`` number (and ``updated_at`` for the
    order inside a batch) as ``export`` does. Returns (id, batch, action_line, source_line)."""
    lines = encode(docs, index).join(docs.select("id", "batch", F.struct(
        F.col("updated_at").isNull(), "updated_at", "id").alias("__order")), "id")
    _write_batches(lines, path, file_batches)
    return lines.select("id", "batch", "action_line", "source_line")


def _write_batches(lines: DataFrame, path: str, file_batches: int) -> None:
    """Each batch becomes one row of text, so no file can split it, however short it is.

    Small partitions are merged after the shuffle, so the number of files follows the size.
    """
    pair = F.struct("__order", F.concat_ws("\n", "action_line", "source_line").alias("lines"))
    batches = lines.groupBy("batch").agg(F.array_sort(F.collect_list(pair)).alias("pairs"))
    (batches.select(F.array_join("pairs.lines", "\n").alias("value"))
     .write.mode("overwrite").option("maxRecordsPerFile", file_batches).text(path))


def accept_all(body: str) -> tuple[int, str]:
    """A sender for dry runs: it contacts nothing and reports success."""
    return 200, "{}"


def _requests(sender):
    """Send the lines of one request; its response as one row."""
    def run(lines: pa.Table) -> pa.Table:
        pairs = zip(lines["action_line"].to_pylist(), lines["source_line"].to_pylist(), strict=True)
        try:
            status, body = sender("".join(f"{action}\n{source}\n" for action, source in pairs))
        except Exception as error:  # whatever went wrong, the other requests go on
            status, body = NO_ANSWER, repr(error)
        return pa.table({"response_id": lines["request"][:1], "sent_at": [dt.datetime.now(dt.timezone.utc)],
                         "http_status": pa.array([status], pa.int32()), "body": pa.array([body], pa.string()),
                         "document_ids": pa.array([lines["id"].to_pylist()], pa.list_(pa.string()))})
    return run


def deliver(docs: DataFrame, sender, first_request: int = 0, batch_size: int = BATCH_SIZE,
            index: str = INDEX_NAME) -> tuple[DataFrame, DataFrame]:
    """Send the documents in bulk requests of at most ``batch_size``; return the lines and the responses.

    ``sender(body)`` runs on the executors, one call for each request, and returns the HTTP status
    and the body of the answer; if it fails, the request counts as answered with status 0. Nothing
    is sent before the responses ``(response_id, sent_at, http_status, body, document_ids)`` are
    computed, and each computation sends again, so write them once. A task that is repeated sends
    its documents again, which replaces them by the same. Requests are numbered from ``first_request``.
    """
    lines = global_index(encode(docs, index), "n")
    request = F.lit(first_request) + F.floor((F.col("n") - 1) / batch_size)
    lines = lines.select("id", "action_line", "source_line", request.cast("long").alias("request"))
    responses = lines.groupBy("request").applyInArrow(_requests(sender), f"{SCHEMAS['bulk_response']}, document_ids array<string>")
    return lines, responses


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """Documents parsed back from the NDJSON files of ``export``.

    Records are cut where a line starts an index action, so each holds one action line and
    its source line, and large files can be read in parts by many tasks. The source line is
    parsed with the document schema and must carry the id that its action line names.
    """
    pair = F.split("value", "\n")
    action = F.concat(F.lit(ACTION), F.replace(pair[0], F.lit(ACTION), F.lit("")))  # cut off in all but a file's first record
    docs = spark.read.text(path, lineSep="\n" + ACTION).select(
        F.get_json_object(action, "$.index._id").alias("_id"), F.from_json(F.get(pair, 1), DOCUMENT_SCHEMA).alias("d"))
    return docs.where(F.col("d.id") == F.col("_id")).select("d.*")


def export_deletes(ids: DataFrame, path: str, index: str = INDEX_NAME) -> DataFrame:
    """Write one NDJSON delete action per row of ``ids``; return (id, action_line).

    Ranges of ids leave no task without lines, so no file is empty.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("id").alias("_id")).alias("delete")))
    lines = ids.select("id", action.alias("action_line"))
    lines.repartitionByRange("id").select("action_line").write.text(path)
    return lines


def _item_error(actions: Column) -> Column:
    """The error object under any action key of a response item, as (type, reason); else null."""
    errors = F.filter(F.transform(F.map_values(actions), lambda a: F.call_function(
        "try_variant_get", a, F.lit("$.error"), F.lit("variant"))),
        lambda e: F.coalesce(F.call_function("schema_of_variant", e).startswith("OBJECT"), F.lit(False)))
    first = F.get(errors, F.lit(0))
    return F.when(F.size(errors) > 0, F.struct(*[
        F.call_function("try_variant_get", first, F.lit(f"$.{c}"), F.lit("string")).alias(c) for c in ("type", "reason")]))


def judged_responses(responses: DataFrame) -> DataFrame:
    """Each bulk response with ``failed`` and ``errors`` in place of its status and body.

    A response fails whole when its status is not 2xx or its body is null, not JSON or not
    an object. Otherwise ``errors`` holds (type, reason) of each item with an error.
    """
    parsed = responses.withColumn("v", parsed_json(responses, "body"))
    accepted = F.col("http_status").between(200, 299) & F.call_function("schema_of_variant", F.col("v")).startswith("OBJECT")
    items = F.call_function("try_variant_get", F.col("v"), F.lit("$.items"), F.lit("array<map<string,variant>>"))
    errors = F.filter(F.transform(items, _item_error), lambda e: e.isNotNull())
    return parsed.withColumns({"failed": ~F.coalesce(accepted, F.lit(False)), "errors": errors}).drop("http_status", "body", "v")


def error_report(responses: DataFrame) -> DataFrame:
    """(error_type, items, responses) over bulk responses.

    A response that fails whole counts under ``response_failed``; otherwise each item error
    counts once under its type.
    """
    judged = judged_responses(responses)
    whole = judged.where("failed").agg(
        F.lit(RESPONSE_FAILED).alias("error_type"), F.lit(0).cast("bigint").alias("items"),
        F.countDistinct("response_id").alias("responses")).where(F.col("responses") > 0)
    counted = (judged.where("not failed").select("response_id", F.explode("errors").alias("e"))
               .groupBy(F.col("e.type").alias("error_type"))
               .agg(F.count("*").alias("items"), F.countDistinct("response_id").alias("responses")))
    return counted.unionByName(whole)


def retry_plan(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """(id, error_types) of the documents whose last delivery failed.

    ``requests`` holds the ``document_ids`` sent under each response_id. A delivery fails with
    its whole response, or when an item error's reason names the document in square brackets.
    Each delivery is judged beside its own response, so one aggregate by document finds the last.
    """
    sent = requests.join(judged_responses(responses), "response_id").select(
        "response_id", "sent_at", "failed", "errors", F.explode(F.array_distinct("document_ids")).alias("id"))
    mark = F.concat(F.lit("["), F.col("id"), F.lit("]"))
    named = F.filter("errors", lambda e: F.contains(e["reason"], mark))
    types = F.when(F.col("failed"), F.array(F.lit(RESPONSE_FAILED))).otherwise(
        F.array_sort(F.array_distinct(F.transform(named, lambda e: e["type"]))))
    last = (sent.where("id is not null").select("id", "sent_at", "response_id", types.alias("types"))
            .groupBy("id").agg(F.max_by("types", F.struct("sent_at", "response_id")).alias("error_types")))
    return last.where(F.size("error_types") > 0)
