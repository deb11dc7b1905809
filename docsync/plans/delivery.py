"""Bulk deliveries with a memory: every response is kept with the ids of its request.

What failed can be told from the log alone, so a resend that is stopped or fails again is made up
for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.operators import bulk
from docsync.operators.documents import build_documents
from docsync.sources.catalog import Catalogue
from docsync.sources.store import SnapshotTable


class DeliveryLog:
    """Requests and responses: those given, and the deliveries written below ``root`` since."""

    def __init__(self, spark: SparkSession, root: str, requests: DataFrame, responses: DataFrame):
        self.deliveries = SnapshotTable(spark, root)
        self.given = {"bulk_request": requests, "bulk_response": responses}

    def table(self, name: str) -> DataFrame:
        """``bulk_request`` (response_id, document_ids) or ``bulk_response`` with all deliveries."""
        rows = self.given[name]
        written = [self.deliveries.path(v) for v in self.deliveries.versions()]
        if written:
            rows = rows.unionByName(rows.sparkSession.read.parquet(*written).select(*rows.columns))
        return rows

    def next_request(self) -> int:
        """A number above those of all requests and responses so far."""
        ids = [self.table(name).agg(F.max("response_id")).first()[0] for name in self.given]
        return 1 + max([-1, *(i for i in ids if i is not None)])


def resend_failed(log: DeliveryLog, catalogue: Catalogue, sender, batch_size: int = bulk.BATCH_SIZE) -> DataFrame:
    """Send the documents whose last delivery failed, built anew; return (id, action_line, source_line) as sent.

    Films that are gone are left out. Responses and document ids are written in one step, so the log
    never holds one without the other.
    """
    failed = bulk.retry_plan(log.table("bulk_request"), log.table("bulk_response")).select("id")
    films = catalogue.film_work.select("id").join(failed, "id", "left_semi").checkpoint(eager=True)
    lines, responses = bulk.deliver(build_documents(catalogue, films=films), sender, log.next_request(), batch_size)
    log.deliveries.write(responses)
    return lines.select("id", "action_line", "source_line")

