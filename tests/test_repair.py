"""Retries, deletes, link changes and repairs on small hand-made tables."""

import glob
import json

from pyspark.sql import functions as F

from docsync.operators import bulk, changes
from docsync.operators.documents import build_documents
from docsync.plans import maintenance
from docsync.plans.delivery import DeliveryLog, resend_failed
from docsync.plans.maintenance import repair_stale
from docsync.plans.store import IndexStore
from docsync.sources.catalog import SCHEMAS
from tests import golden


def test_retry_plan_follows_the_last_delivery(spark):
    # Responses made up for the test.
    def errors(*pairs):
        return json.dumps({"items": [{"index": {"error": {"type": t, "reason": r}}} for t, r in pairs]})

    day = golden.d
    responses = spark.createDataFrame([
        (1, day("2024-01-01"), 200, errors(("b_type", "[a]: bad"), ("a_type", "again [a]"), ("a_type", "[other]"))),
        (2, day("2024-01-02"), 503, "{}"),
        (3, day("2024-01-03"), 200, "{}"),
        (4, day("2024-01-03"), 200, errors(("late", "[d] "), ("late", None))),
        (5, day("2024-01-04"), 200, "<html>"),
    ], SCHEMAS["bulk_response"])
    requests = spark.createDataFrame(
        [(1, ["a", "b", None]), (2, ["b", "c"]), (3, ["c", "d"]), (4, ["d", "d"]), (5, None), (9, ["z"])],
        SCHEMAS["bulk_request"])
    got = {r.id: r.error_types for r in bulk.retry_plan(requests, responses).collect()}
    assert got == {"a": ["a_type", "b_type"], "b": ["response_failed"], "d": ["late"]}


def test_delete_actions_have_one_line_each(spark, tmp_path):
    ids = spark.createDataFrame([("f1",), ('odd "id"',), ("ж",)], "id string")
    rows = bulk.export_deletes(ids, str(tmp_path / "out")).collect()
    bodies = [open(f, encoding="utf-8").read() for f in glob.glob(str(tmp_path / "out" / "part-*"))]
    assert all(b.endswith("\n") for b in bodies)
    lines = [json.loads(x) for b in bodies for x in b.splitlines()]
    assert sorted(x["delete"]["_id"] for x in lines) == sorted(r.id for r in rows) == sorted(["f1", 'odd "id"', "ж"])
    assert all(x["delete"]["_index"] == "movies" for x in lines)


def test_relinked_films_respect_the_cursor(spark):
    t1, t2 = golden.d("2024-01-01"), golden.d("2024-01-02")
    rows = [
        (1, "person_film_work", "insert", "f1", "p1", "actor", t1),
        (2, "person_film_work", "delete", "f2", "p1", "actor", t1),
        (3, "person_film_work", "insert", "f3", "p1", None, t2),
        (3, "person_film_work", "insert", "f3", "p1", None, t2),
        (4, "genre_film_work", "insert", "f3", "g1", None, t1),
        (5, "genre_film_work", "insert", "gone", "g1", None, t2),
    ]
    log = spark.createDataFrame(rows, SCHEMAS["link_change"])
    films = golden.catalogue(spark).film_work
    got = {r.id: r.sources for r in changes.relinked_films(log, {"person_film_work": (t1, 1)}, films).collect()}
    assert got == {"f2": ["person_film_work"], "f3": ["genre_film_work", "person_film_work"]}
    got = {r.id for r in changes.relinked_films(log, {s: (t1, None) for s in changes.LINK_TABLES}, films).collect()}
    assert got == {"f3"}


def test_repair_touches_only_stale_documents(spark, tmp_path):
    cat = golden.catalogue(spark)
    docs = build_documents(cat)
    old = docs.where("id != 'f3'").withColumn("title", F.when(F.col("id") == "f1", "Old").otherwise(F.col("title")))
    gone = docs.where("id = 'f2'").withColumn("id", F.lit("gone"))
    store = IndexStore(spark, str(tmp_path / "index"), base_documents=old.unionByName(gone))
    got = {r.id: (r.title, r.repaired) for r in repair_stale(store, cat).collect()}
    assert got == {"f1": ("Star Runners", True), "f2": ("Звёздные войны", False), "f4": ("Broken Links", False),
                   "gone": ("Звёздные войны", False)}
    assert repair_stale(store, cat).where("repaired").isEmpty()


def test_resending_goes_on_until_nothing_fails(spark, tmp_path):
    cat, day = golden.catalogue(spark), golden.d
    # Requests and responses made up for the test: one request failed whole, one film is gone.
    requests = spark.createDataFrame([(3, ["f1", "f2", "gone"]), (4, ["f3"])], SCHEMAS["bulk_request"])
    responses = spark.createDataFrame([(3, day("2024-01-01"), 503, None), (4, day("2024-01-01"), 200, "{}")], SCHEMAS["bulk_response"])

    def refusing(films):
        def sender(body):
            named = [f for f in films if f'"_id":"{f}"' in body]
            errors = [{"index": {"error": {"type": "full", "reason": f"[{f}]: no room"}}} for f in named]
            return 200, json.dumps({"items": errors} if errors else {})
        return sender

    def broken(body):
        raise ConnectionError("made up for the test")

    log = DeliveryLog(spark, str(tmp_path / "log"), requests, responses)
    want = {r.id: (r.id, r.action_line, r.source_line) for r in bulk.encode(build_documents(cat)).collect()}
    for sender, sent in ((refusing(["f2"]), ["f1", "f2"]), (broken, ["f2"]), (refusing([]), ["f2"]), (broken, [])):
        assert sorted(map(tuple, resend_failed(log, cat, sender, batch_size=1).collect())) == [want[f] for f in sent]
    assert sorted(r.response_id for r in log.table("bulk_response").collect()) == [3, 4, 5, 6, 7, 8]
    assert {r.response_id: r.document_ids for r in log.table("bulk_request").where("response_id > 6").collect()} == {7: ["f2"], 8: ["f2"]}


def test_stale_repair_builds_the_documents_once(spark, tmp_path, monkeypatch):
    calls, real, cat = [], maintenance.build_documents, golden.catalogue(spark)
    monkeypatch.setattr(maintenance, "build_documents", lambda *a, **o: calls.append(a) or real(*a, **o))
    index = real(cat).withColumn("title", F.when(F.col("id") == "f1", F.lit("Old")).otherwise(F.col("title")))
    got = maintenance.repair_stale(IndexStore(spark, str(tmp_path / "s"), base_documents=index), cat)
    assert len(calls) == 1
    assert [r.id for r in got.where("repaired").collect()] == ["f1"]
    assert sorted(map(repr, got.drop("repaired").collect())) == sorted(map(repr, real(cat).collect()))
