"""Polling a database for changes; an SQLite file made for the test stands in for the server."""

import sqlite3

import pytest

from docsync.operators.changes import read_cursors
from docsync.operators.documents import build_documents
from docsync.plans.store import IndexStore
from docsync.streaming import changes as streaming
from docsync.streaming.polling import polled_changes
from tests import golden


@pytest.fixture
def database(tmp_path):
    path = str(tmp_path / "catalogue.db")
    with sqlite3.connect(path) as db:
        for table, rows in (("film_work", golden.FILMS), ("person", golden.PEOPLE), ("genre", golden.GENRES)):
            db.execute(f"CREATE TABLE {table} (id TEXT PRIMARY KEY, updated_at TEXT)")
            db.executemany(f"INSERT INTO {table} VALUES (?, ?)", [(r[0], r[-1] and r[-1].isoformat(" ")) for r in rows])
    return path


def test_restarts_lose_and_repeat_no_row(spark, database, tmp_path):
    read = []

    def poll():
        stream = polled_changes(spark, lambda: sqlite3.connect(database), {"film_work": (golden.d("2024-01-02"), "f2")}, "?", 3)
        streaming.run(stream, lambda batch, _: read.append(sorted((r.source, r.entity_id) for r in batch.collect())), str(tmp_path / "ck"))
        return [row for batch in read for row in batch]

    first = [("film_work", "f3"), ("genre", "g1"), ("genre", "g2"), ("genre", "g3"), ("person", "p1"), ("person", "p2"),
             ("person", "p3"), ("person", "p5")]
    assert sorted(poll()) == first
    assert sorted(poll()) == first
    with sqlite3.connect(database) as db:  # an edit, a new row at the very time of the last one read, and one before it
        db.execute("UPDATE film_work SET updated_at = '2024-03-01 00:00:00' WHERE id = 'f1'")
        db.executemany("INSERT INTO person VALUES (?, '2024-01-04 00:00:00')", [("p6",), ("p0",)])
    assert sorted(poll()) == sorted([*first, ("film_work", "f1"), ("person", "p6")])


def test_index_follows_the_database(spark, database, tmp_path):
    catalogue = golden.catalogue(spark)
    store = IndexStore(spark, str(tmp_path / "store"))
    changes = polled_changes(spark, lambda: sqlite3.connect(database), read_cursors(golden.cursors(spark)), "?", 2)
    found = streaming.follow(changes, lambda: catalogue, store, str(tmp_path / "ck"))
    # f2 and f3 changed; f1 and f4 are linked to a person or a genre that did.
    assert sorted(map(str, found.collect())) == sorted(map(str, build_documents(catalogue).collect()))
