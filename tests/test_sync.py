import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docsync import jobs
from docsync.operators import changes, changelog
from docsync.operators.documents import build_documents, role_links
from docsync.plans import sync
from docsync.plans.store import IndexStore
from docsync.sources.catalog import SCHEMAS, Catalogue
from docsync.streaming import changes as streaming
from tests import golden
from tests.conftest import data_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _changed_catalogue(spark):
    """The golden catalogue after some edits, each stamped after the old cursors."""
    d = golden.d
    films = [r for r in golden.FILMS if r[0] != "f2"]
    films += [("f2", "Новое название", "now described", 7.5, "movie", d("2023-01-01"), d("2024-02-01")),
              ("f5", "Fresh", "brand new", 5.0, "movie", d("2024-02-01"), d("2024-02-02"))]
    people = [r for r in golden.PEOPLE if r[0] != "p1"] + [("p1", "Ann Leigh", d("2024-02-03"))]
    genres = [r for r in golden.GENRES if r[0] != "g1"] + [("g1", "Science Fiction", d("2024-02-04"))]
    links = golden.PERSON_LINKS + [("f5", "p5", "actor")]
    return Catalogue(spark.createDataFrame(films, SCHEMAS["film_work"]),
                     spark.createDataFrame(people, SCHEMAS["person"]),
                     spark.createDataFrame(genres, SCHEMAS["genre"]),
                     spark.createDataFrame(links, SCHEMAS["person_film_work"]),
                     spark.createDataFrame(golden.GENRE_LINKS + [("f5", "g3")], SCHEMAS["genre_film_work"]))


def test_incremental_equals_full_rebuild_and_replay_is_idle(spark, tmp_path):
    before, after = golden.catalogue(spark), _changed_catalogue(spark)
    store = IndexStore(spark, str(tmp_path / "store"))
    sync.full_reindex(store, before, str(tmp_path / "export"))
    docs = sync.run_cycle(store, after)
    assert _rows(docs) == _rows(build_documents(after))
    cursors = _rows(store.read_cursors())
    assert cursors == _rows(changes.high_water_mark(after, store.cursors.read(0)))
    again = sync.run_cycle(store, after)
    assert _rows(again) == _rows(docs) and _rows(store.read_cursors()) == cursors


@pytest.mark.parametrize("stop", ["before_documents", "during_documents", "after_documents"])
def test_restart_after_a_stop_equals_one_cycle(spark, tmp_path, stop):
    folder = data_dir("sf0.001")
    cat = Catalogue.from_parquet(spark, folder)

    def fresh(name):
        store = IndexStore(spark, str(tmp_path / name))
        store.seed(jobs.read_table(spark, folder, "movie_index").drop("indexed_at"),
                   jobs.read_table(spark, folder, "sync_state"))
        return store

    plain = fresh("plain")
    want = _rows(sync.run_cycle(plain, cat))
    stopped = fresh("stopped")
    with pytest.raises(sync.StopRequested):
        sync.run_cycle(stopped, cat, stop_at=stop)
    assert _rows(stopped.read_cursors()) == _rows(jobs.read_table(spark, folder, "sync_state"))
    assert _rows(sync.run_cycle(stopped, cat)) == want
    assert _rows(stopped.read_cursors()) == _rows(plain.read_cursors())


def test_pages_resume_after_any_stop(spark, tmp_path):
    cat = _changed_catalogue(spark)
    tables = {s: cat.table(s) for s in ("film_work", "person", "genre")}
    state = golden.cursors(spark)
    want = _rows(changes.changed_rows(cat, changes.read_cursors(state)))
    for stop_after in (1, 2, 3):
        root = str(tmp_path / f"pages{stop_after}")
        assert sync.read_pages(root, spark, tables, state, page_size=1, stop_after_pages=stop_after) == stop_after
        sync.read_pages(root, spark, tables, state, page_size=1)
        assert _rows(sync.pages_read(spark, root)) == want
        final = sync.SnapshotTable(spark, f"{root}/cursors").read(schema="source string, updated_at timestamp, last_id string")
        assert _rows(final) == _rows(changes.high_water_mark(cat, state))


def test_pages_are_saved_without_a_spark_job_for_each(spark, tmp_path):
    cat = golden.catalogue(spark)
    films = spark.range(300).selectExpr("format_string('n%03d', id) id", "timestamp'2024-05-01' + make_interval(0, 0, 0, 0, 0, id div 7) updated_at")
    status = spark.sparkContext.statusTracker()

    def jobs_run(tag, work):
        spark.sparkContext.setJobGroup(tag, tag)
        got = work()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return got, len(status.getJobIdsForGroup(tag))

    pages, many = jobs_run(f"pages {tmp_path}", lambda: sync.read_pages(str(tmp_path / "p"), spark, {"film_work": films}, None, page_size=2))
    assert pages == 150 and many < 60
    assert _rows(sync.pages_read(spark, str(tmp_path / "p")).select("id")) == _rows(films.select("id"))
    assert len(sync.SnapshotTable(spark, str(tmp_path / "p/cursors")).versions()) == 150

    rows = films.selectExpr("id", "'t' title", "'d' description", "1D rating", "'movie' type", "updated_at created_at", "updated_at")
    store = IndexStore(spark, str(tmp_path / "s"))
    renewed = Catalogue(rows, cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)
    docs, many = jobs_run(f"pass {tmp_path}", lambda: sync.run_film_pass(store, renewed, page_size=3))
    assert len(store.updates.versions()) == len(store.cursors.versions()) == 100 and many < 60
    assert docs.count() == 300 and changes.read_cursors(store.read_cursors())["film_work"][1] == "n299"


def test_a_page_without_its_cursor_is_read_again(spark, tmp_path):
    cat, root = golden.catalogue(spark), str(tmp_path / "p")
    sync.read_pages(root, spark, {"film_work": cat.film_work}, None, page_size=1, stop_after_pages=1)
    # As after a stop between the two: the next page is there, its cursor table is not.
    orphan = sync.SnapshotTable(spark, f"{root}/pages/source=film_work")
    orphan.write(spark.createDataFrame([("f9", golden.d("2024-01-01"), 1)], "id string, updated_at timestamp, pos int"))
    sync.read_pages(root, spark, {"film_work": cat.film_work}, None, page_size=1)
    want = cat.film_work.where("updated_at is not null").select(F.lit("film_work"), "id", "updated_at")
    assert _rows(sync.pages_read(spark, root)) == _rows(want)


def test_film_pass_and_person_pass(spark, tmp_path):
    cat = _changed_catalogue(spark)
    store = IndexStore(spark, str(tmp_path / "s"))
    store.seed(build_documents(golden.catalogue(spark)), golden.cursors(spark, "2024-01-15"))
    docs = sync.run_film_pass(store, cat, page_size=1)
    assert sorted(r.id for r in docs.collect()) == ["f2", "f5"]
    cur = changes.read_cursors(store.read_cursors())
    assert cur["film_work"] == (golden.d("2024-02-02"), "f5")
    people = sync.run_pass(store, cat, "person")
    assert sorted(r.id for r in people.collect()) == ["f1"]
    assert changes.read_cursors(store.read_cursors())["person"] == (golden.d("2024-02-03"), "p1")
    genres = sync.run_pass(store, cat, "genre", deliver_dir=str(tmp_path / "delivered"))
    assert sorted(r.id for r in genres.collect()) == ["f1", "f4"]
    assert _rows(store.read_documents()) == _rows(build_documents(cat))


def _split_log(spark, folder, target, parts):
    rows = pq.read_table(f"{folder}/change_log.parquet")
    os.makedirs(target, exist_ok=True)
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_streams_equal_batch_for_any_split_and_restart(spark, tmp_path):
    folder = data_dir("sf0.001")
    log = jobs.read_table(spark, folder, "change_log")
    src = str(tmp_path / "log")
    _split_log(spark, folder, src, 4)
    out, ck = str(tmp_path / "latest"), str(tmp_path / "ck")
    got = streaming.latest_changes(spark, src, out, ck, max_files_per_trigger=1)
    assert _rows(got) == _rows(changelog.latest_per_key(log))
    versions = streaming.BatchLog(spark, out).table.versions()
    assert len(versions) == 4
    streaming.latest_changes(spark, src, out, ck, max_files_per_trigger=1)
    assert streaming.BatchLog(spark, out).table.versions() == versions
    cur = streaming.stream_cursor(spark, src, str(tmp_path / "cur"), str(tmp_path / "ck2"), 2)
    ups = log.where(F.col("op") == "upsert")
    want = ups.groupBy("source").agg(F.max(F.struct("updated_at", "entity_id")).alias("m")).select(
        "source", "m.updated_at", F.col("m.entity_id").alias("last_id"))
    assert _rows(cur) == _rows(want)


def test_streaming_sync_restart_equals_one_run(spark, tmp_path):
    folder = data_dir("sf0.001")
    cat = Catalogue.from_parquet(spark, folder)

    def fresh(name):
        store = IndexStore(spark, str(tmp_path / name))
        store.seed(jobs.read_table(spark, folder, "movie_index").drop("indexed_at"), None)
        return store

    whole_src = str(tmp_path / "whole")
    _split_log(spark, folder, whole_src, 3)
    one = fresh("one")
    want = _rows(streaming.sync(spark, whole_src, lambda: cat, one, str(tmp_path / "ck1")))
    parts_src = str(tmp_path / "parts")
    staged = _split_log(spark, folder, str(tmp_path / "staging"), 3)
    os.makedirs(parts_src)
    two = fresh("two")
    shutil.copy(staged[0], parts_src)
    streaming.sync(spark, parts_src, lambda: cat, two, str(tmp_path / "ck2"), max_files_per_trigger=1)
    for p in staged[1:]:
        shutil.copy(p, parts_src)
    got = _rows(streaming.sync(spark, parts_src, lambda: cat, two, str(tmp_path / "ck2"), max_files_per_trigger=1))
    assert got == want
    versions = two.updates.versions()
    streaming.sync(spark, parts_src, lambda: cat, two, str(tmp_path / "ck2"))
    assert two.updates.versions() == versions


def test_changes_delivered_again_in_a_later_batch_rebuild_nothing(spark, tmp_path):
    cat, d = golden.catalogue(spark), golden.d
    log = [(n, s, e, "upsert", d("2024-01-01"), d("2024-01-01")) for n, (s, e) in enumerate(
        [("film_work", "f1"), ("film_work", "f1"), ("genre", "g2"), ("film_work", "f3")])]
    store = IndexStore(spark, str(tmp_path / "store"))
    # The last delivery repeats earlier changes and brings one that was made long before them.
    late = (9, "film_work", "f2", "upsert", d("2019-01-01"), d("2019-01-01"))
    for delivery, updates in ((log, 1), (log[:2] + log, 1), ([log[3], late], 2)):
        spark.createDataFrame(delivery, SCHEMAS["change_log"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        streaming.sync(spark, str(tmp_path / "log"), lambda: cat, store, str(tmp_path / "ck"))
        assert len(store.updates.versions()) == updates
    assert [r.id for r in store.updates.read().collect()] == ["f2"]


def test_a_cycle_writes_only_the_documents_it_changed(spark, tmp_path):
    before, after = golden.catalogue(spark), _changed_catalogue(spark)
    store = IndexStore(spark, str(tmp_path / "store"))
    sync.full_reindex(store, before, str(tmp_path / "export"))
    sync.run_cycle(store, after)
    assert store.documents.versions() == [0] and store.updates.versions() == [1]
    assert sorted(r.id for r in store.updates.read(1).collect()) == ["f1", "f2", "f4", "f5"]
    store.update(deleted=spark.createDataFrame([("f1",), ("f4",)], "id string"))
    store.update(build_documents(before).where("id = 'f4'"))
    want = [r for r in _rows(build_documents(after)) if r[0] not in ("f1", "f4")]
    want = sorted(want + _rows(build_documents(before).where("id = 'f4'")), key=repr)
    assert _rows(store.read_documents()) == want
    store.compact()
    assert store.pending_updates() == [] and _rows(store.read_documents()) == want


LINKS_BEFORE = [("person_film_work", "2024-01-01", 1), ("genre_film_work", "2024-01-01", None)]


@pytest.mark.parametrize("stop", ["after_documents", "between_cursors", None])
def test_complete_cycle_follows_every_kind_of_change(spark, tmp_path, stop):
    before, after = golden.catalogue(spark), _changed_catalogue(spark)
    d = golden.d
    # f3 lost a person without any row being edited; "gone" was deleted, f2 was deleted and came back.
    old_links = spark.createDataFrame([*golden.PERSON_LINKS, ("f3", "p1", "actor")], SCHEMAS["person_film_work"])
    before = Catalogue(before.film_work, before.person, before.genre, old_links, before.genre_film_work)
    links = [(1, "person_film_work", "delete", "f3", "p1", "actor", d("2024-01-01")),
             (2, "person_film_work", "delete", "f3", "p1", "actor", d("2024-01-01")),
             (0, "genre_film_work", "delete", "nowhere", "g1", None, d("2024-01-02"))]
    log = [(1, "film_work", "gone", "delete", d("2024-01-01"), d("2024-01-01")), (2, "film_work", "f2", "delete", d("2024-01-01"), d("2024-01-01")),
           (3, "person", "f1", "delete", d("2024-01-01"), d("2024-01-01"))]
    base = build_documents(before)
    base = base.unionByName(base.where("id = 'f1'").withColumn("id", F.lit("gone"))).unionByName(
        base.where("id = 'f1'").withColumn("id", F.lit("kept")))
    store = IndexStore(spark, str(tmp_path / "s"), base, golden.cursors(spark, "2024-01-15"),
                       spark.createDataFrame([(s, d(t), i) for s, t, i in LINKS_BEFORE], "source string, committed_at timestamp, last_change_id long"))
    tables = after, spark.createDataFrame(log, SCHEMAS["change_log"]), spark.createDataFrame(links, SCHEMAS["link_change"])
    if stop:
        with pytest.raises(sync.StopRequested):
            sync.run_complete_cycle(store, *tables, stop_at=stop)
    want = _rows(build_documents(after).unionByName(base.where("id = 'kept'")))
    for _ in range(1 if stop else 2):
        assert _rows(sync.run_complete_cycle(store, *tables)) == want
        assert _rows(store.read_cursors()) == _rows(changes.high_water_mark(after, golden.cursors(spark, "2024-01-15")))
        assert _rows(store.read_link_cursors()) == [("genre_film_work", d("2024-01-02"), 0), ("person_film_work", d("2024-01-01"), 2)]


def test_periodic_cycles_settle_and_zero_lookback_equals_plain_cycle(spark, tmp_path):
    import datetime as dt
    folder = data_dir("sf0.001")
    cat = Catalogue.from_parquet(spark, folder)
    index = jobs.read_table(spark, folder, "movie_index").drop("indexed_at")
    # Cursors without an id tie-break, so a zero look-back reads exactly the new rows.
    state = jobs.read_table(spark, folder, "sync_state").withColumn("last_id", F.lit(None).cast("string"))
    one = IndexStore(spark, str(tmp_path / "one"), base_documents=index, base_cursors=state)
    want = _rows(sync.run_cycle(one, cat))
    loop = IndexStore(spark, str(tmp_path / "loop"), base_documents=index, base_cursors=state)
    calls = []
    got = sync.run_periodic(loop, lambda: calls.append(1) or cat, interval_seconds=0, max_cycles=3)
    assert _rows(got) == want and len(calls) == 3
    assert _rows(loop.read_cursors()) == _rows(one.read_cursors())
    zero = IndexStore(spark, str(tmp_path / "zero"), base_documents=index, base_cursors=state)
    assert _rows(sync.run_cycle(zero, cat, lookback=dt.timedelta(0))) == want


def test_each_job_leaves_current_or_untouched_documents(spark):
    """Documents are today's where a job rebuilds them and the export's everywhere else."""
    folder = data_dir("sf0.001")
    today = {r.id: r for r in jobs.film_documents(spark, folder).collect()}
    columns = jobs.film_documents(spark, folder).columns
    before = {r.id: r for r in spark.read.parquet(f"{folder}/movie_index.parquet").select(*columns).collect()}
    reached = {r.id for r in jobs.affected_films(spark, folder).select("id").collect()}
    after = jobs.incremental_sync(spark, folder).select(*columns).collect()
    assert {r.id for r in after} == set(before) | reached
    assert all(r == (today if r.id in reached else before)[r.id] for r in after)
    for job in (jobs.lookback_sync, jobs.film_pass, jobs.person_pass, jobs.genre_pass, jobs.streaming_sync):
        rows = job(spark, folder).select(*columns).collect()
        assert rows and len({r.id for r in rows}) == len(rows)
        assert all(r in (today.get(r.id), before.get(r.id)) for r in rows), job.__name__
    rebuilt = {r.id: r for r in jobs.full_reindex(spark, folder).select(*columns).collect()}
    assert rebuilt == today


def test_genre_pass_builds_each_document_once(spark, tmp_path, monkeypatch):
    built, real = spark.sparkContext.accumulator(0), sync.build_documents

    def counted(*args, **options):
        def count(batches):
            for batch in batches:
                built.add(batch.num_rows)
                yield batch
        docs = real(*args, **options)
        return docs.mapInArrow(count, docs.schema)

    monkeypatch.setattr(sync, "build_documents", counted)
    store = IndexStore(spark, str(tmp_path / "s"))
    films = sync.run_pass(store, golden.catalogue(spark), "genre", deliver_dir=str(tmp_path / "delivered"))
    assert built.value == films.count() > 0


def test_stream_reads_the_catalogue_only_for_batches_with_changes(spark, tmp_path):
    cat, loads, day = golden.catalogue(spark), [], golden.d("2024-01-05")
    log = [(1, "person", "p2", "upsert", day, day), (1, "person", "p2", "upsert", day, day), (2, "film_work", "f3", "upsert", day, day),
           (3, "film_work", "f2", "delete", day, day)]
    spark.createDataFrame(log, SCHEMAS["change_log"]).coalesce(1).write.parquet(str(tmp_path / "log"))
    store = IndexStore(spark, str(tmp_path / "index"))
    docs = streaming.sync(spark, str(tmp_path / "log"), lambda: loads.append(1) or cat, store, str(tmp_path / "checkpoint"))
    assert sorted(r.id for r in docs.collect()) == ["f1", "f3", "f4"]
    assert len(loads) == 1


def test_links_of_other_films_are_dropped_before_people_are_joined(spark):
    cat = golden.catalogue(spark)
    links = role_links(cat, spark.createDataFrame([("f4",)], "id string"))
    assert [(r.film_work_id, r.role, r.person_id) for r in links.collect()] == [("f4", "writer", None)]
    # By the broadcast bits of the wanted films, so that the stored links are not shuffled for it.
    assert "getbit" in links._jdf.queryExecution().executedPlan().toString()


def test_passes_return_what_they_wrote_without_reading_the_index(spark, tmp_path):
    cat, read = _changed_catalogue(spark), spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    before = build_documents(golden.catalogue(spark))
    store = IndexStore(spark, str(tmp_path / "s"), base_documents=before.mapInArrow(count, before.schema),
                       base_cursors=golden.cursors(spark, "2024-01-15"))
    today = build_documents(cat)
    for run, ids in ((lambda: sync.run_pass(store, cat, "person"), ["f1"]), (lambda: sync.run_pass(store, cat, "genre"), ["f1", "f4"]),
                     (lambda: sync.run_film_pass(store, cat, page_size=1), ["f2", "f5"])):
        assert _rows(run()) == _rows(today.where(F.col("id").isin(ids)))
    assert read.value == 0
    assert _rows(store.read_documents()) == _rows(today) and read.value > 0
    # Nothing is new any more, so nothing is written or returned.
    updates = store.updates.versions()
    assert sync.run_pass(store, cat, "person").isEmpty() and store.updates.versions() == updates
