import datetime as dt

from pyspark.sql import functions as F

from docsync.operators import changes
from docsync.sources.catalog import SCHEMAS
from tests import golden


def _ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


def test_changed_rows_golden(spark):
    cat = golden.catalogue(spark)
    cur = changes.read_cursors(golden.cursors(spark))
    rows = {(r.source, r.id) for r in changes.changed_rows(cat, cur).collect()}
    assert rows == {("film_work", "f2"), ("film_work", "f3"), ("person", "p2"), ("person", "p5"),
                    ("genre", "g2")}


def test_fanout_and_affected_golden(spark):
    cat = golden.catalogue(spark)
    cur = changes.read_cursors(golden.cursors(spark))
    assert _ids(changes.person_fanout(cat, cur["person"])) == ["f1", "f4"]
    assert _ids(changes.genre_fanout(cat, cur["genre"])) == ["f1"]
    affected = {r.id: r.causes for r in changes.affected_films(cat, cur).collect()}
    assert affected == {"f1": ["genre", "person"], "f2": ["film"], "f3": ["film"], "f4": ["person"]}


def test_high_water_mark_golden(spark):
    cat = golden.catalogue(spark)
    hwm = {r.source: (r.updated_at, r.last_id) for r in changes.high_water_mark(cat, golden.cursors(spark)).collect()}
    assert hwm == {"film_work": (golden.d("2024-01-02"), "f3"), "person": (golden.d("2024-01-04"), "p5"),
                   "genre": (golden.d("2024-01-05"), "g2")}


def test_page_of_one_loses_no_tie(spark):
    cat = golden.catalogue(spark)
    cursor = (golden.d("2024-01-01"), None)
    first = changes.change_page(cat.film_work, cursor, size=1).collect()
    assert [r.id for r in first] == ["f2"]
    second = changes.change_page(cat.film_work, (first[0].updated_at, first[0].id), size=1).collect()
    assert [r.id for r in second] == ["f3"]
    third = changes.change_page(cat.film_work, (second[0].updated_at, second[0].id), size=1).collect()
    assert third == []


def test_no_cursor_is_full_load_and_null_time_never_new(spark):
    cat = golden.catalogue(spark)
    rows = changes.changed_rows(cat, {}).where(F.col("source") == "person").collect()
    assert sorted(r.id for r in rows) == ["p1", "p2", "p3", "p5"]


def test_tie_break_on_id(spark):
    cat = golden.catalogue(spark)
    ids = _ids(changes.new_rows(cat.film_work, (golden.d("2024-01-02"), "f2")))
    assert ids == ["f3"]
    assert _ids(changes.new_rows(cat.film_work, (golden.d("2024-01-02"), None))) == []


def test_drain_pages_match_repeated_paging(spark):
    # Many rows share one instant, so pages must cut inside ties.
    t0 = dt.datetime(2024, 1, 1)
    rows = [(f"id{i:03d}", "t", None, None, None, None, t0 + dt.timedelta(hours=i // 37)) for i in range(250)]
    rows.append(("nulltime", "t", None, None, None, None, None))
    films = spark.createDataFrame(rows, SCHEMAS["film_work"])
    drained = {r.id: (r.page, r.pos) for r in changes.change_drain(films, None, 100).collect()}
    cursor, seen = None, []
    while True:
        page = changes.change_page(films, cursor, 100).collect()
        if not page:
            break
        seen.append([r.id for r in page])
        cursor = (page[-1].updated_at, page[-1].id)
    expected = {rid: (p + 1, i + 1) for p, ids in enumerate(seen) for i, rid in enumerate(ids)}
    assert drained == expected and len(drained) == 250


def test_restrict_by_keys_zero_one_many(spark):
    cat = golden.catalogue(spark)
    log_schema = SCHEMAS["change_log"]
    t = golden.d("2024-01-01")
    for keys, want in (([], []), (["f2"], ["f2"]), (["f2", "f2", "f9", "f4"], ["f2", "f4"])):
        log = spark.createDataFrame([(i, "film_work", k, "upsert", t, t) for i, k in enumerate(keys)], log_schema)
        assert _ids(changes.restrict_by_keys(cat.film_work, log)) == want


def test_skip_processed(spark):
    t = golden.d
    log = spark.createDataFrame([
        (1, "film_work", "a", "upsert", t("2024-01-01"), t("2024-01-01")),
        (2, "film_work", "a", "upsert", t("2024-01-01"), t("2024-01-05")),   # already handled pair
        (3, "film_work", "b", "upsert", t("2024-01-02"), t("2024-01-05")),
        (3, "film_work", "b", "upsert", t("2024-01-02"), t("2024-01-05")),   # redelivered
        (4, "film_work", "c", "delete", t("2024-01-02"), t("2024-01-05")),
        (5, "person", "d", "upsert", t("2024-01-02"), t("2024-01-05")),
    ], SCHEMAS["change_log"])
    assert _ids(changes.skip_processed(log, (t("2024-01-02"), None))) == ["b"]


def test_ordered_batches_cover_every_film_once(spark):
    rows = [(f"id{i:03d}", "t", None, None, None, None,
             None if i % 11 == 0 else dt.datetime(2024, 1, 1 + i % 5)) for i in range(230)]
    films = spark.createDataFrame(rows, SCHEMAS["film_work"])
    cat = golden.catalogue(spark)
    cat = type(cat)(films, cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)
    batches = changes.ordered_batches(cat, films.select("id")).collect()
    sizes = {}
    for r in batches:
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert sizes == {0: 100, 1: 100, 2: 30}
    order = sorted(rows, key=lambda r: (r[6] is None, r[6] or dt.datetime.min, r[0]))
    want = {r[0]: i // 100 for i, r in enumerate(order)}
    assert {r.id: r.batch for r in batches} == want


def test_merge_cursor_values_never_moves_back():
    t = golden.d
    old = {"film_work": (t("2024-01-02"), "b"), "person": (t("2024-01-02"), None)}
    new = {"film_work": (t("2024-01-01"), "z"), "person": (t("2024-01-02"), "a"), "genre": (t("2024-01-03"), "g"),
           "other": None}
    merged = changes.merge_cursor_values(old, new)
    assert merged == {"film_work": (t("2024-01-02"), "b"), "person": (t("2024-01-02"), "a"),
                      "genre": (t("2024-01-03"), "g")}
    assert "genre" not in changes.merge_cursor_values(old, new, add_sources=False)
