from pyspark.sql import functions as F

from docsync.operators import documents
from docsync.operators.joins import keyed_join
from tests import golden


def _by_id(df):
    return {r["id"]: r.asDict(recursive=True) for r in df.collect()}


def test_golden_documents(spark):
    docs = _by_id(documents.build_documents(golden.catalogue(spark)))
    assert set(docs) == {"f1", "f2", "f3", "f4"}
    f1, f2, f3, f4 = docs["f1"], docs["f2"], docs["f3"], docs["f4"]
    assert f1["genres"] == ["Action", "Sci-Fi"]
    assert f1["actors_names"] == ["Ann Lee"]
    assert f1["actors"] == [{"id": "p1", "name": "Ann Lee"}, {"id": "p3", "name": "Ann Lee"}]
    assert f1["directors_names"] == ["Bo Ray"] and f1["writers"] == [{"id": "p2", "name": "Bo Ray"}]
    assert f1["imdb_rating"] == 8.5 and f1["description"] == "The pilot's ships are running"
    assert f2["genres"] == [None] and f2["actors_names"] == ["Иван Петров"]
    assert f2["directors"] is None and f2["writers_names"] is None and f2["description"] is None
    assert f3["genres"] == [None]
    assert all(f3[k] is None for k in ("actors", "actors_names", "writers", "directors_names"))
    assert f3["imdb_rating"] is None
    assert f4["genres"] == ["Sci-Fi", None]
    assert f4["writers_names"] == [None] and f4["writers"] == [{"id": None, "name": None}]
    assert f4["actors"] is None and f4["directors"] is None


def test_document_schema_is_fixed(spark):
    from pyspark.sql.types import _parse_datatype_string
    docs = documents.build_documents(golden.catalogue(spark))
    want = _parse_datatype_string(documents.DOCUMENT_SCHEMA)
    assert [(f.name, f.dataType) for f in docs.schema.fields] == [(f.name, f.dataType) for f in want.fields]


def test_documents_for_selected_films_only(spark):
    cat = golden.catalogue(spark)
    keys = spark.createDataFrame([("f4",), ("zz",)], "id string")
    docs = _by_id(documents.build_documents(cat, films=keys))
    assert set(docs) == {"f4"} and docs["f4"]["genres"] == ["Sci-Fi", None]
    none = documents.build_documents(cat, films=spark.createDataFrame([], "id string"))
    assert none.count() == 0


def test_field_defaults(spark):
    docs = _by_id(documents.apply_field_defaults(documents.build_documents(golden.catalogue(spark))))
    assert docs["f3"]["actors_names"] == [] and docs["f2"]["description"] == documents.DEFAULT_DESCRIPTION
    assert docs["f3"]["description"] == "Nobody is here"
    assert docs["f3"]["actors"] is None and docs["f3"]["genres"] == [None]
    assert docs["f4"]["writers_names"] == [None]


def test_flat_rows(spark):
    cat = golden.catalogue(spark)
    names = {tuple(r) for r in documents.role_name_rows(cat).collect()}
    assert ("f1", "actor", "Ann Lee") in names and ("f4", "writer", None) in names
    assert not any(r[1] == "producer" for r in names)
    objects = {tuple(r) for r in documents.role_object_rows(cat).collect()}
    assert ("f1", "actor", "p1", "Ann Lee") in objects and ("f1", "actor", "p3", "Ann Lee") in objects
    genres = {tuple(r) for r in documents.genre_name_rows(cat).collect()}
    assert genres == {("f1", "Action"), ("f1", "Sci-Fi"), ("f2", None), ("f3", None), ("f4", "Sci-Fi"),
                      ("f4", None)}


def test_records_hold_the_film_row_and_project_to_documents(spark):
    cat = golden.catalogue(spark)
    records = documents.film_records(cat)
    assert len(records.columns) == 14
    docs = {r.id: r for r in documents.build_documents(cat).collect()}
    found = {r.fw_id: r for r in records.collect()}
    for film in golden.FILMS:
        record, doc = found.pop(film[0]), docs[film[0]]
        assert (record.fw_id, record.title, record.description, record.rating, record.type, record.created_at, record.updated_at) == film
        assert all(record[c] == doc[c] for c in documents.RECORD_COLUMNS[7:])
    assert not found
    assert {r.id: r for r in documents.project_documents(records).collect()} == docs


def test_hot_key_split_join_equals_plain_join(spark):
    # One key holds most rows; the split join must give exactly the plain join's rows.
    left = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}") for i in range(300)] + [(999, None)],
                                 "n int, k string")
    right = spark.createDataFrame([("hot", "H"), ("k0", "A"), ("k3", "B")], "rk string, v string")
    for how in ("left", "left_semi", "left_anti"):
        plain = left.join(right, left["k"] == right["rk"], how)
        split = keyed_join(left, right, "k", "rk", how, max_broadcast_rows=0)
        assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)
    hot = keyed_join(left, right, "k", "rk", "left", hot=["hot"], max_broadcast_rows=0)
    assert hot.where(F.col("v") == "H").count() == 200


def test_hot_keys_found_from_a_sample(spark):
    # One key holds 40% of the rows; others are rare.
    rows = [("hot",)] * 400 + [(f"k{i}",) for i in range(600)] + [(None,)] * 5
    df = spark.createDataFrame(rows, "k string")
    from docsync.operators.joins import hot_keys
    assert hot_keys(df, "k", hot_share=0.05) == ["hot"]
    assert len(hot_keys(df, "k", hot_share=0.001)) <= 1000


def test_likely_rows_hold_every_wanted_key_and_few_others(spark):
    from docsync.operators.joins import likely_in
    df = spark.range(20000).selectExpr("if(id = 7, null, concat('k', id % 10000)) k")
    wanted = spark.createDataFrame([(f"k{i}",) for i in range(0, 10000, 100)] + [(None,)], "id string")
    found = likely_in(df, wanted, "k")
    got = [r.k for r in found.collect()]
    assert None not in got and all(got.count(f"k{i}") == 2 for i in range(0, 10000, 100))
    assert len(got) < 300
    # Only the bits are shuffled, not the rows.
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_of_a_restricted_table_are_looked_up_in_the_stored_one(spark, monkeypatch):
    from docsync.operators import joins
    stored = spark.createDataFrame([("hot", i) for i in range(50)] + [("a", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("hot", "h"), ("b", "y")], "rk string, name string")
    asked = []
    monkeypatch.setattr(joins, "hot_keys", lambda df, key: asked.append(df) or ["hot"])
    got = joins.keyed_join(stored.where("v < 3"), right, "k", "rk", "left", max_broadcast_rows=0, hot_in=stored).collect()
    assert asked == [stored]
    assert sorted((r.k or "", r.v, r.name or "") for r in got) == [("", 2, ""), ("a", 1, ""), ("hot", 0, "h"), ("hot", 1, "h"), ("hot", 2, "h")]


def test_rows_without_keys_equal_an_anti_join(spark, monkeypatch):
    from docsync.operators import joins
    df = spark.range(3000).selectExpr("if(id % 500 = 7, null, concat('k', id % 2000)) id", "id v")
    keys = spark.range(0, 4000, 3).selectExpr("if(id = 3, null, concat('k', id)) id")
    want = sorted(r.v for r in df.join(keys, "id", "left_anti").collect())
    for bits in (1 << 26, 1 << 10, 64):  # with few bits most rows are undecided at first
        monkeypatch.setattr(joins, "KEY_BITS", bits)
        assert sorted(r.v for r in joins.without_keys(df, keys).collect()) == want
