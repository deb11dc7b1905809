import glob
import itertools
import json
import os

from docsync.operators import bulk, documents
from tests import golden


def test_ndjson_round_trip_golden(spark):
    docs = documents.build_documents(golden.catalogue(spark))
    lines = {r.id: r for r in bulk.encode(docs).collect()}
    for doc in docs.collect():
        line = lines[doc.id]
        assert json.loads(line.action_line) == {"index": {"_index": "movies", "_id": doc.id}}
        parsed = json.loads(line.source_line)
        assert list(parsed) == documents.DOCUMENT_COLUMNS
        assert parsed == doc.asDict(recursive=True)
        assert "\n" not in line.source_line


def test_export_batches_and_read_back(spark, tmp_path):
    rows = [(f"f{i:04d}", f"Title {i}", None, i / 10, "movie", None, None) for i in range(250)]
    cat = golden.catalogue(spark)
    films = spark.createDataFrame(rows, "id string, title string, description string, rating double, "
                                        "type string, created_at timestamp, updated_at timestamp")
    cat = type(cat)(films.unionByName(cat.film_work), cat.person, cat.genre, cat.person_film_work,
                    cat.genre_film_work)
    docs = documents.build_documents(cat)
    out = str(tmp_path / "export")
    written = bulk.export(docs, out, batch_size=100).cache()
    batch_of = {r.id: r.batch for r in written.collect()}
    sizes = {}
    for r in written.collect():
        sizes[r.batch] = sizes.get(r.batch, 0) + 1
    assert sorted(sizes.values()) == [54, 100, 100]
    files = glob.glob(os.path.join(out, "part-*"))
    order = []
    for f in files:
        text = open(f, encoding="utf-8").read()
        if not text:
            continue
        assert text.endswith("\n")
        lines = text.split("\n")[:-1]
        for a, s in zip(lines[0::2], lines[1::2], strict=True):
            assert json.loads(a)["index"]["_id"] == json.loads(s)["id"]
            order.append((f, batch_of[json.loads(s)["id"]]))
    # Small batches share a file; each lies in one file, its documents next to each other.
    assert len({f for f, _ in order}) == 1
    assert [len(list(g)) for _, g in itertools.groupby(sorted(order))] == [100, 100, 54]
    assert len(list(itertools.groupby(order))) == 3
    back = bulk.read_back(spark, out)
    assert back.exceptAll(docs).count() == 0 and docs.exceptAll(back).count() == 0


def test_bulk_files_are_bounded_and_read_in_parts(spark, tmp_path):
    titles = ['{"index":', '\n{"index":{"_id":"x"}}', "line\nbreak", "Ночь", "", None] * 50
    rows = [(f"f{i:04d}", t, [None, "Drama"] if i % 2 else []) for i, t in enumerate(titles)]
    empty = spark.createDataFrame([], documents.DOCUMENT_SCHEMA)
    docs = empty.unionByName(spark.createDataFrame(rows, "id string, title string, genres array<string>"), allowMissingColumns=True)
    out = str(tmp_path / "export")
    bulk.export(docs, out, batch_size=10, file_batches=4)
    sizes = [sum(1 for _ in open(f, encoding="utf-8")) // 2 for f in glob.glob(os.path.join(out, "part-*"))]
    assert sum(sizes) == 300 and max(sizes) == 40 and all(n % 10 == 0 for n in sizes)
    want = {r.id: r for r in docs.select("id", "title", "genres").collect()}
    for part in (997, 1 << 20):
        spark.conf.set("spark.sql.files.maxPartitionBytes", part)
        try:
            back = bulk.read_back(spark, out)
            assert back.count() == len(want)
            assert {r.id: r for r in back.select("id", "title", "genres").collect()} == want
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_error_report(spark):
    # Made-up bulk responses for the test.
    rows = [
        (1, None, 200, "{}"),
        (2, None, 200, '{"items":[{"index":{"error":{"type":"mapper_parsing_exception","reason":"x"}}},'
                       '{"index":{"status":201}},{"create":{"error":{"type":"mapper_parsing_exception"}}}]}'),
        (3, None, 429, '{"error":"too many"}'),
        (4, None, 200, "<html>bad gateway</html>"),
        (5, None, 200, '{"items":[{"index":{"error":{"type":"version_conflict"'),
        (6, None, 200, None),
        (7, None, 200, '["not", "object"]'),
        (8, None, 200, '{"items":[{"index":{"error":{"type":"version_conflict","reason":"y"}}}]}'),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, sent_at timestamp, http_status int, body string")
    got = {r.error_type: (r.items, r.responses) for r in bulk.error_report(df).collect()}
    assert got == {"mapper_parsing_exception": (2, 1), "version_conflict": (1, 1), "response_failed": (0, 5)}


def test_deliver_sends_every_document_once_in_bounded_batches(spark, tmp_path):
    out = str(tmp_path / "sent")
    os.makedirs(out)

    def sender(body, folder=out):
        import uuid
        with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            f.write(body)
        if "f0007" in body:
            raise TimeoutError("made up for the test")
        return 200, "{}"

    rows = [(f"f{i:04d}", f"T{i}", None, None, "movie", None, None) for i in range(230)]
    cat = golden.catalogue(spark)
    films = spark.createDataFrame(rows, "id string, title string, description string, rating double, "
                                        "type string, created_at timestamp, updated_at timestamp").repartition(3)
    cat = type(cat)(films, cat.person, cat.genre, cat.person_film_work, cat.genre_film_work)
    lines, responses = bulk.deliver(documents.build_documents(cat), sender, first_request=7, batch_size=50)
    answers = responses.collect()
    assert sorted(r.response_id for r in answers) == list(range(7, 12))
    assert {("f0007" in r.document_ids, r.http_status) for r in answers} == {(True, 0), (False, 200)}
    assert {(r.id, r.request) for r in lines.collect()} == {(i, r.response_id) for r in answers for i in r.document_ids}
    ids = []
    for name in os.listdir(out):
        body = open(os.path.join(out, name), encoding="utf-8").read()
        assert body.endswith("\n")
        lines = body.split("\n")[:-1]
        assert 0 < len(lines) // 2 <= 50 and len(lines) % 2 == 0
        for a, s in zip(lines[0::2], lines[1::2]):
            assert json.loads(a)["index"]["_id"] == json.loads(s)["id"]
            ids.append(json.loads(s)["id"])
    assert sorted(ids) == [r[0] for r in rows]
