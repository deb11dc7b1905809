import json

import pyarrow.parquet as pq

from docsync import jobs
from docsync.operators import bulk, validation
from docsync.plans.store import IndexStore
from docsync.plans import maintenance
from tests.conftest import data_dir

FIELDS = ["id", "imdb_rating", "genres", "title", "description", "directors_names", "actors_names",
          "writers_names", "directors", "actors", "writers"]


def _elems(x):
    return x if isinstance(x, list) else [x]


def expected_reason(payload):
    """A plain-Python statement of the mapping's rules, used as the reference."""
    if payload is None:
        return "malformed"
    try:
        obj = json.loads(payload)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    if any(k not in FIELDS for k in obj):
        return "unknown_field"
    for f in ("directors", "actors", "writers"):
        for e in _elems(obj.get(f)):
            if isinstance(e, dict) and any(k not in ("id", "name") for k in e):
                return "unknown_field"

    def scalar(x):
        return not isinstance(x, (dict, list))

    if any(not scalar(obj.get(f)) for f in ("id", "title", "description")):
        return "wrong_type"
    r = obj.get("imdb_rating")
    if r is not None:
        if isinstance(r, bool) or not isinstance(r, (int, float, str)):
            return "wrong_type"
        if isinstance(r, str):
            try:
                float(r)
            except ValueError:
                return "wrong_type"
    for f in ("genres", "directors_names", "actors_names", "writers_names"):
        if obj.get(f) is not None and any(not scalar(e) for e in _elems(obj[f])):
            return "wrong_type"
    for f in ("directors", "actors", "writers"):
        if obj.get(f) is None:
            continue
        for e in _elems(obj[f]):
            if e is None:
                continue
            if not isinstance(e, dict) or any(not scalar(e.get(k)) for k in ("id", "name")):
                return "wrong_type"
    return None


# Made-up submissions for the test, covering each outcome.
CASES = [
    (1, '{"id":"a","imdb_rating":8.5,"genres":[null],"actors":null}', None),
    (2, '{"id":"b","imdb_rating":"8.5","genres":"Drama"}', None),
    (3, '{"id":"c","year":1999}', "unknown_field"),
    (4, '{"id":"d","actors":[{"id":"p1","name":"Ann","age":3}]}', "unknown_field"),
    (5, '{"id":"e","imdb_rating":"high"}', "wrong_type"),
    (6, '{"id":', "malformed"),
    (7, None, "malformed"),
    (8, '[1, 2]', "not_object"),
    (9, '{"id":"f","title":{"x":1}}', "wrong_type"),
    (10, '{"id":"g","actors":{"id":"p1","name":"Solo"},"writers":["x"]}', "wrong_type"),
    (11, '{"Title":"caps"}', "unknown_field"),
    (12, '{"id":7,"title":true,"genres":[1,"a",null]}', None),
]


def test_verdicts_on_made_up_cases(spark):
    subs = spark.createDataFrame([(i, None, p) for i, p, _ in CASES],
                                 "submission_id bigint, received_at timestamp, payload string")
    got = {r.submission_id: (r.reason, r.valid, r.id) for r in validation.verdicts(subs).collect()}
    for i, payload, reason in CASES:
        assert got[i][0] == reason, (payload, got[i])
        assert got[i][1] == (reason is None)
        assert reason == expected_reason(payload)
    assert got[12][2] is None and got[1][2] == "a"


def test_verdicts_match_plain_python_on_tables(spark):
    for scale in ("sf0.001", "odd"):
        rows = pq.read_table(f"{data_dir(scale)}/doc_submission.parquet").to_pylist()
        want = {r["submission_id"]: expected_reason(r["payload"]) for r in rows}
        got = {r.submission_id: r.reason for r in jobs.strict_validation(spark, data_dir(scale)).collect()}
        assert got == want


def test_coercion_and_intake(spark, tmp_path):
    subs = spark.createDataFrame([
        (1, None, '{"id":"b","imdb_rating":"8.5","genres":"Drama","title":5,"actors":{"id":"p","name":"N"}}'),
        (2, None, '{"id":"b","imdb_rating":"bad"}'),
        (3, None, '{"id":"k","title":"\\u0410b"}'),
    ], "submission_id bigint, received_at timestamp, payload string")
    judged = validation.validate(subs)
    docs = {r.id: r for r in validation.latest_valid_documents(judged).collect()}
    b = docs["b"]
    assert b.imdb_rating == 8.5 and b.genres == ["Drama"] and b.title == "5"
    assert [tuple(p) for p in b.actors] == [("p", "N")] and b.description is None
    assert docs["k"].title == "Аb"
    store = IndexStore(spark, str(tmp_path / "store"))
    base = jobs.film_documents(spark, data_dir("sf0.001")).limit(0)
    store.seed(base, None)
    out = maintenance.submission_intake(store, subs, str(tmp_path / "quarantine"))
    assert sorted(r.id for r in out.collect()) == ["b", "k"]
    rejected = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert [(r.submission_id, r.reason) for r in rejected] == [(2, "wrong_type")]


def test_numbers_in_text_fields_keep_their_written_form(spark):
    long = "12345678901234567890123456789012345678901234"
    # Made-up submissions: numbers as text, beside strings that hold digits, quotes and backslashes.
    payloads = ['{"id":7.10,"title":1e2,"description":%s,"imdb_rating":7.10,"genres":[ -0.50, "7.10" ,null,true,1E+3],'
                '"actors":[{"id":1.50,"name":"N, 5"},null]}' % long,
                r'{"id":"a","title":"say \"5\", 6: [7.0]","description":"\\","genres":8.0,"writers_names":["\\\"",9.0]}',
                json.dumps({"id": "long", "title": '1"\\' * 200_000, "genres": [1] * 50_000})]
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(payloads)],
                                 "submission_id bigint, received_at timestamp, payload string")
    docs = {r.submission_id: r for r in validation.coerce_documents(validation.validate(rows).where("valid")).collect()}
    first, second, third = docs[0], docs[1], docs[2]
    assert (first.id, first.title, first.description, first.imdb_rating) == ("7.10", "1e2", long, 7.1)
    assert first.genres == ["-0.50", "7.10", None, "true", "1E+3"]
    assert first.actors[0].asDict() == {"id": "1.50", "name": "N, 5"} and first.actors[1] is None
    assert (second.title, second.description) == ('say "5", 6: [7.0]', "\\")
    assert (second.genres, second.writers_names) == (["8.0"], ['\\"', "9.0"])
    assert third.title == '1"\\' * 200_000 and third.genres == ["1"] * 50_000


def test_latest_valid_submission_wins(spark):
    subs = spark.createDataFrame([
        (1, __import__("datetime").datetime(2024, 1, 1), '{"id":"x","title":"old"}'),
        (2, __import__("datetime").datetime(2024, 1, 2), '{"id":"x","title":"new"}'),
        (3, __import__("datetime").datetime(2024, 1, 3), '{"id":"x","title":{"no":1}}'),
    ], "submission_id bigint, received_at timestamp, payload string")
    docs = validation.latest_valid_documents(validation.validate(subs)).collect()
    assert [(r.id, r.title) for r in docs] == [("x", "new")]


def test_only_whole_json_texts_and_plain_numbers_pass(spark):
    cases = {'{"id":"a"} trailing': "malformed", '{"id":"a"}{"id":"b"}': "malformed", '{"id":"a"},{"id":"b"}': "malformed",
             "": "malformed", '{"id":"a","id":"b"}': None, '{"imdb_rating":"8d"}': "wrong_type",
             '{"imdb_rating":"0x1p3"}': "wrong_type", '{"imdb_rating":" 7.5 "}': None, '{"imdb_rating":"1e1"}': None}
    rows = spark.createDataFrame(list(enumerate(cases)), "submission_id bigint, payload string")
    got = {r.submission_id: r.reason for r in validation.verdicts(rows).collect()}
    assert got == dict(enumerate(cases.values()))


def test_bulk_errors_do_not_depend_on_earlier_queries(spark):
    # Responses made up for the test: a repeated key, and text after the body.
    bodies = ['{"items":[{"index":{"error":{"type":"a","type":"b"}}}]}', '{} more']
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "response_id bigint, http_status int, body string")
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    for _ in range(2):
        got = {(r.error_type, r.items, r.responses) for r in bulk.error_report(rows).collect()}
        assert got == {("b", 1, 1), ("response_failed", 0, 1)}
        validation.verdicts(spark.createDataFrame([(1, "{}")], "submission_id bigint, payload string")).collect()
