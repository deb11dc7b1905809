import math
from collections import defaultdict

import pyarrow.parquet as pq

from docsync import jobs
from tests.conftest import data_dir


def _log(folder):
    rows = pq.read_table(f"{folder}/change_log.parquet").to_pylist()
    return list({r["change_id"]: r for r in rows}.values())


def test_lag_quantiles_within_one_percent(spark):
    for scale in ("sf0.001", "sf0.01"):
        folder = data_dir(scale)
        lags = defaultdict(list)
        for r in _log(folder):
            lags[r["source"]].append((r["committed_at"] - r["updated_at"]).total_seconds())
        got = {r.source: r for r in jobs.sync_lag_quantiles(spark, folder).collect()}
        for source, values in lags.items():
            values.sort()
            for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                exact = values[max(0, math.ceil(q * len(values)) - 1)]
                assert abs(getattr(got[source], col) - exact) <= 0.01 * abs(exact) + 1e-6


def test_affected_per_day_within_two_percent(spark):
    folder = data_dir("sf0.01")
    films = {r["id"] for r in pq.read_table(f"{folder}/film_work.parquet").to_pylist()}
    by_person = defaultdict(set)
    for r in pq.read_table(f"{folder}/person_film_work.parquet").to_pylist():
        by_person[r["person_id"]].add(r["film_work_id"])
    by_genre = defaultdict(set)
    for r in pq.read_table(f"{folder}/genre_film_work.parquet").to_pylist():
        by_genre[r["genre_id"]].add(r["film_work_id"])
    days = defaultdict(set)
    for r in _log(folder):
        if r["op"] != "upsert":
            continue
        day = r["committed_at"].date()
        reached = ({r["entity_id"]} if r["source"] == "film_work" else
                   by_person[r["entity_id"]] if r["source"] == "person" else by_genre[r["entity_id"]])
        days[day] |= reached & films
    got = {r.day: r.films for r in jobs.approx_affected_count(spark, folder).collect()}
    assert set(got) == set(days)
    for day, ids in days.items():
        assert abs(got[day] - len(ids)) <= 0.02 * len(ids)


def test_stale_documents_against_python(spark):
    folder = data_dir("sf0.001")
    fresh = {r.id: r.asDict(recursive=True) for r in jobs.film_documents(spark, folder).collect()}
    old = {r["id"]: r for r in pq.read_table(f"{folder}/movie_index.parquet").to_pylist()}

    def canon(v):
        if isinstance(v, list):
            return frozenset(tuple(sorted(x.items())) if isinstance(x, dict) else x for x in v)
        return v

    want = {}
    for i, doc in old.items():
        if i not in fresh:
            continue
        diff = sorted(f for f in fresh[i] if f != "id" and canon(doc[f]) != canon(fresh[i][f]))
        if diff:
            want[i] = diff
    got = {r.id: r.fields for r in jobs.stale_documents(spark, folder).collect()}
    assert got == want


def test_bulk_lines_parse_back_on_tables(spark):
    import json
    folder = data_dir("odd")
    docs = {r.id: r.asDict(recursive=True) for r in jobs.film_documents(spark, folder).collect()}
    for r in jobs.bulk_ndjson(spark, folder).collect():
        assert json.loads(r.source_line) == docs[r.id]
        assert json.loads(r.action_line)["index"]["_id"] == r.id


def test_repair_payload_resends_stale_and_missing(spark):
    import json
    folder = data_dir("sf0.001")
    fresh = {r.id: r.asDict(recursive=True) for r in jobs.film_documents(spark, folder).collect()}
    stale = {r.id for r in jobs.stale_documents(spark, folder).collect()}
    missing = {r.id for r in jobs.index_coverage(spark, folder).collect() if r.status == "missing"}
    got = {r.id: r for r in jobs.repair_payload(spark, folder).collect()}
    assert set(got) == stale | missing
    for i, r in got.items():
        assert r.reason == ("stale" if i in stale else "missing")
        assert json.loads(r.source_line) == fresh[i]


def test_days_are_utc_whatever_the_session_zone(spark):
    folder = data_dir("sf0.001")
    utc = {r.day: r.films for r in jobs.approx_affected_count(spark, folder).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = {r.day: r.films for r in jobs.approx_affected_count(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc
