"""Property tests: documents and pages over random small catalogues, in any partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docsync.operators import changes, documents
from docsync.sources.catalog import SCHEMAS, Catalogue

IDS = st.sampled_from(["a", "b", "c", "d", "e"])
NAMES = st.one_of(st.none(), st.sampled_from(["Ann", "ann", "Bo", "Bo ", "Иван", "Zoë", ""]))
ROLES = st.one_of(st.none(), st.sampled_from(["actor", "writer", "director", "Actor", "producer"]))

catalogues = st.fixed_dictionaries({
    "films": st.lists(IDS, unique=True, max_size=5),
    "people": st.lists(st.tuples(IDS, NAMES), unique_by=lambda p: p[0], max_size=5),
    "genres": st.lists(st.tuples(IDS, NAMES), unique_by=lambda g: g[0], max_size=5),
    "plinks": st.lists(st.tuples(IDS, IDS, ROLES), max_size=14),
    "glinks": st.lists(st.tuples(IDS, IDS), max_size=10),
    "parts": st.integers(min_value=1, max_value=4),
})


def _names_key(x):
    return (x is None, x or "")


def reference(c):
    people = dict(c["people"])
    genres = dict(c["genres"])
    out = {}
    for f in c["films"]:
        gl = [g for fid, g in c["glinks"] if fid == f]
        doc = {"genres": sorted({genres.get(g) for g in gl}, key=_names_key) if gl else [None]}
        for role, field in documents.ROLES.items():
            links = [p for fid, p, r in c["plinks"] if fid == f and r == role]
            objs = {(p if p in people else None, people.get(p)) for p in links}
            names = {people.get(p) for p in links}
            doc[field] = sorted(objs, key=lambda o: (_names_key(o[0]), _names_key(o[1]))) if links else None
            doc[f"{field}_names"] = sorted(names, key=_names_key) if links else None
        out[f] = doc
    return out


def _frames(spark, c):
    t = dt.datetime(2024, 1, 1)
    films = spark.createDataFrame([(f, f"T{f}", None, 1.0, "movie", t, t) for f in c["films"]], SCHEMAS["film_work"])
    people = spark.createDataFrame([(p, n, t) for p, n in c["people"]], SCHEMAS["person"])
    genres = spark.createDataFrame([(g, n, t) for g, n in c["genres"]], SCHEMAS["genre"])
    plinks = spark.createDataFrame(c["plinks"], SCHEMAS["person_film_work"])
    glinks = spark.createDataFrame(c["glinks"], SCHEMAS["genre_film_work"])
    n = c["parts"]
    return Catalogue(films.repartition(n), people.repartition(n), genres, plinks.repartition(n), glinks.repartition(n))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(c=catalogues)
def test_documents_match_the_rules(spark, c):
    got = {}
    for r in documents.build_documents(_frames(spark, c)).collect():
        d = r.asDict(recursive=True)
        got[d["id"]] = {
            "genres": d["genres"],
            **{f: None if d[f] is None else [(o["id"], o["name"]) for o in d[f]] for f in documents.ROLES.values()},
            **{f"{f}_names": d[f"{f}_names"] for f in documents.ROLES.values()},
        }
    assert got == reference(c)


stamps = st.lists(st.tuples(st.integers(0, 4), st.booleans()), min_size=0, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=stamps, size=st.integers(1, 7), parts=st.integers(1, 5), cut=st.integers(0, 4))
def test_pages_cover_every_new_row_once(spark, rows, size, parts, cut):
    t0 = dt.datetime(2024, 1, 1)
    data = [(f"id{i:02d}", None, None, None, None, None, None if null else t0 + dt.timedelta(days=d))
            for i, (d, null) in enumerate(rows)]
    films = spark.createDataFrame(data, SCHEMAS["film_work"]).repartition(parts)
    cursor = (t0 + dt.timedelta(days=cut), "id30")
    want = sorted((r[6], r[0]) for r in data if r[6] is not None and (r[6], r[0]) > cursor)
    drained = changes.change_drain(films, cursor, size).collect()
    ranked = sorted(drained, key=lambda r: (r.page, r.pos))
    assert [(r.updated_at, r.id) for r in ranked] == want
    assert all(r.pos == i % size + 1 and r.page == i // size + 1 for i, r in enumerate(ranked))
