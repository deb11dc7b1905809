"""A small hand-made catalogue with the awkward cases: namesakes, repeated and dangling
links, a film without links, a non-ASCII name, a person with a null time."""

import datetime as dt

from docsync.sources.catalog import SCHEMAS, Catalogue


def d(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


FILMS = [
    ("f1", "Star Runners", "The pilot's ships are running", 8.5, "movie", d("2023-01-01"), d("2024-01-01")),
    ("f2", "Звёздные войны", None, 7.0, "movie", d("2023-01-01"), d("2024-01-02")),
    ("f3", "Empty Room", "Nobody is here", None, "movie", d("2023-01-01"), d("2024-01-02")),
    ("f4", "Broken Links", "Lost rows", 1.0, "movie", d("2023-01-01"), d("2023-12-31")),
]
PEOPLE = [
    ("p1", "Ann Lee", d("2023-12-31")),
    ("p2", "Bo Ray", d("2024-01-03")),
    ("p3", "Ann Lee", d("2023-12-31")),
    ("p4", "Иван Петров", None),
    ("p5", "Cy Poe", d("2024-01-04")),
]
GENRES = [
    ("g1", "Sci-Fi", d("2023-12-31")),
    ("g2", "Action", d("2024-01-05")),
    ("g3", "Drama", d("2023-12-31")),
]
PERSON_LINKS = [
    ("f1", "p1", "actor"), ("f1", "p1", "actor"), ("f1", "p3", "actor"), ("f1", "p2", "director"),
    ("f1", "p2", "writer"), ("f2", "p4", "actor"), ("f4", "p2", "producer"), ("f4", "p9", "writer"),
]
GENRE_LINKS = [("f1", "g1"), ("f1", "g2"), ("f4", "g1"), ("f4", "g9")]


def catalogue(spark) -> Catalogue:
    return Catalogue(
        spark.createDataFrame(FILMS, SCHEMAS["film_work"]),
        spark.createDataFrame(PEOPLE, SCHEMAS["person"]),
        spark.createDataFrame(GENRES, SCHEMAS["genre"]),
        spark.createDataFrame(PERSON_LINKS, SCHEMAS["person_film_work"]),
        spark.createDataFrame(GENRE_LINKS, SCHEMAS["genre_film_work"]),
    )


def cursors(spark, day: str = "2024-01-01"):
    rows = [(s, d(day), None) for s in ("film_work", "person", "genre")]
    return spark.createDataFrame(rows, SCHEMAS["sync_state"])
