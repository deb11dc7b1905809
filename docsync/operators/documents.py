"""Build nested film documents from the normalised catalogue.

One document per film row: its scalars, the distinct names of its genres, and for each
of the roles actor, writer and director the distinct names and the distinct
``{id, name}`` people. Each link table is aggregated by film id *before* it meets the
film table, so the plan never forms the people-times-genres product per film; both
aggregates come out hash-partitioned by film id and join the films without reshuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.operators.joins import keyed_join, likely_in, restrict_to_keys
from docsync.sources.catalog import Catalogue

# Roles that appear in documents, matched exactly, with their field prefixes.
ROLES = {"actor": "actors", "writer": "writers", "director": "directors"}

DOCUMENT_COLUMNS = [
    "id", "imdb_rating", "genres", "title", "description",
    "directors_names", "actors_names", "writers_names",
    "directors", "actors", "writers",
]

DOCUMENT_SCHEMA = (
    "id string, imdb_rating double, genres array<string>, title string, description string, "
    "directors_names array<string>, actors_names array<string>, writers_names array<string>, "
    "directors array<struct<id:string,name:string>>, actors array<struct<id:string,name:string>>, "
    "writers array<struct<id:string,name:string>>"
)

PERSON_STRUCT = "struct<id:string,name:string>"

# Placeholder text used by the opt-in defaults.
DEFAULT_DESCRIPTION = "Description in progress..."


def sort_names(arr: Column) -> Column:
    """Names in binary (code point) order, nulls last."""
    return F.array_sort(arr)


def sort_people(arr: Column) -> Column:
    """People ordered by id, then name, nulls last in both."""
    keyed = F.transform(arr, lambda p: F.struct(
        p["id"].isNull().alias("a"), p["id"].alias("b"),
        p["name"].isNull().alias("c"), p["name"].alias("d")))
    return F.transform(F.array_sort(keyed), lambda k: F.struct(k["b"].alias("id"), k["d"].alias("name")))


def null_if_empty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def role_links(catalogue: Catalogue, films: DataFrame | None = None) -> DataFrame:
    """Link rows in a document role joined to their person: film_work_id, role, person_id, name.

    ``person_id`` is the person table's id, so a link to a missing person gives null id
    and null name. The join to ``person`` is skew-aware (see ``keyed_join``). With ``films`` the links
    of all other films are left out but for a few, which callers drop as they join the films.
    """
    stored = (catalogue.person_film_work
              .where(F.col("role").isin(list(ROLES)))
              .select("film_work_id", F.col("person_id").alias("link_person_id"), "role"))
    links = stored if films is None else likely_in(stored, films, "film_work_id")
    people = catalogue.person.select(F.col("id").alias("pid"), F.col("full_name").alias("name"))
    joined = keyed_join(links, people, "link_person_id", "pid", "left", hot_in=stored)
    return joined.select("film_work_id", "role", F.col("pid").alias("person_id"), "name")


def genre_links(catalogue: Catalogue, films: DataFrame | None = None) -> DataFrame:
    """Genre link rows joined to the genre name: film_work_id, genre (null when missing).

    ``films`` works as in ``role_links``.
    """
    stored = catalogue.genre_film_work.select("film_work_id", "genre_id")
    links = stored if films is None else likely_in(stored, films, "film_work_id")
    genres = catalogue.genre.select(F.col("id").alias("gid"), F.col("name").alias("genre"))
    joined = keyed_join(links, genres, "genre_id", "gid", "left", hot_in=stored)
    return joined.select("film_work_id", "genre")


def aggregate_roles(links: DataFrame) -> DataFrame:
    """Per film: for each role the sorted distinct people, then their distinct names."""
    # One set for all roles: a row on its way to its film then carries no empty lists of other roles.
    grouped = links.groupBy("film_work_id").agg(F.collect_set(F.struct("role", "person_id", "name")).alias("linked"))
    cols = [F.col("film_work_id")]
    for role, field in ROLES.items():
        of_role = F.expr(f"filter(linked, p -> p.role = '{role}')")
        people = sort_people(F.transform(of_role, lambda p: F.struct(p["person_id"].alias("id"), p["name"].alias("name"))))
        cols.append(null_if_empty(people).alias(field))
    staged = grouped.select(*cols)
    names = [null_if_empty(sort_names(F.array_distinct(F.transform(F.col(f), lambda p: p["name"]))))
             .alias(f"{f}_names") for f in ROLES.values()]
    return staged.select("*", *names)


def aggregate_genres(links: DataFrame) -> DataFrame:
    """Per film: sorted distinct genre names, keeping the null of a missing genre."""
    grouped = links.groupBy("film_work_id").agg(
        F.collect_set(F.struct(F.col("genre").alias("g"))).alias("gs"))
    return grouped.select("film_work_id", sort_names(F.transform("gs", lambda s: s["g"])).alias("genres"))


def build_documents(catalogue: Catalogue, films: DataFrame | None = None,
                    with_people: bool = True) -> DataFrame:
    """The document of every film row (or of the films whose ``id`` is in ``films``).

    Genres of a film without genre links are ``[null]``; a role without links is null,
    never ``[]``. Names sort in code point order with nulls last, people by id then name.
    ``with_people=False`` skips the person side for jobs that read only the scalars and
    genres; the six people fields are then null.
    """
    root = catalogue.film_work.select("id", "rating", "title", "description")
    if films is not None:
        root = restrict_to_keys(likely_in(root, films, "id"), films, "id")
    genres = aggregate_genres(genre_links(catalogue, films))
    docs = root.join(genres, root["id"] == genres["film_work_id"], "left").drop("film_work_id")
    if with_people:
        roles = aggregate_roles(role_links(catalogue, films))
        docs = docs.join(roles, docs["id"] == roles["film_work_id"], "left").drop("film_work_id")
    else:
        none_names = F.lit(None).cast("array<string>")
        none_people = F.lit(None).cast(f"array<{PERSON_STRUCT}>")
        docs = docs.select("*", *[none_names.alias(f"{f}_names") for f in ROLES.values()],
                           *[none_people.alias(f) for f in ROLES.values()])
    return to_document_schema(docs.select(
        "id",
        F.col("rating").alias("imdb_rating"),
        F.coalesce(F.col("genres"), F.array(F.lit(None).cast("string"))).alias("genres"),
        "title", "description",
        "directors_names", "actors_names", "writers_names",
        "directors", "actors", "writers",
    ))


def document_types() -> dict[str, str]:
    """Field name -> Spark SQL type of the document."""
    from pyspark.sql.types import _parse_datatype_string
    return {f.name: f.dataType.simpleString() for f in _parse_datatype_string(DOCUMENT_SCHEMA).fields}


def to_document_schema(docs: DataFrame) -> DataFrame:
    """The document columns in order, cast to the declared types (nullable elements)."""
    return docs.select(*[F.col(c).cast(t).alias(c) for c, t in document_types().items()])


def apply_field_defaults(docs: DataFrame) -> DataFrame:
    """Opt-in defaults: empty name lists instead of null, a placeholder description."""
    empty = F.array().cast("array<string>")
    return docs.select(
        "id", "imdb_rating", "genres", "title",
        F.coalesce("description", F.lit(DEFAULT_DESCRIPTION)).alias("description"),
        *[F.coalesce(f"{f}_names", empty).alias(f"{f}_names") for f in ("directors", "actors", "writers")],
        "directors", "actors", "writers",
    )


def role_name_rows(catalogue: Catalogue) -> DataFrame:
    """Flat (id, role, name) rows: distinct names per film and role, films present only."""
    links = role_links(catalogue)
    present = links.join(catalogue.film_work.select(F.col("id").alias("fid")),
                         F.col("film_work_id") == F.col("fid"), "left_semi")
    return present.select(F.col("film_work_id").alias("id"), "role", "name").distinct()


def role_object_rows(catalogue: Catalogue) -> DataFrame:
    """Flat (id, role, person_id, name) rows: distinct people per film and role."""
    links = role_links(catalogue)
    present = links.join(catalogue.film_work.select(F.col("id").alias("fid")),
                         F.col("film_work_id") == F.col("fid"), "left_semi")
    return present.select(F.col("film_work_id").alias("id"), "role", "person_id", "name").distinct()


def genre_name_rows(catalogue: Catalogue) -> DataFrame:
    """Flat (id, genre) rows; a missing genre or a film without links gives genre null."""
    films = catalogue.film_work.select("id")
    links = genre_links(catalogue)
    linked = films.join(links, films["id"] == links["film_work_id"], "left")
    return linked.select("id", "genre").distinct()


RECORD_COLUMNS = [
    "fw_id", "title", "description", "rating", "type", "created_at", "updated_at",
    "genres", "actors", "writers", "directors", "actors_names", "writers_names", "directors_names",
]


def film_records(catalogue: Catalogue) -> DataFrame:
    """The 14-field film record: the film row's columns (id as ``fw_id``) with its
    genres, people and names, bound by column name."""
    docs = build_documents(catalogue)
    films = catalogue.film_work.select(F.col("id").alias("fw_id"), "type", "created_at", "updated_at")
    joined = films.join(docs, films["fw_id"] == docs["id"])
    return joined.select(*[F.col("imdb_rating").alias("rating") if c == "rating" else F.col(c)
                           for c in RECORD_COLUMNS])


def project_documents(records: DataFrame) -> DataFrame:
    """Film records as documents: ``fw_id`` becomes ``id``, ``rating`` becomes
    ``imdb_rating``, type and the two times are dropped, fields in document order."""
    renamed = records.withColumnRenamed("fw_id", "id").withColumnRenamed("rating", "imdb_rating")
    return to_document_schema(renamed)


def film_person_rows(catalogue: Catalogue) -> DataFrame:
    """Films left-joined to their link rows and people: (id, role, person_id, full_name).

    A film without links keeps one row of nulls; a link to a missing person has a null
    person_id and name. All roles are kept, as stored.
    """
    films = catalogue.film_work.select("id")
    links = catalogue.person_film_work.select("film_work_id", F.col("person_id").alias("link_person_id"), "role")
    people = catalogue.person.select(F.col("id").alias("pid"), "full_name")
    linked = keyed_join(links, people, "link_person_id", "pid", "left")
    out = films.join(linked, films["id"] == linked["film_work_id"], "left")
    return out.select("id", "role", F.col("pid").alias("person_id"), "full_name")


def film_genre_rows(catalogue: Catalogue) -> DataFrame:
    """Films left-joined to their genre links and genres: (id, genre_id, name)."""
    films = catalogue.film_work.select("id")
    links = catalogue.genre_film_work.select("film_work_id", "genre_id")
    genres = catalogue.genre.select(F.col("id").alias("gid"), "name")
    linked = keyed_join(links, genres, "genre_id", "gid", "left")
    out = films.join(linked, films["id"] == linked["film_work_id"], "left")
    return out.select("id", F.col("gid").alias("genre_id"), "name")
