"""Fixed schemas of every table the jobs read, and readers that apply them.

Reading with an explicit schema (never inference) keeps types stable across sources and
lets the parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "film_work": "id string, title string, description string, rating double, type string, "
                 "created_at timestamp, updated_at timestamp",
    "person": "id string, full_name string, updated_at timestamp",
    "genre": "id string, name string, updated_at timestamp",
    "person_film_work": "film_work_id string, person_id string, role string",
    "genre_film_work": "film_work_id string, genre_id string",
    "change_log": "change_id bigint, source string, entity_id string, op string, "
                  "updated_at timestamp, committed_at timestamp",
    "sync_state": "source string, updated_at timestamp, last_id string",
    "movie_index": "id string, imdb_rating double, genres array<string>, title string, "
                   "description string, directors_names array<string>, "
                   "actors_names array<string>, writers_names array<string>, "
                   "directors array<struct<id:string,name:string>>, "
                   "actors array<struct<id:string,name:string>>, "
                   "writers array<struct<id:string,name:string>>, indexed_at timestamp",
    "bulk_response": "response_id bigint, sent_at timestamp, http_status int, body string",
    "bulk_request": "response_id bigint, document_ids array<string>",
    "link_change": "change_id bigint, source string, op string, film_work_id string, "
                   "target_id string, role string, committed_at timestamp",
    "link_state": "source string, committed_at timestamp, last_change_id bigint",
    "doc_submission": "submission_id bigint, received_at timestamp, payload string",
    "search_request": "query_id bigint, asked_at timestamp, query_text string",
}

CATALOGUE_TABLES = ("film_work", "person", "genre", "person_film_work", "genre_film_work")

# The sources a cursor can follow, with their root tables.
SOURCES = ("film_work", "person", "genre")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Catalogue:
    """The five normalised tables that documents are built from."""

    film_work: DataFrame
    person: DataFrame
    genre: DataFrame
    person_film_work: DataFrame
    genre_film_work: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, data_dir: str) -> "Catalogue":
        return cls(*(read_table(spark, data_dir, name) for name in CATALOGUE_TABLES))

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: dict | None = None,
                  splits: int = 16, database_schema: str | None = None) -> "Catalogue":
        """The same tables read from a database, each read split into key ranges.

        ``database_schema`` names the schema that holds the tables, if not the default one.
        """
        keys = {"film_work": "id", "person": "id", "genre": "id",
                "person_film_work": "film_work_id", "genre_film_work": "film_work_id"}
        return cls(*(read_jdbc_table(spark, url, name, keys[name], properties, splits=splits,
                                     database_schema=database_schema)
                     for name in CATALOGUE_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in CATALOGUE_TABLES}

    def table(self, source: str) -> DataFrame:
        return getattr(self, source)


def read_jdbc_table(spark: SparkSession, url: str, name: str, key: str = "id",
                    properties: dict | None = None, schema: str | None = None,
                    splits: int = 16, database_schema: str | None = None) -> DataFrame:
    """Read a catalogue table from a database, split into key ranges.

    Keys are UUIDs, so the read is cut with ``predicates`` between whole UUIDs instead of
    numeric bounds; the ranges cover every string and NULL
    exactly once, so the split read equals an unsplit one.
    """
    predicates = key_range_predicates(key, splits)
    reader = spark.read
    if schema or name in SCHEMAS:
        reader = reader.option("customSchema", schema or SCHEMAS[name])
    table = f"{database_schema}.{name}" if database_schema else name
    return reader.jdbc(url, table, predicates=predicates, properties=properties or {})


def key_range_predicates(key: str, splits: int = 16) -> list[str]:
    """SQL predicates that partition all values of a UUID key into ``splits`` ranges.

    Bounds are whole UUIDs, evenly spaced, so they suit text and UUID columns alike. The first
    range is open below and the last open above, and one more predicate takes NULL keys, so no
    row is lost or read twice whatever the key holds.
    """
    if splits < 1:
        raise ValueError("splits must be at least 1")
    bounds = [str(uuid.UUID(int=(i << 128) // splits)) for i in range(1, splits)]
    preds = []
    lower = None
    for bound in bounds + [None]:
        parts = []
        if lower is not None:
            parts.append(f"{key} >= '{lower}'")
        if bound is not None:
            parts.append(f"{key} < '{bound}'")
        preds.append(" AND ".join(parts) if parts else f"{key} IS NOT NULL")
        lower = bound
    preds.append(f"{key} IS NULL")
    return preds


def split_by_key_ranges(df: DataFrame, key: str, splits: int = 16) -> list[DataFrame]:
    """The same key ranges applied to any DataFrame ."""
    return [df.where(F.expr(p)) for p in key_range_predicates(key, splits)]

