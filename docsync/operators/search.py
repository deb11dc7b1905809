"""Lookups over the document table: keyword filters, exact titles, sorting, facets.

These are the index's non-analysed fields served as DataFrame jobs: exact keyword match,
numeric range, sort on the raw title and per-genre document counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.operators.ordering import global_rank


def keyword_filter(docs: DataFrame, genre: str = "Drama", low: float = 7.0, high: float = 9.0) -> DataFrame:
    """Documents whose genres hold exactly ``genre`` and whose rating, as a 32-bit float,
    lies in [low, high]."""
    rating32 = F.col("imdb_rating").cast("float")
    hit = F.array_contains("genres", genre) & rating32.between(F.lit(low).cast("float"), F.lit(high).cast("float"))
    return docs.where(hit).select("id", "title", "imdb_rating")


def title_exact_lookup(requests: DataFrame, film_work: DataFrame) -> DataFrame:
    """(query_id, id) where the request text equals the raw title byte for byte."""
    titles = film_work.select("id", F.col("title").alias("__title")).where(F.col("__title").isNotNull())
    q = requests.select("query_id", "query_text").where(F.col("query_text").isNotNull())
    return q.join(titles, q["query_text"] == titles["__title"]).select("query_id", "id")


def sort_by_title(docs: DataFrame) -> DataFrame:
    """(id, title, rank): documents by raw title in code point order, nulls last, then id."""
    ranked = global_rank(docs.select("id", "title"), [F.col("title").asc_nulls_last(), F.col("id")], "rank")
    return ranked.select("id", "title", F.col("rank").cast("bigint"))


def title_page(docs: DataFrame, offset: int, size: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + size`` of the title order."""
    ranked = sort_by_title(docs)
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + size))


def genre_facets(genre_rows: DataFrame) -> DataFrame:
    """(genre, documents) from distinct (id, genre) rows; null genres are not counted."""
    return (genre_rows.where(F.col("genre").isNotNull())
            .groupBy("genre").agg(F.countDistinct("id").cast("bigint").alias("documents")))
