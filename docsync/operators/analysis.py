"""The Russian-English analysis chain as Spark jobs over token tables.

Chain, in order: tokenise -> lowercase -> drop English stop words -> Porter stem ->
strip possessive 's -> drop Russian stop words -> Snowball Russian stem. Tokenising,
lowercasing, stop-word removal and the possessive step are built-in expressions; the two
stemmers run in one Arrow-batched pandas UDF with a per-worker cache, applied where the
tokens are (no shuffle, no join back to a vocabulary table, so a very common token
cannot skew a task).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

import sys

from pyspark import cloudpickle

from docsync.functions.porter import stem as porter_word
from docsync.functions.russian import stem as russian_word
from docsync.functions.stopwords import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS

# The UDFs below ship with their helper functions, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules["docsync"])

# A token: a run of letters, combining marks and decimal digits; one apostrophe or period
# between two such characters stays inside it.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{Nd}]+(?:['’.][\p{L}\p{M}\p{Nd}]+)*"

# A final possessive: apostrophe (straight or typographic) plus s, after at least one character.
POSSESSIVE_PATTERN = r"(.)['’]s$"

# Fields of the term table, in the document.
TEXT_FIELDS = ("title", "description")
NAME_LIST_FIELDS = ("actors_names", "writers_names", "directors_names")
PEOPLE_FIELDS = ("actors", "writers", "directors")
TERM_FIELDS = TEXT_FIELDS + NAME_LIST_FIELDS + tuple(f"{p}.name" for p in PEOPLE_FIELDS)


def token_array(text: Column) -> Column:
    """The lowercase tokens of a text, in order (empty for null or wordless text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def tokenize(df: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """One row per token of ``text_col``: ``keep`` columns, pos (0-based) and token."""
    return df.select(*keep, F.posexplode(token_array(F.col(text_col))).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))


def strip_possessive(token: Column) -> Column:
    return F.regexp_replace(token, POSSESSIVE_PATTERN, "$1")


def drop_english_stop(token: Column) -> Column:
    return ~token.isin(ENGLISH_STOP_WORDS)


def drop_russian_stop(token: Column) -> Column:
    return ~token.isin(RUSSIAN_STOP_WORDS)


def _map_distinct(tokens: pd.Series, fn) -> pd.Series:
    """Apply ``fn`` once per distinct value of an Arrow batch; nulls stay null."""
    table = {t: fn(t) for t in pd.unique(tokens.dropna())}
    return tokens.map(table).astype(object).where(tokens.notna(), None)


@pandas_udf(StringType())
def porter_stem(tokens: pd.Series) -> pd.Series:
    return _map_distinct(tokens, porter_word)


@pandas_udf(StringType())
def russian_stem(tokens: pd.Series) -> pd.Series:
    return _map_distinct(tokens, russian_word)


_RU_STOP = frozenset(RUSSIAN_STOP_WORDS)


def _strip_possessive_word(term: str) -> str:
    return term[:-2] if len(term) > 2 and term[-2:] in ("'s", "’s") else term


def _chain_after_english_stop(token: str) -> str | None:
    term = _strip_possessive_word(porter_word(token))
    if term in _RU_STOP:
        return None
    return russian_word(term)


def _chain_possessive_first(token: str) -> str | None:
    term = porter_word(_strip_possessive_word(token))
    if term in _RU_STOP:
        return None
    return russian_word(term)


@pandas_udf(StringType())
def _stem_chain(tokens: pd.Series) -> pd.Series:
    """Porter stem, possessive, Russian stop words (-> null) and Russian stem of each token."""
    return _map_distinct(tokens, _chain_after_english_stop)


@pandas_udf(StringType())
def _stem_chain_possessive_first(tokens: pd.Series) -> pd.Series:
    """As ``_stem_chain`` with the possessive removed before the Porter stem."""
    return _map_distinct(tokens, _chain_possessive_first)


def analyze(tokens: DataFrame, token_col: str = "token", possessive_first: bool = False) -> DataFrame:
    """Replace ``token_col`` by ``term`` through the chain; removed tokens leave gaps in pos.

    By default the Porter stem runs before the possessive step, as the index's analyser
    declares (so ``pilot's`` gives ``pilot'``); ``possessive_first`` swaps the two.
    """
    kept = tokens.where(drop_english_stop(F.col(token_col)))
    chain = _stem_chain_possessive_first if possessive_first else _stem_chain
    # Non-deterministic for the optimizer only: it stops the null filter below from being
    # pushed under the projection, which would run the UDF twice.
    termed = kept.withColumn("term", chain.asNondeterministic()(F.col(token_col)))
    return termed.where(F.col("term").isNotNull()).drop(token_col)


def film_tokens(film_work: DataFrame) -> DataFrame:
    """(id, field, pos, token) for the title and description of every film."""
    parts = [tokenize(film_work.select("id", F.col(f).alias("__t")), "__t", ["id"])
             .select("id", F.lit(f).alias("field"), "pos", "token") for f in TEXT_FIELDS]
    return parts[0].unionByName(parts[1])


def distinct_tokens(film_work: DataFrame) -> DataFrame:
    return film_tokens(film_work).select("token").distinct()


def field_texts(docs: DataFrame, fields: tuple[str, ...] = TERM_FIELDS) -> DataFrame:
    """(id, field, text) for the analysed ``fields`` of each document; lists give one row
    per element (null elements and null lists give nothing).

    Each document is read once: its fields become one array of (field, text) pairs that
    is exploded, rather than one scan of the documents per field.
    """
    def pair(name: str, text: Column) -> Column:
        return F.struct(F.lit(name).alias("field"), text.alias("text"))

    def each(name: str, values: Column) -> Column:
        return F.coalesce(F.transform(values, lambda v: pair(name, v)),
                          F.array().cast("array<struct<field:string,text:string>>"))

    parts = [F.array(pair(f, F.col(f))) for f in TEXT_FIELDS if f in fields]
    parts += [each(f, F.col(f)) for f in NAME_LIST_FIELDS if f in fields]
    parts += [each(f"{p}.name", F.transform(F.col(p), lambda o: o["name"]))
              for p in PEOPLE_FIELDS if f"{p}.name" in fields]
    pairs = F.concat(*parts) if len(parts) > 1 else parts[0]
    exploded = docs.select("id", F.explode(pairs).alias("p"))
    return exploded.select("id", F.col("p.field").alias("field"), F.col("p.text").alias("text")) \
        .where(F.col("text").isNotNull())


def term_table(docs: DataFrame, fields: tuple[str, ...] = TERM_FIELDS) -> DataFrame:
    """(field, term, id, tf) over the analysed fields (by default all eight) of the documents."""
    tokens = field_texts(docs, fields).select("id", "field", F.explode(token_array(F.col("text"))).alias("token"))
    terms = analyze(tokens)
    return terms.groupBy("field", "term", "id").agg(F.count("*").alias("tf"))


def query_terms(requests: DataFrame, possessive_first: bool = False) -> DataFrame:
    """(query_id, pos, term) of every search request, pos counting unfiltered tokens."""
    tokens = tokenize(requests.select("query_id", "query_text"), "query_text", ["query_id"])
    return analyze(tokens, possessive_first=possessive_first).select("query_id", "pos", "term")
