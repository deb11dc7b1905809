"""Spelling suggestions: the closest known word for each word that is not known.

Two words within ``k`` edits of each other share a form with at most ``k`` code points deleted
from either. Both sides emit the hashes of those forms and meet in an equi-join; the exact edit
distance then decides. Long words have too many such forms: they meet by thirds instead, of which
two edits leave at least one intact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.operators.analysis import token_array

# Words beyond this length meet by thirds.
LONG = 24
MOST_EDITS = 2


def allowed_edits(word: Column) -> Column:
    """None for words of 1 or 2 code points, 1 for up to 5, 2 for longer ones."""
    return F.when(F.char_length(word) <= 2, 0).when(F.char_length(word) <= 5, 1).otherwise(MOST_EDITS)


def word_counts(df: DataFrame, text_col: str, count_col: str) -> DataFrame:
    """(word, ``count_col``): in how many rows each word of the texts occurs."""
    words = df.select(F.explode(F.array_distinct(token_array(F.col(text_col)))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias(count_col))


def _shortened(forms: Column) -> Column:
    """Every form with one code point left out."""
    def each(form: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.char_length(form)), lambda i: F.concat(
            F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, F.char_length(form))))
    return F.array_distinct(F.flatten(F.transform(forms, each)))


def _deletions(word: Column, edits: int) -> Column:
    """Hashes of the word's forms with at most ``edits`` code points deleted."""
    forms = [F.array(word)]
    for _ in range(edits):
        forms.append(_shortened(forms[-1]))
    return F.transform(F.array_distinct(F.concat(*forms)), lambda form: F.xxhash64(F.lit(edits), form))


def _thirds(word: Column, moves: int) -> Column:
    """Hashes of the thirds of words up to ``moves`` longer or shorter, taken up to ``moves`` places aside."""
    near = F.sequence(F.lit(-moves), F.lit(moves)) if moves else F.array(F.lit(0))

    def third(length: Column, part: Column, aside: Column) -> Column:
        start, end = F.floor(length * part / 3), F.floor(length * (part + 1) / 3)
        text = F.substring(word, F.greatest(start + aside, F.lit(0)).cast("int") + 1, (end - start).cast("int"))
        return F.xxhash64(length, part, text)

    return F.array_distinct(F.flatten(F.flatten(F.transform(near, lambda more: F.transform(
        F.array(*map(F.lit, range(3))), lambda part: F.transform(
            near, lambda aside: third(F.char_length(word) + more, part, aside)))))))


def suggestions(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(word, suggestion, edits) for the words of ``asked`` that have a known word close enough.

    ``known`` has the columns (word, films). The word that needs the fewest edits wins, then the one
    in more films, then the first in binary order.
    """
    length = F.char_length("word")
    none = F.array().cast("array<bigint>")
    # A word meets others by its own number of edits, so known words emit forms for each number
    # that words of about their length may ask for.
    offered = known.where(length > 1).select("word", "films", F.explode(F.concat(
        F.when(length <= 6, _deletions(F.col("word"), 1)).otherwise(none),
        F.when(length.between(4, LONG + MOST_EDITS), _deletions(F.col("word"), 2)).otherwise(none),
        F.when(length > LONG - MOST_EDITS, _thirds(F.col("word"), 0)).otherwise(none))).alias("form"))
    wanted = asked.where(length > 2).select("word", F.explode(
        F.when(length <= 5, _deletions(F.col("word"), 1))
        .when(length <= LONG, _deletions(F.col("word"), 2))
        .otherwise(_thirds(F.col("word"), MOST_EDITS))).alias("form"))
    # Exploded, so that the filter and the minimum below do not work out the distance again.
    edits = F.explode(F.array(F.levenshtein("word", "suggestion", MOST_EDITS)))  # -1 beyond that
    met = wanted.join(offered.withColumnRenamed("word", "suggestion"), "form").select("word", "suggestion", "films", edits.alias("edits"))
    best = F.min(F.struct("edits", (-F.col("films")).alias("rare"), "suggestion")).alias("best")
    return met.where(F.col("edits").between(0, allowed_edits(F.col("word")))).groupBy("word").agg(best).select(
        "word", "best.suggestion", "best.edits")


def unknown_words(requests: DataFrame, film_work: DataFrame) -> DataFrame:
    """(word, requests, suggestion, edits) for every searched word that no film title contains."""
    known = word_counts(film_work, "title", "films")
    asked = word_counts(requests, "query_text", "requests").join(known, "word", "left_anti")
    return asked.join(suggestions(asked, known), "word", "left").select("word", "requests", "suggestion", "edits")
