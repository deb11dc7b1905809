"""Mix the documents of several sources towards target shares of the words.

Each source's documents are shuffled and laid end to end in blocks of equally many words; a
source that has to give more than it holds starts again. The mix is a row of slots that take one
block each. Which source a slot takes is decided by the slot's van der Corput point, looked up in
the sources' cumulative numbers of slots: every source gets exactly its number, spread evenly over
the mix from its first slot to its last. Sources may be large: ranks and running totals are taken
in sections first, so no task holds a whole source.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm.staging import numbered, staged, whole_text

WORD = r"[^\x20\x09-\x0D]+"
BEFORE = (Window.unboundedPreceding, -1)


def patterned_weights(docs: DataFrame, pattern: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """``source, weight`` for each source of ``docs``: the pattern's weights in turn, by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(pattern)
    return docs.select(F.col(source_col).alias("source")).distinct().select(
        "source", F.get(F.array(*map(F.lit, pattern)), turn).cast("double").alias("weight"))


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to rows of ``source, source_size, weight``, one for each source.

    The sources share ``share`` times all words by weight. None gets more than ``max_repeats``
    times its own; what is over goes to the others. With the sources that fill up soonest first,
    the level that the rest would share by rises until one no longer fills up, then falls: the
    greatest is the final one.
    """
    most = F.col("source_size") * F.lit(float(max_repeats))
    soonest = Window.orderBy(F.try_divide(most, F.col("weight")).asc_nulls_last(), F.col("source"))
    left = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(
        F.sum(most).over(soonest.rowsBetween(*BEFORE)), F.lit(0.0))
    sharing = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    levels = sizes.withColumn("level", F.try_divide(left, sharing))
    level = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return levels.withColumn("target", F.least(most, level * F.col("weight"))).drop("level")


def _running(rows: DataFrame, key: str, section: Column, order: list[Column], amount: Column, name: str) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of the same ``key``, first by section, then inside it."""
    rows = rows.withColumn("section", section).withColumn("amount", amount)
    sums = rows.groupBy(key, "section").agg(F.sum("amount").alias("total"))
    earlier = Window.partitionBy(key).orderBy("section").rowsBetween(*BEFORE)
    sums = sums.select(key, "section", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy(key, "section").orderBy(*order).rowsBetween(*BEFORE)
    rows = rows.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    return (rows.join(sums, [key, "section"]).withColumn(name, F.col("offset") + F.col("inside"))
            .drop("section", "amount", "offset", "inside"))


def _slots(plan: DataFrame, slots: int) -> DataFrame:
    """``part, position, nth``: which source each position of the mix takes, and for which time."""
    bits = max(1, (slots - 1).bit_length())
    mirrored = F.conv(F.reverse(F.lpad(F.bin("id"), bits, "0")), 2, 10).cast("long")
    points = plan.sparkSession.range(1 << bits).select(F.col("id").alias("position"), mirrored.alias("point"))
    # Sources are found by equal stretches of the cumulative numbers, of which each covers few.
    stretch = 1 << (bits // 2)
    first, last = F.floor(F.col("slots_before") / stretch), F.floor((F.col("slots_before") + F.col("slots") - 1) / stretch)
    reach = plan.filter("slots > 0").select(
        "part", "slots_before", "slots", F.explode(F.sequence(first, last)).alias("stretch"))
    taken = (points.filter(F.col("point") < slots).withColumn("stretch", F.floor(F.col("point") / stretch))
             .join(reach, "stretch").filter("point >= slots_before and point < slots_before + slots")
             .select("part", "position"))
    return _running(taken, "part", F.floor(F.col("position") / stretch), [F.col("position")], F.lit(1), "nth")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                block_words: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, size, source, source_size, target, places``.

    ``weights`` has one row ``source, weight`` for each source, null being a source too; documents
    of other sources stay out of the mix. Sizes count words (split at ASCII white space; a null text
    has none), ``target`` is how many words the mix takes from the source, see ``source_targets``.
    ``places`` lists the document's stretches in the mix as ``position, first_word, words``, null
    for none: block ``position`` comes before all greater ones, and stretches of one block may stand
    in any order. Blocks hold ``block_words`` words, but each source's last may be shorter, so that
    the words taken are the target, rounded down. The shuffle follows ids and sizes, so reruns
    agree; rows that repeat an id each have a place. An empty table gives no rows.
    """
    sized = staged(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.monotonically_increasing_id().alias("row"),
        F.regexp_count(whole_text(F.col(text_col)), F.lit(WORD)).cast("long").alias("size")), "sizes")
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    given = weights.select(F.col("source").alias("given"), "weight")
    sums = sums.join(given, F.col("source").eqNullSafe(F.col("given")), "left").drop("given").fillna(0.0, ["weight"])

    words, whole = F.col("quota"), F.expr("quota div nullif(source_size, 0)")
    plan = (source_targets(sums, share, max_repeats).withColumn("quota", F.floor("target"))
            .withColumn("part", F.row_number().over(Window.orderBy("source")))
            .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
            .withColumn("rounds", F.coalesce(whole, F.lit(0)))
            .withColumn("rest", words - F.col("rounds") * F.col("source_size"))
            .withColumn("slots", F.col("rounds") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
            .withColumn("slots_before", F.coalesce(F.sum("slots").over(Window.orderBy("part").rowsBetween(*BEFORE)), F.lit(0))))
    plan = staged(plan.coalesce(1), "mix-plan")  # one row for each source
    total = plan.agg(F.sum("slots").alias("slots"), F.sum("rows").alias("rows")).first()

    parts = plan.select(F.col("source").alias("known"), "part", "source_size", "target", "blocks", "rounds", "rest")
    placed = sized.join(parts, F.col("source").eqNullSafe(F.col("known"))).drop("known")
    drawn = F.xxhash64("doc_id", "size")
    sections = max(1, math.isqrt(total["rows"] or 0))
    laid = _running(placed.filter("size > 0 and target >= 1").select("part", "doc_id", "row", "size"), "part",
                    F.pmod(drawn, F.lit(sections)), [drawn, F.col("doc_id"), F.col("row")], F.col("size"), "start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    pieces = laid.select("part", "row", "start", end.alias("end"), F.explode(blocks).alias("block"))

    slots = _slots(plan, total["slots"] or 0).join(plan.select("part", "source_size", "blocks", "rounds", "rest"), "part")
    until = F.when(F.expr("nth div blocks < rounds"), F.col("source_size")).otherwise(F.col("rest"))
    slots = slots.select("part", (F.col("nth") % F.col("blocks")).alias("block"), "position", until.alias("until"))
    first = F.greatest("start", F.col("block") * block_words)
    taken = F.least("end", (F.col("block") + 1) * block_words, "until") - first
    places = (pieces.join(slots, ["part", "block"]).withColumn("words", taken).filter("words > 0")
              .select("row", F.struct("position", (first - F.col("start")).alias("first_word"), "words").alias("place"))
              .groupBy("row").agg(F.array_sort(F.collect_list("place")).alias("places")))
    return placed.join(places, "row", "left").select("doc_id", "size", "source", "source_size", "target", "places")


def mixed_texts(docs: DataFrame, weights: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: ``position, doc_id, text`` for each stretch, its words joined by spaces.

    Takes the options of ``mix_sources``; sort by ``position`` where the order matters.
    """
    rows, row = numbered(docs.select(F.col(options.pop("id_col", "doc_id")).alias("doc_id"), F.col(text_col).alias("text"),
                                     F.col(options.pop("source_col", "source")).alias("source")))
    mix = mix_sources(rows, weights, id_col=row, **options).select(F.col("doc_id").alias(row), F.explode("places").alias("p"))
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("p.first_word").cast("int") + 1, F.col("p.words").cast("int"))
    return rows.join(mix, row).select("p.position", "doc_id", F.array_join(words, " ").alias("text"))
