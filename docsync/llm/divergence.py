"""Audit how the sources of each language differ in their words.

Terms are counted by fixed-width digests, so no text is shuffled while counting. The least and the
greatest term behind each digest that is kept then show which digests stand for several terms;
those are counted again by the terms themselves. Text is joined back only for what is reported.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm import text_arrays as ta
from docsync.llm.bit_table import has_bit, repeated_bits
from docsync.llm.staging import staged, whole_text
from docsync.operators.topk import top_k

GROUP = ["lang", "source"]
TERM = ["lang", "digest", "split"]
COUNTS = "lang string, source string, digest long, split string, n long, docs long"
SMOOTHING = 5
SCALE = 1_000_000_000


def _terms(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple:
    """Row, digest, start and end of each term of a block, and the block's bytes in lower case."""
    letter = (data >= 128) | (((data | 32) >= 97) & ((data | 32) <= 122))
    data = ta.lowered(data)
    starts, ends, first = ta.runs(letter, offsets)
    digests = ta.word_hashes(data, starts, ends) >> np.uint64(64 - bits)
    return ta.doc_numbers(first), digests, starts, ends, data


def _spelt(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.DictionaryArray:
    """The terms as text, each different one once."""
    return ta.strings(data, starts, ends).cast(pa.large_string()).dictionary_encode()


def _count(bits: int, wanted=None):
    """Occurrences and documents by group and digest; with a bit table, only those digests, by term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in ta.blocks(batch.column("text")):
                lang, source = (batch.column(c)[at:at + len(offsets) - 1].dictionary_encode() for c in GROUP)
                group = lang.indices.to_numpy() * np.int64(len(source.dictionary)) + source.indices.to_numpy()
                doc, digests, starts, ends, data = _terms(data, offsets, bits)
                if wanted is not None:
                    hit = has_bit(wanted.value, digests)
                    doc, digests = doc[hit], digests[hit]
                    spelt = _spelt(data, starts[hit], ends[hit])
                term = digests if wanted is None else spelt.indices.to_numpy()
                order = np.lexsort((doc, term, group[doc]))
                doc, term = doc[order], term[order]
                new = np.ones(len(doc), bool)
                new[1:] = (term[1:] != term[:-1]) | (group[doc[1:]] != group[doc[:-1]])
                new_doc = new.copy()
                new_doc[1:] |= doc[1:] != doc[:-1]
                heads = np.flatnonzero(new)
                first = pa.array(doc[heads])
                text = pa.array([""] * len(heads)) if wanted is None else spelt.dictionary.take(pa.array(term[heads])).cast(pa.string())
                docs = np.add.reduceat(new_doc, heads, dtype=np.int64) if len(heads) else heads
                yield pa.RecordBatch.from_arrays(
                    [lang.take(first).cast(pa.string()), source.take(first).cast(pa.string()),
                     pa.array(digests[order][heads].view(np.int64)), text, pa.array(np.diff(np.append(heads, len(doc)))), pa.array(docs)],
                    ["lang", "source", "digest", "split", "n", "docs"])
    return run


def _spell(bits: int, wanted):
    """The different terms of each block behind the digests of a bit table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in ta.blocks(batch.column("text")):
                _, digests, starts, ends, data = _terms(data, offsets, bits)
                hit = has_bit(wanted.value, digests)
                spelt = _spelt(data, starts[hit], ends[hit])
                _, first = np.unique(spelt.indices.to_numpy(), return_index=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(digests[hit][first].view(np.int64)), spelt.dictionary.cast(pa.string())], ["digest", "term"])
    return run


def _table(digests: DataFrame):
    """A bit table of fixed size that holds the digests, sent to all tasks."""
    bits = repeated_bits(digests.select(F.col("digest").alias("hash"), F.lit(2).alias("n")))
    return digests.sparkSession.sparkContext.broadcast(bits)


def _kept(counts: DataFrame, min_docs: int) -> DataFrame:
    """Terms found in enough documents of their language, with their occurrences there."""
    return (counts.groupBy(*TERM).agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
            .filter(F.col("docs") >= min_docs).drop("docs"))


def count_terms(texts: DataFrame, min_docs: int, bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """Occurrences of each kept term by group, and the text behind each digest.

    The first table has the columns ``lang, source, digest, split, n, lang_n``, where ``split`` is
    the term if its digest stands for several, else empty; the second ``digest, term``.
    """
    total = [F.sum("n").alias("n"), F.sum("docs").alias("docs")]
    counts = staged(texts.mapInArrow(_count(bits), COUNTS).groupBy(*GROUP, "digest", "split").agg(*total), "term-counts")
    digests = _kept(counts, min_docs).select("digest").distinct()
    spelt = (texts.select("text").mapInArrow(_spell(bits, _table(digests)), "digest long, term string")
             .groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")))
    spelt = staged(spelt.join(digests, "digest", "left_semi"), "terms")
    shared = spelt.filter("term != last").select("digest")
    if not shared.isEmpty():
        again = texts.mapInArrow(_count(bits, _table(shared)), COUNTS).join(shared, "digest", "left_semi")
        again = again.groupBy(*GROUP, "digest", "split").agg(*total)
        counts = staged(counts.join(shared, "digest", "left_anti").unionByName(again), "term-counts")
    return staged(counts.join(_kept(counts, min_docs), TERM).drop("docs"), "kept-terms"), spelt.select("digest", "term")


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """Share of ``n`` in ``total`` in billionths, from 1, each of ``terms`` terms counting some more; exact."""
    share = F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"),
                            F.nullif(total + SMOOTHING * terms, F.lit(0)).cast("decimal(20,0)"))
    return F.coalesce(share, F.lit(0)) + 1


def _add_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over the terms of the differences between each two sources' shares."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            lists = batch.column("shares").filter(pa.array(langs.indices.to_numpy() == number))
            shares = lists.flatten().to_numpy().reshape(len(lists), -1)
            total = sums.setdefault(lang, np.zeros((shares.shape[1],) * 2, np.int64))
            for place in range(len(total)):
                total[place] += np.abs(shares - shares[:, place:place + 1]).sum(axis=0)
    for lang, total in sums.items():
        one, other = np.divmod(np.arange(total.size), len(total))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size), pa.array(one), pa.array(other), pa.array(total.ravel())],
                                         ["lang", "one", "other", "value"])


def _pairs(counts: DataFrame, langs: DataFrame) -> DataFrame:
    """Every two sources of a language, with the sum of their differences over all its terms."""
    held = counts.groupBy(*TERM).agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("held"))
    shares = F.transform("sources", lambda s: smoothed_share(
        F.coalesce(F.try_element_at("held", s["source"]), F.lit(0)), s["total"], F.col("terms")))
    gaps = (held.join(langs, "lang").select("lang", shares.alias("shares"))
            .mapInArrow(_add_gaps, "lang string, one long, other long, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("one", "a"))
             .select("lang", "one", "a", F.posexplode("sources").alias("other", "b")).filter("one != other"))
    return pairs.join(gaps, ["lang", "one", "other"], "left").select(
        "lang", F.col("a.source").alias("source"), F.lit("pair").alias("part"), F.col("b.source").alias("item"),
        F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64, lang_col: str = "lang",
                  source_col: str = "source", text_col: str = "text") -> DataFrame:
    """How far each source stands from the others of its language: ``lang, source, part, item, value, rank``.

    A term is a run of letters, where all characters beyond ASCII count as letters and A-Z are
    lower-cased; a language keeps the terms found in at least ``min_docs`` of its documents. Terms
    are compared by their ``smoothed_share`` of a source's kept terms. Rows of part ``pair`` give the
    summed differences to each other source, those of part ``term`` the ``top`` terms that the source
    uses more than its language does. Ranks start from 1, greatest value first, then by item. Null
    texts, languages and sources count as empty ones; repeated rows count as often as they occur.
    An empty table gives no rows.
    """
    texts = docs.select(*[whole_text(F.col(c)).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts, spelt = count_terms(texts, min_docs, digest_bits)
    sums = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    groups = texts.select(*GROUP).distinct().join(sums, GROUP, "left").fillna(0, ["total"])
    terms = counts.select(*TERM).distinct().groupBy("lang").agg(F.count("*").alias("terms"))
    groups = groups.join(terms, "lang", "left").fillna(0, ["terms"])
    langs = staged(groups.groupBy("lang", "terms").agg(
        F.sum("total").alias("lang_total"), F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources")), "languages")

    totals = langs.select("lang", "terms", "lang_total", F.explode("sources").alias("s")).select(
        "lang", "terms", "lang_total", F.col("s.source").alias("source"), F.col("s.total").alias("total"))
    more = smoothed_share(F.col("n"), F.col("total"), F.col("terms")) - smoothed_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    more = staged(counts.join(totals, GROUP).select(*GROUP, "digest", "split", more.alias("value")).filter("value > 0"), "overused-terms")
    # The text is needed only from the last reported value on, equal values included.
    last = top_k(more, GROUP, [F.col("value").desc(), F.col("digest"), F.col("split")], top, "rank", ["digest"])
    last = last.groupBy(*GROUP).agg(F.min("value").alias("least"))
    near = more.join(last, GROUP).filter("value >= least").join(spelt, "digest").select(
        *GROUP, F.lit("term").alias("part"), F.when(F.col("split") != "", F.col("split")).otherwise(F.col("term")).alias("item"), "value")
    ranked = top_k(near, GROUP, [F.col("value").desc(), F.col("item")], top, "rank", ["item"])
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item"))
    return _pairs(counts, langs).withColumn("rank", place).unionByName(ranked)
