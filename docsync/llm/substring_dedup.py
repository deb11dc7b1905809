"""Repeated passages of words, found through difference-cover anchors.

A difference cover of a period holds, for any two positions, a common shift that brings both
onto the cover. So if only the shorter word stretches at cover positions are hashed, two equal
windows still share one of them at the same distance from their starts. Stretches that occur
twice are the anchors; each is extended to the whole windows around it, and windows are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docsync.llm import text_arrays as ta
from docsync.llm.bit_table import has_bit, repeated_bits
from docsync.llm.staging import whole_text

# Perfect difference sets: every distance modulo the period is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

ASKED = "hash long, doc_key long, start int, more array<struct<doc_key:long,start:int>>"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The largest period that leaves an anchor at least two fifths of the window."""
    period = max(p for p in COVERS if p == 1 or p - 1 <= 0.6 * window)
    return period, COVERS[period]


def _anchors(hashes: np.ndarray, first_words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in a block of word hashes."""
    period, cover = cover_for(window)
    length = window - period + 1
    counts = np.diff(first_words)
    place = np.arange(len(hashes)) - np.repeat(first_words[:-1], counts)
    fits = (place + length <= np.repeat(counts, counts)) & (np.repeat(counts, counts) >= window)
    at = np.flatnonzero(fits & np.isin(place % period, cover))
    return at, ta.stretch_hashes(ta.running_sums(hashes), at, at + length)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in ta.blocks(batch.column("text")):
        starts, ends, first_words = ta.words(data, offsets)
        yield first, ta.word_hashes(data, starts, ends), first_words


def _count_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, first_words in _blocks(batch):
                found, counts = np.unique(_anchors(hashes, first_words, window)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])
    return run


def _ask_windows(window: int, table):
    """Per block, each distinct window near a repeated anchor, with all its places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            for first, hashes, first_words in _blocks(batch):
                at, anchors = _anchors(hashes, first_words, window)
                at = at[has_bit(table.value, anchors)]
                doc = ta.doc_numbers(first_words)
                reach = cover_for(window)[0] - 1
                near = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(near, np.maximum(at - reach, first_words[doc[at]]), 1)
                np.add.at(near, at + 1, -1)
                place = np.arange(len(hashes)) - first_words[doc]
                whole = place + window <= np.diff(first_words)[doc]
                starts = np.flatnonzero((np.cumsum(near)[:-1] > 0) & whole)
                asked = ta.stretch_hashes(ta.running_sums(hashes), starts, starts + window)
                order = np.argsort(asked, kind="stable")
                asked, starts = asked[order], starts[order]
                new = np.concatenate([[True], asked[1:] != asked[:-1]]) if len(asked) else np.zeros(0, bool)
                key, place = keys[first + doc[starts]], place[starts].astype(np.int32)
                heads = np.flatnonzero(new)
                sizes = np.diff(np.append(heads, len(asked))) - 1
                rest = pa.StructArray.from_arrays([pa.array(key[~new]), pa.array(place[~new])], ["doc_key", "start"])
                more = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), rest)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked[heads].view(np.int64)), pa.array(key[heads]), pa.array(place[heads]), more],
                    ["hash", "doc_key", "start", "more"])
    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            texts = batch.column("text").cast(pa.large_binary())
            for text, starts in zip(texts, batch.column("starts"), strict=True):
                words = text.as_py().split()
                stays = np.ones(len(words), bool)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + window, -1)
                    stays = np.cumsum(edges)[:-1] == 0
                    words = [words[i] for i in np.flatnonzero(stays)]
                totals.append(len(stays))
                removed.append(len(stays) - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])
    return run


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           window: int = 35) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_removed, kept``.

    A word is removed when some window of ``window`` consecutive words over it occurs anywhere
    else, in the same document or another; ``kept`` joins the other words by one space. Words
    are split at ASCII white space and compared as they are. Null and empty texts have no
    words; rows repeated in full are copies of each other like any others. Windows are told
    apart by 64-bit hashes.
    """
    text = whole_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("doc_key"))
    table = repeated_bits(rows.select("text").mapInArrow(_count_anchors(window), "hash long, n long"))
    table = docs.sparkSession.sparkContext.broadcast(table)
    asked = rows.select("doc_key", "text").mapInArrow(_ask_windows(window, table), ASKED)
    # A window's rows are one per block of text that holds it, however often it occurs there.
    places = F.sum(F.size("more") + 1).over(Window.partitionBy("hash"))
    found = asked.withColumn("places", places).filter("places > 1").select(
        F.explode(F.concat(F.array(F.struct("doc_key", "start")), "more")).alias("p"))
    starts = found.groupBy("p.doc_key").agg(F.collect_list("p.start").alias("starts"))
    return rows.join(starts, "doc_key", "left").select("doc_id", "text", "starts").mapInArrow(
        _cut(window), rows.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("kept", "string"))
