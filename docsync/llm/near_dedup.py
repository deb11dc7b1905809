"""Near duplicates by weighted min-hash signatures (BagMinHash), banding and exact overlap.

A text is the multiset of its word shingles. Every shingle owns a Poisson process of points
in time and weight, cut into weight levels that double in height; a text sees the points
below its own count of the shingle. The first point to reach each signature component is
kept, so two texts agree in a component with probability equal to their weighted Jaccard
similarity. Texts that agree in a whole band meet. Each is compared with the text it meets that
has most company, which stands in the middle of its copies; where that leaves a group in several
classes, similar texts are found by their rarest shingles, of which any two share one, so no pair
is left out and passages that many texts hold bring none together. Small sketches of the texts
rule out most of these pairs before they are formed.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from docsync.llm import text_arrays as ta
from docsync.llm.components import components
from docsync.llm.staging import numbered, staged, whole_text, without

SHINGLE = 5
BANDS, ROWS = 25, 5
# Counters for how common shingles are. Shared counters cost comparisons but change no result.
COUNTERS = 1 << 20
# 64-bit words of a text's sketch. More words rule out more pairs but change no result.
SKETCH = [f"sketch_{i}" for i in range(8)]
KEYS = "item int, content long, component long, size int, rest int, " + ", ".join(f"{c} long" for c in SKETCH)


def _shingles(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a block's texts: row, hash and count, by row.

    A text of fewer words than ``size`` is one shingle; a text without words has none.
    """
    starts, ends, first_words = ta.words(data, offsets)
    counts = np.diff(first_words)
    per_doc = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), per_doc)
    first = first_words[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    sums = ta.running_sums(ta.word_hashes(data, starts, ends, lower=True))
    hashes = ta.stretch_hashes(sums, first, np.minimum(first + size, first_words[doc + 1]))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])])[:len(doc)])
    return doc[heads], hashes[heads], np.diff(np.append(heads, len(doc)))


def signatures(doc: np.ndarray, hashes: np.ndarray, counts: np.ndarray, docs: int, size: int) -> np.ndarray:
    """``docs`` x ``size`` arrival times; rows without shingles stay infinite."""
    first = np.full(docs * size, np.inf)
    weight = np.bincount(doc, counts, docs)
    # By this time all components are usually reached; texts with gaps go on twice as long.
    until = (np.log(size) + 3) / np.maximum(weight, 1)
    todo = np.arange(len(doc))
    while len(todo):
        levels = np.ceil(np.log2(counts[todo])).astype(np.int64) + 1
        who = np.repeat(todo, levels)
        level = np.arange(len(who)) - np.repeat(np.cumsum(levels) - levels, levels)
        low, height = np.where(level > 0, 2.0 ** (level - 1), 0), np.where(level > 0, 2.0 ** (level - 1), 1)
        chain = ta.mixed(hashes[who] + level.astype(np.uint64) * np.uint64(ta.BASE))
        time = np.zeros(len(who))
        while len(who):
            chain = ta.mixed(chain + np.uint64(ta.BASE))
            time = time - np.log(((chain >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / (size * height)
            live = time < until[doc[who]]
            who, chain, time, low, height = who[live], chain[live], time[live], low[live], height[live]
            place = ta.mixed(chain)
            seen = low + height * ((place >> np.uint64(32)).astype(np.float64) / 2.0**32) < counts[who]
            slot = ((place & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)
            np.minimum.at(first, doc[who][seen] * size + slot[seen].astype(np.int64), time[seen])
        gaps = np.isinf(first.reshape(docs, size)).any(axis=1)
        until *= 2
        todo = todo[gaps[doc[todo]]]
    return first.reshape(docs, size)


def _sign(shingle: int, bands: int, rows: int, similarity: float):
    """Per text: a hash of its multiset, and its band keys.

    Similar multisets differ in size by ``similarity`` at most, so each text joins the groups
    of its own size class and the next, and never meets texts too long or short for it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in ta.blocks(batch.column("text")):
                n = len(offsets) - 1
                doc, hashes, counts = _shingles(data, offsets, shingle)
                content = np.zeros(n, np.uint64)
                np.add.at(content, doc, ta.mixed(hashes + counts.astype(np.uint64)))
                times = signatures(doc, hashes, counts, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
                for row in range(rows):
                    keys = ta.mixed(keys + times[:, :, row])
                sizes = np.maximum(np.bincount(doc, counts, n), 1)
                classes = np.floor(np.log(sizes) / -np.log(similarity)).astype(np.uint64)
                keys = np.hstack([ta.mixed(keys ^ classes[:, None]), ta.mixed(keys ^ (classes[:, None] + np.uint64(1)))])
                keys = pa.FixedSizeListArray.from_arrays(pa.array(keys.reshape(-1).view(np.int64)), 2 * bands)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + n],
                     batch.column("doc_key")[at:at + n],
                     pa.array(content.view(np.int64)), keys.cast(pa.list_(pa.int64()))],
                    ["doc_id", "doc_key", "content", "bands"])
    return run


def _spread(shingle: int):
    """Each text's multiset as a sorted set of 32-bit numbers, one per shingle and occurrence."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in ta.blocks(batch.column("text")):
                doc, hashes, counts = _shingles(data, offsets, shingle)
                which = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                items = ta.mixed(np.repeat(hashes, counts) + which.astype(np.uint64)).astype(np.uint32).view(np.int32)
                ends = np.searchsorted(np.repeat(doc, counts), np.arange(len(offsets))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("content")[at:at + len(offsets) - 1], pa.ListArray.from_arrays(pa.array(ends), pa.array(items))],
                    ["content", "items"])
    return run


def _overlapping(pairs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(leader, content)`` whose multisets are similar enough."""
    sides = (pairs.join(items.toDF("leader", "leader_items"), "leader").join(items, "content"))
    shared = F.size(F.array_intersect("leader_items", "items"))
    either = F.size("leader_items") + F.size("items") - shared
    return sides.filter(shared >= F.lit(similarity) * either).select("leader", "content")


def _with_component(texts: DataFrame, joined: DataFrame | None) -> DataFrame:
    """Add the component of each ``content``; a text without links is its own."""
    if joined is None:
        return texts.withColumn("component", F.col("content"))
    return texts.join(joined, "content", "left").withColumn("component", F.coalesce("component", "content"))


def _joined(links: DataFrame) -> DataFrame | None:
    return None if links.isEmpty() else components(links).withColumnRenamed("node", "content")


def _count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        counts += np.bincount(batch.column("items").flatten().to_numpy() & (COUNTERS - 1), minlength=COUNTERS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _sketches(doc: np.ndarray, items: np.ndarray, docs: int) -> np.ndarray:
    """Per text, the parity of its items in each of some slots, as 64-bit words.

    Where two sketches differ, the texts differ in at least one item of that slot.
    """
    slots = 64 * len(SKETCH)
    slot = (items.view(np.uint32).astype(np.int64) * slots) >> 32
    odd = np.bincount(doc * slots + slot, minlength=docs * slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(docs, len(SKETCH))


def _rarest(counts, similarity: float):
    """The rarest items of each text, one of which every similar text holds among its own rarest.

    ``rest`` is how many of the text's items are no rarer than this one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("items")
            items, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            doc = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((items, counts.value[items & (COUNTERS - 1)], doc))
            rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(items))
            first = np.flatnonzero(rest + 1e-6 >= similarity * sizes[doc])
            sketches = _sketches(doc, items, len(sizes))
            doc = doc[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(items[order[first]]), batch.column("content").take(pa.array(doc)),
                 batch.column("component").take(pa.array(doc)), pa.array(sizes[doc].astype(np.int32)),
                 pa.array(rest[first].astype(np.int32)), *[pa.array(words[doc]) for words in sketches.T]],
                ["item", "content", "component", "size", "rest", *SKETCH])
    return run


def _pairs_apart(texts: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``(leader, content)`` of different components that can be similar enough.

    ``texts`` has columns ``content, component, items``. Of two similar texts, the rarest item
    they share has enough items behind it in both, and their sketches differ in no more slots
    than the texts may differ in items.
    """
    context = texts.sparkSession.sparkContext
    rows = texts.select("items").mapInArrow(_count_items, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows["counter"].to_numpy()] = rows["n"].to_numpy()
    keys = staged(texts.mapInArrow(_rarest(context.broadcast(counts), similarity), KEYS), "rare-shingles")
    # Members of an item's largest component are only paired with others, never among themselves.
    largest = (keys.groupBy("item", "component").agg(F.count("*").alias("n")).groupBy("item")
               .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("n"))
               .filter("n > 1").select("item", "largest"))
    keys = staged(keys.join(largest, "item"), "rare-shingles")
    others = keys.filter("component != largest").select(
        "item", *[F.col(c).alias(f"leader_{c}") for c in ("content", "component", "size", "rest", *SKETCH)])
    both = F.col("size") + F.col("leader_size")
    differ = reduce(operator.add, [F.bit_count(F.col(c).bitwiseXOR(F.col(f"leader_{c}"))) for c in SKETCH])
    shared = F.least("rest", "leader_rest", (both - differ) / 2)  # at most so many items
    enough = shared * (1 + similarity) + 1e-6 >= similarity * both
    once = F.expr("component = largest or leader_content < content")
    pairs = others.join(keys, "item").filter(F.expr("component != leader_component") & once & enough)
    return pairs.select(F.col("leader_content").alias("leader"), "content").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8,
                    shingle: int = SHINGLE, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per document: ``doc_id, class_id``, the class being its least doc_id.

    Two texts are linked when the weighted Jaccard similarity of their shingles (``shingle``
    words split at ASCII white space, A-Z lower-cased) is at least ``similarity``; a class
    holds all that links connect. Texts with equal multisets enter once, so copies cost no
    comparisons; texts without words are copies of each other. All links between texts that
    agree in a band are found, however large the group. Null ids form classes by text like others.
    """
    text = whole_text(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col), text).alias("doc_key"), text.alias("text"))
    schema = texts.drop("text").schema.add("content", LongType()).add("bands", ArrayType(LongType()))
    signed = staged(texts.mapInArrow(_sign(shingle, bands, rows, similarity), schema), "signatures")

    met = signed.select("content", F.explode("bands").alias("band")).distinct()
    groups = met.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    met = staged(met.join(groups, "band"), "bands")
    company = staged(met.groupBy("content").agg(F.sum("n").alias("company")), "company")
    # One text for each multiset that has company, spread out for the comparisons.
    wanted = signed.join(company, "content").groupBy("content").agg(F.min("doc_key").alias("doc_key"))
    wanted = texts.join(wanted, "doc_key").select("content", "text")
    items = staged(wanted.mapInArrow(_spread(shingle), "content long, items array<int>"), "shingles")

    central = met.join(company, "content").groupBy("band").agg(F.max_by("content", F.struct("company", "content")).alias("leader"))
    pairs = met.join(central, "band").filter("leader != content").select("leader", "content").distinct()
    links = staged(_overlapping(pairs, items, similarity), "links")
    joined = _joined(links)

    met = _with_component(met, joined)
    apart = met.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a < b").select("band")
    apart = staged(met.join(apart, "band").select("content", "component").distinct().join(items, "content"), "texts-apart")
    if not apart.isEmpty():
        more = staged(_overlapping(_pairs_apart(apart, similarity), items, similarity), "links")
        if not more.isEmpty():
            joined = _joined(links.union(more))
    members = _with_component(signed.select("doc_id", "content"), joined)
    least = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return members.join(least, "component").select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, whose id is the least of their class; exactly one row per class."""
    rows, row = numbered(docs)
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(row).alias("row"))  # null ids come last
    dropped = near_duplicates(rows.withColumn("_key", key), "_key", text_col).filter("doc_id != class_id")
    return without(rows, row, dropped.select("doc_id.row"))
