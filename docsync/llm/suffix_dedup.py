"""Repeated strings removed byte by byte, decided by suffix arrays of shards.

A string of the given length is filed under the smallest hash among its short grams, so equal
strings always meet in one shard. Neighbouring strings mostly share that gram and travel as one
piece of text. Pieces whose gram occurs once have no repeats and stay behind; in each shard a
suffix array over the distinct pieces tells which strings occur twice. A gram of very many
pieces would make a shard too large for memory, so its strings are counted one by one by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm import text_arrays as ta
from docsync.llm.bit_table import has_bit, repeated_bits
from docsync.llm.staging import staged, whole_text
from docsync.llm.suffix_array import repeated_starts

GRAM = 32
# Low bits that hold a gram's position while the least hash is sought.
PLACE = np.uint64((1 << 28) - 1)
SHARD_BYTES = 4 << 20
# Pieces are shorter than two strings, so those of a rarer gram fit a shard of this size.
CROWD = SHARD_BYTES // 400
PIECES = "anchor long, content long, loops boolean, doc_key long, start long, piece binary, more array<struct<doc_key:long,start:long>>"


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first start, last start, anchor and loop mark of each piece of a block, and its running sums.

    A piece is marked when its anchor occurs in it twice; only then can it repeat itself.
    """
    sums = ta.running_sums(ta.BYTE_VALUES[data])
    gram = min(GRAM, length)
    count = len(data) - length + 1
    if count < 1:
        return (*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64), np.zeros(0, bool), sums)
    hashes = ta.mixed((sums[gram:] - sums[:-gram]) * ta.inverse_powers(len(sums) - gram))
    span, width = length - gram + 1, 1
    best = (hashes & ~PLACE) | (np.arange(len(hashes), dtype=np.uint64) & PLACE)
    while 2 * width <= span:  # least hash of 2, 4, 8, ... neighbours
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    best = np.minimum(best[:count], best[span - width:span - width + count])
    least = ta.mixed(best & ~PLACE)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    whole = np.arange(count) + length <= offsets[doc + 1]
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])])
    first = np.flatnonzero(new & whole)
    last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
    moves = np.append(0, np.cumsum(best[1:] != best[:-1]))
    return doc[first], first, last, least[first], moves[first] != moves[last], sums


def _count_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in ta.blocks(batch.column("text")):
                _, _, _, anchors, loops, _ = _pieces(data, offsets, length)
                found, counts = np.unique(np.concatenate([anchors, anchors[loops]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["hash", "n"])
    return run


def _send_pieces(length: int, table):
    """The pieces with a repeated anchor; equal ones of a block travel once, with all places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("doc_key").to_numpy()
            for at, data, offsets in ta.blocks(batch.column("text")):
                doc, first, last, anchor, loops, sums = _pieces(data, offsets, length)
                sent = np.flatnonzero(has_bit(table.value, anchor))
                content = ta.stretch_hashes(sums, first[sent], last[sent] + length)
                order = np.argsort(content, kind="stable")
                sent, content = sent[order], content[order]
                new = np.diff(content, prepend=~content[:1]) != 0
                heads = np.flatnonzero(new)
                key, start = keys[at + doc[sent]], first[sent] - offsets[doc[sent]]
                raw, lead = data.tobytes(), sent[heads]
                texts = [raw[a:b] for a, b in zip(first[lead].tolist(), (last[lead] + length).tolist(), strict=True)]
                rest = pa.StructArray.from_arrays([pa.array(key[~new]), pa.array(start[~new])], ["doc_key", "start"])
                ends = np.append(0, np.cumsum(np.diff(np.append(heads, len(sent))) - 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[lead].view(np.int64)), pa.array(content[heads].view(np.int64)), pa.array(loops[lead]),
                     pa.array(key[heads]), pa.array(start[heads]), pa.array(texts, pa.binary()),
                     pa.ListArray.from_arrays(pa.array(ends), rest)],
                    ["anchor", "content", "loops", "doc_key", "start", "piece", "more"])
    return run


def _decide(length: int):
    """Byte ranges of a shard's documents that repeated strings cover."""
    def run(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        content, index, number = np.unique(shard["content"].to_numpy(), return_index=True, return_inverse=True)
        more = shard["more"].combine_chunks()
        others = more.flatten()
        parent = np.repeat(np.arange(len(shard)), np.diff(more.offsets.to_numpy()))
        places = np.bincount(number, minlength=len(content)) + np.bincount(number[parent], minlength=len(content))
        key = np.concatenate([shard["doc_key"].to_numpy(), others.field("doc_key").to_numpy()])
        start = np.concatenate([shard["start"].to_numpy(), others.field("start").to_numpy()])
        number = np.concatenate([number, number[parent]])
        # Only a piece found once, beside others of its anchor or with it twice, needs the suffix array.
        _, group = np.unique(shard["anchor"].to_numpy()[index], return_inverse=True)
        loops = shard["loops"].to_numpy(zero_copy_only=False)[index]
        open_groups = (np.bincount(group) + np.bincount(group, loops) > 1) & (np.bincount(group, places == 1) > 0)
        chosen = np.flatnonzero(open_groups[group])
        texts = shard["piece"].take(pa.array(index))
        sizes = np.array([len(t) for t in texts.to_pylist()], np.int64)
        whole = places[number] > 1
        out = [(key[whole], start[whole], start[whole] + sizes[number[whole]])]
        if len(chosen):
            found = repeated_starts(texts.take(pa.array(chosen)).to_pylist(), length)
            edges = np.diff(np.concatenate([[0], found.astype(np.int8), [0]]))
            begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)  # no run crosses a piece
            piece = np.searchsorted(np.cumsum(sizes[chosen]), begin, "right")
            shift = begin - (np.cumsum(sizes[chosen]) - sizes[chosen])[piece]
            once = np.flatnonzero(places[chosen[piece]] == 1)
            place = np.zeros(len(content), np.int64)
            place[number] = np.arange(len(number))
            place = place[chosen[piece[once]]]
            out.append((key[place], start[place] + shift[once],
                        start[place] + shift[once] + (end - begin)[once] + length - 1))
        return pa.table(dict(zip(["doc_key", "first", "last"], map(np.concatenate, zip(*out, strict=True)), strict=True)))
    return run


def _strings(length: int):
    """Every string of the given length in the pieces, by hash, with its place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in ta.blocks(batch.column("piece")):
                counts = np.diff(offsets) - length + 1
                piece = np.repeat(np.arange(len(counts)), counts)
                shift = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
                begin = offsets[piece] + shift
                hashes = ta.stretch_hashes(ta.running_sums(ta.BYTE_VALUES[data]), begin, begin + length)
                places, key, start = (batch.column(c).to_numpy()[at + piece] for c in ("places", "doc_key", "start"))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (hashes.view(np.int64), places, key, start + shift)],
                                                 ["hash", "places", "doc_key", "first"])
    return run


def _crowded_ranges(pieces: DataFrame, length: int) -> DataFrame:
    """What ``_decide`` finds, by steps that split one gram's pieces over many tasks."""
    pieces = staged(pieces, "crowded-pieces")
    distinct = pieces.groupBy("content").agg(F.sum(F.size("more") + 1).alias("places"),
                                             F.first(F.struct("doc_key", "start", "piece")).alias("p"))
    distinct = staged(distinct.select("content", "places", "p.*"), "distinct-pieces")
    copied = pieces.join(distinct.filter("places > 1").select("content"), "content").select(
        F.octet_length("piece").alias("size"), F.explode(F.concat(F.array(F.struct("doc_key", "start")), "more")).alias("p"))
    copied = copied.select("p.doc_key", F.col("p.start").alias("first"), (F.col("p.start") + F.col("size")).alias("last"))
    strings = staged(distinct.mapInArrow(_strings(length), "hash long, places long, doc_key long, first long"), "strings")
    repeated = strings.groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    single = strings.filter("places = 1").join(repeated, "hash")
    return copied.unionByName(single.select("doc_key", "first", (F.col("first") + length).alias("last")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text").cast(pa.large_binary()), batch.column("ranges"), strict=True):
            text = text.as_py()
            if not ranges.is_valid:
                rows.append((len(text), 0, 0, text))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, ranges.values.field("first").to_numpy(), 1)
            np.add.at(edges, ranges.values.field("last").to_numpy(), -1)
            gone = np.cumsum(edges)[:-1] > 0
            runs = int(gone[0]) + np.count_nonzero(gone[1:] & ~gone[:-1])
            rows.append((len(text), int(gone.sum()), runs, np.frombuffer(text, np.uint8)[~gone].tobytes()))
        columns = zip(*rows, strict=True) if rows else [()] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, kinds)],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = 200, crowd: int = CROWD) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept`` (binary).

    A byte is removed when a string of ``length`` bytes over it also starts anywhere else, in the
    same document or another. ``kept`` joins the other bytes, which need not be valid UTF-8.
    Null and empty texts have no bytes; rows repeated in full are copies like any others. Grams
    of more than ``crowd`` pieces are decided outside the shards, with the same result.
    """
    text = whole_text(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(F.col(id_col), text).alias("doc_key"))
    anchors = staged(rows.select("text").mapInArrow(_count_anchors(length), "hash long, n long"), "anchors")
    crowded = anchors.groupBy(F.col("hash").alias("anchor")).agg(F.sum("n").alias("n")).filter(F.col("n") > crowd).select("anchor")
    crowded = staged(crowded, "crowded-anchors")
    table = repeated_bits(anchors)
    table = docs.sparkSession.sparkContext.broadcast(table)
    n_bytes = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    shard = F.pmod(F.col("anchor"), F.lit(math.ceil((n_bytes + 1) / SHARD_BYTES)))
    pieces = rows.select("doc_key", "text").mapInArrow(_send_pieces(length, table), PIECES)
    few = crowded.isEmpty()
    sharded = pieces if few else pieces.join(F.broadcast(crowded), "anchor", "left_anti")
    found = sharded.groupBy(shard).applyInArrow(_decide(length), "doc_key long, first long, last long")
    if not few:
        found = found.unionByName(_crowded_ranges(pieces.join(F.broadcast(crowded), "anchor", "left_semi"), length))
    ranges = found.groupBy("doc_key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))
    schema = rows.select("doc_id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return rows.join(ranges, "doc_key", "left").select("doc_id", "text", "ranges").mapInArrow(_cut, schema.add("kept", "binary"))
