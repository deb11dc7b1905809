"""Tokenise documents and pack them into sequences of fixed length by best-fit decreasing."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType
from tokenizers import Tokenizer

from docsync.llm.staging import staged, whole_text

# How the byte-level tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES_PER_GROUP = 50_000


def load_vocabulary(path: str) -> dict:
    """Ids by byte string and special token, and the file's text, from a byte-level BPE ``tokenizer.json``.

    Such a file writes each byte as a printable character: printable Latin-1 characters stand
    for themselves, the other bytes follow from code point 256. Ids rise with merge order.
    """
    with open(path, encoding="utf-8") as file:
        source = file.read()
    content = json.loads(source)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return {"ranks": ranks, "special": special, "source": source}


def encoder(vocabulary: dict) -> tiktoken.Encoding:
    """The encoder for a vocabulary; kept with it, as workers keep broadcast values between tasks."""
    if "encoder" not in vocabulary:
        vocabulary["encoder"] = tiktoken.Encoding(
            "corpus", pat_str=SPLIT, mergeable_ranks=vocabulary["ranks"], special_tokens=vocabulary["special"])
    return vocabulary["encoder"]


def token_ids(vocabulary: dict, text: str) -> np.ndarray:
    """The ids of a text, special tokens included."""
    try:
        return encoder(vocabulary).encode_to_numpy(text, allowed_special="all", disallowed_special=())
    except ValueError:  # its splitter gives up on runs of about a million blanks; this one is slower
        if "tokenizer" not in vocabulary:
            vocabulary["tokenizer"] = Tokenizer.from_str(vocabulary["source"])
        return np.array(vocabulary["tokenizer"].encode(text, add_special_tokens=False).ids)


def _cut(vocabulary, capacity: int, end_id: int, with_ids: bool):
    """Pieces of each document's ids; only the first may be shorter than ``capacity``."""
    def rows(doc_id, text: str) -> Iterator[tuple]:
        ids = np.append(token_ids(vocabulary.value, text), end_id).astype("<u4")
        cuts = np.arange(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for number, (start, end) in enumerate(zip([0, *cuts[:-1]], cuts, strict=True)):
            part = ids[start:end]
            yield (doc_id, number, start, end - start, zlib.crc32(part.tobytes()), *([part.astype(np.int32)] * with_ids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), *([pa.list_(pa.int32())] * with_ids)]
        names = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] * with_ids)]
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                found = [r for d, t in zip(part.column("doc_id"), part.column("text"), strict=True) for r in rows(d.as_py(), t.as_py())]
                columns = list(zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], part.column("doc_id").type), *map(pa.array, columns[1:], kinds)], names)
    return run


class OpenBins:
    """Open bins by remaining capacity, under a segment tree of which capacities have any."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # bins below each node
        self.bins: list[list[int]] = [[] for _ in range(self.leaves)]

    def add(self, bin_id: int, left: int) -> None:
        self.bins[left].append(bin_id)
        self._count(left, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the bin with the least capacity of ``length`` or more: its id and capacity."""
        node = self.leaves + length
        while not self.open[node]:  # up to the next subtree on the right that has a bin
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.open[node]
        left = node - self.leaves
        self._count(left, -1)
        return self.bins[left].pop(), left

    def _count(self, left: int, change: int) -> None:
        node = self.leaves + left
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece, longest first into the tightest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, used = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = tree.take_tightest(length)
        if found is None:
            found, used = (used, capacity), used + 1
        bins[i], offsets[i] = found[0], capacity - found[1]
        if found[1] > length:
            tree.add(found[0], found[1] - length)
    return bins, offsets


def _pack(capacity: int):
    def run(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("piece_key")
        bins, offsets = best_fit_decreasing(pieces["length"].to_numpy(), capacity)
        sequence = (pieces["pack"].to_numpy().astype(np.int64) << 32) + bins
        return pa.table({"piece_key": pieces["piece_key"], "sequence_id": sequence, "offset": offsets})
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                   with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Every document's ids end with ``end_id``; a null or empty text has only that one. Documents
    longer than ``capacity`` are cut into full pieces, the first taking what is left over. Full
    pieces are sequences of their own; the others are packed in groups of about 50,000, each by
    best-fit decreasing. ``with_ids`` adds the ids themselves. ``tokenizer`` is the path of a
    byte-level BPE ``tokenizer.json``, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    Repeated rows are packed as often as they occur; an empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(path))
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    schema = texts.select("doc_id").schema.add("piece", IntegerType())
    for name in ("start", "length", "ids_crc32"):
        schema = schema.add(name, LongType())
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    pieces = texts.mapInArrow(_cut(vocabulary, capacity, end_id, with_ids), schema)
    pieces = staged(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    full = pieces.filter(F.col("length") == capacity).withColumns(
        {"sequence_id": -1 - F.col("piece_key"), "offset": F.lit(0).cast("long")})
    short = pieces.filter(F.col("length") < capacity)
    groups = 1 + short.count() // PIECES_PER_GROUP
    placed = (short.select("piece_key", "length", F.pmod(F.xxhash64("piece_key"), F.lit(groups)).alias("pack"))
              .groupBy("pack").applyInArrow(_pack(capacity), "piece_key long, sequence_id long, offset long"))
    return full.unionByName(short.join(placed, "piece_key")).drop("piece_key")
