"""Exact duplicates by progressive refinement: length, prefix hash, then full hash.

The first pass groups documents by byte length and by the hash of a short prefix; only
documents in a group with company can have a copy. The groups with company are folded into
a bit table of fixed size, which the second pass looks up next to the text, so full texts
are hashed only where a copy is possible and no text is ever shuffled. The table's size does
not depend on the data: with very many documents more of them share a bit, which costs
extra hashing but never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.staging import lower_ascii, numbered, staged, whole_text, without

FILTER_BITS = 1 << 24


def _refined(docs: DataFrame, id_col: str, text_col: str, prefix_chars: int, *more: Column) -> DataFrame:
    text = whole_text(F.col(text_col))
    head = lower_ascii(F.substring(text, 1, prefix_chars))
    return docs.select(F.col(id_col).alias("doc_id"), F.octet_length(text).alias("n_bytes"),
                       F.xxhash64(head).alias("prefix_hash"), *more)


def _crowded_bits(keys: DataFrame, filter_bits: int) -> DataFrame:
    """Per 64-bit word, the bits of the (length, prefix hash) groups with two or more rows."""
    by_length = keys.groupBy("n_bytes", "prefix_hash").agg(F.count("*").alias("n"))
    slot = F.pmod(F.xxhash64("n_bytes", "prefix_hash"), F.lit(filter_bits))
    return (by_length.filter("n > 1").select(slot.alias("slot"))
            .groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     prefix_chars: int = 64, digest_all: bool = False,
                     filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical after lower-casing A-Z; a null text is the empty text.
    The greatest id of a group stays (nulls are least). Rows that repeat an id share its
    decision. ``text_sha256`` is null where no copy was possible, unless ``digest_all``.
    Empty tables give no rows; other columns are ignored.
    """
    bits = _crowded_bits(_refined(docs, id_col, text_col, prefix_chars), filter_bits)
    text = whole_text(F.col(text_col)).alias("text")
    rows = _refined(docs, id_col, text_col, prefix_chars, text).withColumn(
        "slot", F.pmod(F.xxhash64("n_bytes", "prefix_hash"), F.lit(filter_bits)))
    rows = rows.withColumn("word", F.shiftright("slot", 6))
    # At most filter_bits / 64 rows of two longs, whatever the number of documents.
    rows = rows.join(F.broadcast(bits), "word", "left")
    crowded = F.coalesce(F.expr("getbit(bits, cast(slot % 64 as int)) = 1"), F.lit(False))
    digest = F.sha2(lower_ascii(F.col("text")), 256)
    rows = rows.select("doc_id", crowded.alias("crowded"),
                       (digest if digest_all else F.when(crowded, digest)).alias("text_sha256"))
    rows = staged(rows, "text-digests")
    groups = (rows.filter("crowded").groupBy("text_sha256")
              .agg(F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id")))
    shared = rows.filter("crowded").join(groups, "text_sha256")
    alone = rows.filter("not crowded").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long")})
    return shared.unionByName(alone).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns; exactly one row per group of equal texts."""
    rows, row = numbered(docs)
    key = F.struct(F.col(id_col).alias("id"), F.col(row).alias("row"))
    dropped = exact_duplicates(rows.withColumn("_key", key), "_key", text_col).filter("not kept")
    return without(rows, row, dropped.select("doc_id.row"))
