"""Benchmark decontamination by winnowing.

A window of consecutive words is stood for by its smallest k-gram hash. Equal windows have
equal fingerprints, so joining the fingerprints of documents and benchmark items meets every
shared window; the words around a met fingerprint are then compared one by one. Neighbouring
windows mostly share their fingerprint, so a document has few of them, and it sends only those
whose bit is set in a small table of the benchmark's fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.staging import lower_ascii, numbered, staged, whole_text, without

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FILTER_BITS = 1 << 18


def _word_hashes(text_col: str) -> Column:
    words = F.array_remove(F.split(lower_ascii(whole_text(F.col(text_col))), BETWEEN_WORDS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _upto(last: Column) -> Column:
    """1, 2, ... last; empty below 1."""
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def _gram_hashes(words: str, count: Column, gram: int) -> Column:
    """The hash of each of the first ``count`` grams; a gram past the last word is cut short."""
    return F.transform(_upto(count), lambda i: F.xxhash64(*[F.get(words, i + (j - 1)) for j in range(gram)]))


def item_windows(benchmark: DataFrame, item_col: str, text_col: str, window: int, gram: int) -> DataFrame:
    """Distinct windows per item: ``item_id, length, fingerprint, words`` (word hashes).

    An item of fewer than ``window`` words, but not none, is one window of its own length.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), _word_hashes(text_col).alias("words")).filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window))
    items = items.withColumn("length", length).select("item_id", "length", F.explode(F.transform(
        _upto(F.size("words") - length + 1), lambda i: F.slice("words", i, length))).alias("words"))
    grams = _gram_hashes("words", F.greatest(F.col("length") - gram, F.lit(0)) + 1, gram)
    return items.distinct().withColumn("fingerprint", F.array_min(grams))


def _bit_table(windows: DataFrame, filter_bits: int) -> Column:
    """The fingerprints present, as an array of 64-bit words of fixed total size."""
    slot = F.pmod(F.col("fingerprint"), F.lit(filter_bits))
    rows = (windows.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")).collect())
    bits = [0] * (filter_bits // 64)
    for row in rows:
        bits[row["word"]] = row["bits"]
    return F.from_json(F.lit("[" + ",".join(map(str, bits)) + "]"), "array<bigint>")


def _sent(grams: str, length: int, span: int, bits: Column, filter_bits: int) -> Column:
    """The fingerprints a document sends, with the words of all windows each stands for.

    A gram is a fingerprint when it is the smallest of ``span`` neighbours, which make up one
    window of ``length`` words. Whether the benchmark may hold it is asked first.
    """
    last = F.size(grams) - span + 1  # windows in the document

    def first(i: Column) -> Column:
        return F.greatest(i - span + 1, F.lit(1))

    def known(i: Column) -> Column:
        slot = F.pmod(F.get(grams, i - 1), F.lit(filter_bits))
        return F.getbit(F.get(bits, F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1

    def smallest(i: Column) -> Column:
        windows = F.sequence(first(i), F.greatest(F.least(i, last), first(i)))
        return F.exists(windows, lambda w: F.array_min(F.slice(grams, w, span)) == F.get(grams, i - 1))

    return F.transform(F.filter(F.filter(_upto(F.size(grams)), known), smallest), lambda i: F.struct(
        F.lit(length).alias("length"), first(i).alias("start"), F.get(grams, i - 1).alias("fingerprint"),
        F.slice("words", first(i), i - first(i) + length).alias("words")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10, gram: int = 5,
                       filter_bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, item_ids``.

    Words are runs of letters A-Z (lower-cased), digits and non-ASCII characters. A document
    word is hit when it lies in an occurrence of any item's window of ``window`` words.
    ``item_ids`` are the items with such windows, sorted as strings. Null and empty texts have
    no words; repeated documents and items each count for themselves; with an empty benchmark
    nothing is hit.
    """
    windows = staged(item_windows(benchmark, item_col, item_text_col, window, gram), "item-windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most `window` values
    bits = _bit_table(windows, filter_bits)
    rows = docs.select(F.col(id_col).alias("doc_id"), _word_hashes(text_col).alias("words"))
    candidates = F.array().cast("array<struct<length:int,start:int,fingerprint:bigint,words:array<bigint>>>")
    for length in sorted(lengths):
        size = min(length, gram)
        span = length - size + 1  # grams per window: the most starts that one gram can stand for
        grams = f"grams_{length}"
        rows = rows.withColumn(grams, _gram_hashes("words", F.size("words") - size + 1, size))

        candidates = F.concat(candidates, _sent(grams, length, span, bits, filter_bits))
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
                       candidates.alias("candidates"))
    rows = staged(rows, "document-fingerprints")
    sent_rows = rows.select("row", F.explode("candidates").alias("c")).select("row", "c.*").withColumnRenamed("words", "around")
    met = sent_rows.join(windows, ["length", "fingerprint"])
    starts = F.filter(_upto(F.size("around") - F.col("length") + 1),
                      lambda i: F.slice("around", i, F.col("length")) == F.col("words"))
    hits = met.select("row", "item_id", "length", F.explode(F.transform(starts, lambda i: F.col("start") + i - 1)).alias("at"))
    ends = F.col("at") + F.col("length")
    found = hits.groupBy("row").agg(F.collect_set(F.struct("at", ends.alias("end"))).alias("spans"),
                                    F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(s["end"], x["at"]), F.lit(0))).alias("n"),
                              F.greatest(s["end"], x["end"]).alias("end")))["n"]
    found = found.select("row", covered.cast("long").alias("n_hit"), "item_ids")
    return rows.drop("candidates").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that share no window with the benchmark."""
    rows, row = numbered(docs)
    hit = find_contamination(rows, benchmark, row, text_col).filter("n_hit > 0").select("doc_id")
    return without(rows, row, hit)
