"""Draw the documents that look most like a target corpus, by importance resampling.

Word sequences of both corpora are counted in hashed buckets. A document's weight is the mean
log-ratio of its buckets; with Gumbel noise from its id added, the highest scores are a sample
without replacement by weight. The lowest score that is still drawn is found by distributed
quickselect, so only the drawn documents are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from docsync.llm import text_arrays as ta
from docsync.llm.staging import staged, whole_text
from docsync.operators.ordering import global_rank

PIVOTS = 64


def _features(data: np.ndarray, offsets: np.ndarray, runs: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of each feature of a block's texts, and the number of words of each text.

    Features are the runs of 1 to ``runs`` words, joined by spaces. Each different one of a block
    is hashed once.
    """
    data = ta.lowered(data)
    letter = (data >= 128) | ((data >= 48) & (data <= 57)) | ((data >= 97) & (data <= 122))
    starts, ends, first = ta.runs(letter, offsets)
    words, doc = ta.strings(data, starts, ends), ta.doc_numbers(first)
    rows, found = [], []
    for size in range(1, runs + 1):
        count = max(0, len(words) - size + 1)
        joined = words.slice(0, count)
        for ahead in range(1, size):
            joined = pc.binary_join_element_wise(joined, words.slice(ahead, count), pa.scalar(b" ", pa.large_binary()))
        whole = doc[:count] == doc[size - 1:size - 1 + count]
        kinds = joined.filter(pa.array(whole)).dictionary_encode()
        hashes = np.array([zlib.crc32(feature) % buckets for feature in kinds.dictionary.to_pylist()], np.int64)
        rows.append(doc[:count][whole])
        found.append(hashes[kinds.indices.to_numpy()])
    return np.concatenate(rows), np.concatenate(found), np.diff(first)


def bucket_counts(texts: DataFrame, runs: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket. At most ``buckets`` numbers reach the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, offsets in ta.blocks(batch.column("text")):
                counts += np.bincount(_features(data, offsets, runs, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log-ratio of each bucket, target against source, rounded down."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(gains: np.ndarray, runs: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in ta.blocks(batch.column("text")):
                doc, found, words = _features(data, offsets, runs, len(gains))
                counts, sums = np.bincount(doc, minlength=len(words)), np.zeros(len(words), np.int64)
                np.add.at(sums, doc, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + len(words)], *map(pa.array, (words, counts, sums // np.maximum(counts, 1)))],
                    ["doc_id", "n_words", "n_features", "weight"])
    return run


def smallest(rows: DataFrame, key: Column, count: int, pivots: int = PIVOTS) -> Column:
    """A condition that holds for the ``count`` rows with the smallest keys, which must all differ.

    Each round draws random keys as pivots from the rows still in question, counts the rows below,
    at and between them, and goes on between the two pivots around the one asked for.
    """
    keys, below = rows.select(key.alias("key")), 0
    kind = keys.schema["key"].dataType
    if count <= 0:
        return F.lit(False)
    for turn in range(10_000):
        drawn = [r["key"] for r in keys.orderBy(F.xxhash64("key", F.lit(turn)), "key").limit(pivots).sort("key").collect()]
        if not drawn:  # fewer rows than asked for
            return F.lit(True)
        marks = F.array(*[_literal(pivot, kind) for pivot in drawn])
        # Even places lie between pivots, odd ones are the pivots themselves.
        place = F.size(F.filter(marks, lambda m: m < F.col("key"))) + F.size(F.filter(marks, lambda m: m <= F.col("key")))
        sizes = {r["place"]: r["count"] for r in keys.groupBy(place.alias("place")).count().collect()}
        place = 0
        while place <= 2 * len(drawn) and below + sizes.get(place, 0) < count:
            below += sizes.get(place, 0)
            place += 1
        if place > 2 * len(drawn):
            return F.lit(True)
        if place % 2:
            return key <= _literal(drawn[place // 2], kind)
        if place:
            keys = keys.filter(F.col("key") > _literal(drawn[place // 2 - 1], kind))
        if place < 2 * len(drawn):
            keys = keys.filter(F.col("key") < _literal(drawn[place // 2], kind))
    raise RuntimeError("the keys do not differ")


def _literal(key, kind) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in key.asDict().items()]).cast(kind)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, runs: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_features, weight, score, rank``, rank null unless drawn.

    Words are runs of ASCII digits and letters and of all other characters beyond ASCII, with A-Z
    lower-cased. Of the documents with ``min_words`` words or more, ``percent`` in a hundred are drawn
    (rounded down): those with the highest scores, ties going to the smaller id. Weights and scores are in
    thousandths, rounded down. Null texts have no features and weight 0; null ids share one draw and
    come last among ties; of rows equal in all this any may be drawn first. Without target texts
    only the length of the corpus counts. An empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    wanted = target.select(whole_text(F.col(target_text_col)).alias("text"))
    gains = bucket_gains(bucket_counts(texts, runs, buckets), bucket_counts(wanted, runs, buckets))
    schema = texts.select("doc_id").schema
    for name in ("n_words", "n_features", "weight"):
        schema = schema.add(name, LongType())
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    scored = texts.mapInArrow(_weigh(gains, runs), schema).withColumns(
        {"score": F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))), "row": F.monotonically_increasing_id()})
    scored = staged(scored, "scores")
    fit = scored.filter(F.col("n_words") >= min_words)
    key = F.struct((-F.col("score")).alias("low"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), F.col("row").alias("row"))
    drawn = (F.col("n_words") >= min_words) & smallest(fit, key, fit.count() * percent // 100)
    winners = global_rank(scored.filter(drawn), [key], "rank")
    rest = scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return winners.unionByName(rest).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long").alias("rank"))
