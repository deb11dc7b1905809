"""Quality classifier: logistic regression on hashed word n-grams.

Weights are learnt with follow-the-regularised-leader updates, which keep most of them at
zero, and a text's score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm import text_arrays as ta
from docsync.llm.labelled import labelled_sample, sample_blocks
from docsync.llm.staging import whole_text

BUCKETS = 1 << 18


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and value of each feature of a block: its word 1-grams and 2-grams.

    Words and runs of punctuation are both tokens. Values damp repeats and have length 1 per text.
    """
    starts, ends, first, _ = ta.tokens(data, offsets)
    hashes = ta.word_hashes(data, starts, ends, lower=True)
    doc = ta.doc_numbers(first)
    pairs = np.flatnonzero(doc[1:] == doc[:-1])
    keys = np.concatenate([hashes, ta.mixed(hashes[pairs] + np.uint64(3) * hashes[pairs + 1])]) & np.uint64(BUCKETS - 1)
    keys = np.concatenate([doc, doc[pairs]]) * BUCKETS + keys.astype(np.int64)
    keys.sort()
    heads = np.flatnonzero(np.diff(keys, prepend=-1))
    row, bucket = keys[heads] // BUCKETS, keys[heads] % BUCKETS
    value = np.log1p(np.diff(np.append(heads, len(keys))))
    norm = np.sqrt(np.bincount(row, value * value, len(offsets) - 1))
    return row, bucket, value / norm[row]


def fit(sample: pa.Table, epochs: int = 4, rate: float = 2.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights by bucket, with the intercept last; without rows all are 0."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / rate + l2)

    examples = []
    labels = sample["label"].to_numpy()
    for first, data, offsets in sample_blocks(sample):
        row, bucket, value = features(data, offsets)
        cuts = np.searchsorted(row, np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            at = np.append(bucket[cuts[i]:cuts[i + 1]], BUCKETS)
            examples.append((at, np.append(value[cuts[i]:cuts[i + 1]], 1.0), labels[first + i]))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, value, label = examples[i]
            w = weights(at)
            slope = (1 / (1 + np.exp(-np.clip(w @ value, -30, 30))) - label) * value
            z[at] += slope - (np.sqrt(n[at] + slope * slope) - np.sqrt(n[at])) / rate * w
            n[at] += slope * slope
    return weights(slice(None)).astype(np.float32)


def _score(weights):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            w = weights.value
            for at, data, offsets in ta.blocks(batch.column("text")):
                row, bucket, value = features(data, offsets)
                total = np.bincount(row, w[bucket] * value, len(offsets) - 1) + w[BUCKETS]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + len(total)], pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))],
                    ["doc_id", "score"])
    return run


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_col: str = "doc_id",
                  text_col: str = "text", train_rows: int = 6000) -> DataFrame:
    """One row per document: ``doc_id, score``, the probability that ``label`` is 1.

    Learns from at most ``train_rows`` rows of ``labels`` (``id_col`` and the label). A null or
    empty text gets the score of the intercept alone; without labels every score is 0.5.
    """
    weights = fit(labelled_sample(docs, labels, label, train_rows, id_col, text_col))
    weights = docs.sparkSession.sparkContext.broadcast(weights)
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    return rows.mapInArrow(_score(weights), rows.select("doc_id").schema.add("score", "double"))
