"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsync.llm import text_arrays as ta

# Texts are read in small blocks here, since the driver has to hold their arrays.
FIT_BLOCK = 1 << 18


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> pa.Table:
    """At most ``rows`` labelled texts as ``doc_id, text, label``, picked by the hash of their id."""
    picked = (labels.filter(F.col(label).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("doc_id"), F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").orderBy("doc_id").toArrow()


def sample_blocks(sample: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The sample's texts in blocks: number of the first row, bytes and offsets."""
    seen = 0
    for chunk in sample["text"].chunks:
        for first, data, offsets in ta.blocks(chunk, FIT_BLOCK):
            yield seen + first, data, offsets
        seen += len(chunk)
