"""Toxicity by nearest labelled examples under exact TF-IDF cosine.

Terms are those whose presence goes with the label in the examples. The examples' weights are
kept term by term, in blocks of examples with each term's greatest weight per block; a block
whose bound cannot reach the nearest found so far is skipped, so the search stays exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from docsync.llm import text_arrays as ta
from docsync.llm.labelled import labelled_sample, sample_blocks
from docsync.llm.staging import numbered, whole_text, without

BLOCK = 64


def term_counts(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray | None = None):
    """Row, term and count of each distinct term of a block's texts.

    Terms are hashes of lower-cased words; with ``terms`` (sorted) given, only those, by number.
    """
    starts, ends, first, is_word = ta.tokens(data, offsets)
    doc, hashes = ta.doc_numbers(first)[is_word], ta.word_hashes(data, starts, ends, lower=True)[is_word]
    if terms is not None:
        at = np.searchsorted(terms, hashes)
        known = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == hashes) if len(terms) else np.zeros(0, int)
        doc, hashes = doc[known], at[known]
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])])[:len(doc)])
    return doc[heads], hashes[heads], np.diff(np.append(heads, len(doc)))


def _sample_counts(sample: pa.Table, terms: np.ndarray | None = None):
    parts = []
    for first, data, offsets in sample_blocks(sample):
        doc, term, count = term_counts(data, offsets, terms)
        parts.append((doc + first, term, count))
    return [np.concatenate(x) for x in zip(*parts, strict=True)] if parts else [np.zeros(0, np.uint64)] * 3


def telling_terms(sample: pa.Table, least_score: float = 5.0) -> np.ndarray:
    """Sorted hashes of the terms that labelled examples hold far more often than others.

    The score is the distance, in standard deviations, between the labelled share of a term's
    texts and the share of all texts.
    """
    labels = sample["label"].to_numpy()
    doc, term, _ = _sample_counts(sample)
    if not len(doc):
        return np.zeros(0, np.uint64)
    terms, number, held = np.unique(term, return_inverse=True, return_counts=True)
    marked = np.bincount(number, labels[doc], len(terms))
    share = labels.mean()
    score = (marked - held * share) / np.sqrt(held * max(share * (1 - share), 1e-9))
    return terms[(score >= least_score) & (held >= 3)]


@dataclass
class ExampleIndex:
    """Term-major example weights with block maxima, and what the votes need."""

    terms: np.ndarray
    idf: np.ndarray
    postings: np.ndarray  # terms x examples, padded to whole blocks
    maxima: np.ndarray  # terms x blocks
    labels: np.ndarray
    ids: np.ndarray
    prior: float  # labelled share among examples without any term

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of greatest cosine above 0, and their cosines; ties by example number."""
        bounds = weights @ self.maxima[terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or (len(best) == k and bounds[block] < cosines[-1]):
                break
            first = block * BLOCK
            exact = weights @ self.postings[terms, first:first + BLOCK]
            best = np.concatenate([best, np.arange(first, first + BLOCK)[exact > 0]])
            cosines = np.concatenate([cosines, exact[exact > 0]])
            order = np.lexsort((best, -cosines))[:k]
            best, cosines = best[order], cosines[order]
        return best, cosines


def build_index(sample: pa.Table, terms: np.ndarray, idf: np.ndarray) -> ExampleIndex:
    labels = sample["label"].to_numpy().astype(float)
    doc, term, count = _sample_counts(sample, terms)
    weight = (1 + np.log(count)) * idf[term.astype(np.int64)] if len(doc) else np.zeros(0)
    norm = np.sqrt(np.bincount(doc.astype(np.int64), weight * weight, len(labels)))
    # Examples that share their strongest term stand together, which makes block bounds tight.
    strongest = np.full(len(labels), -1)
    order = np.argsort(weight, kind="stable")
    strongest[doc[order].astype(np.int64)] = term[order].astype(np.int64)
    held = np.flatnonzero(norm > 0)
    held = held[np.argsort(strongest[held], kind="stable")]
    place = np.full(len(labels), -1)
    place[held] = np.arange(len(held))
    blocks = -(-len(held) // BLOCK)
    postings = np.zeros((len(terms), blocks * BLOCK), np.float32)
    doc = doc.astype(np.int64)
    postings[term.astype(np.int64), place[doc]] = weight / norm[doc]
    bare = norm == 0
    prior = (labels[bare].sum() + labels.mean()) / (bare.sum() + 1) if len(labels) else 0.0
    return ExampleIndex(terms, idf, postings, postings.reshape(len(terms), blocks, BLOCK).max(axis=2, initial=0),
                        labels[held], sample["doc_id"].to_numpy()[held], float(prior))


def _document_counts(terms):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, docs = np.zeros(len(terms.value), np.int64), 0
        for batch in batches:
            for _, data, offsets in ta.blocks(batch.column("text")):
                counts += np.bincount(term_counts(data, offsets, terms.value)[1], minlength=len(counts))
                docs += len(offsets) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(counts))), pa.array(np.append(docs, counts))], ["term", "n"])
    return run


def _score(index, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = ExampleIndex(**index.value)
            for at, data, offsets in ta.blocks(batch.column("text")):
                n = len(offsets) - 1
                doc, term, count = term_counts(data, offsets, x.terms)
                cuts = np.searchsorted(doc, np.arange(n + 1))
                scores, evidence = np.full(n, x.prior), [[]] * n
                for i in np.flatnonzero(np.diff(cuts)):
                    terms = term[cuts[i]:cuts[i + 1]]
                    weight = (1 + np.log(count[cuts[i]:cuts[i + 1]])) * x.idf[terms]
                    near, cosines = x.nearest(terms, weight / np.sqrt(weight @ weight), k)
                    scores[i] = (cosines @ x.labels[near] + x.prior) / (cosines.sum() + 1)
                    evidence[i] = x.ids[near[:3]].tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + n], pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))],
                    ["doc_id", "score", "evidence"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_col: str = "doc_id",
                   text_col: str = "text", examples: int = 8000, neighbours: int = 15,
                   key_col: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, score, evidence``.

    ``score`` is the share of the label among the nearest of at most ``examples`` labelled rows,
    weighted by cosine and drawn towards the share among examples without any telling term.
    ``evidence`` holds the ids (whole numbers) of the three nearest. Document frequencies are
    counted over all documents. Texts without telling terms, null and empty ones among them,
    get that share and no evidence; without labels every score is 0. With ``key_col``, that
    column is returned as ``doc_id``, while labels still go by ``id_col``.
    """
    context = docs.sparkSession.sparkContext
    sample = labelled_sample(docs, labels, label, examples, id_col, text_col)
    terms = telling_terms(sample)
    texts = docs.select(F.col(key_col or id_col).alias("doc_id"), whole_text(F.col(text_col)).alias("text"))
    counted = (texts.select("text").mapInArrow(_document_counts(context.broadcast(terms)), "term long, n long")
               .groupBy("term").agg(F.sum("n").alias("n")).orderBy("term").toArrow()["n"].to_numpy())
    idf = np.log1p(counted[0] / np.maximum(counted[1:], 1)) if len(counted) else np.ones(len(terms))
    index = context.broadcast(vars(build_index(sample, terms, idf)))
    schema = texts.select("doc_id").schema.add("score", "double").add("evidence", ArrayType(LongType()))
    return texts.mapInArrow(_score(index, neighbours), schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    rows, row = numbered(docs)
    scores = score_toxicity(rows, labels, id_col=id_col, text_col=text_col, key_col=row)
    toxic = scores.filter(F.col("score") >= threshold).select("doc_id")
    return without(rows, row, toxic)
