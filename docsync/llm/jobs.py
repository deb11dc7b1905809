"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docsync.llm.decontamination import find_contamination
from docsync.llm.divergence import audit_sources
from docsync.llm.exact_dedup import exact_duplicates
from docsync.llm.mixing import mix_sources, patterned_weights
from docsync.llm.near_dedup import near_duplicates
from docsync.llm.packing import pack_documents
from docsync.llm.quality import score_quality
from docsync.llm.resampling import resample
from docsync.llm.secrets import scan_secrets, span_list, train_ratio, training_samples
from docsync.llm.sharding import assign_shards
from docsync.llm.staging import table
from docsync.llm.substring_dedup import drop_repeated_passages
from docsync.llm.suffix_dedup import drop_repeated_strings
from docsync.llm.toxicity import score_toxicity


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays, and the digest of the text."""
    return exact_duplicates(table(spark, data_dir, "documents"), digest_all=True)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place among 24 shards that keep their rows when a shard is added."""
    return assign_shards(table(spark, data_dir, "documents"), 24).withColumn("law", F.lit("key"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts by fixed pattern, and all spans found."""
    docs = table(spark, data_dir, "documents")
    found = scan_secrets(docs, train_ratio(training_samples(docs)))

    def count(rank: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == rank)).cast("long")

    fixed = span_list(F.filter("spans", lambda s: s["rank"] < 3))
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(fixed, 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of the benchmark, and of which items."""
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words lie in passages of 35 words or more found elsewhere too."""
    found = drop_repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of near copies it belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))


def _held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from three quarters of the labelled ones."""
    labels = table(spark, data_dir, "labels").filter(~_held_out(4, 2))
    scores = score_toxicity(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", _held_out(4, 2).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from four fifths of the labelled ones."""
    labels = table(spark, data_dir, "labels").filter(~_held_out(5, 0))
    scores = score_quality(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", _held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into training sequences of at most 1024 tokens."""
    return pack_documents(table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many bytes lie in strings of 200 bytes or more found elsewhere too."""
    found = drop_repeated_strings(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words go into a mix of all sources, weighted 5, 2, 1 in turn."""
    docs = table(spark, data_dir, "documents")
    mix = mix_sources(docs, patterned_weights(docs, (5, 2, 1)))
    taken = F.aggregate("places", F.lit(0).cast("long"), lambda sum_, place: sum_ + place["words"])
    return mix.select("doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).alias("taken"), "source")


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the rank of the tenth that is drawn by it."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words each uses more than others."""
    return audit_sources(table(spark, data_dir, "documents"))
