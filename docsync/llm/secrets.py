"""Secret scan: fixed patterns plus character Markov models.

Fixed patterns find assigned credentials, access keys and long hexadecimal strings. Two
first-order character models, one of random strings and one of ordinary identifiers, then
judge every other long token by its log-likelihood ratio. All steps are built-in column
expressions; the trained table has one entry per pair of ASCII characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docsync.llm.staging import whole_text

ASSIGNED = (r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABET = 128
SPAN = "array<struct<start:int,rank:int,end:int,text:string>>"


def _spans(text: Column, pattern: str, rank: int, text_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as (start, kind rank, end, text), in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    shown = F.regexp_extract_all(text, F.lit(pattern), F.lit(text_group)) if text_group else found
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("hit"), shown.alias("shown"))

    def add(state: Column, part: Column) -> Column:
        start = (state["at"] + F.char_length(part["gap"])).cast("int")
        end = (start + F.char_length(part["hit"])).cast("int")
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), part["shown"].alias("text"))
        return F.when(part["hit"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    spans = F.aggregate(parts, start, add)["spans"]
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def _pairs(token: Column) -> Column:
    """Positions of a token's character pairs in a 128 x 128 table."""
    codes = F.transform(F.split(token, ""), lambda c: F.least(F.ascii(c), F.lit(ALPHABET - 1)))
    return F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes)),
                      lambda a, b: a * ALPHABET + b)


def training_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     sample_docs: int = 2000) -> DataFrame:
    """Labelled strings ``(text, is_random)`` to train the two models on.

    Ordinary strings are the words of all documents outside any fixed pattern. Random strings
    are digests of at most ``sample_docs`` ids, picked by hash, in hexadecimal, base64 and
    upper-case form.
    """
    picked = docs.select(F.col(id_col).alias("_id")).orderBy(F.xxhash64("_id"), "_id").limit(sample_docs)
    plain = whole_text(F.col(text_col))
    for pattern in (ASSIGNED, ACCESS, HEXADECIMAL):
        plain = F.regexp_replace(plain, pattern, " ")
    words = docs.select(F.explode(F.regexp_extract_all(plain, F.lit("[A-Za-z0-9+/_=-]{6,}"), F.lit(0))).alias("text"))
    digest = F.sha2(F.coalesce(F.col("_id").cast("string"), F.lit("")), 256)
    packed = F.base64(F.unhex(digest))
    random = picked.select(F.explode(F.array(digest, packed, F.upper(packed))).alias("text"))
    return words.withColumn("is_random", F.lit(False)).unionByName(random.withColumn("is_random", F.lit(True)))


def train_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each character pair, random against ordinary.

    Counts pairs by label with add-one smoothing over the characters seen. Only the counts,
    at most two per character pair, reach the driver. Without samples every ratio is 0.
    """
    pairs = samples.filter(F.char_length("text") > 1).select("is_random", F.explode(_pairs(F.col("text"))).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["n"]
              for r in pairs.groupBy("is_random", "pair").agg(F.count("*").alias("n")).collect()}
    seen = len({pair % ALPHABET for _, pair in counts}) or 1
    totals: dict[tuple[bool, int], int] = {}
    for (label, pair), n in counts.items():
        totals[label, pair // ALPHABET] = totals.get((label, pair // ALPHABET), 0) + n

    def log_likelihood(label: bool, pair: int) -> float:
        return math.log((counts.get((label, pair), 0) + 1) / (totals.get((label, pair // ALPHABET), 0) + seen))

    return [log_likelihood(True, p) - log_likelihood(False, p) for p in range(ALPHABET * ALPHABET)]


def scan_secrets(docs: DataFrame, ratio: list[float], id_col: str = "doc_id", text_col: str = "text",
                 min_mean_ratio: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans`` (start, rank, end, text), by start.

    ``rank`` numbers ``KINDS``; offsets count code points, the end is exclusive. The first
    three kinds are the fixed patterns (an assigned value needs 6 characters). The last are
    tokens of 20 characters or more, touching no fixed span, whose mean log-likelihood ratio
    per character pair is at least ``min_mean_ratio``. A null text has no spans.
    """
    text = whole_text(F.col(text_col))
    table = F.from_json(F.lit("[" + ",".join(f"{x:.6f}" for x in ratio) + "]"), "array<double>")
    assigned = F.filter(_spans(text, ASSIGNED, 0, 2), lambda s: F.char_length(s["text"]) >= 6)
    found = docs.select(F.col(id_col).alias("doc_id"),
                        F.concat(assigned, _spans(text, ACCESS, 1), _spans(text, HEXADECIMAL, 2)).alias("fixed"),
                        _spans(text, TOKEN, 3).alias("tokens"))

    def looks_random(span: Column) -> Column:
        pairs = _pairs(span["text"])
        total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.get(table, p))
        return total >= min_mean_ratio * F.size(pairs)

    apart = F.filter("tokens", lambda t: ~F.exists("fixed", lambda f: (f["start"] < t["end"]) & (t["start"] < f["end"])))
    spans = F.when(F.size("tokens") > 0, F.concat("fixed", F.filter(apart, looks_random))).otherwise(F.col("fixed"))
    return found.select("doc_id", F.array_sort(spans).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
