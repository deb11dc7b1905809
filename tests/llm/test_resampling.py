"""Importance resampling against a plain version, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from docsync.llm.resampling import resample, smallest

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = ["red", "Blue", "GREEN", "élan", "Éclair", "x1", "日本", "o'clock"]


def features(text: str | None, runs: int, buckets: int) -> list[int]:
    words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, runs + 1) for i in range(len(words) - n + 1)]


def plain(docs: list[tuple], target: list[str | None], runs: int, buckets: int) -> list[tuple]:
    ours = [features(text, runs, buckets) for _, text in docs]
    s, t = [sum(ours, []), sum((features(text, runs, buckets) for text in target), [])]
    gain = [math.floor(1000 * math.log((t.count(b) + 1) * (len(s) + buckets) / ((s.count(b) + 1) * (len(t) + buckets)))) for b in range(buckets)]
    rows = []
    for (i, text), found in zip(docs, ours, strict=True):
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    fit = [r for r, (_, text) in zip(rows, docs, strict=True) if len(features(text, 1, buckets)) >= 20]
    best = sorted(fit, key=lambda r: (-r[3], r[0] is None, r[0] or 0))[:len(fit) * 30 // 100]
    for place, row in enumerate(best):
        row[4] = place + 1
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("runs", [1, 3])
def test_same_rows_as_plain_version(spark, runs):
    draw = random.Random(runs)
    docs = [(i, " ".join(draw.choice(NAMES) + draw.choice("ab ,") for _ in range(draw.randrange(60)))) for i in range(90)]
    docs += [(90, None), (91, ""), (92, "-- ,,"), (93, "red " * 20000), (None, "blue " * 40), (94, "x" * 5000 + " b" * 30)]
    docs += [docs[93]] * 3
    target = ["blue blue Blue élan x1", None, "red blue"]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score int, row int").repartition(3)
    found = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), percent=30, runs=runs, buckets=50)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain(docs, target, runs, 50)))


def test_smallest_keys(spark):
    rows = spark.range(500).select((F.col("id") * 7919 % 500).alias("v"), F.lit(None).cast("int").alias("none"))
    for count in (0, 1, 2, 250, 499, 500, 501):
        kept = rows.filter(smallest(rows, F.struct("none", "v"), count, pivots=3)).collect()
        assert sorted(r["v"] for r in kept) == list(range(min(count, 500)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(none, one).count() == 0
    assert resample(one, none, percent=100).first()["rank"] == 1
