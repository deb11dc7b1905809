"""Source audit against a plain version, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from docsync.llm.divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
NAMES = ["red", "Red", "blue", "green", "élan", "Élan", "naïve", "日本", "it's", "x1y", "rare"]


def plain(rows: list[tuple], min_docs: int, top: int) -> list[tuple]:
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = ["".join(c.lower() if c.isascii() else c for c in term) for term in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))

    def shares(count: Counter, kept: list[str]) -> dict[str, int]:
        total = sum(count[t] for t in kept)
        return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

    out = []
    for lang, found in in_docs.items():
        kept = [t for t, n in found.items() if n >= min_docs]
        groups = {source: count for (l, source), count in counts.items() if l == lang}
        p = {source: shares(count, kept) for source, count in groups.items()}
        q = shares(sum(groups.values(), Counter()), kept)
        for source in groups:
            gaps = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode()) for other in groups if other != source]
            more = [(q[t] - p[source][t], t.encode()) for t in kept if groups[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(gaps)), ("term", sorted(more)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    rows = [(" ".join(draw.choices(NAMES, range(1, 12), k=draw.randrange(30))), draw.choice(["en", "fr", None]),
             draw.choice(["a", "b", "é", "", None])) for _ in range(120)]
    # A language without kept terms, sources without terms, a long text, and repeated rows.
    return rows + [("one", "de", "a"), ("two", "de", "b"), ("1 2", "en", "mute"), (None, "en", "void"), ("blue " * 30000, "fr", "a")] + rows[:3] * 4


# Digests of 2 bits make every digest stand for several terms.
@pytest.mark.parametrize("bits", [64, 2])
def test_same_rows_as_plain_version(spark, rows, bits):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, item string").repartition(3)
    found = audit_sources(docs, min_docs=12, top=4, digest_bits=bits)
    assert sorted(map(tuple, found.collect())) == sorted(plain(rows, 12, 4))


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
