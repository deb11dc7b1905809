"""Spelling suggestions against a plain version that compares every two words."""

import random

from docsync.operators.spelling import unknown_words


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain(queries: list[list[str]], titles: list[list[str]]) -> list[tuple]:
    films = {w: sum(w in t for t in titles) for t in titles for w in t}
    out = []
    for word in {w for q in queries for w in q} - set(films):
        allowed = 0 if len(word) < 3 else 1 if len(word) < 6 else 2
        near = sorted((edits_between(word, f), -n, f.encode()) for f, n in films.items() if abs(len(f) - len(word)) <= allowed)
        best = next(((f.decode(), n) for n, _, f in near if n <= allowed), (None, None))
        out.append((word, sum(word in q for q in queries), *best))
    return sorted(out)


def changed(draw: random.Random, word: str, letters: str) -> str:
    for _ in range(draw.randrange(4)):
        at = draw.randrange(len(word) + 1)
        word = word[:at] + draw.choice([draw.choice(letters), ""]) + word[at + draw.randrange(2):]
    return word


def test_same_suggestions_as_comparing_all_words(spark):
    draw, letters = random.Random(3), "abcж𐐨"
    # Short, usual and very long words made up for the test, with slips of up to three letters.
    titles = [["".join(draw.choices(letters, k=draw.choice([1, 2, 3, 4, 5, 6, 7, 9, 21, 23, 24, 25, 26, 28, 60])))
               for _ in range(3)] for _ in range(150)]
    queries = [[changed(draw, w, letters) for w in draw.choice(titles)] for _ in range(200)]
    queries = [[w for w in q if w] for q in queries]
    films = spark.createDataFrame([(" - ".join(t).upper(),) for t in titles] + [(None,), ("",)], "title string")
    requests = spark.createDataFrame([(f"\t{' '.join(q + q[:1])} ",) for q in queries] + [(None,), ("?",)], "query_text string")
    found = sorted(map(tuple, unknown_words(requests, films).collect()))
    assert found == plain(queries, titles)
    assert {r[3] for r in found} == {None, 1, 2} and any(len(r[0]) > 50 and r[2] for r in found)


def test_words_of_a_long_text(spark):
    films = spark.createDataFrame([("z" * 10_000,), ("word",)], "title string")
    requests = spark.createDataFrame([("z" * 9_999 + " wodr wor" + " word" * 1000,)], "query_text string")
    found = {(r["word"][:4], r["suggestion"] and len(r["suggestion"]), r["edits"]) for r in unknown_words(requests, films).collect()}
    assert found == {("zzzz", 10_000, 1), ("wodr", None, None), ("wor", 4, 1)}
