"""Mixing sources by weight, on small rows made up for the tests."""

import pytest

from docsync.llm.mixing import mix_sources, mixed_texts, patterned_weights

SIZES = {"a": [300, 1, 20], "b": [40] * 10, None: [7, 7], "": [0], "c": [5]}


@pytest.fixture(scope="module")
def docs(spark):
    # `row` and `target` clash with columns that the operator makes; ids are null or repeated.
    texts = [(source, " \n".join(f"{source}{i}w{n}" for n in range(size))) for source, sizes in SIZES.items()
             for i, size in enumerate(sizes)]
    rows = [(n // 2 or None, text or None, source, n, "x") for n, (source, text) in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, row int, target string").repartition(3)


def filled(sizes: list[int], weights: list[int], total: float) -> list[float]:
    """Share out, stop at twice the size, and share the excess again until none is above."""
    targets, left = [0.0] * len(sizes), total
    open_ = [i for i in range(len(sizes))]
    while left > 1e-9 and open_:
        weight = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] += left * weights[i] / weight
        left = sum(max(0, targets[i] - 2 * sizes[i]) for i in open_)
        targets = [min(t, 2 * size) for t, size in zip(targets, sizes, strict=True)]
        open_ = [i for i in open_ if targets[i] < 2 * sizes[i]]
    return targets


def test_sources_reach_their_targets(docs):
    names = ["", "a", "b", "c", None]
    sizes = [sum(SIZES[name]) for name in names]
    want = dict(zip(names, filled(sizes, [5, 2, 1, 5, 2], 1.5 * sum(sizes)), strict=True))
    runs = [mix_sources(docs.repartition(n), patterned_weights(docs, (5, 2, 1)), block_words=8).collect() for n in (1, 4)]
    taken = {name: 0 for name in names}
    for row in runs[0]:
        words = sum(place["words"] for place in row["places"] or [])
        taken[row["source"]] += words
        assert words <= 2 * row["size"] and row["target"] == pytest.approx(want[row["source"]])
    assert taken == {name: int(target + 1e-9) for name, target in want.items()}
    assert len(runs[0]) == 17 and sorted(map(str, runs[0])) == sorted(map(str, runs[1]))


def test_each_stretch_of_the_mix_keeps_the_proportions(docs, spark):
    rows = spark.createDataFrame([(i, "w " * 50, "big" if i % 4 else "small") for i in range(80)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0)], "source string, weight double")
    mix = mix_sources(rows, weights, share=0.4, block_words=10).selectExpr("source", "explode(places) p").collect()
    order = [r["source"] for r in sorted(mix, key=lambda r: r["p"]["position"])]
    assert len(order) == 160
    for end in range(8, 161, 8):
        assert abs(order[:end].count("big") - end / 2) <= 4


def test_texts_of_the_mix(docs):
    weights = docs.select("source").distinct().selectExpr("source", "if(source = 'a', 1D, 0D) weight")
    texts = mixed_texts(docs, weights, share=1.0, block_words=50)
    words = " ".join(r["text"] for r in texts.collect()).split()
    # Only source a has a weight: its 321 words go in twice, as far as 1.0 x 740 words allow.
    assert len(words) == 642 and all(words.count(word) == 2 for word in words[:20])


def test_nothing_to_mix(docs, spark):
    assert mix_sources(docs.limit(0), patterned_weights(docs, (1,))).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r["size"], r["target"], r["places"]) for r in mix_sources(blank, patterned_weights(blank, (5, 2))).collect()] == [(0, 0.0, None)] * 2
