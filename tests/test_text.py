"""Text jobs against plain-Python statements of the same rules over small tables."""

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import regex

from docsync import jobs
from docsync.operators import analysis

TOKEN = regex.compile(r"[\p{L}\p{M}\p{Nd}]+(?:['’.][\p{L}\p{M}\p{Nd}]+)*")


def tokens(text):
    return TOKEN.findall(text.lower()) if text else []


def test_chain_cases(spark):
    rows = [(1, "The ships are running"), (2, "caresses ponies"), (3, "pilot's"), (4, "Star-Wars 3.14"),
            (5, "книги и войны"), (6, ""), (7, None), (8, "  ...  ")]
    df = spark.createDataFrame(rows, "query_id bigint, query_text string")
    got = defaultdict(list)
    for r in analysis.query_terms(df).orderBy("query_id", "pos").collect():
        got[r.query_id].append(r.term)
    assert dict(got) == {1: ["ship", "run"], 2: ["caress", "poni"], 3: ["pilot'"], 4: ["star", "war", "3.14"],
                         5: ["книг", "войн"]}


def _documents(spark, folder):
    return [r.asDict(recursive=True) for r in jobs.film_documents(spark, folder).collect()]


def _field_texts(doc):
    out = [("title", doc["title"]), ("description", doc["description"])]
    for f in ("actors_names", "writers_names", "directors_names"):
        out += [(f, t) for t in (doc[f] or [])]
    for p in ("actors", "writers", "directors"):
        out += [(f"{p}.name", o["name"]) for o in (doc[p] or [])]
    return [(f, t) for f, t in out if t is not None]


def bm25(tf, field, qterms):
    postings = {(t, d): n for (f, t, d), n in tf.items() if f == field}
    dl = Counter()
    for (t, d), n in postings.items():
        dl[d] += n
    n_docs = len(dl)
    avgdl = sum(dl.values()) / n_docs
    dfs = Counter(t for (t, _) in postings)
    scores = defaultdict(float)
    for t in qterms:
        if t not in dfs:
            continue
        idf = math.log(1 + (n_docs - dfs[t] + 0.5) / (dfs[t] + 0.5))
        for (pt, d), n in postings.items():
            if pt == t:
                scores[d] += idf * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * dl[d] / avgdl))
    return scores


def test_possessive_step_order_is_a_parameter(spark):
    df = spark.createDataFrame([(1, "pilot's village’s")], "query_id bigint, query_text string")
    default = [r.term for r in analysis.query_terms(df).orderBy("pos").collect()]
    swapped = [r.term for r in analysis.query_terms(df, possessive_first=True).orderBy("pos").collect()]
    assert default == ["pilot'", "village’"] and swapped == ["pilot", "villag"]


def joined_rows(df):
    """The most rows that any join of the query made, after running it."""
    df.collect()
    most, plans = 0, [df._jdf.queryExecution().executedPlan()]
    while plans:
        plan = plans.pop()
        name = plan.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            plans.append(plan.executedPlan())
            continue
        if name.endswith("QueryStageExec"):
            plans.append(plan.plan())
            continue
        if "Join" in name:
            most = max(most, plan.metrics().apply("numOutputRows").value())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    return most
