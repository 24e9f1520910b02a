"""Ranked search against scores of every query and document, on texts made up for the test."""

import random
import re
from collections import Counter
from math import floor, log

import pytest

from plantaudit.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return Counter(TERM.findall((text or "").translate({i: i + 32 for i in range(65, 91)})))


def every_score(docs, queries, k):
    docs = [(i, terms(t)) for i, t in docs]
    n, size, holders = sum(1 for _, c in docs if c), sum(c.total() for _, c in docs), Counter(t for _, c in docs for t in c)
    found = []
    for item, text in {q for q in queries if q[1] is not None}:
        scored = []
        for i, own in docs:
            score = sum(times * floor(1000 * log((2 * n + 2) / (2 * holders[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 12 * (75 + 25 * own.total() * n // size)))
                        for t, times in terms(text).items() if t in own)
            if score:
                scored.append((-score, i is None, i))
        found += [(item, rank + 1, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k])]
    return sorted(found, key=str)


@pytest.mark.parametrize("k", [1, 7, 20])
def test_search_equals_scores_of_all_documents(spark, k):
    rng = random.Random(k)
    words = [f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(5000)] + ["É", "漢字", "A_b", "x-Y", "don't"]
    docs = [(i, rng.choice(" \n.,_").join(rng.choices(words, k=rng.randrange(1, 120)))) for i in range(600)]
    docs += [docs[5], docs[5], (None, docs[5][1]), (None, None), (900, None), (901, ""), (902, " .-_ "), (903, "W1 " * 20_000)]
    queries = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(25)]
    queries += [queries[0], (0, "w1 w2 w2"), (None, "w3"), (70, None), (71, ""), (72, "nowhere"), (73, docs[5][1])]
    found = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                   spark.createDataFrame(queries, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect()), key=str) == every_score(docs, queries, k)


def test_search_without_documents_or_queries(spark):
    docs, queries = "doc_id long, text string", "item_id long, text string"
    assert search(spark.createDataFrame([], docs), spark.createDataFrame([(1, "a")], queries)).collect() == []
    assert search(spark.createDataFrame([(1, "a")], docs), spark.createDataFrame([], queries)).collect() == []
