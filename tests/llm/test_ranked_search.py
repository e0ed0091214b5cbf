"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from sitelens.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, queries, k):
    found = [(i, Counter(terms(t))) for i, t in docs]
    n, length = sum(bool(c) for _, c in found), sum(sum(c.values()) for _, c in found)
    df = Counter(t for _, c in found for t in c)
    out = []
    for item, text in set(queries):
        scores = []
        for i, c in found:
            m = 25 + 75 * sum(c.values()) * n // length if length else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t])
            scores.append((-score, math.inf if i is None else i, i))
        ranked = [x for x in sorted(scores, key=lambda x: x[:2]) if x[0] < 0][:k]
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(ranked, 1)]
    return sorted(out, key=str)


def found(spark, docs, queries, k, parts=3):
    table = spark.createDataFrame([(*d, "clash", "x") for d in docs], "doc_id long, text string, score string, `a.b` string")
    asked = spark.createDataFrame(queries, "item_id long, text string")
    return sorted((tuple(r) for r in ranked_search.best_documents(table.repartition(parts), asked, k).collect()), key=str)


def corpus(seed, n, words):
    r = random.Random(seed)
    # few words and many equal documents, so that scores are often equal
    some = [" ".join(r.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=r.randrange(1, 30))) for _ in range(n)]
    return [(i, t) for i, t in enumerate(some + some[: n // 2])]


@pytest.mark.parametrize("k", [1, 4, 10])
def test_equals_scoring_everything(spark, k, monkeypatch):
    words = [f"w{i}" for i in range(40)] + ["É", "été", "日本", "X-ray", "a_b"]
    docs = corpus(1, 800, words)
    queries = [(i, " ".join(random.Random(i).choices(words, k=1 + i % 7))) for i in range(30)]
    # several turns of reading
    monkeypatch.setattr(ranked_search, "FIRST_READ", 2)
    assert found(spark, docs, queries, k) == expected(docs, queries, k)


def test_search_ends_before_the_lists_do():
    import numpy as np

    n = 5000
    penalties, times = np.full(n, 100), np.arange(n, 0, -1)
    term = np.stack([np.zeros(n, int), np.ones(n, int)], 1).ravel()
    lists = ranked_search.ImpactLists.of(np.arange(n), penalties, np.full(n, 2), term, np.repeat(times, 2), 2)
    read = []
    entries = lists.entries
    lists.entries = lambda docs: read.append(len(docs)) or entries(docs)
    ids, _ = lists.best({0: 5, 1: 7}, 10)
    assert ids.tolist() == list(range(10)) and sum(read) < 100


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, " -- "), (4, "a b a"), (4, "a b a"), (None, "A b,a"), (5, "b " * 50_000), (6, "\x00a\x7fb"), (7, "ÀB àb")]
    queries = [(1, "a b"), (1, "a b"), (2, None), (3, "a a a"), (None, "b"), (4, "àb"), (4, "zzz"), (5, "?")]
    assert found(spark, docs, queries, 10) == expected(docs, queries, 10)


def test_queries_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", 2)
    docs, queries = corpus(2, 50, ["a", "b", "c", "d"]), [(i, x) for i, x in enumerate(["a", "b c", "d", "a d", "c"])]
    assert found(spark, docs, queries, 5) == expected(docs, queries, 5)


def test_empty_tables(spark):
    assert found(spark, [], [(1, "a")], 10) == [] == found(spark, [(1, "a")], [], 10)
