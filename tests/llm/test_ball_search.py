"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from storelens.llm import ball_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items, top):
    terms = [(d, Counter(terms_of(t))) for d, t, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    found = Counter(t for _, c in terms for t in c)
    out = []
    for item_id, text in items:
        scores = []
        for doc_id, c in terms:
            m = 100 - 25 + 25 * c.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms_of(text) if t in c)
            scores += [(-score, doc_id is None, doc_id)] if score else []
        out += [(item_id, i + 1, doc_id, -score) for i, (score, _, doc_id) in enumerate(sorted(scores, key=lambda x: (*x[:2], x[2] or 0))[:top])]
    return sorted(out)


@pytest.mark.parametrize("leaf, run_terms, block_bytes", [(256, 2_000_000, 1 << 20), (4, 3000, 2000)])
def test_ranks_equal_scoring_all(spark, leaf, run_terms, block_bytes):
    random = np.random.default_rng(7)
    words = ["The", "x1", "été", "Éa", "日本", "a-b", "ſ", "İ"] + [f"w{i}" for i in range(200)]
    chance = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(random.choice(words, random.integers(1, 120), p=chance / chance.sum())) for _ in range(400)]
    texts += [None, "", " .\n", texts[0], texts[0] + " more", "rare", "the " * 20_000, texts[1], texts[1]]
    docs = [(i, t, i, "s") for i, t in enumerate(texts)] + [(3, texts[3], 1, "s"), (None, texts[0], 1, "s")]
    items = [(i, texts[i][:300]) for i in range(0, 60, 3)] + [(100, None), (101, ""), (102, "unheard"), (103, "rare rare the"), (104, texts[404])]
    got = ball_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string, rank long, item string").repartition(3),
                                     spark.createDataFrame(items, "item_id long, text string"), 10, block_bytes, run_terms, leaf)
    assert sorted(map(tuple, got.collect())) == plain(docs, items, 10)


def test_bounds_skip_leaves():
    random = np.random.default_rng(1)
    n, groups = 4096, 16
    terms = (np.arange(n) % groups * 20)[:, None] + np.argsort(random.random((n, 20)), axis=1)[:, :12]
    values = random.integers(900, 1000, terms.size)
    tree = ball_search.BallTree(np.arange(0, terms.size + 1, 12), terms.ravel(), values, np.ones(groups * 20))
    seen = []
    tree.order = type("Seen", (), {"__getitem__": lambda _, i: seen.append(i) or 0})()
    best = []
    tree.search(np.arange(20), np.ones(20, np.int64), [0], best, 10)
    assert len(best) == 10 and max(seen) - min(seen) < n / 4


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert ball_search.rank_documents(docs.limit(0), items).count() == 0
    assert ball_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r.score > 0 for r in ball_search.rank_documents(docs, items).collect()] == [True]
