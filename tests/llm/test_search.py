"""Searches over whole tables against brute force, on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from starsight.llm import ranked_search
from starsight.llm.tables import stored


def ranking(docs, items, k):
    """(query, rank, document, score) by scoring every document for every query."""
    terms = lambda t: re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n, total = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            spread = 10 + 90 * c.total() * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * spread))
                for t in set(terms(text)) & c.keys()
            )
            scores.append((-score, i is None, i or 0))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out += [(item, rank, None if missing else i, -score) for rank, (score, missing, i) in enumerate(best, 1)]
    return sorted(out, key=str)


def test_search_equals_scoring_everything(spark):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "ÉTÉ", "Straße", "漢字", "x_y", "A-b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(pick.choices(vocabulary, weights, k=pick.choice([1, 5, 60]))) for _ in range(300)]
    # Repeated rows, texts without terms, a null id and a very long text.
    docs = [*enumerate(texts), (7, texts[7]), (300, None), (301, ""), (302, "?! --"), (None, texts[7]), (303, "w1 w39 " * 20_000)]
    items = [(0, "w0 w1 w2 w0"), (1, "W39 W38 ÉTÉ x"), (2, "unheard"), (3, None), (4, "w5 w6 漢字!"), (4, "w9"), (None, "w12 w1")]
    table = stored(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3), "docs")
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    want = ranking(docs, items, 6)
    for options in ({}, {"block_chars": 12, "segment_docs": 50}):
        got = ranked_search.search(table, queries, k=6, **options)
        assert sorted(map(tuple, got.collect()), key=str) == want
    assert ranked_search.search(table.limit(0), queries).count() == 0
    assert ranked_search.search(table, queries.limit(0)).count() == 0


def test_skipped_windows_hold_no_best_document():
    pick = np.random.default_rng(2)
    for _ in range(60):
        n, k = int(pick.integers(1, 9000)), int(pick.integers(1, 12))
        lists, scores = [], np.zeros(n, np.int64)
        for _ in range(int(pick.integers(0, 9))):
            docs = np.flatnonzero(pick.random(n) < pick.choice([0.001, 0.02, 0.5]))
            gains = pick.integers(0, 6, len(docs)) ** 3
            scores[docs] += gains
            lists.append(ranked_search.Postings(docs, gains).windowed(-(-n // 1024)))
        docs, found = ranked_search.best_documents(lists, n, k, short=n // 64)
        least = max(np.sort(scores)[-k:][0], 1) if n >= k else 1
        assert dict(zip(docs, found)) == {i: scores[i] for i in np.flatnonzero(scores >= least)}
