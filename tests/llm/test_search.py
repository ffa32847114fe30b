"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from partstock.llm import search
from partstock.llm.common import table


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def brute_force(docs, items, top=10):
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    having = Counter(t for _, c in held for t in c)
    want = []
    for item_id, text in items:
        scored = []
        for doc_id, c in held:
            damping = 25 + 75 * c.total() * n_docs // n_terms
            score = sum(int(1000 * math.log((2 * n_docs + 2) / (2 * having[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        want += [(item_id, k, d if known else None, -s) for k, (s, known, d) in enumerate(sorted(scored)[:top], 1)]
    return Counter(want)


@pytest.mark.parametrize("shard_bytes", [1 << 24, 1 << 14])
def test_tables(spark, odd, monkeypatch, shard_bytes):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(search, "GROUP_BYTES", 1 << 13)
    monkeypatch.setattr(search, "RANGE", 32)
    docs, items = table(spark, odd, "documents").select("doc_id", "text"), table(spark, odd, "benchmark").select("item_id", "text")
    extra = spark.createDataFrame([(None, "alpha Beta beta"), (None, None), (7, ""), (7, "beta, ALPHA; gamma"), (7, "beta, ALPHA; gamma")], "doc_id long, text string")
    asked = spark.createDataFrame([(900, "alpha alpha beta"), (900, "gamma"), (901, None), (902, "?!"), (None, "beta")], "item_id long, text string")
    docs, items = docs.union(extra), items.union(asked)
    got = Counter(tuple(r) for r in search.ranked(docs, items).collect())
    assert got == brute_force(docs.collect(), items.collect())


def test_empty_tables(spark, odd):
    docs, items = table(spark, odd, "documents"), table(spark, odd, "benchmark")
    assert search.ranked(docs.limit(0), items).count() == search.ranked(docs, items.limit(0)).count() == 0


def test_best_places_of_any_lists(monkeypatch):
    rng, ids = random.Random(3), np.random.default_rng(3).permutation(3000)
    monkeypatch.setattr(search, "RANGE", 256)
    for _ in range(200):
        lists = []
        for _ in range(rng.randrange(1, 9)):
            places = np.array(sorted(rng.sample(range(3000), rng.choice((3, 40, 400, 2500)))))
            lists.append((places, np.array([rng.randrange(1, 9) for _ in places]), rng.choice((1, 5, 100))))
        total = Counter()
        for places, scores, factor in lists:
            total.update(dict(zip(places.tolist(), (scores * factor).tolist())))
        want = sorted((-s, ids[p]) for p, s in total.items())[:10]
        places, scores = search.best_places(lists, 3000, ids, 10)
        assert [(-s, ids[p]) for p, s in zip(places.tolist(), scores.tolist())] == want
