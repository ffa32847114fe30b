"""The prefix trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from partstock.llm import prefixtrie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def brute_force(talks):
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
        ends[turns].append(c)
    rows = []
    for node, held in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        children = sum(len(m) == len(node) + 1 and m[:-1] == node for m in below)
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), children, len(childless), saved, digest))
    return Counter(rows)


@pytest.mark.parametrize("small", [False, True])
def test_random_conversations(spark, monkeypatch, small):
    # The turns are made up for the test.
    if small:
        monkeypatch.setattr(prefixtrie, "SPAN", 2)
        monkeypatch.setattr(prefixtrie, "ID_RANGE", 5)
    rng = random.Random(4)
    talks = {c: tuple((rng.choice(("user", "")), rng.choice(("é", "yes", ""))) for _ in range(rng.choice((0, 1, 3, 8, 9)))) for c in range(60)}
    long = tuple(("user", f"turn {k}") for k in range(40))
    talks |= {100 + k: long[: 40 - k % 17] for k in range(30)} | {-7: long, 10**12: long[:39] + (("user", "other"),)}
    rows = [(c, k if k else None, r or None, t or None, 1) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    rows.append((None, 0, "user", "no conversation", 1))
    named = spark.createDataFrame([(c,) for c in [*talks, None]], "conv_id long")
    got = prefixtrie.prefix_trie(spark.createDataFrame(rows, SCHEMA), named).collect()
    assert Counter(map(tuple, got)) == brute_force(talks)


def test_repeated_turns_and_empty_tables(spark):
    # The turns are made up for the test.
    turns = [(1, 0, "user", "a", 1), (1, 0, "user", "a", 1), (2, 0, "user", "a", 1), (2, 5, "user", "a", 1)]
    got = {(r.conv_id, r.depth, r.n_convs) for r in prefixtrie.prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()}
    assert got == {(1, 0, 2), (1, 1, 2), (1, 2, 2)}
    assert prefixtrie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
