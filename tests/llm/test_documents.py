"""Operators on documents against brute-force versions, with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from partstock.llm import decontaminate, language, mixing, quality, repeats, simhash, tokenfiles
from partstock.llm.common import table

SCHEMA = "doc_id long, text string, fingerprint string, mark int"


@pytest.fixture(scope="module")
def documents(spark, odd):
    """Odd documents, with a repeated id, empty and long texts and clashing column names."""
    rows = [(None, "no id here", "x", 1), (5000, "again", None, 2), (5000, "again", None, 2), (5001, "", "", None),
            (5002, "a few words " * 40_000, "y", 3), (5003, "ſ#b ### <|endoftext|> 中文　字", None, None)]
    small = table(spark, odd, "documents").filter("doc_id < 300").select("doc_id", "text", F.lit("z").alias("fingerprint"), F.lit(0).alias("mark"))
    return small.union(spark.createDataFrame(rows, SCHEMA))


def words(text):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]


def test_quality_measurements(documents):
    def measured(text):
        w = words(text)
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        inside = {k for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    ledger = quality.ledger(documents)
    rows = ledger.collect()
    for r in rows:
        assert tuple(r.m)[:5] == measured(r.doc.text)
    kept = quality.accepted(documents, "v2")
    assert kept.columns == documents.columns and kept.count() == ledger.filter(quality.passes(F.col("failed"), "v2")).count()
    few = next(r for r in quality.ablations(ledger, "v2").collect() if r.rule == "few_words")
    assert (few.failing, few.failing_only_this) == (sum(r.failed & 1 for r in rows), sum(r.failed == 1 for r in rows))


def test_abuse_in_any_spelling(spark):
    # These texts are made up for the test.
    plain = " ".join(f"word{k}" for k in range(30))
    texts = {f"{plain} IDIOT and moron!": True, f"{plain} you (losers), you \"Fools\"": True, f"{plain} one idiot": False,
             " ".join(f"word{k}" for k in range(20_000)) + " trash and more trash": False, f"{plain} idiotproof clownfish": False}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    bit = 1 << list(quality.RULES).index("abuse")
    assert {r.doc.text: bool(r.failed & bit) for r in quality.ledger(docs).collect()} == texts


def test_fingerprints_and_classes(documents):
    def print_of(text):
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        ones = Counter(b for h in (xxhash.xxh64_intdigest(r.encode(), 42) for r in runs) for b in range(64) if h >> b & 1)
        return sum(1 << b for b, n in ones.items() if 2 * n > len(runs))

    texts = [(r.doc_id, r.text) for r in documents.filter("doc_id is null or doc_id < 60 or doc_id > 4999").collect()]
    assert simhash.near_duplicates(documents.limit(0)).count() == 0
    rows = simhash.near_duplicates(documents).collect()
    got = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert all(got[i] == print_of(t) for i, t in texts)
    classes = {r.doc_id: r.component_id for r in rows if r.doc_id is not None}
    linked = [(a, b) for a in classes for b in classes if (got[a] ^ got[b]).bit_count() <= 2]
    assert all(classes[a] == classes[b] for a, b in linked)
    least = {i: i for i in classes}
    for _ in classes:
        low = dict(least)
        for a, b in linked:
            low[a] = min(low[a], low[b])
        if low == least:
            break
        least = low
    assert classes == least


def test_trie_walk_in_chunks(spark, monkeypatch):
    """Crowded fingerprints are linked alike when their subtrees are dealt out."""
    monkeypatch.setattr(simhash, "SUBTREE", 32)
    rng = random.Random(1)
    marks = list({sum(1 << rng.randrange(63) for _ in range(rng.randrange(4))) for _ in range(400)})
    got = {r.mark: r.least for r in simhash.classes(simhash.linked(spark.createDataFrame([(m,) for m in marks], "mark long"), 2)).collect()}
    of = lambda m: got.get(m, m)
    near = [(a, b) for a in marks for b in marks if (a ^ b).bit_count() <= 2]
    assert all(of(a) == of(b) for a, b in near)


def test_repeated_bytes(spark):
    rng = random.Random(3)
    base = "".join(rng.choice("ab cdé") for _ in range(3000))
    rows = [(i, base[(a := rng.randrange(2800)) : a + rng.randrange(60, 400)] * (1 + (i % 17 == 0)) + "q" * (i % 9 * 40)) for i in range(150)]
    rows += [(900, None), (901, ""), (902, base), (903, base)]
    # One passage in more surroundings than a task passes on.
    rows += [(1000 + i, "".join(rng.choices("xyz ", k=90)) + base[:130] + "".join(rng.choices("xyz ", k=90))) for i in range(300)]
    seen, want = set(), {}
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()
    got = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got} == want
    assert repeats.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_bytes_of_rows_without_own_ids(spark):
    rng = random.Random(4)
    a, b, c, d, e = ("".join(rng.choices("abcdefgh ", k=400)) for _ in range(5))
    rows = [(1, a), (1, a), (1, a), (2, b), (2, c), (None, d), (None, e), (None, e), (None, "short"), (None, "short"), (3, a[:200] + "end")]
    # Rows that one task reads, and rows that only meet in the sort.
    for parts in (1, len(rows)):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        got = Counter((r.doc_id, r.kept.decode()) for r in repeats.without_repeats(docs).collect())
        assert got == Counter([(1, a), (1, ""), (1, ""), (2, b), (2, c), (None, d), (None, e), (None, ""), (None, "short"), (None, "short"), (3, "end")])


def test_token_files(spark, documents, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokenfiles, "SHARD_IDS", 5000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER_FILE)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    order = lambda r: (r.doc_id is not None, r.doc_id or 0)
    for r in sorted(documents.collect(), key=order):
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((r.doc_id, start, len(ids), zlib.crc32(ids.tobytes()), r.doc_id is not None))
        start += len(ids)
    got = tokenfiles.token_files(documents, path).orderBy("start").collect()
    assert list(map(tuple, got)) == want


def test_token_files_of_one_id_and_wide_ids(spark, monkeypatch):
    """Rows that share an id are spread over tasks; ids may take four bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenfiles.TOKENIZER_FILE)
    docs = spark.createDataFrame([(7, f"text {k}") for k in range(400)], "doc_id long, text string")
    folder = f"{spark.conf.get('spark.checkpoint.dir')}/one-id"
    tokenfiles.write_shards(docs, folder, path)
    assert spark.read.parquet(folder).select("part").distinct().count() > 1
    start = 0
    for r in tokenfiles.read_documents(spark, folder).orderBy("start").collect():
        assert (r.doc_id, r.start) == (7, start)
        start += r.n_tokens
    wide = np.array([70_000, 5, 2], "<u4")
    shard = tokenfiles.closed_shard(0, 0, [1], [wide.tobytes()], 4).to_pylist()[0]
    assert tokenfiles.ids_of(shard).tolist() == wide.tolist()
    with pytest.raises(ValueError):
        tokenfiles.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_benchmark_items(spark, sf01):
    """All items are found with a fifth of their words changed, and none in other texts."""
    rng = random.Random(2)
    items = [(r.item_id, r.text) for r in table(spark, sf01, "benchmark").collect()]
    rows = []
    for n in range(200):
        item, text = rng.choice(items)
        w = text.split()
        for _ in range(int(len(w) * (n % 5) * 0.04)):
            w[rng.randrange(len(w))] = f"other{n}"
        rows.append((n, item, " ".join([f"before{k}" for k in range(n)] + w + ["after"])))
    rows += [(900, None, None), (901, None, ""), (902, None, "plain words " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, item long, text string")
    benchmark = spark.createDataFrame([*items, (None, None), (7000, ""), (7001, "plain words")], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.held_items(docs, benchmark).collect()}
    want = {(n, item) for n, item, _ in rows if item is not None}
    assert len(want & got) >= 0.98 * len(want) and not any(d >= 900 for d, _ in got)


def test_benchmark_items_of_any_length_at_their_edit_limit():
    """Words changed, inserted and deleted, a fifth in all."""
    rng = random.Random(7)
    vocabulary = [f"w{k}" for k in range(3000)]
    for n in range(8, 61, 4):
        items = [[rng.choice(vocabulary) for _ in range(n)] for _ in range(100)]
        texts = []
        for item in items:
            w = list(item)
            for _ in range(n // 5):
                at = rng.randrange(len(w))
                w[at : at + rng.choice((0, 1))] = rng.choice(([], [rng.choice(vocabulary)]))
            texts.append(" ".join([*rng.choices(vocabulary, k=rng.randrange(9)), *w, *rng.choices(vocabulary, k=5)]).encode())
        found = {(t, i) for t, i, *_ in decontaminate.Items([(k, " ".join(w).encode()) for k, w in enumerate(items)], 0.2).held_by_texts(texts)}
        assert sum((k, k) in found for k in range(100)) >= 95 and all(t == i for t, i in found), n


def test_short_benchmark_items(spark):
    """Exact copies of items of any length are found wherever they stand, and edited ones from eight words on."""
    rng = random.Random(6)
    some = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    items = {n: some(n) for n in range(1, 20)}
    rows = [(n * 100 + k, " ".join(some(k) + w + some(k % 3)) if n > 2 else "\n".join([*some(k), " ".join(w), *some(k % 3)]))
            for n, w in items.items() for k in range(9)]
    rows += [(5000 + n, " ".join(some(3) + w[: n // 2] + ["new"] + w[n // 2 + 1 :])) for n, w in items.items() if 2 < n < 15]
    rows += [(6000 + n, " ".join(["in", *items[n], "line"])) for n in (1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.held_items(docs, benchmark).collect()}
    assert got == {(n * 100 + k, n) for n in items for k in range(9)} | {(5000 + n, n) for n in range(8, 15)}


def test_language(spark, sf01):
    docs = table(spark, sf01, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = language.learned(docs.filter(~held_out))
    found = language.identified(docs, network).join(docs.filter(held_out), "doc_id").filter("lang is not null")
    assert found.filter("lang = lang_pred").count() > 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "é"), (5, "½ ² ①"), (None, "")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in language.identified(odd, network).orderBy("doc_id").collect()] == [True, True, True, True, False, True]
    assert language.learned(docs.limit(0)) is None


def test_mixture(spark):
    rows = [(i, "prose" if i % 2 else None, "en" if i % 4 < 2 else "fr", f"s{i % 3 * (i % 5 > 1)}", 10 + i % 7) for i in range(4000)]
    docs = spark.createDataFrame([*rows, (None, None, None, None, None)], "doc_id long, domain string, lang string, source string, n_tokens long")
    got = mixing.mixed(docs, {"lang": {"en": 3}, "source": {"s2": 0}}, share=0.5, epochs=2).collect()
    whole = sum(r[4] for r in rows)
    taken = Counter()
    for r in got:
        taken[r.domain, r.lang] += r.copies * r.n_tokens
    assert all(r.source != "s2" and 1 <= r.copies <= 2 for r in got)
    for domain in ("prose", "unknown"):
        assert abs(taken[domain, "en"] - whole * 0.5 / 2 * 0.75) < 100 and abs(taken[domain, "fr"] - whole * 0.5 / 2 * 0.25) < 100
    assert mixing.mixed(docs.limit(0), {}).count() == 0


def test_shortages_and_least_passes_are_settled_among_siblings(spark):
    """Budgets against a search for the level at which siblings take what they are given."""
    def shared(node, budget, weights, depth=0):
        if not isinstance(node, dict):
            return {(): budget}
        total = lambda n: sum(map(total, n.values())) if isinstance(n, dict) else n
        weight = lambda name: weights.get(mixing.TREE[depth], {}).get(name, 1)
        taken = lambda level: {c: min(max(weight(c) * level, total(n)), 4 * total(n)) for c, n in node.items()}
        low, high = 0.0, 1e12
        for _ in range(200):
            middle = (low + high) / 2
            low, high = (middle, high) if sum(taken(middle).values()) < budget else (low, middle)
        return {(c, *rest): t for c, part in taken(low).items() for rest, t in shared(node[c], part, weights, depth + 1).items()}

    rng = random.Random(8)
    for share in (1.0, 1.5, 3.0, 4.0):
        tree = {d: {lang: {f"s{s}": rng.choice((1, 50, 3000)) * rng.randrange(1, 9) for s in range(rng.randrange(1, 5))} for lang in ("de", "en")} for d in ("a", "b", "c")}
        leaves = [(d, lang, s, n) for d, langs in tree.items() for lang, sources in langs.items() for s, n in sources.items()]
        weights = {"domain": {"a": 5}, "lang": {"en": 3}, "source": {"s1": 0.5}}
        got = mixing.leaf_budgets(spark.createDataFrame(leaves, "domain string, lang string, source string, tokens long"), weights, share, 4, 1)
        want = shared(tree, share * sum(n for *_, n in leaves), weights)
        assert {tuple(r)[:3]: pytest.approx(r.given, rel=1e-6) for r in got.collect()} == want


def test_mixture_of_rows_without_own_ids(spark):
    docs = spark.createDataFrame([(None, "p", "en", "s", 5), (None, "p", "en", "s", 5), (1, "p", "en", "s", 0), (1, None, None, None, None)],
                                 "doc_id long, domain string, lang string, source string, n_tokens long")
    assert sorted(r.copies for r in mixing.mixed(docs, {}, share=1.0, epochs=4, least=1).collect()) == [1, 1, 1, 1]


def test_mixture_reaches_weights_by_repeats(spark):
    """No document is left out, even of leaves that are large for their weight."""
    rows = [(i, "prose", "en" if i % 10 else "fr", "hot" if i % 3 else "cold", 10 + i % 7) for i in range(3000)]
    rows += [(3000, "prose", "de", "hot", 0), (3001, "prose", "en", "out", 50)]
    docs = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, n_tokens long")
    got = mixing.mixed(docs, {"lang": {"fr": 3}, "source": {"out": 0}}).collect()
    assert sorted(r.doc_id for r in got) == list(range(3001)) and min(r.copies for r in got) == 1
    taken = Counter()
    for r in got:
        taken[r.lang, r.source] += r.copies * r.n_tokens
    least = taken["en", "hot"]
    assert least == sum(r[4] for r in rows if r[2:4] == ("en", "hot"))
    assert abs(taken["en", "cold"] - least) < 20 and all(abs(taken["fr", s] - 3 * least) < 20 for s in ("hot", "cold"))
