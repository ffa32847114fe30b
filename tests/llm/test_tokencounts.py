"""Token counts against the tokenizer's own library."""

from __future__ import annotations

import json
import os
import random

import pytest
from pyspark.sql import functions as F

from partstock.llm import tokencounts
from partstock.llm.common import table

PARTS = ["a", "the", " ", "  ", "\n", "\t", "'", "'s", "'ll", "'re", "'v", "1", "23", "é", "中", "ſ", "!", "--", " ", "　", "<|endoftext|>", "<|endof", "ing", "\U0001F600", "\x00"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def counted(path, texts):
    from tokenizers import Tokenizer

    return [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_any_mix_of_characters(path, monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(60))) for _ in range(1500)]
    machine = tokencounts.Machine(path)
    assert machine.counts(texts).tolist() == counted(path, texts)
    # A machine that often starts anew, over texts cut into small pieces, counts alike.
    monkeypatch.setattr(tokencounts, "REMEMBERED", 100)
    monkeypatch.setattr(tokencounts, "GROUP_BYTES", 500)
    assert [n for k in range(0, 1500, 100) for n in machine.counts(["".join(texts[k : k + 100])])] == counted(path, ["".join(texts[k : k + 100]) for k in range(0, 1500, 100)])


def test_words_longer_than_chunks(path):
    rng = random.Random(2)
    texts = ["a" * 5000, "-" * 3001, " " * 1999, "ab" * 2000 + "c", "aaab" * 700 + " x", "=-" * 999, "hello" * 900, *("".join(rng.choices("ACGT", k=k)) for k in (127, 128, 129, 9000))]
    assert tokencounts.Machine(path).counts(texts).tolist() == counted(path, texts)


def test_tables(spark, odd, path):
    rows = spark.createDataFrame([(None, None, 1), (7, "", 2), (7, "same id", 3), (8, "word " * 300_000, 4)], "doc_id long, text string, n_tokens int")
    docs = table(spark, odd, "documents").select("doc_id", "text", F.lit(0).alias("n_tokens")).union(rows)
    texts = [(r.doc_id, r.text or "") for r in docs.collect()]
    want = sorted(((-1 if i is None else i), len(t.encode()), n) for (i, t), n in zip(texts, counted(path, [t for _, t in texts])))
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_tokens) for r in tokencounts.token_counts(docs, path).collect()) == want
    assert tokencounts.token_counts(docs.limit(0), path).count() == 0


def test_other_tokenizers_are_refused(path, tmp_path):
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    told["pre_tokenizer"]["add_prefix_space"] = True
    other = tmp_path / "other.json"
    other.write_text(json.dumps(told), encoding="utf-8")
    with pytest.raises(ValueError):
        tokencounts.Machine(str(other))
