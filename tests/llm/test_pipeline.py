"""Stages of the corpus pipeline on rows without ids of their own."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from partstock.llm.common import table


def test_filters_judge_every_row(spark, sf01):
    rng = random.Random(5)
    a, b, c, d = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    item = table(spark, sf01, "benchmark").filter("text is not null").orderBy("item_id").first().text
    held = f"{d} {item} {d}"
    rows = [(None, a), (7, a), (9, a), (8, b), (8, b), (None, c), (None, c), (None, held), (None, held), (8, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    listed = lambda df: Counter(map(tuple, df.collect()))
    assert listed(corpus_pipeline.one_of_each(spark, docs, sf01)) == Counter([(7, a), (8, b), (None, c), (None, held), (8, d)])
    assert listed(corpus_pipeline.without_benchmarks(spark, docs, sf01)) == Counter(r for r in rows if r[1] != held)


def test_no_document_is_lost(spark, sf001):
    """Every document that the filters keep is in the mixture, some more than once."""
    docs = table(spark, sf001, "documents")
    rows = corpus_pipeline.to_target_weights(spark, docs, sf001)
    times = Counter(r.doc_id for r in rows.select("doc_id").collect())
    assert rows.columns == docs.columns and set(times) == {r.doc_id for r in docs.select("doc_id").collect()}
    assert max(times.values()) in (2, 3, 4)


def test_all_stages(spark, sf001):
    docs = corpus_pipeline.run(spark, sf001)
    assert docs.count() > 0 and docs.filter("n_tokens < 1").count() == 0


def test_empty_documents(spark, sf001):
    docs = table(spark, sf001, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
