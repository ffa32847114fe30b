"""The training-data operators over a folder of tables.

Each function takes (spark, tables_dir) and judges, rewrites or encodes every
row of its table.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partstock.llm import decontaminate, language, mixing, pseudonyms, quality, repeats, search, simhash, tokencounts, tokenfiles, urlrules
from partstock.llm.common import table

#: The session setting that holds the secret key of the pseudonyms.
KEY_CONF = "spark.partstock.pseudonymKey"
#: English, and long-form texts, weigh more than their siblings; sources weigh alike.
WEIGHTS = {"domain": {"long-form": 2}, "lang": {"en": 3}}
#: Half as many tokens again as there are; every document once at least, and four times at most.
BUDGET = {"share": 1.5, "epochs": 4, "least": 1}

#: The most tokens of a short context.
SHORT_CONTEXT = 512


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their personal data replaced by keyed pseudonyms.

    A session without a key draws one of its own, so that nobody can reverse its
    pseudonyms; to link documents across sessions, set the same key in each.
    """
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, key)
    return pseudonyms.pseudonymize(table(spark, tables_dir, "documents"), key)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the class of near-duplicates it is in."""
    return simhash.near_duplicates(table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents, and how often each is read, that make up the target mixture."""
    return mixing.mixed(mixing.with_tree(table(spark, tables_dir, "documents")), WEIGHTS, **BUDGET)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    base, newest = (quality.passes(F.col("failed"), p) for p in ("base", "v2"))
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality.ledger(table(spark, tables_dir, "documents")).select(
        "doc.doc_id", *[f"m.{c}" for c in shown], (~base).alias("base_failed"), (base & newest).alias("kept"), "failed")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of documents and the benchmark items that they hold."""
    return decontaminate.held_items(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once byte strings that occur earlier are gone."""
    return repeats.without_repeats(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; every third document is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    network = language.learned(docs.filter(~held_out))
    return language.identified(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's token ids are in the written files, and their check sum."""
    return tokenfiles.token_files(table(spark, tables_dir, "documents"))


def document_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and whether it is too long for a short context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = tokencounts.token_counts(table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > SHORT_CONTEXT)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's terms best."""
    return search.ranked(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is let in, and by which rule."""
    pages, labels = table(spark, tables_dir, "pages"), table(spark, tables_dir, "labels")
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select(
        "url", F.coalesce((F.col("toxic") == 1) | (F.col("quality") == 0), F.lit(False)).alias("blocked"))
    return urlrules.judge(pages.select("page_id", "url"), labelled).drop("url")
