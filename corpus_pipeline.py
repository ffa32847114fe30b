"""From raw documents to token files for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns what it keeps, which is
written as Parquet and read again as the next stage's documents.  Rows that
share an id, or have none, are judged each by their own text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partstock.llm import decontaminate, mixing, quality, simhash, tokenfiles
from partstock.llm.common import shared_dir, table
from partstock.llm.queries import BUDGET, WEIGHTS


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.accepted(docs, "v2")


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each class of near-duplicates: that with the smallest id, or
    one without an id if the class has no other."""
    no_id = F.col("doc_id").isNull()
    keyed = docs.withColumn("_key", F.struct(no_id.alias("no_id"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("body")))
    firsts = simhash.near_duplicates(keyed, "_key").select(F.col("component_id").alias("_key")).distinct()
    # Rows that agree in id and text share a key.
    nth = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return keyed.join(firsts, "_key", "left_semi").withColumn("_nth", nth).filter("_nth = 1").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, table(spark, tables_dir, "benchmark"))


def to_target_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, some repeated, as near to the target weights as the budget
    allows; one that is read twice has two rows."""
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    chosen = mixing.mixed(mixing.with_tree(keyed.withColumn("doc_id", F.col("_key"))), WEIGHTS, **BUDGET)
    copies = chosen.groupBy(F.col("doc_id").alias("_key")).agg(F.max("copies").alias("copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return keyed.join(copies, "_key").select(*docs.columns, times.alias("_pass")).drop("_pass")


def to_token_files(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token files of the documents, and where each document is in them."""
    return tokenfiles.token_files(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("target weights", to_target_weights),
    ("token files", to_token_files),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's rows."""
    docs, folder = table(spark, tables_dir, "documents"), f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
