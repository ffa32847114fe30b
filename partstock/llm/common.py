"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words are runs of anything but the space and the ASCII controls 9 to 13.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """The words of a text as an array; NULL and blank texts have none."""
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    return bind(trimmed, lambda t: F.when(t != "", F.split(t, WORD_BREAK)).otherwise(F.array().cast("array<string>")))


def shared_dir(spark: SparkSession) -> str:
    """The folder that all executors share: the session's checkpoint folder,
    else a folder in its warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints").rstrip("/")


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and go on from
    there, so that later steps neither repeat it nor depend on lost executors."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint()


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, list[bytes]]]:
    """The ids (first column) and UTF-8 texts (second) of Arrow batches, in
    groups of at least ``size`` bytes, so that memory doesn't grow with the
    batches.  NULL texts are empty."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary())):
            ids.append(i)
            texts.append(text.as_buffer().to_pybytes() if text.is_valid else b"")
            held += len(texts[-1])
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


#: An odd factor, so that its powers can be divided by modulo 2^64.
_FACTOR = 0x9E3779B97F4A7C15


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd factor modulo 2^64."""
    out = np.full(n, np.uint64(factor % (1 << 64)))
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: np.ndarray, marks: bytes = b"") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word of a byte array starts and ends, and its 64-bit hash.
    A character of ``marks`` that ends a word after an ASCII letter or digit
    is a word of its own.

    A word's hash is a polynomial in its bytes, taken from running sums over
    the whole array, so no word is handled on its own.
    """
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap, [True]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if marks:
        last = ends[ends - starts > 1] - 1
        before = data[last - 1]
        letter = ((before | 32) >= 97) & ((before | 32) <= 122) | (before >= 48) & (before <= 57)
        cuts = last[letter & np.isin(data[last], np.frombuffer(marks, np.uint8))]
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(_FACTOR, len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(terms)])
    found = (sums[ends] - sums[starts]) * powers(pow(_FACTOR, -1, 1 << 64), len(data) + 1)[starts]
    found ^= found >> np.uint64(29)
    return starts, ends, found * np.uint64(0xBF58476D1CE4E5B9)
