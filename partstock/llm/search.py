"""Ranked search of documents for the terms of given items.

Terms are runs of ASCII letters, ASCII digits and any other characters beyond
ASCII; only A-Z are lower-cased.  A document scores, for each of an item's
terms, the term's weight (higher the fewer documents have it) times how often the
document has it, damped by that count and by the document's length.

One pass over the texts writes an index: shards of documents with a postings
list for every term that is asked for.  Each shard is then searched for each
item.  The item's short lists are summed up term by term; the sums then
act as one more list with a known highest score.  That list and the long ones
are read together, a range of documents at a time.  Lists whose highest scores
together can't lift a document into the best are only looked up for documents
that others bring up.  The shards' best are ranked last.

NULL and empty texts have no terms and are never found; items without terms find
nothing.  Repeated documents are ranked each for itself, in ascending order of
their ids, NULL first; repeated items are answered each for itself.
Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partstock.llm.common import shared_dir, text_groups, word_hashes
from partstock.llm.decontaminate import item_blocks

#: Bytes of text in a shard, and in a group whose terms are hashed together.
SHARD_BYTES, GROUP_BYTES = 1 << 24, 1 << 21
#: Lists up to this part of a shard's documents are short.
SHORT = 1 / 64
#: Documents of a range that is scored together.
RANGE = 1 << 12
#: Stands for a NULL document id, so that it is ranked first.
NO_ID = -(1 << 63)
#: Groups of shards whose best are ranked before those of all.
RANKED_APART = 256

TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
INDEX = "doc_ids array<long>, sizes binary, n_docs long, n_terms long, terms binary, ends binary, places binary, counts binary"


def term_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the terms of texts, end to end, and the text of each."""
    starts, _, hashes = word_hashes(np.frombuffer(b" ".join(texts).translate(TERM_BYTES), np.uint8))
    return hashes, np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")


def shards_of(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index rows of documents (ids and texts), a shard each."""

    def closed() -> pa.RecordBatch:
        term, place, count = (np.concatenate(x) for x in zip(*postings))
        order = np.argsort(term, kind="stable")
        terms, sizes = np.unique(term, return_counts=True)
        columns = [[doc_ids], [np.concatenate(lengths).tobytes()], [n_docs], [n_terms], *(
            [x.tobytes()] for x in (terms.astype(np.int32), np.cumsum(sizes), place[order].astype(np.int32), count[order].astype(np.int32)))]
        kinds = [pa.list_(pa.int64()), pa.binary(), pa.int64(), pa.int64(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=[c.split()[0] for c in INDEX.split(", ")])

    doc_ids, lengths, postings, n_docs, n_terms, held = [], [], [], 0, 0, 0
    for ids, texts in text_groups(batches, GROUP_BYTES):
        hashes, text = term_hashes(texts)
        n = np.bincount(text, minlength=len(texts))
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        asked = vocabulary[at] == hashes
        # Only documents with a term that is asked for take a place in the shard.
        found, place = np.unique(text[asked], return_inverse=True)
        keys, counts = np.unique(at[asked] << 32 | place + len(doc_ids), return_counts=True)
        postings.append((keys >> 32, keys & 0xFFFFFFFF, counts))
        doc_ids += [NO_ID if ids[k] is None else ids[k] for k in found.tolist()]
        lengths.append(n[found])
        n_docs, n_terms, held = n_docs + int((n > 0).sum()), n_terms + len(hashes), held + sum(map(len, texts))
        if held >= SHARD_BYTES:
            yield closed()
            doc_ids, lengths, postings, n_docs, n_terms, held = [], [], [], 0, 0, 0
    if postings:
        yield closed()


def lists_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of each shard have each term."""
    for batch in batches:
        for terms, ends in zip(*(batch.column(k).to_pylist() for k in (0, 1))):
            sizes = np.diff(np.frombuffer(ends, np.int64), prepend=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(terms, np.int32)), pa.array(sizes)], names=["term", "n"])


def best_places(lists: list[tuple[np.ndarray, np.ndarray, int]], n_places: int, ids: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The places with the ``top`` highest sums over lists, and the sums; equal
    sums by id.  A list has ascending places, their scores, and a factor."""
    short = [x for x in lists if len(x[0]) <= n_places * SHORT]
    # (places, scores, factor, highest score) of every list read by document.
    read = [(p, s, f, f * int(s.max())) for p, s, f in lists if len(p) > n_places * SHORT]
    least = 1
    if short:
        places = np.concatenate([p for p, _, _ in short])
        order = np.argsort(places, kind="stable")
        places, first = np.unique(places[order], return_index=True)
        sums = np.add.reduceat(np.concatenate([s * f for _, s, f in short])[order], first)
        read.append((places, sums, 1, int(sums.max())))
        if len(sums) >= top:
            least = max(1, int(np.partition(sums, -top)[-top]))
    read.sort(key=lambda x: x[3])
    reach = np.cumsum([x[3] for x in read]).tolist()
    best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for low in range(0, n_places, RANGE):
        looked_up = sum(r < least for r in reach)
        if looked_up == len(read):
            break
        total = np.zeros(RANGE, np.int64)
        for places, score, factor, _ in read[looked_up:]:
            a, b = np.searchsorted(places, (low, low + RANGE))
            total[places[a:b] - low] += score[a:b] * factor
        found = np.flatnonzero(total)
        total = total[found]
        found += low
        for k in range(looked_up - 1, -1, -1):
            hopeful = total + reach[k] >= least
            found, total = found[hopeful], total[hopeful]
            places, score, factor, _ = read[k]
            at = np.minimum(np.searchsorted(places, found), len(places) - 1)
            total += np.where(places[at] == found, score[at] * factor, 0)
        best, scores = np.concatenate([best, found[total >= least]]), np.concatenate([scores, total[total >= least]])
        order = np.lexsort([ids[best], -scores])[:top]
        best, scores = best[order], scores[order]
        if len(best) == top:
            least = max(least, int(scores[-1]))
    return best, scores


def ranked(docs: DataFrame, items: DataFrame, top: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of each item's best documents.

    ``items`` has ``item_id`` and ``text``.  They are looked for in blocks of
    bounded size, each with an index of its own terms.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    found = spark.createDataFrame([], "item long, item_id long, doc_id long, score long, apart int")
    for number, block in enumerate(item_blocks(items)):
        found = found.union(found_in(rows, block, top).withColumn("item", F.col("item") + (number << 32)))
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_first("doc_id")))
    near = found.withColumn("rank", rank("item", "apart")).filter(F.col("rank") <= top)
    return near.withColumn("rank", rank("item")).filter(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def found_in(rows: DataFrame, block: list[tuple[int | None, bytes]], top: int) -> DataFrame:
    """The best documents of each shard for each item of a block."""
    spark = rows.sparkSession
    hashes, item = term_hashes([t for _, t in block])
    vocabulary, term = np.unique(hashes, return_inverse=True)
    asked, times = np.unique(item << 32 | term, return_counts=True)
    path = f"{shared_dir(spark)}/search-{uuid.uuid4().hex}"
    if len(vocabulary):
        rows.mapInArrow(lambda batches: shards_of(batches, vocabulary), INDEX).write.parquet(path)
    else:
        spark.createDataFrame([], INDEX).write.parquet(path)
    index = spark.read.schema(INDEX).parquet(path)
    n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    having = np.zeros(len(vocabulary), np.int64)
    for row in index.select("terms", "ends").mapInArrow(lists_held, "term int, n long").groupBy("term").agg(F.sum("n")).toLocalIterator():
        having[row[0]] = row[1]
    weights = np.array([int(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1))) for n in having.tolist()], np.int64)
    ids = [i for i, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield search_shard(batch.slice(k, 1).to_pylist()[0])

    def search_shard(shard: dict) -> pa.RecordBatch:
        doc_ids, place, count = np.array(shard["doc_ids"], np.int64), np.frombuffer(shard["places"], np.int32), np.frombuffer(shard["counts"], np.int32).astype(np.int64)
        sizes, of_size = np.unique(np.frombuffer(shard["sizes"], np.int64), return_inverse=True)
        damping = np.array([25 + 75 * n * n_docs // n_terms for n in sizes.tolist()], np.int64)[of_size]
        scores = 1_000_000_000 * count // (1000 * count + 8 * damping[place])
        ends = np.frombuffer(shard["ends"], np.int64)
        span = {t: slice(a, b) for t, a, b in zip(np.frombuffer(shard["terms"], np.int32).tolist(), [0, *ends.tolist()], ends.tolist())}
        results = []
        firsts = np.searchsorted(asked >> 32, np.arange(len(ids) + 1)).tolist()
        for i, (a, b) in enumerate(zip(firsts, firsts[1:])):
            wanted = zip((asked[a:b] & 0xFFFFFFFF).tolist(), times[a:b].tolist())
            lists = [(place[span[t]], scores[span[t]], int(weights[t]) * n) for t, n in wanted if t in span and weights[t] > 0]
            if lists:
                best, score = best_places(lists, len(doc_ids), doc_ids, top)
                results += [(i, ids[i], None if d == NO_ID else d, s) for d, s in zip(doc_ids[best].tolist(), score.tolist())]
        apart = zlib.crc32(shard["places"]) % RANKED_APART
        columns = list(zip(*results)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), pa.array([apart] * len(results), pa.int32())], names=["item", "item_id", "doc_id", "score", "apart"])

    return index.mapInArrow(search, "item long, item_id long, doc_id long, score long, apart int")
