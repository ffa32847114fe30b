"""Exact removal of repeated byte strings across a corpus.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts
earlier: in a document with a smaller id, or before it in the same one.  A NULL
id counts as the smallest.  Rows that share an id, or have none, are documents
of their own, in the order of a hash of their texts; if their texts are equal
too, one of them keeps what is not repeated elsewhere.

Sorting every suffix of a corpus is not needed for that.  Each string of that
length has one anchor, its piece of ``GRAM`` bytes with the least hash, and
equal strings have equal anchors at the same place.  So only the suffixes at
anchors, one in some thirty, are sorted, by Spark's external sort, together
with what surrounds them:

1. Anchors whose whole surroundings occurred before settle all the strings
   that hang on them at once.
2. Where equal anchors stand in different surroundings, mostly at the edges of
   a repeated passage, their strings are sorted in the same way, first in
   blocks of ``BLOCK`` neighbours, then those of the blocks left open singly.
3. What was found is carried back from the anchors to the bytes.

Every task first settles repeats among its own rows, so a passage that many
documents share reaches the sort once a task.  If a task meets an anchor in
very many surroundings, it sends ``SURROUNDINGS`` of them to the sort and has
the other ones looked at more closely without it.  NULL texts are empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partstock.llm.common import powers, settle, text_groups

LENGTH, GRAM = 100, 32
#: Bytes of text that are looked at together; longer texts are cut, with overlap.
GROUP_BYTES = 1 << 21
#: Anchors among which a task settles repeats before it passes them on.
SETTLED_TOGETHER = 1 << 20
#: Neighbouring strings that are looked at together where an anchor settles nothing.
BLOCK = 8
#: Surroundings of one anchor that a task passes on to the sort; over one.
SURROUNDINGS = 64

FACTOR = 0xD6E8FEB86659FD93
#: What tells documents apart: the id and a hash of the text.
DOCUMENT = ["doc", "body"]
#: Strings that start from ``low`` to ``high`` in a document, by two hashes;
#: ``state`` is NEW, or says that they are repeated or must be looked at closely.
ROW = "a long, b long, doc long, low long, high long, state int, body long"
NEW, REPEATED, CLOSELY = 0, 1, 2


class Hashes:
    """Hashes of any part of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(FACTOR, len(data)))])
        self.back = powers(pow(FACTOR, -1, 1 << 64), len(data) + 1)

    def __call__(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.back[start]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0x9FB21C651E98DF25)
        return found ^ (found >> np.uint64(28))


def pieces(ids: list[tuple[int, int]], texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Byte arrays with the document (id and hash), start and offset in it of each of their
    texts; a long text comes in parts that share ``LENGTH - 1`` bytes."""
    cut = [(i, at, t[at : at + GROUP_BYTES + LENGTH - 1]) for i, t in zip(ids, texts) for at in range(0, max(1, len(t) - LENGTH + 1), GROUP_BYTES)]
    held, size = [], 0
    for k, part in enumerate(cut):
        held.append(part)
        size += len(part[2])
        if size >= GROUP_BYTES or k == len(cut) - 1:
            starts = np.cumsum([0, *[len(t) for _, _, t in held]])
            yield (np.frombuffer(b"".join(t for _, _, t in held), np.uint8), np.array([i for i, _, _ in held], np.int64),
                   starts, np.array([at for _, at, _ in held], np.int64))
            held, size = [], 0


def anchored(data: np.ndarray, docs: np.ndarray, starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The rows of a byte array: one for each run of strings with one anchor."""
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.zeros((0, 7), np.int64)
    hashes = Hashes(data)
    places = len(data) - GRAM + 1
    grams = hashes(slice(0, places), slice(GRAM, GRAM + places))
    # The least hash of a window brings its own place along in its low bits.
    least = (grams >> np.uint64(24) << np.uint64(24)) | np.arange(places, dtype=np.uint64)
    width, wanted = 1, LENGTH - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
    anchor = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(docs)), np.diff(starts))[:n]
    whole = np.arange(n) + LENGTH <= starts[1:][text]
    change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (whole[1:] != whole[:-1])) + 1
    low, end = np.concatenate([[0], change]), np.concatenate([change, [n]])
    low, end = low[whole[low]], end[whole[low]]
    at, text = anchor[low], text[low]
    around = hashes(low, end - 1 + LENGTH) ^ ((at - low) * 1009 + end - low).astype(np.uint64)
    shift = offsets[text] - starts[text]
    return np.column_stack([grams[at].view(np.int64), around.view(np.int64), docs[text, 0], low + shift, end - 1 + shift, np.zeros(len(low), np.int64), docs[text, 1]])


def by_string(rows: np.ndarray) -> np.ndarray:
    """Rows in order of their hashes, then of where they stand."""
    return rows[np.lexsort((rows[:, 3], rows[:, 6], rows[:, 2], rows[:, 1], rows[:, 0]))]


def once(rows: np.ndarray) -> np.ndarray:
    """Sorted rows without those of equal documents: the same strings at the
    same place are no repeats of each other."""
    place = rows[:, [0, 1, 2, 6, 3]]
    return rows[np.concatenate([[True], (place[1:] != place[:-1]).any(1)])] if len(rows) else rows


def settled(rows: np.ndarray) -> np.ndarray:
    """All rows that are not the first with their hashes are repeated."""
    rows = once(by_string(rows))
    rows[1:, 5] = np.where((rows[1:, :2] == rows[:-1, :2]).all(1), REPEATED, rows[1:, 5])
    return rows


def batch_of(rows: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(np.ascontiguousarray(c)) for c in rows.T]
    columns[5] = columns[5].cast(pa.int32())
    return pa.RecordBatch.from_arrays(columns, names=["a", "b", "doc", "low", "high", "state", "body"])


def rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([c.to_numpy().astype(np.int64) for c in batch.columns])


def joined_runs(rows: np.ndarray) -> np.ndarray:
    """Repeated rows of a document that follow each other, as one row."""
    rows = rows[np.lexsort((rows[:, 3], rows[:, 6], rows[:, 2]))]
    if not len(rows):
        return rows
    new = np.concatenate([[True], (rows[1:, [2, 6]] != rows[:-1, [2, 6]]).any(1) | (rows[1:, 3] > rows[:-1, 4] + 1)])
    out = rows[new]
    out[:, 4] = np.maximum.reduceat(rows[:, 4], np.flatnonzero(new))
    return out


def passed_on(parts: Iterator[np.ndarray], single: bool = False) -> Iterator[pa.RecordBatch]:
    """Rows after repeats among neighbours in the input are settled.  Unless
    they are ``single`` strings, rows beyond the first few with one ``a`` are
    to be looked at closely, as their like is bound to meet in the sort."""
    held, size = [], 0

    def flush() -> Iterator[pa.RecordBatch]:
        rows = settled(np.concatenate(held))
        new = rows[rows[:, 5] == NEW]
        if not single and len(new):
            place = np.arange(len(new))
            first = np.concatenate([[True], new[1:, 0] != new[:-1, 0]])
            new[place - np.maximum.accumulate(np.where(first, place, 0)) >= SURROUNDINGS, 5] = CLOSELY
        # In the order of the text, neighbours differ little and take less room.
        for some in (new[np.lexsort((new[:, 3], new[:, 6], new[:, 2]))], joined_runs(rows[rows[:, 5] == REPEATED])):
            for at in range(0, len(some), 1 << 16):
                yield batch_of(some[at : at + (1 << 16)])

    for rows in parts:
        held.append(rows)
        size += len(rows)
        if size >= SETTLED_TOGETHER:
            yield from flush()
            held, size = [], 0
    if size:
        yield from flush()


def sorted_out(rows: DataFrame, by: str) -> DataFrame:
    """Rows after the sort: repeated ones, and those to be looked at closely
    because their anchor also stands in other surroundings.  Tasks are dealt
    new rows by the hash ``by``, and settled ones by where they stand."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept from batch to batch: the first row with the last hashes, as its state is open until the next.
        last = np.zeros((0, 7), np.int64)
        for batch in batches:
            rows = rows_of(batch)
            known = rows[rows[:, 5] != NEW]
            rows = once(np.concatenate([last, rows[rows[:, 5] == NEW]]))
            if not len(rows):
                yield batch_of(known)
                continue
            first = np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(1)])
            again = rows[~first]
            again[:, 5] = REPEATED
            firsts = rows[first]
            same = firsts[1:, 0] == firsts[:-1, 0]
            shared = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            out = firsts[shared & (firsts[:, 5] == NEW)]
            out[:, 5] = CLOSELY
            last = firsts[-1:].copy()
            last[:, 5] = CLOSELY if shared[-1] or last[0, 5] == CLOSELY else NEW
            yield batch_of(np.concatenate([known, joined_runs(again), out]))

    place = F.col("doc").bitwiseXOR(F.col("body")).bitwiseXOR(F.shiftright("low", 20))
    return rows.repartition(F.when(F.col("state") == NEW, F.col(by)).otherwise(place)).sortWithinPartitions("a", "b", *DOCUMENT, "low").mapInArrow(scan, ROW)


def ragged(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``size`` places from each ``start`` on, after the number of their start."""
    which = np.repeat(np.arange(len(size)), size)
    return which, start[which] + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)


def in_blocks(hashes: Hashes, doc: int, body: int, a: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows of up to ``BLOCK`` strings each, cut at fixed distances from the
    anchor, so that equal strings are in like blocks; ``a`` is the hash of what
    all strings of such a block have in common."""
    which, at = ragged(high, low + LENGTH - GRAM + 1 - high)
    hit = hashes(at, at + GRAM).view(np.int64) == a[which]
    at = at[hit][np.unique(which[hit], return_index=True)[1]]
    nearest = (at - high) // BLOCK
    which, block = ragged(nearest, (at - low) // BLOCK - nearest + 1)
    last = at[which] - block * BLOCK
    start, end = np.maximum(low[which], last - BLOCK + 1), np.minimum(high[which], last)
    common, around = hashes(last, last - BLOCK + 1 + LENGTH), hashes(start, end + LENGTH)
    return np.column_stack([common.view(np.int64), around.view(np.int64), np.full(len(start), doc), start, end, np.zeros(len(start), np.int64), np.full(len(start), body)])


def one_by_one(hashes: Hashes, doc: int, body: int, a: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A row for each string."""
    which, start = ragged(low, high - low + 1)
    return np.column_stack([a[which], hashes(start, start + LENGTH).view(np.int64), np.full(len(start), doc), start, start, np.zeros(len(start), np.int64), np.full(len(start), body)])


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Runs (doc, body, low, high) of places where a string starts that also
    starts earlier.  ``docs`` has ``doc``, ``body`` and ``text``."""

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from passed_on(anchored(*p) for ids, texts in text_groups(batches, GROUP_BYTES) for p in pieces([(i["doc"], i["body"]) for i in ids], texts))

    def closer(rows: DataFrame, cut: Callable[..., np.ndarray]) -> DataFrame:
        """The rows into which ``cut`` divides those that are still open."""
        single = cut is one_by_one
        runs = rows.filter(F.col("state") == CLOSELY).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("a", "low", "high")).alias("runs"))

        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from passed_on((
                cut(Hashes(np.frombuffer(text.as_buffer(), np.uint8)), doc, body, *(np.asarray(c) for c in runs.values.flatten()))
                for batch in batches for doc, body, text, runs in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:])
            ), single)

        return docs.join(runs, DOCUMENT).mapInArrow(strings, ROW)

    by_anchor = settle(sorted_out(docs.select(F.struct(*DOCUMENT), "text").mapInArrow(anchors, ROW), "a"))
    by_block = settle(sorted_out(closer(by_anchor, in_blocks), "a"))
    single = sorted_out(closer(by_block, one_by_one), "b")
    return by_anchor.union(by_block).union(single).filter(F.col("state") == REPEATED).select(*DOCUMENT, "low", "high")


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes), ``spans`` (their starts and ends) and ``kept``, the other
    bytes."""
    smallest = F.lit(-(1 << 63)).cast("long")
    # Both joins with the texts read the same columns, so that they share one exchange.
    whole = F.coalesce(docs[text], F.lit(""))
    rows = docs.select(F.coalesce(docs[doc_id].cast("long"), smallest).alias("doc"), F.xxhash64(whole).alias("body"), whole.alias("text"))
    runs = repeated_strings(rows).groupBy(*DOCUMENT).agg(F.collect_list(F.struct("low", "high")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                part = batch.slice(at, 256)
                for doc, again, text, runs in zip(*(c.to_pylist() for c in part.columns[:2]), *part.columns[2:]):
                    data, spans = text.as_buffer().to_pybytes(), []
                    if again and len(data) >= LENGTH:
                        spans = [(0, len(data))]
                    elif runs.is_valid:
                        low, high = (np.asarray(c) for c in runs.values.flatten())
                        order = np.argsort(low, kind="stable")
                        low, end = low[order], np.maximum.accumulate(high[order] + LENGTH)
                        new = np.concatenate([[True], low[1:] > end[:-1]])
                        spans = list(zip(low[new].tolist(), end[np.concatenate([new[1:], [True]])].tolist()))
                    edges = [0, *[x for span in spans for x in span], len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    out.append((doc, len(data), len(data) - len(kept), len(spans), spans, kept))
                yield pa.RecordBatch.from_arrays([
                    pa.array([r[k] for r in out], kind) for k, kind in enumerate(
                        (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int64())), pa.binary()))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "spans", "kept"])

    # The join has dealt and sorted the rows as the count needs them.
    again = F.row_number().over(Window.partitionBy(*DOCUMENT).orderBy(*DOCUMENT)) > 1
    return rows.join(runs, DOCUMENT, "left").select(F.nullif("doc", smallest).alias("doc_id"), again.alias("again"), "text", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, spans array<array<long>>, kept binary")
