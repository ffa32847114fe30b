"""Documents that hold benchmark items, found by edit distance.

An item counts as held when some passage of a document can be turned into it
by inserting, deleting or changing at most a fifth of its words.

Edit distance is hard to search by, so words are walked at random: at every
step the walk writes down the word it stands on, and a random bit of that word
says whether it moves on.  Two passages that differ by a few edits walk in step
again soon after each edit, so their walks mostly agree place by place.  Each
repetition draws another walk and hashes a few of its places into one key.
Walks are short and start at every word, of items as of texts, so that a passage as
long as an item has many chances to share a key with it; one is enough.  The
passage around it, as long as the item and its edits, is then compared with the
whole item, word by word.

Items of fewer than ``LEAST_WORDS`` words must be held word for word, and are looked
for as they are; those of fewer than ``PHRASE``, which any text may hold by
chance, must be a line of their own.

Letter case is ignored.  NULL and empty texts hold nothing.
Repeated items and documents are judged each for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partstock.llm.common import text_groups, word_hashes

#: Random walks, their steps, and the places of each that make a key.
WALKS, STEPS, PLACES = 4, 6, 5
#: Different words that a key must hold, lest common words alone make one.
TOLD_APART = 3
#: Words from which on items may have edits, and may stand inside a line.
LEAST_WORDS, PHRASE = 8, 3
#: Bits of a hash by which most words and keys are ruled out at once.
MARKED = 22
#: Items looked for in one pass over the documents, and their bytes at most.
ITEMS, ITEM_BYTES = 20_000, 1 << 24
GROUP_BYTES = 1 << 21


def walk_keys(words: np.ndarray, starts: np.ndarray, walk: int, places: np.ndarray, last: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each start: the words that the walk stands on at ``places``,
    and on how many different ones it stands there.

    A walk that would go beyond its ``last`` word stays on it.
    """
    turned = words * np.uint64(2 * walk + 1)
    turned ^= turned >> np.uint64(32)
    at, key, before, kinds = starts.copy(), np.zeros(len(starts), np.uint64), np.full(len(starts), -1), np.zeros(len(starts), np.int8)
    for step in range(int(places[-1]) + 1):
        if step in places:
            key = (key ^ words[at]) * np.uint64(0x94D049BB133111EB)
            key ^= key >> np.uint64(31)
            kinds += at != before
            before = at.copy()
        at += ((turned[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
        np.minimum(at, last, out=at)
    return key, kinds


def marks(keys: np.ndarray) -> np.ndarray:
    """A table that tells keys that may be among these from those that aren't."""
    marked = np.zeros(1 << MARKED, bool)
    marked[keys >> np.uint64(64 - MARKED)] = True
    return marked


def run_keys(words: np.ndarray, width: int) -> np.ndarray:
    """The key of the run of ``width`` words at each place that has one."""
    n = max(0, len(words) - width + 1)
    key = np.zeros(n, np.uint64)
    for k in range(width):
        key = (key ^ words[k : k + n]) * np.uint64(0x94D049BB133111EB)
        key ^= key >> np.uint64(31)
    return key


def passage_distance(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least edits between ``item`` and any run of ``words``, and the end
    of that run."""
    costs, steps = np.zeros(len(words) + 1, np.int64), np.arange(len(words) + 1)
    for i, word in enumerate(item):
        kept = np.minimum(costs[:-1] + (words != word), costs[1:] + 1)
        costs = np.concatenate([[i + 1], kept])
        costs = np.minimum.accumulate(costs - steps) + steps  # words left out of the run's middle
    end = int(costs.argmin())
    return int(costs[end]), end


class Items:
    """Benchmark items filed by the keys of their walks, short ones by those of
    their runs.  ``within`` is the part of an item's words that may be edited."""

    def __init__(self, items: list[tuple[int, bytes]], within: float):
        hashed = [(i, word_hashes(np.frombuffer(t.lower(), np.uint8))[2]) for i, t in items]
        self.items = [(i, words) for i, words in hashed if len(words)]
        self.sizes = np.array([len(words) for _, words in self.items], np.int64)
        self.most = [min(int(within * n), n - 1) if n >= LEAST_WORDS else 0 for n in self.sizes.tolist()]
        self.walks, self.runs = [], []
        walked = np.flatnonzero(self.sizes >= LEAST_WORDS)
        self.starts = marks(np.concatenate([np.zeros(0, np.uint64), *(self.items[k][1] for k in walked)]))
        owner, offset = np.repeat(walked, self.sizes[walked]), np.concatenate([np.zeros(0, np.int64), *map(np.arange, self.sizes[walked])])
        for walk in range(WALKS if len(walked) else 0):
            # The first place is the word the walk starts from.
            places = np.concatenate([[0], np.sort(1 + np.random.default_rng(walk).permutation(STEPS - 1)[: PLACES - 1])])
            ends = np.cumsum(self.sizes[walked])
            keys, kinds = walk_keys(np.concatenate([self.items[k][1] for k in walked]), np.arange(ends[-1]), walk, places, np.repeat(ends, self.sizes[walked]) - 1)
            order = np.argsort(keys, kind="stable")
            order = order[kinds[order] >= TOLD_APART]
            self.walks.append((walk, places, marks(keys[order]), keys[order], owner[order], offset[order]))
        runs: dict[int, list[tuple[int, int, int]]] = {}
        for k in np.flatnonzero(self.sizes < LEAST_WORDS).tolist():
            words = self.items[k][1]
            runs.setdefault(len(words), []).append((int(run_keys(words, len(words))[0]), k, 0))
        for width, filed in runs.items():
            keys, owner, offset = zip(*sorted(filed))
            self.runs.append((width, np.array(keys, np.uint64), np.array(owner), np.array(offset)))

    def held_by(self, words: np.ndarray, ends: np.ndarray, lines: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item id, edits, first word) for all items that texts hold.
        ``ends`` has the end of each text in ``words``, ``lines`` the line of each word."""
        until, found = np.repeat(ends, np.diff(ends, prepend=0)), []
        starts = np.flatnonzero(self.starts[words >> np.uint64(64 - MARKED)])

        def looked_up() -> Iterator[tuple[np.ndarray, ...]]:
            for walk, places, marked, *filed in self.walks:
                keys, _ = walk_keys(words, starts, walk, places, until[starts] - 1)
                likely = marked[keys >> np.uint64(64 - MARKED)]
                yield starts[likely], keys[likely], *filed
            for width, *filed in self.runs:
                got = run_keys(words, width)
                whole = np.flatnonzero(np.arange(len(got)) + width <= until[: len(got)])
                yield whole, got[whole], *filed

        for places_, got, keys, owner, offset in looked_up() if len(words) else ():
            if not len(keys):
                continue
            low = np.searchsorted(keys, got)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == got)
            n = np.searchsorted(keys, got[hit], "right") - low[hit]
            which = np.repeat(low[hit] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            at = np.repeat(places_[hit], n)
            size, after = self.sizes[owner[which]], np.minimum(at + self.sizes[owner[which]], len(words) - 1)
            alone = ((at == 0) | (lines[at - 1] != lines[at])) & ((at + size == len(words)) | (lines[after] != lines[at]))
            kept = alone | (size >= PHRASE)
            found.append(np.column_stack([np.searchsorted(ends, at, "right"), owner[which], at - offset[which]])[kept])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        seen: dict[tuple[int, int], int] = {}
        for text, k, start in np.unique(np.concatenate(found), axis=0).tolist() if found else ():
            item_id, item = self.items[k]
            most = self.most[k]
            # A passage's windows agree on its start but for its edits; one look serves them all.
            if best.get((text, k), (1,))[0] == 0 or start <= seen.get((text, k), start - 1):
                continue
            seen[text, k] = start + most
            first = max(int(ends[text - 1]) if text else 0, start - most)
            passage = words[first : min(int(ends[text]), start + len(item) + 2 * most)]
            # Each word that the passage lacks takes an edit.
            if np.isin(item, passage, invert=True).sum() > most:
                continue
            edits, end = passage_distance(item, passage)
            if edits <= most:
                best[text, k] = min(best.get((text, k), (edits, start)), (edits, max(first, first + end - len(item))))
        for (text, k), (edits, start) in best.items():
            yield text, self.items[k][0], edits, start - (int(ends[text - 1]) if text else 0)

    def held_by_texts(self, texts: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """As ``held_by``, of UTF-8 texts."""
        data = np.frombuffer(b"\n".join(texts).lower(), np.uint8)
        starts, _, words = word_hashes(data)
        lines = np.searchsorted(np.flatnonzero(data == 10), starts)
        yield from self.held_by(words, np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), lines)


def held_items(docs: DataFrame, benchmark: DataFrame, within: float = 0.2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs (doc_id, item_id, edits, first_word) of documents and the benchmark
    items they hold.  ``benchmark`` has ``item_id`` and ``text``.

    The items are looked for in blocks of bounded size, one pass each.
    """
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    schema = "doc_id long, item_id long, edits int, first_word long"
    result = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(benchmark):

        def search(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            items = Items(block, within)
            for ids, texts in text_groups(batches, GROUP_BYTES):
                found = [(ids[t], i, edits, first) for t, i, edits, first in items.held_by_texts(texts)]
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.int64(), pa.int64(), pa.int32(), pa.int64()))],
                        names=["doc_id", "item_id", "edits", "first_word"])

        result = result.union(rows.mapInArrow(search, schema))
    return result


def without_items(docs: DataFrame, benchmark: DataFrame, within: float = 0.2, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item."""
    place = docs.columns.index(text)
    for block in item_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], block: list = block) -> Iterator[pa.RecordBatch]:
            items = Items(block, within)
            for batch in batches:
                kept = np.ones(batch.num_rows, bool)
                numbered = pa.RecordBatch.from_arrays([pa.array(np.arange(batch.num_rows)), batch.column(place)], names=["row", "text"])
                for rows, texts in text_groups(iter([numbered]), GROUP_BYTES):
                    for t, *_ in items.held_by_texts(texts):
                        kept[rows[t]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The benchmark's items in blocks that fit into any task."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").toLocalIterator():
        block.append((row[0], row[1].encode()))
        size += len(block[-1][1])
        if len(block) >= ITEMS or size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block
