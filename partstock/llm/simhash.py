"""Near-duplicates by SimHash fingerprints, linked through a binary trie.

A fingerprint holds 64 bits, each the majority of that bit over the hashes of
the text's word shingles, so texts that share most shingles differ in few
bits.  Fingerprints within a bit budget are linked by joining their binary
trie with itself: pairs of nodes are walked down together, differing bits add
up, and a pair is dropped once they exceed the budget.

To spread the walk over a cluster the 64 bits are cut into one more block
than the budget.  Two linked fingerprints agree on at least one whole block,
so each fingerprint enters one trie per block, rotated to start with it, and
the tries are cut into subtrees below that block.  Copies share a fingerprint
and enter once.  Subtrees that are too large for one task are dealt into
chunks and walked chunk against chunk.

A text without words (NULL and blank texts too) has fingerprint zero and is
linked like any other.  Rows that share an id count as one document; a NULL
id takes part in links but never names a class that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partstock.llm.common import settle

SEED = 42
#: Shingles whose bits are counted at once.
BLOCK = 1 << 16
#: Fingerprints of a subtree that one task walks through.
SUBTREE = 1 << 15
#: Node pairs that one step of the walk handles.
FRONTIER = 1 << 19


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The fingerprint of a UTF-8 text as an unsigned integer."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, BLOCK):
        part = words[at : at + BLOCK + shingle - 1]
        runs = zip(*[part[k:] for k in range(shingle)]) if len(words) >= shingle else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(run), SEED) for run in runs])
        ones += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """Fingerprints as a long column with the same 64 bits."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in texts.cast(pa.large_binary()))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return of_batch(text)


def close_pairs(paths: np.ndarray, roots: np.ndarray, depth: int, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``paths`` whose values differ in 1 to ``budget`` bits.

    ``paths`` is sorted and without repeats; ``roots`` has the first and the
    end position of each subtree, whose values agree in their first ``depth``
    bits.  A node is a range of positions; a pair of nodes is a row of first,
    end, first, end and the bits in which they differ.
    """
    own = np.column_stack([roots, roots, np.zeros(len(roots), np.int64)])
    todo = [(depth, own[own[:, 1] - own[:, 0] > 1])]
    ones_before: dict[int, np.ndarray] = {}
    while todo:
        depth, pairs = todo.pop()
        if not len(pairs):
            continue
        if len(pairs) > FRONTIER:
            half = len(pairs) // 2
            todo += [(depth, pairs[:half]), (depth, pairs[half:])]
            continue
        if depth == 64:
            yield pairs[:, 0], pairs[:, 2]
            continue
        if depth not in ones_before:
            bits = (paths >> np.uint64(63 - depth)) & np.uint64(1)
            ones_before[depth] = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])
        ones = ones_before[depth]
        a, a_end, b, b_end, differ = pairs.T
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        children = np.concatenate([
            np.column_stack([a, a_mid, b, b_mid, differ]),
            np.column_stack([a_mid, a_end, b_mid, b_end, differ]),
            np.column_stack([a, a_mid, b_mid, b_end, differ + 1]),
            np.column_stack([a_mid, a_end, b, b_mid, differ + 1])[~same],
        ])
        size_a, size_b = children[:, 1] - children[:, 0], children[:, 3] - children[:, 2]
        lone = (children[:, 0] == children[:, 2]) & (size_a == 1)
        todo.append((depth + 1, children[(size_a > 0) & (size_b > 0) & (children[:, 4] <= budget) & ~lone]))


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of each pair; ``root`` leads to the least member."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def linked(marks: DataFrame, budget: int) -> DataFrame:
    """Links (a, b) that join all values of ``marks.mark`` within ``budget``
    bits into classes: each value found close to another, with the least one
    that its subtree joins it to."""
    bounds = [64 * k // (budget + 1) for k in range(budget + 2)]
    blocks = [(k, start, end - start) for k, (start, end) in enumerate(zip(bounds, bounds[1:]))]

    def turned(mark: Column, by: int) -> Column:
        return F.shiftleft(mark, by).bitwiseOR(F.shiftrightunsigned(mark, 64 - by)) if by else mark

    tries = marks.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("trie"), turned(F.col("mark"), start).alias("path"),
                 F.shiftrightunsigned(turned(F.col("mark"), start), 64 - width).alias("top"))
        for k, start, width in blocks])).alias("t")).select("t.*")
    large = tries.groupBy("trie", "top").count().filter(F.col("count") > SUBTREE).select(
        "trie", "top", F.ceil(F.col("count") / (SUBTREE // 2)).cast("int").alias("chunks"))
    chunks = F.coalesce(F.col("chunks"), F.lit(1))
    own = F.pmod(F.xxhash64("path"), chunks).cast("int")
    dealt = tries.join(large, ["trie", "top"], "left").select(
        "trie", "top", "path", own.alias("own"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("other"))
    dealt = dealt.select("trie", "top", F.least("own", "other").alias("c"), F.greatest("own", "other").alias("d"), "path")
    key = ["trie", "top", "c", "d"]
    # The sign bit is turned so that signed order is the order of the bits.
    by_bits = F.col("path").bitwiseXOR(F.lit(-(1 << 63)))
    together = dealt.repartition(*key).sortWithinPartitions(*key, by_bits)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for last, batch in _with_last(batches):
            part = np.column_stack([batch.column(c).to_numpy().astype(np.int64) for c in ("trie", "top", "c", "d", "path")])
            rows = part if rest is None else np.concatenate([rest, part])
            new = np.flatnonzero(np.any(rows[1:, :4] != rows[:-1, :4], axis=1)) + 1
            cuts = np.concatenate([[0], new, [len(rows)] if last else []]).astype(np.int64)
            rest = None if last else rows[cuts[-1]:]
            for trie, start, width in blocks:
                roots = np.column_stack([cuts[:-1], cuts[1:]])
                roots = roots[(rows[cuts[:-1], 0] == trie) & (roots[:, 1] - roots[:, 0] > 1)]
                if not len(roots):
                    continue
                paths = rows[:, 4].view(np.uint64) if rows[:, 4].flags.c_contiguous else np.ascontiguousarray(rows[:, 4]).view(np.uint64)
                root = np.arange(len(paths))
                for a, b in close_pairs(paths, roots, width, budget):
                    merge(root, a, b)
                found = np.flatnonzero(root != np.arange(len(root)))
                back = lambda p: ((p << np.uint64(64 - start)) | (p >> np.uint64(start)) if start else p).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(back(paths[found])), pa.array(back(paths[root[found]]))], names=["a", "b"])

    return together.mapInArrow(walk, "a long, b long")


def _with_last(items: Iterator) -> Iterator[tuple[bool, object]]:
    """Each item with whether it is the last."""
    held = []
    for x in items:
        if held:
            yield False, held.pop()
        held.append(x)
    for x in held:
        yield True, x


def classes(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): each linked value with the least
    value of its class, as (mark, least).

    Alternates two steps until nothing changes: every value's larger
    neighbours, then its smaller ones, are tied to the least value next to
    it.  The number of passes grows with the logarithm of a class's width.
    """
    links = settle(links.distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.filter("a <> b").distinct()
        least = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("x"))
        tied = settle(small.select("x.*").filter("a <> b").distinct())
        if tied.exceptAll(links).isEmpty() and links.exceptAll(tied).isEmpty():
            return tied.select(F.col("a").alias("mark"), F.col("b").alias("least"))
        links = tied


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, budget: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its ``fingerprint`` in hexadecimal and
    ``component_id``, the smallest id that links within ``budget`` bits lead to."""
    marked = settle(docs.select(docs[doc_id].alias("doc_id"), fingerprints(docs[text], shingle).alias("mark")))
    marks = marked.groupBy("mark").agg(F.min("doc_id").alias("first"))
    named = marks.join(classes(linked(marks, budget)), "mark", "left").withColumn("least", F.coalesce("least", "mark"))
    firsts = named.groupBy("least").agg(F.min("first").alias("component_id"))
    of_mark = named.join(firsts, "least").select("mark", "component_id")
    return marked.join(of_mark, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
