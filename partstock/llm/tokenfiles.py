"""Token-id shards with an index for keyed access.

Documents are written in ascending id order as shards of raw token ids, a few
megabytes each.  A shard row holds the ids of its documents end to end and an
index of them: a minimal perfect hash gives every document id its own slot,
and the slot keeps a fingerprint of the id and the document's place.  A lookup
hashes the id, checks the fingerprint and cuts the ids out, however many
documents a shard has.

The shards are a Parquet dataset, written by Spark's committer, so a lost
executor's tasks are simply run again.  NULL texts are empty and hold the end
id alone.  Rows that share a document id stand next to each other; the index
leads to the first.  A NULL document id comes first and can't be looked up.
"""

from __future__ import annotations

import os
import re
import sys
import types
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partstock.llm.common import shared_dir, text_groups, word_hashes

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
#: Token ids after which a shard is closed.
SHARD_IDS = 1 << 20
#: Distinct words whose ids a worker remembers.
REMEMBERED = 500_000
#: Bytes of text that are encoded together.
GROUP_BYTES = 1 << 21

SHARD = (
    "part int, shard int, first_id long, last_id long, n_ids long, ids binary, ends binary, doc_ids binary, nulls int, "
    "levels binary, level_sizes array<int>, prints binary, places binary"
)


class Encoder:
    """Token ids of texts.

    The tokenizer lower-cases, never joins words across ASCII white space, and
    cuts a full stop or comma off the word before it.  So texts are cut there
    first and each distinct word is encoded once and remembered, as long as
    it keeps turning up among the last ``REMEMBERED`` words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        if getattr(self.tokenizer.model, "end_of_word_suffix", None) != "</w>" or self.tokenizer.encode("A b", add_special_tokens=False).tokens != ["a</w>", "b</w>"]:
            raise ValueError(f"{path} is not a lower-casing tokenizer with word ends")
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self.word_ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    @staticmethod
    def of_worker(path: str) -> Encoder:
        """The worker process's encoder, which stays between its tasks."""
        kept = sys.modules.setdefault("_kept_token_encoders", types.ModuleType("_kept_token_encoders")).__dict__
        if path not in kept:
            kept[path] = Encoder(path)
        return kept[path]

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text with the end id, as bytes."""
        whole = b"\n".join(texts)
        # Special tokens, which begin like this, are the only ones with letter case.
        whole = whole if b"<|" in whole else whole.lower()
        starts, ends, hashes = word_hashes(np.frombuffer(whole, np.uint8), marks=b".,")
        _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        pieces = list(map(self.known.get, words))
        missing = [k for k, piece in enumerate(pieces) if piece is None]
        found = {words[k]: self.older.get(words[k]) for k in missing}
        found.update(self.encode_words([w for w, piece in found.items() if piece is None]))
        for k in missing:
            pieces[k] = found[words[k]]
        if len(self.known) + len(found) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        self.known.update(found)
        # Lay the ids of all words end to end, then cut them at the texts.
        sizes = np.array([len(p) for p in pieces], np.int64) // self.dtype.itemsize
        flat, size = np.frombuffer(b"".join(pieces), self.dtype), sizes[which]
        until = np.cumsum(size)
        ids = flat[np.repeat((np.cumsum(sizes) - sizes)[which] - (until - size), size) + np.arange(size.sum())]
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        cuts = np.concatenate([[0], until])[np.searchsorted(starts, text_ends)]
        end = np.array([END_ID], self.dtype).tobytes()
        return [ids[a:b].tobytes() + end for a, b in zip([0, *cuts.tolist()], cuts.tolist())]

    def long_text(self, text: bytes) -> bytes:
        """As for other texts, a few megabytes at a time, cut at white space."""
        parts, at = [], 0
        while len(text) - at > 2 * GROUP_BYTES and (cut := re.compile(rb"[\x20\x09-\x0D]").search(text, at + GROUP_BYTES)):
            parts.append(self([text[at : cut.start()]])[0][: -self.dtype.itemsize])
            at = cut.end()
        return b"".join([*parts, *self([text[at:]])])

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """The ids of each word.  Words that are all letters go through the
        tokenizer in one text, whose ids are cut at the word ends."""
        ids, decoded = {}, [w.decode() for w in words]
        letters, others = [w for w in decoded if w.isalpha()], [w for w in decoded if not w.isalpha()]
        if letters:
            run = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, self.dtype)
            ends = np.flatnonzero(self.word_ends[run]) + 1
            if len(ends) == len(letters):
                cut, at = run.tobytes(), [0, *(ends * self.dtype.itemsize).tolist()]
                ids.update((w.encode(), cut[a:b]) for w, a, b in zip(letters, at, at[1:]))
            else:
                others += letters
        if others:
            each = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
            ids.update((w.encode(), np.array(e.ids, self.dtype).tobytes()) for w, e in zip(others, each))
        return ids


def mixed(keys: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash of integer keys."""
    x = keys.astype(np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def build_hash(keys: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct keys, as one array of bits per level.

    Each level hashes the keys left over to twice as many places; a key alone
    in its place keeps it, the others go on to the next level.
    """
    levels = []
    while len(keys):
        at = mixed(keys, len(levels) + 1) % np.uint64(2 * len(keys))
        taken = np.bincount(at.astype(np.int64), minlength=2 * len(keys))
        levels.append(taken == 1)
        keys = keys[taken[at.astype(np.int64)] > 1]
    return levels


def slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's own number from 0 up, or -1 for keys that have none."""
    found, before = np.full(len(keys), -1, np.int64), 0
    for k, bits in enumerate(levels):
        at = (mixed(keys, k + 1) % np.uint64(len(bits))).astype(np.int64)
        here = (found < 0) & bits[at]
        found[here] = before + np.cumsum(bits)[at[here]] - 1
        before += int(bits.sum())
    return found


def closed_shard(part: int, shard: int, doc_ids: list[int | None], pieces: list[bytes], width: int) -> pa.RecordBatch:
    """The row of one shard."""
    ends, nulls = np.cumsum([len(p) // width for p in pieces], dtype=np.int64), sum(d is None for d in doc_ids)
    numbers = np.array([0 if d is None else d for d in doc_ids], np.int64)
    keys, first = np.unique(numbers[nulls:], return_index=True)
    levels = build_hash(keys)
    slot = slots(levels, keys)
    prints, places = np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.int32)
    prints[slot], places[slot] = mixed(keys, 0) >> np.uint64(32), first + nulls
    row = {
        "part": part, "shard": shard, "first_id": int(keys[0]) if len(keys) else None,
        "last_id": int(keys[-1]) if len(keys) else None, "n_ids": int(ends[-1]), "ids": b"".join(pieces),
        "ends": ends.tobytes(), "doc_ids": numbers.tobytes(), "nulls": nulls,
        "levels": np.packbits(np.concatenate([*levels, np.zeros(0, bool)])).tobytes(),
        "level_sizes": [len(x) for x in levels], "prints": prints.tobytes(), "places": places.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row], schema=SCHEMA)


def places_of(shard: dict, keys: np.ndarray) -> np.ndarray:
    """Each key's place among a shard's documents, or -1 if it isn't there."""
    sizes = shard["level_sizes"]
    if not sizes:
        return np.full(len(keys), -1)
    bits = np.unpackbits(np.frombuffer(shard["levels"], np.uint8), count=sum(sizes)).astype(bool)
    slot = slots(np.split(bits, np.cumsum(sizes)[:-1]), keys)
    right = (slot >= 0) & (np.frombuffer(shard["prints"], np.uint32)[slot] == mixed(keys, 0) >> np.uint64(32))
    return np.where(right, np.frombuffer(shard["places"], np.int32)[slot], -1)


def write_shards(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write them under ``path``, in ascending id order."""
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    # Rows that share an id, or have none, are spread by their texts.
    ordered = rows.repartitionByRange(parts, "doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, shard, size = Encoder.of_worker(tokenizer), TaskContext.get().partitionId(), 0, 0
        ids, pieces = [], []
        for numbers, texts in text_groups(batches, GROUP_BYTES):
            for number, piece in zip(numbers, encoder(texts) if len(texts) > 1 else [encoder.long_text(texts[0])]):
                ids.append(number)
                pieces.append(piece)
                size += len(piece) // encoder.dtype.itemsize
                if size >= SHARD_IDS:
                    yield closed_shard(part, shard, ids, pieces, encoder.dtype.itemsize)
                    ids, pieces, size, shard = [], [], 0, shard + 1
        if pieces:
            yield closed_shard(part, shard, ids, pieces, encoder.dtype.itemsize)

    ordered.mapInArrow(encode, SHARD).write.parquet(path)


SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first_id", pa.int64()), ("last_id", pa.int64()), ("n_ids", pa.int64()),
    ("ids", pa.binary()), ("ends", pa.binary()), ("doc_ids", pa.binary()), ("nulls", pa.int32()), ("levels", pa.binary()),
    ("level_sizes", pa.list_(pa.int32())), ("prints", pa.binary()), ("places", pa.binary()),
])


def shard_starts(shards: DataFrame) -> DataFrame:
    """``first``: the ids before each shard.  Shards are summed by part before
    parts are, so that no task sees all shards."""
    sizes = shards.select("part", "shard", "n_ids")
    before = lambda w: F.coalesce(F.sum("n_ids").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids")).select("part", before(Window.orderBy("part")).alias("of_part"))
    within = sizes.select("part", "shard", before(Window.partitionBy("part").orderBy("shard")).alias("in_part"))
    return within.join(parts, "part").select("part", "shard", (F.col("of_part") + F.col("in_part")).alias("first"))


def ids_of(shard: dict) -> np.ndarray:
    """A shard's token ids, of two or four bytes each."""
    return np.frombuffer(shard["ids"], f"<u{len(shard['ids']) // max(1, int(np.frombuffer(shard['ends'], np.int64)[-1])) or 2}")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files under ``path``: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens``, ``ids_crc32`` (of the ids
    as little-endian 32-bit integers) and ``indexed`` (the index leads to it,
    or to the first row with its id)."""
    shards = spark.read.schema(SHARD).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                shard = batch.slice(k, 1).to_pylist()[0]
                ids, ends = ids_of(shard), np.frombuffer(shard["ends"], np.int64)
                keys, nulls = np.frombuffer(shard["doc_ids"], np.int64), shard["nulls"]
                starts = np.concatenate([[0], ends[:-1]])
                first = np.searchsorted(keys[nulls:], keys[nulls:]) + nulls
                indexed = np.concatenate([np.zeros(nulls, bool), places_of(shard, keys[nulls:]) == first])
                crcs = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                same = lambda x: pa.array(np.full(len(keys), x, np.int32))
                yield pa.RecordBatch.from_arrays([
                    same(shard["part"]), same(shard["shard"]), pa.array(keys, mask=np.arange(len(keys)) < nulls),
                    pa.array(starts), pa.array(ends - starts), pa.array(crcs, pa.int64()), pa.array(indexed),
                ], names=["part", "shard", "doc_id", "start", "n_tokens", "ids_crc32", "indexed"])

    found = shards.select("part", "shard", "ids", "ends", "doc_ids", "nulls", "levels", "level_sizes", "prints", "places").mapInArrow(
        documents, "part int, shard int, doc_id long, start long, n_tokens long, ids_crc32 long, indexed boolean")
    return found.join(shard_starts(shards), ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "indexed")


def lookup(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The token ids of one document, or None if the files don't have it."""
    holding = spark.read.schema(SHARD).parquet(path).filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    for row in holding.orderBy("part", "shard").toLocalIterator():
        place = int(places_of(row.asDict(), np.array([doc_id]))[0])
        if place >= 0:
            ends = np.concatenate([[0], np.frombuffer(row.ends, np.int64)])
            return ids_of(row.asDict())[ends[place] : ends[place + 1]]
    return None


def token_files(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write ``docs`` as token-id shards into a new folder that all executors
    share, and read them back by document."""
    spark = docs.sparkSession
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_shards(docs, path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_documents(spark, path)
