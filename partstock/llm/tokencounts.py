"""Token counts of texts by a finite-state machine compiled from a tokenizer.

A byte-level BPE tokenizer first splits a text into words and then encodes each
word.  Reading a word byte by byte, the encoding of what was read so far always
ends in one certain token, and which one only depends on the tokens that ended
where this token can begin.  Those are the machine's state.  Each transition
is marked with how many tokens it adds to the count, or takes back when a
longer token replaces several.  The states are found as texts reach them and kept
by the worker; past ``REMEMBERED`` transitions it starts anew.

Texts are cut into chunks of equal length and all chunks are read side by side.
A chunk in which a word begins ends in the same state whatever came before, so
only its first bytes are read again.  Chunks inside a longer word map starting
states to final ones; these maps are composed by a prefix scan.

Counts equal those of the tokenizer's own library, with no tokens added at the
ends; special tokens that a text spells out count as one.  NULL and
empty texts have none.  Repeated and NULL ids are kept, each row for itself.
"""

from __future__ import annotations

import json
import re
import sys
import types
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from partstock.llm.common import text_groups

#: Bytes of a chunk, and of text that is read side by side.
CHUNK, GROUP_BYTES = 128, 1 << 20
REMEMBERED = 1 << 20
#: Kinds of characters.
UNSEEN, LETTER, NUMBER, OTHER, SPACE, BLANK, EDGE = range(7)
#: What the tokenizer file must say for words to be split as here.
SPLIT = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
MODEL = {"type": "BPE", "dropout": None, "continuing_subword_prefix": None, "end_of_word_suffix": None, "ignore_merges": False}


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable ones for themselves, the others for letters from 256 up."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class Machine:
    """The compiled tokenizer.  States are numbered; 0 is that before a word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            told = json.load(file)
        added = told.get("added_tokens") or []
        plain = not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        says = lambda part, wanted: all((part or {}).get(k) == v for k, v in wanted.items())
        if told.get("normalizer") or not plain or not says(told.get("pre_tokenizer"), SPLIT) or not says(told["model"], MODEL):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.tokens = set(told["model"]["vocab"])
        self.begun = {t[:k] for t in self.tokens for k in range(len(t))}
        self.special = re.compile("|".join(re.escape(t["content"]) for t in sorted(added, key=lambda t: -len(t["content"]))) or "(?!)")
        self.kinds = np.zeros(0x110000, np.uint8)
        self.forget()

    @staticmethod
    def of_worker(path: str) -> Machine:
        """The worker process's machine, which stays between its tasks."""
        kept = sys.modules.setdefault("_kept_token_machines", types.ModuleType("_kept_token_machines")).__dict__
        if path not in kept:
            kept[path] = Machine(path)
        return kept[path]

    def forget(self) -> None:
        start = (("", "", 0),)
        self.states, self.numbers, self.pairs = [start], {start: 0}, {}
        self.known, self.table = 0, np.zeros(1 << 18, np.uint64)

    def follows(self, before: str, token: str) -> bool:
        """Whether the encoding of both, end to end, is just these two tokens."""
        if (before, token) not in self.pairs:
            found = [t.value for t in self.tokenizer.model.tokenize(before + token)]
            self.pairs[before, token] = found == [t for t in (before, token) if t]
        return self.pairs[before, token]

    def compiled(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and the tokens that the transition adds.

        A state lists the places where a token may have begun: the bytes since,
        the token that ended there, and the count there relative to the latest.
        """
        grown = [(since + self.letters[byte], before, count) for since, before, count in self.states[state]]
        last, added = next((since, count + 1) for since, before, count in grown if since in self.tokens and self.follows(before, since))
        after = (*((since, before, count - added) for since, before, count in grown if since in self.begun), ("", last, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
        return self.numbers[after], added

    def places(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - len(self.table).bit_length())

    def learn(self, keys: np.ndarray) -> None:
        """Compile transitions and file them: key and next state in one number."""
        entries = []
        for key in keys.tolist():
            state, added = self.compiled(key >> 8, key & 255)
            entries.append((key + 1) << 32 | state << 8 | added + 128)
        self.known += len(entries)
        if self.known * 4 > len(self.table):
            entries += self.table[self.table > 0].tolist()
            self.table = np.zeros(1 << (8 * self.known).bit_length(), np.uint64)
        filed = np.array(entries, np.uint64)
        for place, entry in zip(self.places((filed >> np.uint64(32)) - np.uint64(1)).tolist(), entries):
            while self.table[place]:
                place = (place + 1) % len(self.table)
            self.table[place] = entry

    def step(self, states: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and added tokens of many states that read a byte each."""
        keys = states << np.uint64(8) | data
        at = self.places(keys)
        found = self.table[at]
        wrong = np.flatnonzero(found >> np.uint64(32) != keys + np.uint64(1))
        while len(wrong):
            unknown = wrong[found[wrong] == 0]
            if len(unknown):
                self.learn(np.unique(keys[unknown]))
                at[wrong] = self.places(keys[wrong])
            else:
                at[wrong] = (at[wrong] + np.uint64(1)) % np.uint64(len(self.table))
            found[wrong] = self.table[at[wrong]]
            wrong = wrong[found[wrong] >> np.uint64(32) != keys[wrong] + np.uint64(1)]
        return found >> np.uint64(8) & np.uint64(0xFFFFFF), (found & np.uint64(255)).astype(np.int16) - np.int16(128)

    def word_starts(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes of texts, end to end, and which of them begin a word."""
        whole = "".join(segments)
        data, chars = np.frombuffer(whole.encode(), np.uint8), np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        for c in np.unique(chars[self.kinds[chars] == UNSEEN]).tolist():
            alone = lambda lead: len(self.tokenizer.pre_tokenizer.pre_tokenize_str(lead + chr(c))) > 1
            self.kinds[c] = SPACE if c == 32 else next((k for k, lead in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if not alone(lead)), BLANK)
        first = np.cumsum([0, *map(len, segments)])[:-1]
        kind = self.kinds[chars]
        before, after = np.roll(kind, 1), np.roll(kind, -1)
        before[first], after[first - 1] = EDGE, EDGE
        blank = kind >= SPACE
        # A blank run gives its last character to what follows; a space joins it.
        starts = np.where(blank, (before < SPACE) | (before == EDGE) | (after < SPACE), (before != kind) & (before != SPACE))
        # English endings such as 's are words of their own where a word can begin.
        marks = np.flatnonzero((chars == 39) & (before != OTHER) & (before != SPACE))
        until = np.append(first, len(chars))[np.searchsorted(first, marks, "right")]
        for ending in ("s", "t", "re", "ve", "m", "ll", "d"):
            fits = marks + len(ending) < until
            for k, letter in enumerate(ending, 1):
                fits &= chars[np.minimum(marks + k, len(chars) - 1)] == ord(letter)
            ends = marks[fits] + len(ending) + 1
            for k in range(1, len(ending) + 1):
                starts[marks[fits] + k] = False
            starts[ends[ends < len(chars)]] |= ~blank[ends[ends < len(chars)]]
        begins = np.zeros(len(data), bool)
        begins[np.flatnonzero(data & 0xC0 != 0x80)[starts]] = True
        return data, begins

    def read(self, data: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Tokens that each byte adds to the count; the first byte begins a word."""
        n = -(-len(data) // CHUNK)
        lay = lambda x, fill: np.concatenate([x, np.full(n * CHUNK - len(x), fill, x.dtype)]).reshape(n, CHUNK).T.copy()
        rows, fresh, added = lay(data, 32).astype(np.uint64), lay(begins, True), np.zeros((CHUNK, n), np.int16)
        ends = np.zeros(n, np.uint64)
        for k in range(CHUNK):
            ends, added[k] = self.step(np.where(fresh[k], np.uint64(0), ends), rows[k])

        def continued(chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
            """Read on into chunks up to their first new word; the final states of those that have none."""
            left = np.arange(len(chunks))
            for k in range(CHUNK):
                going = ~fresh[k, chunks[left]]
                left, states = left[going], states[going]
                if not len(left):
                    break
                states, added[k, chunks[left]] = self.step(states, rows[k, chunks[left]])
            return states

        inside = np.flatnonzero(~fresh.any(0))
        if len(inside):
            ends[inside] = final_states(inside, ends, continued)
        joined = np.flatnonzero(~fresh[0])
        continued(joined, ends[joined - 1])
        return added.T.ravel()[: len(data)]

    def counts(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        if self.known > REMEMBERED:
            self.forget()
        counts, owners, segments, held = np.zeros(len(texts), np.int64), [], [], 0

        def flush() -> None:
            data, begins = self.word_starts(segments)
            total = np.concatenate([[0], np.cumsum(self.read(data, begins), dtype=np.int64)])
            ends = np.cumsum([len(s.encode()) for s in segments])
            np.add.at(counts, owners, np.diff(total[ends], prepend=0))

        for k, text in enumerate(texts):
            parts = self.special.split(text)
            counts[k] += len(parts) - 1
            for segment in (piece for part in parts for piece in pieces(part)):
                owners.append(k)
                segments.append(segment)
                held += len(segment)
                if held >= GROUP_BYTES:
                    flush()
                    owners, segments, held = [], [], 0
        if segments:
            flush()
        return counts


def pieces(text: str) -> Iterator[str]:
    """A long text cut where a blank follows a word, which never changes its words."""
    at = 0
    while len(text) - at > 2 * GROUP_BYTES and (cut := re.compile(r"(?<=[!-~])(?=[ \n])").search(text, at + GROUP_BYTES)):
        yield text[at : cut.start()]
        at = cut.start()
    if text[at:]:
        yield text[at:]


def final_states(inside: np.ndarray, ends: np.ndarray, continued) -> np.ndarray:
    """The final states of chunks ``inside`` words, given those of all others.

    Each chunk is read from every state that the chunk before may end in, which
    gives a map from that chunk's entries to its own; composing the maps from
    the left tells the entry that is true.
    """
    after_inside = np.concatenate([[False], np.diff(inside) == 1])
    starts = ends[inside - 1][:, None]
    finals = continued(inside, starts[:, 0])[:, None]
    while True:
        wanted = np.where(after_inside, np.roll(finals[:, -1], 1), starts[:, 0])
        new = np.flatnonzero((starts != wanted[:, None]).all(1))
        if not len(new):
            break
        column = finals[:, -1].copy()
        column[new] = continued(inside[new], wanted[new])
        starts = np.column_stack([starts, np.where((starts != wanted[:, None]).all(1), wanted, starts[:, -1])])
        finals = np.column_stack([finals, column])
    maps = np.zeros(starts.shape, np.int64)
    for entry in range(starts.shape[1]):
        maps[:, entry] = np.where(after_inside, (starts == np.roll(finals[:, entry], 1)[:, None]).argmax(1), 0)
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], 1)
        step *= 2
    return finals[np.arange(len(maps)), maps[:, 0]]


def token_counts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of each row.
    ``tokenizer`` is the path of a tokenizer file that all executors can read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine.of_worker(tokenizer)
        for ids, texts in text_groups(batches, GROUP_BYTES):
            counts = machine.counts([t.decode(errors="replace") for t in texts])
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(list(map(len, texts)), pa.int64()), pa.array(counts)], names=["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
