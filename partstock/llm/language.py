"""Language identification with a small convolutional network over bytes.

Filters two, three and four bytes wide slide over a window of text; each
filter's strongest response anywhere in the window goes into a softmax over
the languages.  A text is read whole, in windows of fixed length, and gets the
language with the highest mean probability.  The network is trained in numpy
on a bounded sample of labelled texts, balanced over the languages.

Texts that are NULL or have no letter are ``und`` with score 0, and so is every
text if there is nothing to learn from.  Between equal scores the first
language in alphabetical order wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partstock.llm.common import text_groups

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
#: Texts learned from, over all languages, and windows of each.
SAMPLE, WINDOWS = 2000, 3
GROUP_BYTES = 1 << 20
#: Letters, and signs such as fractions that are not.
LETTER_LIKE = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER_LIKE.finditer(text))


def windows(text: bytes) -> np.ndarray:
    """A text as rows of ``WINDOW`` bytes, the last one filled up with spaces."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW), np.uint8).reshape(rows, WINDOW)


class Network:
    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.5, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def responses(self, x: np.ndarray) -> list[np.ndarray]:
        """Each filter width's responses (window, place, filter)."""
        return [sum(f[k][x[:, k : WINDOW - w + 1 + k]] for k in range(w)) for w, f in zip(WIDTHS, self.filters)]

    def softmax(self, strongest: np.ndarray) -> np.ndarray:
        z = np.maximum(strongest, 0) @ self.out[:-1] + self.out[-1]
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, epochs: int = 6, rate: float = 0.05, seed: int = 2) -> None:
        """Gradient descent with step sizes that shrink where much was learned."""
        rng, sums = np.random.default_rng(seed), [np.full_like(p, 1e-3) for p in (*self.filters, self.out)]
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
                found = self.responses(x[at])
                places = [r.argmax(1) for r in found]
                strongest = np.concatenate([r.max(1) for r in found], axis=1)
                error = self.softmax(strongest)
                error[np.arange(len(at)), y[at]] -= 1
                error /= len(at)
                back = (error @ self.out[:-1].T) * (strongest > 0)
                grads = [np.zeros_like(f) for f in self.filters]
                for n, (w, place) in enumerate(zip(WIDTHS, places)):
                    part = back[:, n * FILTERS : (n + 1) * FILTERS]
                    for k in range(w):
                        np.add.at(grads[n][k], (x[at[:, None], place + k], np.arange(FILTERS)[None]), part)
                grads.append(np.concatenate([np.maximum(strongest, 0).T @ error, error.sum(0, keepdims=True)]))
                for p, s, g in zip((*self.filters, self.out), sums, grads):
                    s += g * g
                    p -= rate * g / np.sqrt(s)

    def ready(self) -> None:
        """Sums up the tables of neighbouring bytes, for fewer look-ups."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        self.pairs = pair(two[0], two[1]), pair(three[0], three[1]), three[2], pair(four[0], four[1]), pair(four[2], four[3])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """As the softmax of all responses, a few windows at a time."""
        two, first3, last3, first4, last4 = self.pairs
        out = []
        for at in range(0, len(x), 64):
            part = x[at : at + 64]
            pair = part[:, :-1].astype(np.int32) * 256 + part[:, 1:]
            out.append(np.concatenate([
                two[pair].max(1), (first3[pair[:, :-1]] + last3[part[:, 2:]]).max(1),
                (first4[pair[:, :-2]] + last4[pair[:, 2:]]).max(1)], axis=1))
        return self.softmax(np.concatenate(out))


def learned(labelled: DataFrame, sample: int = SAMPLE) -> Network | None:
    """A network trained on ``labelled`` (doc_id, text, lang).

    About ``sample`` texts are drawn by a hash of their id, as many of each
    language as there are, and three windows of each.
    """
    known = labelled.filter("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().orderBy("lang").limit(sample).collect()}
    if not counts:
        return None
    part = F.lit(0.0)
    for lang, n in counts.items():
        part = F.when(F.col("lang") == lang, F.lit(min(1.0, sample / len(counts) / n))).otherwise(part)
    draw = lambda k: F.pmod(F.xxhash64("doc_id", F.lit(k)), F.lit(1 << 20))
    place = lambda k: F.floor(draw(k) / (1 << 20) * F.greatest(F.length("text") - WINDOW // 2, F.lit(1))).cast("int") + 1
    pieces = F.array(*[F.substring("text", place(k), F.lit(WINDOW)) for k in range(1, WINDOWS + 1)])
    rows = known.filter(draw(0) < part * (1 << 20)).select("lang", pieces.alias("pieces")).limit(2 * sample).collect()
    network = Network(list(counts))
    # Some windows are cut short, as short texts are.
    cut = lambda n, p: p[: 16 << n % 5] if n % 3 == 0 else p[:WINDOW]
    texts = sorted((r.lang, p) for r in rows for p in r.pieces if has_letter(p))
    if not texts:
        return None
    x = np.concatenate([windows(cut(n, p.encode()))[:1] for n, (_, p) in enumerate(texts)])
    network.train(x, np.array([network.languages.index(lang) for lang, _ in texts]))
    network.ready()
    return network


def identified(docs: DataFrame, network: Network | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_groups(batches, GROUP_BYTES):
            langs, scores = ["und"] * len(texts), np.zeros(len(texts))
            todo = [k for k, t in enumerate(texts) if network and has_letter(t.decode())]
            if todo:
                rows = [windows(texts[k]) for k in todo]
                ends = np.cumsum([len(r) for r in rows])
                # Windows weigh as much as the text in them.
                weight = np.full(ends[-1], float(WINDOW))
                weight[ends - 1] = [(len(texts[k]) - 1) % WINDOW + 1 for k in todo]
                each = np.concatenate([network.probabilities(r) for r in _merged(rows)]) * weight[:, None]
                means = np.add.reduceat(each, np.concatenate([[0], ends[:-1]])) / np.array([[len(texts[k])] for k in todo])
                for k, best, score in zip(todo, means.argmax(1), means.max(1)):
                    langs[k], scores[k] = network.languages[best], min(1.0, float(score))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(langs, pa.string()), pa.array(scores)], names=["doc_id", "lang_pred", "score"])

    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def _merged(rows: list[np.ndarray]) -> Iterator[np.ndarray]:
    """All windows, some thousands at a time."""
    whole = np.concatenate(rows)
    for at in range(0, len(whole), 4096):
        yield whole[at : at + 4096]
