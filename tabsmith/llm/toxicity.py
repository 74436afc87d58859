"""Toxicity scores from subword-bag embeddings under a linear softmax."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabsmith.llm.common import in_tasks

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: A passage is so many words; a document is as toxic as its worst passage.
PASSAGE_WORDS = 8
#: Words whose values a task keeps at hand.
MOST_CACHED = 400_000
#: In the first half of the training a document is judged by its whole text.
WARM = 0.5
_WORDS = re.compile(r"[^\W_]+")


class Model(NamedTuple):
    """What the embeddings and the softmax come to for each subword, and the bias."""

    subword: np.ndarray
    bias: float


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words' 3- to 5-grams, edges marked, and the word that each belongs to.

    A misspelling shares most of its n-grams with the word that is meant.
    """
    points = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(points))
    buckets, owners, code = [], [], points
    for n in range(2, 6):
        code = code[:-1] * np.uint64(0x100000001B3) + points[n - 1 :]
        if n > 2:
            inside = left[: len(code)] >= n
            mixed = code[inside] * np.uint64(0x9E3779B97F4A7C15)
            buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            owners.append(word[: len(code)][inside])
    return np.concatenate(buckets), np.concatenate(owners)


def _words(text: str | None) -> list[str]:
    return _WORDS.findall((text or "").lower())


def _passage_starts(n_words: int) -> np.ndarray:
    """Passages overlap by half, so that no phrase is cut by all of them."""
    return np.arange(0, max(1, n_words - PASSAGE_WORDS // 2), PASSAGE_WORDS // 2)


def train(texts: list[str], toxic: np.ndarray, dimensions: int = 8, steps: int = 150, rate: float = 5.0, least_documents: int = 3, seed: int = 7) -> Model:
    """Fit the embeddings and the softmax together by normalised gradient descent with momentum.

    A passage's vector is the average of its words' vectors, and a word's that of its subwords'.
    The first half of the steps judges whole documents, which finds the words that matter; the rest
    judges a document by its most toxic passage, so a label on a long text teaches the passage that
    earned it. Subwords of fewer than ``least_documents`` texts stay at zero: they
    could only learn single documents by heart.
    """
    known: dict[str, int] = {}
    docs = [np.array([known.setdefault(w, len(known)) for w in _words(t)], np.int64) for t in texts]
    toxic = np.asarray(toxic, float)[[len(d) > 0 for d in docs]]
    docs = [d for d in docs if len(d)]
    prior = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4))
    bias = float(np.log(prior / (1 - prior)))
    if not docs or toxic.min() == toxic.max():
        return Model(np.zeros(BUCKETS), bias)
    flat, word_of = subwords(list(known))
    width = np.bincount(word_of, minlength=len(known))
    seen_in = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=len(known))
    common = np.bincount(flat, seen_in[word_of], BUCKETS) >= max(least_documents, len(docs) // 500)
    flat, word_of = flat[common[flat]], word_of[common[flat]]

    words = np.concatenate(docs)
    base = np.cumsum([0, *map(len, docs)])
    starts = [_passage_starts(len(d)) for d in docs]
    doc_of = np.repeat(np.arange(len(docs)), [len(s) for s in starts])
    lo = np.concatenate(starts) + base[doc_of]
    hi = np.minimum(lo + PASSAGE_WORDS, base[doc_of + 1])
    first = np.flatnonzero(np.concatenate(([True], doc_of[1:] != doc_of[:-1])))

    rng = np.random.default_rng(seed)
    table, out = rng.normal(0, 0.01, (dimensions, BUCKETS)) * common, rng.normal(0, 1, (2, dimensions))
    moved = [np.zeros_like(table), np.zeros_like(out), 0.0]
    for step in range(steps):
        whole = step < steps * WARM
        direction = out[1] - out[0]
        value = np.bincount(word_of, (direction @ table)[flat], len(width)) / width
        total = np.concatenate(([0.0], np.cumsum(value[words])))
        if whole:
            begin, end = base[:-1], base[1:]
        else:
            worst = np.lexsort(((total[lo] - total[hi]) / (hi - lo), doc_of))[first]
            begin, end = lo[worst], hi[worst]
        length = end - begin
        chance = 1 / (1 + np.exp(-np.clip((total[end] - total[begin]) / length + bias, -30, 30)))
        error = (chance - toxic) / len(docs)
        at = np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())
        weight = np.bincount(words[at], np.repeat(error / length, length), len(width)) / width
        pull = np.bincount(flat, weight[word_of], BUCKETS)
        to_out = table @ pull
        grads = [np.outer(direction, pull), np.stack([-to_out, to_out]), error.sum()]
        slower = 1 - step / steps
        scale = [slower * rate / (np.abs(grads[0]).max() + 1e-12), slower * 0.05 / (np.abs(to_out).max() + 1e-12), 1.0]
        moved = [0.8 * m + 0.2 * g * s for m, g, s in zip(moved, grads, scale)]
        table, out, bias = table - moved[0], out - moved[1], bias - float(moved[2])
    return Model((out[1] - out[0]) @ table, bias)


class _Scorer:
    def __init__(self, model: Model):
        self.model = model
        self.values: dict[str, float] = {}

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        if len(self.values) > MOST_CACHED:
            self.values.clear()
        docs = [_words(t) for t in texts]
        new = list({w for d in docs for w in d if w not in self.values})
        if new:
            flat, word_of = subwords(new)
            sums = np.bincount(word_of, self.model.subword[flat], len(new)) / np.bincount(word_of, minlength=len(new))
            self.values.update(zip(new, sums.tolist()))
        return np.array([self._score(d) for d in docs])

    def _score(self, words: list[str]) -> float:
        logit = self.model.bias
        if words:
            total = np.concatenate(([0.0], np.cumsum(np.fromiter(map(self.values.__getitem__, words), float, len(words)))))
            lo = _passage_starts(len(words))
            hi = np.minimum(lo + PASSAGE_WORDS, len(words))
            logit += float(((total[hi] - total[lo]) / (hi - lo)).max())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def learn_toxicity(docs: DataFrame, text_column: str = "text", label_column: str = "toxic", key: Column | None = None, most_documents: int = 6000) -> Model:
    """Fit on a bounded sample of about ``most_documents`` labelled rows, chosen by a hash of ``key``.

    Rows without text or label teach nothing. With one class alone, every score is its prior.
    """
    known = docs.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull())
    draw = F.pmod(F.xxhash64(key if key is not None else F.col(text_column)), F.lit(1 << 30))
    share = min(1.0, most_documents / max(1, known.count()))
    rows = known.where(draw < int(share * (1 << 30))).select(F.col(text_column).alias("t"), F.col(label_column).cast("int").alias("y"), draw.alias("d")).orderBy("d", "t").toArrow()
    return train(rows.column("t").to_pylist(), rows.column("y").to_numpy())


def score_toxicity(docs: DataFrame, model: Model, text_column: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) to every row, by its whole text.

    A null text, or one without words, gets the score that the bias alone gives. Columns of these
    names are replaced; all others are kept, as are repeated rows.
    """
    schema = docs.drop("score", "predicted").schema
    names = list(schema.names)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(model)
        for batch in batches:
            texts = batch.column(text_column)
            scores = np.concatenate([np.zeros(0), *(scorer(texts[i : i + 256].to_pylist()) for i in range(0, len(texts), 256))])
            more = [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *more], [*names, "score", "predicted"])

    out = docs.select(*[F.col(f"`{c}`") for c in names])
    return in_tasks(out, work, schema.add("score", "double").add("predicted", "integer"))
