"""Toxicity scores from a factorization machine over hashed terms.

Terms are the distinct words of a text and their first letters. Besides a weight, each term has a short
vector, and the product of two vectors is the weight of both terms standing in one text: an insult next
to the mention of a group counts for more than the two alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.labelled import labelled_sample
from gridcast.llm.words import words_of

#: Bytes of a word's beginnings that count as terms besides the word.
PREFIXES = (4, 5)
#: Words whose terms a task remembers at most.
REMEMBERED = 500_000


def _terms(word: bytes) -> list[int]:
    return [crc32(word), *(crc32(word[:n], n) for n in PREFIXES if len(word) > n)]


class _Known(dict):
    """Places of a word's terms in the model, worked out when a word is first met."""

    def __init__(self, places: dict[int, int]):
        self.places = places

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = tuple(self.places[t] for t in _terms(word) if t in self.places)
        return found


@dataclass
class FactorizationMachine:
    """Score of a set of terms: logistic of bias + weights + products of all pairs of vectors."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        if not hasattr(self, "_known"):
            self._known = _Known({int(t): i for i, t in enumerate(self.terms)})
        raw = np.full(len(texts), self.bias)
        for i, text in enumerate(texts):
            if present := sorted(set().union(*map(self._known.__getitem__, set(words_of(text))))):
                own = self.vectors[present]
                raw[i] += self.weights[present].sum() + (np.square(own.sum(axis=0)) - np.square(own).sum(axis=0)).sum() / 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    per_class: int = 6000,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 1024,
    factors: int = 8,
) -> FactorizationMachine:
    """Fit on whole texts of at most about ``per_class`` documents of each label, both labels weighing alike.

    The ``size`` terms that tell the labels apart best (chi-square) are kept. Without documents of
    both labels, every score is the share of label 1, or a half if there are none at all.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [np.unique(np.array([t for w in set(words_of(x.as_py())) for t in _terms(w)], np.uint32)).tobytes() for x in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.binary()), batch.column("label")], ["terms", "label"])

    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    rows = sample.mapInArrow(of_batches, "terms binary, label int").toArrow()
    label = rows.column("label").to_numpy().astype(np.float32)
    empty = np.empty(0, np.uint32)
    if len(label) == 0 or label.min() == label.max():
        return FactorizationMachine(empty, float(np.clip(30 * (2 * label.mean() - 1), -30, 30)) if len(label) else 0.0, np.empty(0), np.empty((0, factors)))
    sets = [np.frombuffer(x.as_py(), np.uint32) for x in rows.column("terms")]
    doc = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    distinct, term = np.unique(np.concatenate(sets), return_inverse=True)
    ones, both = np.bincount(term, label[doc], len(distinct)), np.bincount(term, minlength=len(distinct))
    share = np.stack([ones / label.sum(), (both - ones) / (len(label) - label.sum())])
    gain = np.where(both > 2, np.square(share[0] - share[1]) / (share.mean(axis=0) * (1 - share.mean(axis=0)) + 1e-9), 0)
    best = np.sort(np.argsort(-gain, kind="stable")[:size])
    place = np.full(len(distinct), -1)
    place[best] = np.arange(len(best))
    x = np.zeros((len(label), len(best)), np.float32)
    kept = place[term] >= 0
    x[doc[kept], place[term[kept]]] = 1
    bias, weights, vectors = _train(x, label, factors)
    return FactorizationMachine(distinct[best], bias, weights, vectors)


def _train(x: np.ndarray, label: np.ndarray, factors: int, steps: int = 1500, batch: int = 256, rate: float = 0.02, decay: float = 1e-4) -> tuple[float, np.ndarray, np.ndarray]:
    """Minimise the logistic loss with Adam; each step draws as many documents of either label."""
    rng = np.random.default_rng(0)
    theta = np.concatenate([np.zeros((1, 1 + factors)), np.c_[np.zeros(x.shape[1]), rng.normal(0, 0.01, (x.shape[1], factors))]]).astype(np.float32)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    groups = [np.flatnonzero(label == 0), np.flatnonzero(label == 1)]
    for step in range(1, steps + 1):
        rows = np.concatenate([rng.choice(g, min(batch // 2, len(g)), replace=False) for g in groups])
        own, vectors = x[rows], theta[1:, 1:]
        total = own @ vectors
        raw = theta[0, 0] + own @ theta[1:, 0] + (np.square(total) - own @ np.square(vectors)).sum(axis=1) / 2
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - label[rows])[:, None] / len(rows)
        grad = decay * theta
        grad[0, 0] = error.sum()
        grad[1:, :1] += own.T @ error
        grad[1:, 1:] += own.T @ (error * total) - (own.T @ error) * vectors
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * np.square(grad)
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(theta[0, 0]), theta[1:, 0].astype(float), theta[1:, 1:].astype(float)
