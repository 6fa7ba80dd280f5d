"""Document quality from gated attention over passages (multiple-instance learning).

Only documents are labelled, but a document can be spoilt by a few of its passages. Every passage is
encoded, attention weights say how much each one counts, and the weighted passage is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridcast.llm.labelled import labelled_sample

#: Score from which a document is kept.
THRESHOLD = 0.3
#: Bytes of a passage; a text's last passage may be shorter.
PASSAGE_BYTES = 512
#: Characters that are told apart, besides letters of both cases, digits, white space and all else in ASCII.
_SIGNS = b" \n.,!?|*#$%&-/:"
_KINDS = 4 + len(_SIGNS) + 2
_KIND = np.full(256, _KINDS - 2, np.uint8)
_KIND[128:] = _KINDS - 1
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[9:14] = 0, 1, 2, 3
_KIND[np.frombuffer(_SIGNS, np.uint8)] = np.arange(4, 4 + len(_SIGNS))
FEATURES = _KINDS * _KINDS + 3
#: Texts are encoded in pieces of so many bytes, so that a long one takes no more memory.
_PIECE = 1 << 20


def passages(text: bytes | None) -> np.ndarray:
    """One row per passage: how often kinds of characters follow each other, and how words repeat.

    The last three columns are the shares of words that equal the word before, that equal an earlier
    word of the passage, and the length of a word. An empty text has one passage of zeros.
    """
    if not text:
        return np.zeros((1, FEATURES), np.float32)
    return np.concatenate([_encoded(np.frombuffer(text[i : i + _PIECE], np.uint8)) for i in range(0, len(text), _PIECE)])


def _encoded(chars: np.ndarray) -> np.ndarray:
    n = -(-len(chars) // PASSAGE_BYTES)
    kind, passage = _KIND[chars].astype(np.int64), np.arange(len(chars)) // PASSAGE_BYTES
    pairs = np.bincount(passage[1:] * _KINDS**2 + kind[:-1] * _KINDS + kind[1:], minlength=n * _KINDS**2).reshape(n, -1)
    size = np.bincount(passage, minlength=n)[:, None]
    space = (kind == 3) | (kind == 4) | (kind == 5)
    begins = ~space & np.r_[True, space[:-1]]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.c_[pairs / size, np.zeros((n, 3))].astype(np.float32)
    stops = np.r_[np.flatnonzero(space & np.r_[False, ~space[:-1]]), len(chars)][: len(starts)]
    lengths, owner = stops - starts, passage[starts]
    offsets = np.arange(len(chars)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    word = np.add.reduceat(np.where(space, 0, (chars | 32).astype(np.int64) * (offsets * 7919 % 65521 + 1)), starts)
    again = np.r_[False, word[1:] == word[:-1]]
    key = np.sort(owner << 40 | word & (1 << 40) - 1)
    known = np.r_[False, key[1:] == key[:-1]]
    words = np.maximum(np.bincount(owner, minlength=n), 1)
    extra = [np.bincount(owner, again, n) / words, np.bincount(key >> 40, known, n) / words, np.bincount(owner, np.minimum(lengths, 50), n) / words / 50]
    return np.c_[pairs / size, np.stack(extra, axis=1)].astype(np.float32)


class PassageAttention:
    """Passages are encoded by a layer of ``width`` units; a second, gated layer weighs them."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, width: int = 32, gates: int = 16):
        rng = np.random.default_rng(0)
        draw = lambda rows, columns: rng.normal(0, rows**-0.5, (rows, columns)).astype(np.float32)
        self.mean, self.spread = mean, spread
        self.weights = [draw(len(mean), width), np.zeros(width, np.float32), draw(width, gates), draw(width, gates), draw(gates, 1), np.zeros((width, 1), np.float32), np.zeros(1, np.float32)]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> tuple:
        """``x`` has the passages of several documents, one after the other; ``starts``: the first of each."""
        encode, shift, turn, gate, weigh, out, bias = self.weights
        x = np.clip((x - self.mean) / self.spread, -8, 8)
        encoded = np.tanh(x @ encode + shift)
        turned, gated = np.tanh(encoded @ turn), 1 / (1 + np.exp(-np.clip(encoded @ gate, -30, 30)))
        raw = np.clip((turned * gated) @ weigh, -30, 30)[:, 0]
        doc = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
        weight = np.exp(raw - np.maximum.reduceat(raw, starts)[doc])
        weight = (weight / np.add.reduceat(weight, starts)[doc])[:, None]
        document = np.add.reduceat(weight * encoded, starts)
        score = 1 / (1 + np.exp(-np.clip(document @ out + bias, -30, 30)))[:, 0]
        return x, encoded, turned, gated, doc, weight, document, score

    def gradient(self, x: np.ndarray, starts: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        x, encoded, turned, gated, doc, weight, document, score = self.forward(x, starts)
        _, _, turn, gate, weigh, out, _ = self.weights
        error = ((score - label) / len(label))[:, None]
        on_document = (error @ out.T)[doc]
        on_raw = weight * ((encoded - document[doc]) * on_document).sum(axis=1, keepdims=True)
        on_both = on_raw @ weigh.T
        on_turn, on_gate = on_both * gated * (1 - turned**2), on_both * turned * gated * (1 - gated)
        on_encoded = (weight * on_document + on_turn @ turn.T + on_gate @ gate.T) * (1 - encoded**2)
        return [x.T @ on_encoded, on_encoded.sum(axis=0), encoded.T @ on_turn, encoded.T @ on_gate, (turned * gated).T @ on_raw, document.T @ error, error.sum(axis=0)]

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        scores, held, size = [], [], 0
        for i, text in enumerate(texts):
            held.append(passages(text))
            size += len(held[-1])
            if size >= 4096 or i == len(texts) - 1:
                scores.append(self.forward(np.concatenate(held), np.cumsum([0, *map(len, held[:-1])]))[-1])
                held, size = [], 0
        return np.concatenate(scores) if scores else np.empty(0)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    per_class: int = 6000,
    id_col: str = "doc_id",
    text_col: str = "text",
    steps: int = 1000,
    batch: int = 64,
    rate: float = 0.003,
    decay: float = 1e-4,
) -> PassageAttention:
    """Fit on whole texts of at most about ``per_class`` documents of each label, both labels weighing alike.

    Without documents of both labels, every score is near 1 for label 1, near 0 for label 0, and a
    half if there are none at all.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [passages(text.as_py()).astype(np.float16).tobytes() for text in rows.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), rows.column("label")], ["passages", "label"])

    sample = labelled_sample(docs, labels, label_col, per_class, id_col, text_col)
    rows = sample.mapInArrow(of_batches, "passages binary, label int").toArrow()
    label = rows.column("label").to_numpy()
    bags = [np.frombuffer(x.as_py(), np.float16).reshape(-1, FEATURES) for x in rows.column("passages")]
    if len(label) == 0 or label.min() == label.max():
        model = PassageAttention(np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32))
        model.weights[-1] += 5 * (2 * label.mean() - 1) if len(label) else 0
        return model
    count = sum(map(len, bags))
    mean = sum(b.sum(axis=0, dtype=np.float64) for b in bags) / count
    spread = np.sqrt(sum(np.square(b, dtype=np.float32).sum(axis=0, dtype=np.float64) for b in bags) / count - mean**2 + 1e-12) + 1e-3
    model, rng = PassageAttention(mean.astype(np.float32), spread.astype(np.float32)), np.random.default_rng(0)
    means, squares = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    groups = [np.flatnonzero(label == 0), np.flatnonzero(label == 1)]
    for step in range(1, steps + 1):
        drawn = np.concatenate([rng.choice(g, min(batch // 2, len(g)), replace=False) for g in groups])
        own = [bags[i] for i in drawn]
        grads = model.gradient(np.concatenate(own).astype(np.float32), np.cumsum([0, *map(len, own[:-1])]), label[drawn])
        for w, g, m, s in zip(model.weights, grads, means, squares):
            g = g + decay * w
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model
