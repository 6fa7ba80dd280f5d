"""Held-out accuracy, gradients and odd rows of the document classifiers. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from gridcast.llm import quality, toxicity
from gridcast.llm.labelled import labelled_sample, with_scores

PLAIN = [f"word{i}" for i in range(400)]


def toxic_rows(n, seed):
    """Made-up rule: toxic only if an insult stands in a text that names a group."""
    rng = random.Random(seed)
    for i in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(20, 200))] + ["grumbler"] * insult + ["neighbours"] * group
        rng.shuffle(words)
        yield i, " ".join(words), int(insult and group)


def test_pairs_of_terms_are_learned(spark):
    train, held = list(toxic_rows(1500, 1)), list(toxic_rows(300, 2))
    docs = spark.createDataFrame([(i, t) for i, t, _ in train], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train] + [(None, 1), (3, None), (99999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    score = model.score([t.encode() for _, t, _ in held])
    assert np.mean((score >= 0.5) == [y for _, _, y in held]) > 0.95


def quality_rows(n, seed):
    """Made-up rule: bad if some passages are shouted or repeat one word."""
    rng = random.Random(seed)
    for i in range(n):
        words = [rng.choice(PLAIN) for _ in range(rng.randrange(80, 600))]
        bad = rng.random() < 0.4
        if bad:
            at, junk = rng.randrange(len(words)), rng.choice([["BUY!!"] * 80, [rng.choice(PLAIN).upper() + "!!" for _ in range(80)]])
            words[at:at] = junk
        yield i, " ".join(words), int(not bad)


def test_spoilt_passages_are_found(spark):
    train, held = list(quality_rows(800, 1)), list(quality_rows(200, 2))
    docs = spark.createDataFrame([(i, t) for i, t, _ in train], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in train], "doc_id long, quality int")
    score = quality.fit(docs, labels).score([t.encode() for _, t, _ in held])
    assert np.mean((score >= quality.THRESHOLD) == [y for _, _, y in held]) > 0.95


def test_gradient_of_the_attention_model():
    rng = np.random.default_rng(1)
    model = quality.PassageAttention(np.zeros(5, np.float32), np.ones(5, np.float32), width=4, gates=3)
    model.weights = [rng.normal(0, 1, w.shape) for w in model.weights]
    x, starts, label = rng.normal(0, 1, (7, 5)), np.array([0, 3, 4]), np.array([1, 0, 1])

    def loss():
        score = model.forward(x, starts)[-1]
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for weight, gradient in zip(model.weights, model.gradient(x, starts, label)):
        for at in np.ndindex(weight.shape):
            weight[at] += 1e-5
            up = loss()
            weight[at] -= 2e-5
            down = loss()
            weight[at] += 1e-5
            assert gradient[at] == pytest.approx((up - down) / 2e-5, abs=1e-6)


def test_passages_count_repeated_words():
    rows = quality.passages(b"aa bb aa aa " + b"x" * 500 + b" aa")
    assert rows.shape == (2, quality.FEATURES)
    assert rows[0, -3:-1].tolist() == pytest.approx([1 / 5, 2 / 5])
    assert quality.passages(None).tolist() == quality.passages(b"").tolist() == [[0] * quality.FEATURES]
    long = quality.passages("é word. ".encode() * 300_000)
    assert len(long) == -(-len("é word. ".encode() * 300_000) // quality.PASSAGE_BYTES) and np.isfinite(long).all()
    assert np.isfinite(quality.passages(b" \n\t ")).all() and np.isfinite(quality.passages(b"  a")).all()


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_odd_rows_are_scored(spark, module, label):
    texts = [None, "", " ", "one", "long text " * 50_000, "one", "漢字 é"]
    docs = spark.createDataFrame([(i % 6, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    no_labels = spark.createDataFrame([], f"doc_id long, {label} int")
    one_label = spark.createDataFrame([(3, 1), (3, 1)], f"doc_id long, {label} int")
    both = spark.createDataFrame([(3, 1), (2, 0), (4, 0), (0, 1)], f"doc_id long, {label} int")
    for labels in (no_labels, one_label, both):
        rows = with_scores(docs, module.fit(docs, labels), docs.columns).collect()
        assert sorted(str(r.doc.text) for r in rows) == sorted(map(str, texts))
        assert all(0 <= r.score <= 1 and r.doc.score == 0.5 for r in rows)
        assert len({r.score for r in rows if not r.doc.text}) == 1
    assert all(r.score > 0.9 for r in with_scores(docs, module.fit(docs, one_label), ["doc_id"]).collect())
    assert with_scores(docs.limit(0), module.fit(docs, both), ["doc_id"]).collect() == []


def test_repeated_ids_and_long_texts_do_not_grow_the_sample(spark):
    rows = [(1, f"copy {i % 3}") for i in range(3000)] + [(2, "x" * 5000), (3, None), (4, "fine"), (5, "not labelled")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0), (4, 0)], "doc_id long, quality int")
    found = [(r.text and bytes(r.text), r.label) for r in labelled_sample(docs, labels, "quality", 10, most_bytes=1000).collect()]
    assert len(found) == 3 and (b"fine", 0) in found and (None, 0) in found
    assert [text[:5] for text, label in found if label == 1] == [b"copy "]


def test_passages_are_weighed_as_by_the_book():
    rng = np.random.default_rng(3)
    model = quality.PassageAttention(rng.normal(0, 1, 4), np.full(4, 2.0), width=3, gates=2)
    model.weights = [rng.normal(0, 1, w.shape) for w in model.weights]
    encode, shift, turn, gate, weigh, out, bias = model.weights
    documents = [rng.normal(0, 1, (n, 4)) for n in (1, 5, 2)]
    plain = []
    for passages in documents:
        hidden = [np.tanh((p - model.mean) / 2 @ encode + shift) for p in passages]
        weights = [np.exp(float((np.tanh(h @ turn) / (1 + np.exp(-(h @ gate)))) @ weigh[:, 0])) for h in hidden]
        document = sum(w * h for w, h in zip(weights, hidden)) / sum(weights)
        plain.append(1 / (1 + np.exp(-float(document @ out[:, 0] + bias[0]))))
    assert model.forward(np.concatenate(documents), np.array([0, 1, 6]))[-1].tolist() == pytest.approx(plain)


def test_toxicity_sums_all_pairs_of_terms():
    words = [b"alpha", b"beta", b"gamma", b"be"]
    terms = np.unique([t for w in words for t in toxicity._terms(w)]).astype(np.uint32)
    rng = np.random.default_rng(4)
    model = toxicity.FactorizationMachine(terms, 0.3, rng.normal(0, 0.3, len(terms)), rng.normal(0, 0.3, (len(terms), 3)))
    for text in (b"alpha beta beta unknown", b"gamma be", b""):
        own = [i for i, t in enumerate(terms) if t in {t for w in text.split() for t in toxicity._terms(w)}]
        raw = 0.3 + sum(model.weights[i] for i in own) + sum(model.vectors[i] @ model.vectors[j] for i in own for j in own if i < j)
        assert model.score([text])[0] == pytest.approx(1 / (1 + np.exp(-raw)))
