"""Raked shares meet their targets; odd rows and tables keep a defined result."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import jobs, mixing, topics


def test_raking_meets_every_margin():
    weights = np.random.default_rng(1).integers(1, 50, (4, 3, 5)).astype(float)
    targets = [np.array(t) for t in ([0.1, 0.2, 0.3, 0.4], [0.6, 0.3, 0.1], [0.2] * 5)]
    mixed = weights * mixing.rake(weights, targets, most=1e3)
    for axis, target in enumerate(targets):
        assert mixed.sum(axis=tuple({0, 1, 2} - {axis})) / mixed.sum() == pytest.approx(target)
    weights[0] = 0
    mixed = weights * mixing.rake(weights, targets, most=1e3)
    assert mixed.sum(axis=(1, 2)) / mixed.sum() == pytest.approx([0, 2 / 9, 3 / 9, 4 / 9])
    rare = np.array([1.0, 999.0])
    assert rare * mixing.rake(rare, [np.array([0.5, 0.5])]) == pytest.approx([4, 500])
    assert mixing.rake(np.zeros((2, 2)), [np.ones(2) / 2] * 2).tolist() == [[1, 1], [1, 1]]


def test_drawn_documents_have_the_target_shares(spark):
    rng = random.Random(0)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice(["x", "y"]), rng.randrange(0, 9)) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, weight int")
    targets = {"source": {"a": 0.25, "b": 0.25}, "lang": {"x": 0.7, "y": 0.3}}
    found = mixing.with_probabilities(docs, {n: F.col(n) for n in targets}, targets, F.col("weight"))
    drawn = found.where(mixing.is_drawn(F.col("probability"), F.col("doc.doc_id"))).select("doc.*").collect()
    total = sum(r.weight for r in drawn)
    share = lambda test: sum(r.weight for r in drawn if test(r)) / total
    assert share(lambda r: r.source == "a") == pytest.approx(0.25, abs=0.02)
    assert share(lambda r: r.source in ("c", None)) == pytest.approx(0.5, abs=0.02)
    assert share(lambda r: r.lang == "x") == pytest.approx(0.7, abs=0.02)
    assert found.agg(F.max("probability"), F.count("*")).first()[:] == (1.0, 20_000)


@pytest.mark.parametrize("sent", [500_000, 0])
def test_every_source_has_a_target(spark, monkeypatch, sent):
    monkeypatch.setattr(mixing, "SENT_SOURCES", sent)
    sizes = {"s0": 3000, "s1": 1900, None: 400} | {f"t{i}": 100 for i in range(47)}
    rows = [(s, "x" if i % 4 else "y", 10) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "source string, lang string, weight int")
    sources = mixing.Sources(F.col("source"), power=0.9, cap=0.2)
    found = mixing.with_probabilities(docs, {"lang": F.col("lang")}, {"lang": {"x": 0.6, "y": 0.4}}, F.col("weight"), sources=sources)
    mixed = {(r.source, r.lang): r.size for r in found.groupBy("doc.source", "doc.lang").agg(F.sum("probability").alias("size")).collect()}
    total, of = sum(mixed.values()), lambda name: mixed[name, "x"] + mixed[name, "y"]
    raised = {s: n**0.9 for s, n in sizes.items() if s != "s0"}
    assert found.count() == len(rows) and of("s0") / total == pytest.approx(0.2, rel=0.01)
    assert all(of(s) / total == pytest.approx(0.8 * r / sum(raised.values()), rel=0.01) for s, r in raised.items())
    assert sum(n for (_, lang), n in mixed.items() if lang == "x") / total == pytest.approx(0.6, rel=0.01)


def test_topics_follow_word_use_within_a_language(spark):
    rng = random.Random(2)
    rows = [(f"{lang}{topic}", lang, " ".join(f"{lang}{topic}w{rng.randrange(40)}" for _ in range(60))) for lang in ("en", "fr", "xx") for topic in range(2) for _ in range(40)]
    docs = spark.createDataFrame(rows, "name string, lang string, text string")
    found = topics.with_topics(docs, topics.fit_topics(topics.count_words(docs, ["lang"]), ["en", "fr"], topics=2), ["name"]).select("doc.name", "topic", "n_words").distinct().collect()
    assert len(found) == 6 and len({(r.name[:2], r.topic) for r in found}) == 6 and {r.n_words for r in found} == {60}


def test_topics_come_from_all_documents_with_words(spark):
    rng = random.Random(3)
    text = lambda topic: " ".join(f"t{topic}w{rng.randrange(40)}" for _ in range(60))
    rows = [(None, "en", None)] * 9000 + [("copy", "en", "the same text")] * 3000
    rows += [(f"en{topic}", "en", text(topic)) for topic in range(3) for _ in range(40)] + [(f"fr{topic}", "fr", text(topic)) for topic in range(3)]
    docs = spark.createDataFrame(rows, "name string, lang string, text string")
    model = topics.fit_topics(topics.count_words(docs, ["lang"]), ["en", "fr"])
    found = topics.with_topics(docs.where("name is not null"), model, ["name"]).select("doc.name", "topic").distinct().collect()
    assert len(found) == 7 and len({(r.name[:2] == "fr", r.topic) for r in found}) == 7


def test_a_rare_language_has_topics_in_a_large_table(spark):
    rare = [(f"fr{i}", "fr", " ".join(f"fr{i}w{j}" for j in range(30))) for i in range(4)]
    docs = spark.createDataFrame([("en", "en", f"word{i % 50} and{i % 7}") for i in range(30_000)] + rare, "name string, lang string, text string")
    model = topics.fit_topics(topics.count_words(docs, ["lang"]), ["en", "fr"])
    found = topics.with_topics(docs.where("lang = 'fr'"), model, ["name"]).collect()
    assert {r.topic for r in found} == {0, 1, 2, 3}


def test_odd_rows(spark):
    rows = [(1, None, None, None), (1, None, None, None), (None, "", "en", "src0"), (3, "some words " * 50_000, "zz", "src1"), (4, "one", "en", "src0")]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, source string, probability double")
    found = jobs.mixture(docs).collect()
    assert len(found) == 5 and all(0 <= r.probability <= 1 and r.doc.probability == 0.5 for r in found)
    assert jobs.mixture(docs.limit(0)).collect() == []
