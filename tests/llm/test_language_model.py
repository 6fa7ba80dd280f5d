"""Document scores against a plain count of all n-grams, and the trie against a dictionary."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.llm import language_model
from gridcast.llm.ngram_trie import SUCCESSOR_BITS, SuccessorLevel, quantise, restore
from gridcast.session import checkpointed


def plain_scores(rows, order):
    texts = {key: [*(text or "").lower().split(), None] for key, _, text in rows}
    grams = Counter(tuple([None] * (n - 1) + words)[i : i + n] for key, trained, _ in rows if trained for words in [texts[key]] for n in range(1, order + 1) for i in range(len(words)))
    single = {g[0]: c for g, c in grams.items() if len(g) == 1}
    total, found = sum(single.values()), {}
    for key, words in texts.items():
        base = score = 0.0
        for i, word in enumerate(words):
            chance = (single.get(word, 0) + 1) / (total + len(single) + 1)
            base += math.log10(chance)
            for n in range(2, min(order, i + 2) + 1):
                context = tuple([None] * (n - 1) + words)[i : i + n - 1]
                m, before = language_model.SMOOTHING[n], grams.get(context, 0)
                chance = (grams.get((*context, word), 0) + m * chance) / (before + m)
            score += math.log10(chance)
        found[key] = (len(words), sum(w in single for w in words), total, base, score)
    return found


@pytest.mark.parametrize("order, shard_bytes, block_words", [(1, 10**9, 10**6), (2, 300, 50), (3, 300, 50), (5, 300, 50), (2, 10**9, 10**6)])
def test_scores_equal_plain_counts(spark, monkeypatch, order, shard_bytes, block_words):
    monkeypatch.setattr(language_model, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(language_model, "BLOCK_WORDS", block_words)
    rng = random.Random(order)
    texts = [" ".join(rng.choice(["The", "of", "fox", "é", "a,b", "x"] + [f"w{i}"]) for _ in range(rng.randrange(40))) for i in range(80)] + [None, "", " \t", "the of " * 500]
    rows = [(i, i % 7 != 2, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, 1) for i, _, t in rows], "doc_id long, text string, training int").repartition(3)
    found = language_model.score_documents(docs, F.col("doc_id") % 7 != 2, order=order).collect()
    expected = plain_scores(rows, order)
    assert len(found) == len(rows)
    for r in found:
        wanted = expected[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == wanted[:3] and r.training == (r.id % 7 != 2)
        assert r.base_score == pytest.approx(wanted[3], rel=1e-12) and r.score == pytest.approx(wanted[4], abs=2e-4 * r.n_tokens)  # counts are quantised


def test_contexts_of_four_words_count_unless_told_otherwise(spark):
    texts = ["a b c d e", "x b c d f"] * 20 + ["a b c d e", "a b c d f"]
    rows = [(i, i < 40, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, text) for i, _, text in rows], "doc_id long, text string")
    score = {r.id: r.score for r in language_model.score_documents(docs, F.col("doc_id") < 40).collect()}
    expected = plain_scores(rows, 5)
    assert score == {i: pytest.approx(expected[i][4], abs=1e-3) for i in score} and score[40] > score[41] + 0.01


def test_long_ngrams_are_asked_for_only_if_their_pairs_leave_them_open(spark, monkeypatch):
    asked = Counter()

    def counting(df, **options):
        stored = checkpointed(df, **options)
        if "part" in stored.columns:
            asked.update({r.part: r.n for r in stored.where("block >= 0").groupBy("part").agg(F.sum("size").alias("n")).collect()})
        return stored

    monkeypatch.setattr(language_model, "checkpointed", counting)
    rows = [(i, i < 20, " ".join(f"w{i}x{j}" for j in range(10))) for i in range(30)]
    rows += [(30, True, "a b c"), (31, True, "a b c"), (32, True, "k l m n"), (33, False, "k l m n")]
    docs = spark.createDataFrame([(i, text) for i, _, text in rows], "doc_id long, text string")
    found = {r.id: r.score for r in language_model.score_documents(docs, (F.col("doc_id") < 20) | F.col("doc_id").between(30, 32)).collect()}
    assert found == {i: pytest.approx(wanted[4], abs=1e-3) for i, wanted in plain_scores(rows, 5).items()}
    assert asked[2] > 300 and (asked[3], asked[4], asked[5]) == (7, 5, 3)  # of the texts that occur twice, with their ends


def test_shuffle_files_go_with_their_checkpoint(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {name for name in files.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    before, setting = shuffled(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    stored = checkpointed(spark.range(1000).repartition(3, "id"), drop_shuffles=True)
    ends = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < ends:
        time.sleep(0.1)
    assert not shuffled() - before and stored.count() == 1000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    found = language_model.score_documents(docs, F.col("doc_id") == 1).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in found] == [(3, 3, 6)] * 3 and len({r.score for r in found}) == 1
    (row,) = language_model.score_documents(docs.limit(1), F.lit(False)).collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert language_model.score_documents(docs.limit(0), F.lit(True)).collect() == []


def test_trie_finds_its_counts():
    rng = np.random.default_rng(3)
    keys = np.unique(rng.choice([0, 1, 5, (1 << 24) - 1, 77], 3000).astype(np.uint64) << np.uint64(SUCCESSOR_BITS) | rng.integers(0, 4000, 3000).astype(np.uint64))
    counts = rng.integers(1, 10**6, len(keys))
    kept = rng.random(len(keys)) < 0.7
    level = SuccessorLevel(keys[kept], counts[kept])
    found = restore(level.find(keys))
    assert (found[~kept] == 0).all() and found[kept] == pytest.approx(counts[kept], rel=2e-4)
    assert restore(quantise(np.array([0, 1, 2]))).tolist() == [0, 1, 2]
    assert SuccessorLevel(keys[:0], counts[:0]).find(keys[:3]).tolist() == [0, 0, 0]
