"""Passages of evaluation items against a direct search for every phrase."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from gridcast.llm import decontamination
from gridcast.llm.fm_index import FmIndex


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, benchmark, window):
    words, hit, items = words_of(text), set(), set()
    for name, item in benchmark:
        own = words_of(item)
        length = min(window, len(own))
        phrases = {tuple(own[i : i + length]) for i in range(len(own) - length + 1)} if own else set()
        for i in range(len(words) - length + 1 if phrases else 0):
            if tuple(words[i : i + length]) in phrases:
                hit.update(range(i, i + length))
                items.add("" if name is None else str(name))
    return len(words), hit, sorted(items)


@pytest.mark.parametrize("block_words", [500_000, 60])
def test_spans_and_items_equal_a_direct_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "PHRASE_WORDS", block_words)
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 700)
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["the", "of", "Fox", "über", "a1", "it's", "x-y", "end."]) for _ in range(n))
    benchmark = [(i, draw(rng.choice([1, 5, 6, 9, 30]) if i else 5)) for i in range(2, 14)]
    benchmark += [(20, None), (21, ""), (22, "?!"), (None, "rare words without an id"), (5, "another text of item five"), (2, benchmark[0][1])]
    texts = [None, "", "...", "THE", "the the the", "Rare WORDS, without an id", "words " * 3000, "漢字 über\x0bfox"]
    filled = [text for _, text in benchmark if text]
    texts += [draw(rng.randrange(60)) + " " + rng.choice(filled).upper() + " " + draw(9) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "f", [i]) for i, t in enumerate(texts)] * 2, "doc_id long, text string, found string, items array<int>").repartition(3)
    table = spark.createDataFrame(benchmark, "item_id long, text string")
    rows = decontamination.find_passages(docs, table, docs.columns, window=6).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        n_words, hit, items = plain_search(row.doc.text, benchmark, 6)
        assert (row.doc.text, row.doc["items"]) == (texts[row.doc.doc_id], [row.doc.doc_id])
        assert row.found.n_words == n_words and row.found["items"] == items
        assert {i for s in row.found.spans for i in range(s.start, s.stop)} == hit
        assert all(a.stop < b.start for a, b in zip(row.found.spans, row.found.spans[1:]))


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    table = spark.createDataFrame([], "item_id long, text string")
    (row,) = decontamination.find_passages(docs, table, ["doc_id"]).collect()
    assert row.found.asDict() == {"n_words": 2, "spans": [], "items": []}
    assert decontamination.find_passages(docs.limit(0), table, ["doc_id"]).collect() == []


def test_index_finds_every_place():
    rng = np.random.default_rng(0)
    for symbols, size in [(1, 40), (2, 300), (5, 2000), (200, 5000)]:
        text = rng.integers(0, symbols + 1, size).astype(np.int32)
        text[size // 3 : size // 2] = 1
        text[-1] = 0
        index = FmIndex(text, symbols)
        for length in (1, 2, 5):
            phrases = np.unique(np.lib.stride_tricks.sliding_window_view(text, length)[:: 7], axis=0).astype(np.int64)
            phrases = phrases[(phrases > 0).all(axis=1)]
            found = set(zip(*(x.tolist() for x in index.search(phrases))))
            assert found == {(n, i) for n, p in enumerate(phrases) for i in range(size - length + 1) if np.array_equal(text[i : i + length], p)}
