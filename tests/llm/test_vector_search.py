"""Nearest vectors against whole-number products of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from gridcast.llm import vector_search


def plain(queries, vectors, k):
    fit = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(64 * x) for x in v]
    found = set()
    for q, a in queries:
        if q is None or not fit(a):
            continue
        scores = [(-sum(x * y for x, y in zip(whole(a), whole(b))), i) for i, b in vectors if i is not None and i != q and fit(b) and len(a) == len(b)]
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("block", [1 << 19, 40])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", block)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3 * block)
    monkeypatch.setattr(vector_search, "FAN_IN", 3)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 4) / 64]) for i in range(150)]
    rows += [(200, None), (220, [None, 1.0, 1.0, 1.0]), (240, [math.nan] * 4), (260, [math.inf, 0.0, 0.0, 0.0]), (None, [1.0] * 4), (280, [1.0, 2.0]), (300, []), (320, [-1e12, 1.0]), (340, [0.5, -0.01])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, row int")
    queries = table.where("vec_id % 20 = 0")
    found = [tuple(r) for r in vector_search.top_k(queries, table, k=7).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain([r for r in rows if r[0] is not None and r[0] % 20 == 0], rows, 7)
    assert vector_search.top_k(queries, table.limit(0), k=7).collect() == []
    assert vector_search.top_k(queries.limit(0), table, k=7).collect() == []


def test_repeated_rows_of_a_query_displace_no_neighbour(spark):
    rows = [(0, [9.0, 9.0])] * 30 + [(i, [i / 64, 1.0]) for i in range(1, 40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = [tuple(r) for r in vector_search.top_k(table.where("vec_id = 0"), table, k=7).collect()]
    assert len(found) == 7 and set(found) == plain(rows[:1], rows, 7)
