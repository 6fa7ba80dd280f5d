"""Ranked values against sorted lists, with one group that has most rows and one value that most rows have."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from gridcast.operators.selection import ranked_value


def test_ranked_values_match_sorted_lists(spark):
    rng = random.Random(2)
    rows = [("large", rng.choice([0.5, rng.random()])) for _ in range(4000)]
    rows += [(name, rng.random()) for name in "abc" for _ in range(rng.randrange(1, 60))] + [(None, 2.0), ("a", None), ("none", None)]
    wanted = lambda n: F.ceil(19 * (n + 1) / F.lit(20))
    found = {r.model: (r.n, r.score) for r in ranked_value(spark.createDataFrame(rows, "model string, score double"), "model", "score", wanted).collect()}
    expected = {}
    for model in {model for model, score in rows if score is not None}:
        scores = sorted(score for name, score in rows if name == model and score is not None)
        rank = -(-19 * (len(scores) + 1) // 20)
        expected[model] = (len(scores), scores[rank - 1] if rank <= len(scores) else None)
    assert found == expected
