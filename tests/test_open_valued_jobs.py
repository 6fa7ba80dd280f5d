"""Jobs whose values are not fixed exactly: checked against brute force and their stated laws."""

from __future__ import annotations

import math
from collections import defaultdict

from gridcast.config import DEMAND_COLUMNS
from gridcast.plans import forecasting, reports, tables
from gridcast.plans.inputs import RunInputs


def test_quantile_estimates_fall_in_the_allowed_rank_window(spark, medium_dir):
    rows = RunInputs(spark, medium_dir, "2024-11-26").demand_records.where("value IS NOT NULL")
    values = defaultdict(list)
    for r in rows.select(*DEMAND_COLUMNS).distinct().collect():
        values[(r.subba, r.timezone)].append(r.value)
    got = {(r.subba, r.timezone): r for r in reports.approx_demand_quantiles(spark, medium_dir).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[key].n == n
        slack = max(1, math.floor(0.01 * n))
        for q, est in ((0.05, got[key].p05), (0.5, got[key].p50), (0.95, got[key].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (key, q, est)
            assert min(abs(r - target) for r in ranks) <= slack, (key, q, est)


def _check_laws(rows, key_cols):
    keys = set()
    for r in rows:
        assert all(math.isfinite(x) for x in (r.forecast, r.lower_bound, r.upper_bound))
        assert r.lower_bound <= r.forecast <= r.upper_bound
        k = tuple(getattr(r, c) for c in key_cols)
        assert k not in keys
        keys.add(k)
    return keys


def test_predictions_follow_their_laws(spark, medium_dir):
    preds = forecasting.forecast_predict(spark, medium_dir).collect()
    keys = _check_laws(preds, ["series", "ts"])
    models = {r.subba: r for r in forecasting.forecast_train(spark, medium_dir).collect()}
    trained = {s for s, m in models.items() if m.status == "trained"}
    grid = tables.future_build(spark, medium_dir).collect()
    want = {(g.subba, g.period) for g in grid if g.subba in trained}
    assert {(s, ts.date()) for s, ts in keys} == want
    for m in models.values():
        assert (m.status == "trained") == (m.rows >= 14)
        assert (m.params is None) == (m.status == "skipped")


def test_many_series_forecast_follows_its_laws(spark, medium_dir):
    rows = forecasting.forecast_all_operators(spark, medium_dir).collect()
    keys = _check_laws(rows, ["subba", "timezone", "ts"])
    days = {r.period for r in tables.weather_forecast_ingest(spark, medium_dir).collect()}
    series = {(s, z) for s, z, _ in keys}
    assert len(keys) == len(series) * len(days)


def test_evaluation_counts_points_and_scores(spark, medium_dir):
    for r in forecasting.forecast_evaluate(spark, medium_dir).collect():
        assert 0 <= r.folds <= 3
        if r.folds:
            assert r.n_points > 0 and r.rmse >= r.mae >= 0 and 0 <= r.coverage <= 1
            assert r.interval_score >= 0
