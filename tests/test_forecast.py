"""Forecast models: planted coefficients, an independent solve, edge series, folds and laws.

All series here are made up for the tests.
"""

from __future__ import annotations

import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridcast.config import WEATHER_COLUMNS
from gridcast.operators import forecast

SCHEMA = (
    "subba string, date timestamp_ntz, electricity_value_gwh double, min_temperature double, "
    "max_temperature double, avg_temperature double, precipitation_sum double, snowfall_sum double, "
    "windspeed_10m_max double"
)
START = datetime.date(2022, 1, 1)


def _series(name, days, target, seed=0, snow=0.0, null_every=None):
    rng = random.Random(seed)
    rows = []
    for i in range(days):
        d = START + datetime.timedelta(days=i)
        tmin = 5 + 10 * math.sin(2 * math.pi * i / 365.25) + rng.gauss(0, 2)
        tmax = tmin + 8 + rng.random() * 4
        avg = (tmin + tmax) / 2
        weekend = 1.0 if d.weekday() >= 5 else 0.0
        y = target(avg, weekend, rng)
        w = [tmin, tmax, avg, rng.random() * 5, snow, 10 + rng.random() * 10]
        if null_every and i % null_every == 0:
            w = [None] * 6
        rows.append((name, datetime.datetime.combine(d, datetime.time()), y, *w))
    return rows


def _grid(spark, name, days=7, weather=True):
    first = START + datetime.timedelta(days=1200)
    rows = []
    for i in range(days):
        d = first + datetime.timedelta(days=i)
        w = (3.0, 12.0, 7.5, 1.0, 0.0, 12.0) if weather else (None,) * 6
        rows.append((name, d, *w))
    return spark.createDataFrame(rows, "subba string, period date, " + ", ".join(f"{c} double" for c in WEATHER_COLUMNS))


def test_planted_effects_are_recovered_and_intervals_cover(spark):
    rows = []
    for s in range(6):
        rows += _series(f"S{s}", 1100, lambda t, we, rng: 100 + 2 * t + 10 * we + rng.gauss(0, 1), seed=s)
    training = spark.createDataFrame(rows, SCHEMA)
    metrics = forecast.evaluate(training, ["subba"]).collect()
    assert len(metrics) == 6
    for m in metrics:
        assert m.folds == 3 and m.n_points == 21
        assert m.rmse < 1.6
    coverage = sum(m.coverage * m.n_points for m in metrics) / sum(m.n_points for m in metrics)
    assert coverage > 0.85


def test_fit_agrees_with_an_independent_numpy_solve(spark):
    rows = _series("A", 400, lambda t, we, rng: 50 + 1.5 * t - 4 * we + rng.gauss(0, 2), seed=3)
    training = spark.createDataFrame(rows, SCHEMA)
    model = forecast.fit(training, ["subba"]).where("status = 'trained'").first()
    feats = (
        training.withColumn("day", F.col("date").cast("date"))
        .select(forecast.feature_vector(F.col("day"), [F.col(c) for c in WEATHER_COLUMNS]).alias("x"),
                "electricity_value_gwh")
        .collect()
    )
    x = np.array([r.x for r in feats])
    y = np.array([r.electricity_value_gwh for r in feats])
    mu, sd = x.mean(axis=0), x.std(axis=0)
    live = sd > 1e-9 * np.maximum(1.0, np.abs(mu))
    z = (x[:, live] - mu[live]) / sd[live]
    beta_z = np.linalg.solve(z.T @ z + forecast.RIDGE_PENALTY * np.eye(live.sum()), z.T @ (y - y.mean()))
    beta = np.zeros(x.shape[1])
    beta[live] = beta_z / sd[live]
    assert np.allclose(np.array(model.coef), beta, rtol=1e-6, atol=1e-8)
    assert math.isclose(model.intercept, y.mean() - beta @ mu, rel_tol=1e-8)


def test_constant_history_forecasts_the_constant(spark):
    training = spark.createDataFrame(_series("C", 200, lambda t, we, rng: 50.0), SCHEMA)
    models = forecast.fit(training, ["subba"])
    out = forecast.predict(models, _grid(spark, "C"), ["subba"]).collect()
    assert len(out) == 7
    for r in out:
        assert math.isclose(r.forecast, 50.0, abs_tol=1e-6)
        assert r.lower_bound <= r.forecast <= r.upper_bound


def test_skipped_series_do_not_affect_others_and_null_weather_still_predicts(spark):
    good = _series("G", 300, lambda t, we, rng: 20 + t + rng.gauss(0, 1), seed=1, null_every=10)
    few = _series("F", 3, lambda t, we, rng: 1.0)
    empty = [(r[0].replace("G", "E"), r[1], None, *r[3:]) for r in good[:30]]
    alone = forecast.fit(spark.createDataFrame(good, SCHEMA), ["subba"]).where("subba = 'G'").first()
    models = forecast.fit(spark.createDataFrame(good + few + empty, SCHEMA), ["subba"])
    status = {r.subba: (r.status, r.rows, r.reason) for r in models.collect()}
    assert status["F"] == ("skipped", 3, "too few rows")
    assert status["E"] == ("skipped", 0, "too few rows")
    together = models.where("subba = 'G'").first()
    assert np.allclose(together.coef, alone.coef) and math.isclose(together.intercept, alone.intercept)
    grid = _grid(spark, "G", weather=False).unionByName(_grid(spark, "F")).unionByName(_grid(spark, "X"))
    out = forecast.predict(models, grid, ["subba"]).collect()
    assert {r.subba for r in out} == {"G"}
    assert all(math.isfinite(r.forecast) and r.lower_bound <= r.forecast <= r.upper_bound for r in out)


def test_zero_variance_feature_and_partitioning_do_not_matter(spark):
    rows = _series("Z", 300, lambda t, we, rng: 10 + 0.5 * t + rng.gauss(0, 1), seed=5, snow=0.0)
    one = forecast.fit(spark.createDataFrame(rows, SCHEMA).coalesce(1), ["subba"]).first()
    many = forecast.fit(spark.createDataFrame(rows, SCHEMA).repartition(7), ["subba"]).first()
    snow = forecast.FEATURE_NAMES.index("snowfall_sum")
    assert one.coef[snow] == 0.0
    assert np.allclose(one.coef, many.coef, rtol=1e-9, atol=1e-12)


def test_fold_models_ignore_rows_after_their_origin(spark):
    # With a model that saw the changed week, its own forecasts of that week would follow the change.
    rows = _series("R", 300, lambda t, we, rng: 30 + t + rng.gauss(0, 1), seed=9)
    changed = [r if i < 293 else (*r[:2], r[2] + 1000.0, *r[3:]) for i, r in enumerate(rows)]
    a = forecast.evaluate(spark.createDataFrame(rows, SCHEMA), ["subba"], folds=1).first()
    b = forecast.evaluate(spark.createDataFrame(changed, SCHEMA), ["subba"], folds=1).first()
    assert a.folds == b.folds == 1 and a.n_points == b.n_points == 7
    assert b.mae == pytest.approx(1000, abs=2 * a.mae + 1e-6)


@pytest.mark.parametrize("wobble", [0.0, 1.0])
def test_constant_training_weather_tells_nothing(spark, wobble):
    rows = [(*r[:2], 50.0 + wobble * (i % 3 - 1), *[v if v is None else 11.3 + k for k, v in enumerate(r[3:])]) for i, r in enumerate(_series("R", 60, lambda t, we, rng: 50, seed=1))]
    rows = [(None if i % 2 else "R", *r[1:]) for i, r in enumerate(rows)]
    table = spark.createDataFrame(rows, SCHEMA)
    models = forecast.fit(table, ["subba"])
    grid = table.select("subba", F.date_add(F.col("date").cast("date"), 60).alias("period"), *[(F.lit(-20.0) + i).alias(c) for i, c in enumerate(WEATHER_COLUMNS)])
    found = forecast.predict(models, grid, ["subba"]).collect()
    assert len(found) == 60 and {r.subba for r in found} == {None, "R"}
    assert all(r.forecast == pytest.approx(50, abs=1e-6 + 5 * wobble) for r in found)


def test_baseline_matches_its_definition(spark):
    rows = _series("B", 100, lambda t, we, rng: 5 + 0.3 * t + 2 * we + rng.gauss(0, 0.5), seed=2)
    training = spark.createDataFrame(rows, SCHEMA)
    model = forecast.baseline_fit(training, ["subba"]).first()
    ys = np.array([r[2] for r in rows])
    wds = [((r[1].weekday() + 1) % 7) + 1 for r in rows]
    means = {w: ys[[i for i, x in enumerate(wds) if x == w]].mean() for w in set(wds)}
    res = np.array([y - means[w] for y, w in zip(ys, wds)])
    t = np.array([r[5] for r in rows])
    b, a = np.polyfit(t, res, 1)
    assert math.isclose(model.slope, b, rel_tol=1e-7) and math.isclose(model.intercept, a, rel_tol=1e-7)
    sigma = np.std(res - (a + b * t), ddof=1)
    assert math.isclose(model.sigma, sigma, rel_tol=1e-7)


def test_baseline_is_scored_on_the_same_folds(spark):
    rows = []
    for s in range(2):
        rows += _series(f"S{s}", 400, lambda t, we, rng: 100 + 2 * t + 10 * we + rng.gauss(0, 1), seed=10 + s)
    training = spark.createDataFrame(rows, SCHEMA)
    ridge = {r.subba: r for r in forecast.evaluate(training, ["subba"]).collect()}
    base = {r.subba: r for r in forecast.evaluate(training, ["subba"], model="baseline").collect()}
    assert set(ridge) == set(base) == {"S0", "S1"}
    for k in ridge:
        assert ridge[k].n_points == base[k].n_points == 21
        assert math.isfinite(base[k].mae) and 0.0 <= base[k].coverage <= 1.0
