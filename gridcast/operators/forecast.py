"""Per-series daily demand models: fitting, prediction with intervals, and rolling-origin evaluation.

Two models share one shape (a model table with one row per series, then scoring by a join):

``ridge`` (the default) regresses demand on a trend, weekday indicators, two annual Fourier pairs,
the six weather measures and heating/cooling degrees around 18 degrees C, with standardized features,
an unpenalized intercept and a ridge penalty (Hoerl and Kennard, 1970). The penalty is needed: the
average temperature is exactly the midpoint of minimum and maximum, so plain least squares is
singular. A series is fitted from its sufficient statistics (counts, sums and the Gram matrix of its
features), which Spark aggregates with partial aggregation on every executor: no series, however
large, is ever gathered into one task. Only the small p-by-p solve per series runs in NumPy, in a
``mapInPandas`` over the table of statistics. Missing regressors are filled with the series' training
means, stored in the model; a feature that is constant in training gets a zero coefficient.

``baseline`` uses only native aggregates: weekday means plus a least-squares line of the remainder
on the average temperature, with normal bounds from the residual standard deviation.

Intervals are ``forecast +/- z * sigma`` with ``sigma`` the in-sample residual standard deviation,
so they ignore weather-forecast error. Accuracy is measured on rolling-origin folds of seven days
(Tashman, 2000) with MAE, RMSE, MAPE, sMAPE (Hyndman and Koehler, 2006), coverage and the interval
score (Gneiting and Raftery, 2007).
"""

from __future__ import annotations

import math
import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.config import INTERVAL_LEVEL, MIN_TRAINING_ROWS, WEATHER_COLUMNS
from gridcast.operators.keys import join_on_keys

# The per-batch solver runs in Python workers; shipping this module by value means executors need
# only NumPy and pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDGE_PENALTY = 1.0
DEGREE_DAY_BASE = 18.0
TREND_ORIGIN = "2020-01-01"
DAYS_PER_YEAR = 365.25

FEATURE_NAMES = [
    "trend_years",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "annual_sin_1",
    "annual_cos_1",
    "annual_sin_2",
    "annual_cos_2",
    *WEATHER_COLUMNS,
    "heating_degrees",
    "cooling_degrees",
]
N_FEATURES = len(FEATURE_NAMES)


def interval_z(level: float = INTERVAL_LEVEL) -> float:
    """Two-sided normal quantile of a prediction interval (about 1.959964 for 95%)."""
    return NormalDist().inv_cdf((1.0 + level) / 2.0)


def _as_day(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("date")


def feature_vector(day: Column, weather: list[Column], around: list[Column] | None = None) -> Column:
    """The 19 features of a day as ``array<double>``; ``weather`` must already be filled.

    With ``around``, weather features are measured from what that weather gives, so one that never
    changes is zero and not the rounding error of a mean.
    """
    dow = F.dayofweek(day)  # 1 = Sunday ... 7 = Saturday
    angle = F.lit(2.0 * math.pi) * F.dayofyear(day) / F.lit(DAYS_PER_YEAR)
    parts = [F.datediff(day, F.to_date(F.lit(TREND_ORIGIN))) / F.lit(DAYS_PER_YEAR)]
    parts += [(dow == F.lit(k)).cast("double") for k in range(2, 8)]
    parts += [F.sin(angle), F.cos(angle), F.sin(angle * 2), F.cos(angle * 2)]
    measured = _weather_features(weather)
    if around is not None:
        measured = [x - centre for x, centre in zip(measured, _weather_features(around))]
    parts += measured
    return F.array(*[p.cast("double") for p in parts])


def _weather_features(weather: list[Column]) -> list[Column]:
    """The six measures, and how far the average temperature is below and above the degree-day base."""
    below, above = F.lit(DEGREE_DAY_BASE) - weather[2], weather[2] - F.lit(DEGREE_DAY_BASE)
    return [*weather, F.greatest(below, F.lit(0.0)), F.greatest(above, F.lit(0.0))]


def _usual_weather(fill: str) -> list[Column]:
    return [F.coalesce(F.element_at(F.col(fill), i + 1), F.lit(0.0)) for i in range(len(WEATHER_COLUMNS))]


def _filled_weather(fill: str) -> list[Column]:
    return [
        F.coalesce(F.col(w), F.element_at(F.col(fill), i + 1), F.lit(0.0))
        for i, w in enumerate(WEATHER_COLUMNS)
    ]


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


# ---------------------------------------------------------------------------------------------
# Training statistics


def usable_rows(training: DataFrame, target: str = "electricity_value_gwh", date: str = "date") -> DataFrame:
    """Rows with a target, with ``day`` as DATE."""
    return training.where(F.col(target).isNotNull()).withColumn("day", _as_day(date))


def series_summary(
    training: DataFrame,
    keys: list[str],
    target: str = "electricity_value_gwh",
    date: str = "date",
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Per series (every series, even one without a usable row): usable rows, first and last usable
    day, status and reason, and the fill-in weather means of the usable rows."""
    usable = F.col(target).isNotNull()
    day = _as_day(date)
    agg = training.groupBy(*keys).agg(
        F.count(F.col(target)).alias("rows"),
        F.min(F.when(usable, day)).alias("first_day"),
        F.max(F.when(usable, day)).alias("last_day"),
        F.array(*[F.avg(F.when(usable, F.col(w))) for w in WEATHER_COLUMNS]).alias("fill"),
    )
    trained = F.col("rows") >= F.lit(min_rows)
    return agg.withColumns(
        {
            "status": F.when(trained, F.lit("trained")).otherwise(F.lit("skipped")),
            "reason": F.when(trained, F.lit(None).cast("string")).otherwise(F.lit("too few rows")),
        }
    )


def _gram(rows: DataFrame, keys: list[str], target: str) -> DataFrame:
    """Sufficient statistics of each series' least-squares problem (partial aggregation)."""
    x = F.col("_x")
    y = F.col(target)
    sums = [F.sum(x[i]) for i in range(N_FEATURES)]
    cross = [F.sum(x[i] * x[j]) for i in range(N_FEATURES) for j in range(i, N_FEATURES)]
    xy = [F.sum(x[i] * y) for i in range(N_FEATURES)]
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("double").alias("_n"),
        F.array(*sums).alias("_sx"),
        F.array(*cross).alias("_sxx"),
        F.array(*xy).alias("_sxy"),
        F.sum(y).alias("_sy"),
        F.sum(y * y).alias("_syy"),
    )


_TRIU = np.triu_indices(N_FEATURES)


def _centres(fills: pd.Series) -> np.ndarray:
    """What each series' weather features were measured from; 0 for all other features."""
    usual = np.nan_to_num(np.array([list(fill) for fill in fills], dtype=float))
    degrees = DEGREE_DAY_BASE - usual[:, 2:3]
    measured = np.hstack([usual, np.maximum(degrees, 0), np.maximum(-degrees, 0)])
    return np.hstack([np.zeros((len(fills), N_FEATURES - measured.shape[1])), measured])


def _solve(stats: pd.DataFrame, penalty: float) -> pd.DataFrame:
    """Ridge solutions for a batch of series, vectorized over the batch."""
    b = len(stats)
    p = N_FEATURES
    n = stats["_n"].to_numpy(dtype=float)
    sx = np.stack(stats["_sx"].to_numpy()).astype(float).reshape(b, p)
    sxy = np.stack(stats["_sxy"].to_numpy()).astype(float).reshape(b, p)
    tri = np.stack(stats["_sxx"].to_numpy()).astype(float).reshape(b, -1)
    sxx = np.zeros((b, p, p))
    sxx[:, _TRIU[0], _TRIU[1]] = tri
    sxx = sxx + np.transpose(np.triu(sxx, 1), (0, 2, 1))
    sy = stats["_sy"].to_numpy(dtype=float)
    syy = stats["_syy"].to_numpy(dtype=float)

    mu = sx / n[:, None]
    ybar = sy / n
    cov = sxx / n[:, None, None] - mu[:, :, None] * mu[:, None, :]
    var = np.clip(np.diagonal(cov, axis1=1, axis2=2), 0.0, None)
    std = np.sqrt(var)
    live = std > 1e-9 * np.maximum(1.0, np.abs(mu))
    scale = np.where(live, std, 1.0)
    mask = live[:, :, None] & live[:, None, :]
    zz = np.where(mask, cov * n[:, None, None] / (scale[:, :, None] * scale[:, None, :]), 0.0)
    zy = np.where(live, (sxy / n[:, None] - mu * ybar[:, None]) * n[:, None] / scale, 0.0)
    a = zz + penalty * np.eye(p)[None, :, :]
    bz = np.linalg.solve(a, zy[:, :, None])[:, :, 0]
    beta = np.where(live, bz / scale, 0.0)
    intercept = ybar - np.einsum("bp,bp->b", beta, mu)

    # Residual sum of squares from the same statistics: |y - c - X beta|^2.
    fitted_sq = (
        intercept**2 * n
        + 2.0 * intercept * np.einsum("bp,bp->b", beta, sx)
        + np.einsum("bp,bpq,bq->b", beta, sxx, beta)
    )
    cross = intercept * sy + np.einsum("bp,bp->b", beta, sxy)
    sse = np.clip(syy - 2.0 * cross + fitted_sq, 0.0, None)
    dof = np.maximum(n - live.sum(axis=1) - 1.0, 1.0)
    sigma = np.sqrt(sse / dof)

    out = stats.drop(columns=["_n", "_sx", "_sxx", "_sxy", "_sy", "_syy"]).copy()
    out["coef"] = list(beta)
    out["intercept"] = intercept - (beta * _centres(stats["fill"])).sum(axis=1)
    out["sigma"] = sigma
    return out


def fit(
    training: DataFrame,
    keys: list[str],
    target: str = "electricity_value_gwh",
    date: str = "date",
    penalty: float = RIDGE_PENALTY,
    min_rows: int = MIN_TRAINING_ROWS,
    on_error: str = "skip",
) -> DataFrame:
    """Fit the ridge model of every series (``keys``) on all its usable rows.

    Returns one row per series: keys, ``status`` ('trained' or 'skipped'), ``reason``, ``rows``,
    ``first_day``, ``last_day``, ``params`` (the model as JSON text) and, for scoring, ``coef``,
    ``intercept``, ``sigma`` and ``fill``. A skipped series has NULL parameters and never affects
    another series. With ``on_error='abort'`` a skipped series raises instead.
    """
    usable = usable_rows(training, target, date)
    summary = series_summary(training, keys, target, date, min_rows)
    if on_error == "abort":
        skipped = summary.where(F.col("status") == "skipped").count()
        if skipped:
            raise RuntimeError(f"{skipped} series cannot be trained")
    trained = summary.where(F.col("status") == "trained").select(*keys, "fill")
    rows = join_on_keys(usable, trained, keys)
    rows = rows.withColumn("_x", feature_vector(F.col("day"), _filled_weather("fill"), _usual_weather("fill")))
    stats = join_on_keys(_gram(rows, keys, target), trained, keys)

    key_fields = [f for f in stats.schema.fields if f.name in keys]
    out_schema = T.StructType(
        [
            *key_fields,
            T.StructField("fill", T.ArrayType(T.DoubleType())),
            T.StructField("coef", T.ArrayType(T.DoubleType())),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("sigma", T.DoubleType()),
        ]
    )

    def solve_batches(batches):
        for pdf in batches:
            if len(pdf):
                yield _solve(pdf, penalty)[[f.name for f in out_schema.fields]]

    solved = stats.mapInPandas(solve_batches, out_schema)
    params = F.to_json(
        F.struct(
            F.lit("ridge").alias("model"),
            F.lit(penalty).alias("penalty"),
            F.array(*[F.lit(n) for n in FEATURE_NAMES]).alias("features"),
            F.col("coef"),
            F.col("intercept"),
            F.col("sigma"),
            F.col("fill"),
        )
    )
    models = join_on_keys(summary.drop("fill"), solved, keys, "left")
    return models.withColumn(
        "params", F.when(F.col("status") == "trained", params).otherwise(F.lit(None).cast("string"))
    )


def predict(
    models: DataFrame,
    grid: DataFrame,
    keys: list[str],
    day: str = "period",
    level: float = INTERVAL_LEVEL,
) -> DataFrame:
    """Score every grid row of a trained series: ``forecast``, ``lower_bound``, ``upper_bound``.

    The grid carries ``keys``, the day and the six weather columns (NULLs are filled with the
    series' training means). Series without a trained model get no rows.
    """
    trained = models.where(F.col("status") == "trained").select(*keys, "coef", "intercept", "sigma", "fill")
    scored = join_on_keys(grid, trained, keys)
    x = feature_vector(_as_day(day), _filled_weather("fill"))
    forecast = F.col("intercept") + _dot(F.col("coef"), x)
    half = F.lit(interval_z(level)) * F.col("sigma")
    scored = scored.withColumn("forecast", forecast)
    return scored.withColumns(
        {"lower_bound": F.col("forecast") - half, "upper_bound": F.col("forecast") + half}
    ).drop("coef", "intercept", "sigma", "fill")


# ---------------------------------------------------------------------------------------------
# Baseline model


def baseline_fit(
    training: DataFrame,
    keys: list[str],
    target: str = "electricity_value_gwh",
    date: str = "date",
    min_rows: int = MIN_TRAINING_ROWS,
) -> DataFrame:
    """Weekday means plus a line of the remainder on average temperature, per series.

    Columns: keys, ``rows``, ``mean`` (all rows), ``weekday_means`` (map weekday -> mean), ``slope``
    and ``intercept`` (0 when fewer than two temperatures or a constant temperature) and ``sigma``
    (sample standard deviation of the residuals over all rows). Only series with ``min_rows``.
    """
    usable = usable_rows(training, target, date).withColumn("_wd", F.dayofweek("day"))
    counts = usable.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(target).alias("mean")
    ).where(F.col("rows") >= F.lit(min_rows))
    by_day = usable.groupBy(*keys, "_wd").agg(F.avg(target).alias("_mw"))
    rows = join_on_keys(join_on_keys(usable, counts.select(*keys), keys), by_day, [*keys, "_wd"])
    rows = rows.withColumn("_r", F.col(target) - F.col("_mw"))
    t = F.col("avg_temperature")
    line = rows.groupBy(*keys).agg(
        F.count(t).alias("_nt"),
        F.var_pop(t).alias("_vt"),
        F.regr_slope(F.col("_r"), t).alias("_b"),
        F.regr_intercept(F.col("_r"), t).alias("_a"),
    )
    flat = (F.col("_nt") < 2) | F.col("_vt").isNull() | (F.col("_vt") == 0) | F.col("_b").isNull()
    line = line.select(
        *keys,
        F.when(flat, F.lit(0.0)).otherwise(F.col("_b")).alias("slope"),
        F.when(flat, F.lit(0.0)).otherwise(F.col("_a")).alias("intercept"),
    )
    resid = join_on_keys(rows, line, keys).withColumn(
        "_e",
        F.col("_r") - F.when(t.isNull(), F.lit(0.0)).otherwise(F.col("intercept") + F.col("slope") * t),
    )
    sigma = resid.groupBy(*keys).agg(F.stddev_samp("_e").alias("sigma"))
    weekday = by_day.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("_wd", "_mw"))).alias("weekday_means")
    )
    return join_on_keys(join_on_keys(join_on_keys(counts, weekday, keys), line, keys), sigma, keys)


def baseline_predict(
    models: DataFrame,
    grid: DataFrame,
    keys: list[str],
    day: str = "period",
    level: float = INTERVAL_LEVEL,
) -> DataFrame:
    """Score grid rows with the baseline: weekday mean (series mean if unseen) plus the line."""
    scored = join_on_keys(grid, models.drop(*[c for c in grid.columns if c not in keys]), keys)
    t = F.col("avg_temperature")
    wd = F.dayofweek(_as_day(day))
    forecast = F.coalesce(F.element_at(F.col("weekday_means"), wd), F.col("mean")) + F.when(
        t.isNull(), F.lit(0.0)
    ).otherwise(F.col("intercept") + F.col("slope") * t)
    half = F.lit(interval_z(level)) * F.coalesce(F.col("sigma"), F.lit(0.0))
    scored = scored.withColumn("forecast", forecast)
    return scored.withColumns(
        {"lower_bound": F.col("forecast") - half, "upper_bound": F.col("forecast") + half}
    ).drop("rows", "mean", "weekday_means", "slope", "intercept", "sigma")


# ---------------------------------------------------------------------------------------------
# Rolling-origin evaluation


def evaluate(
    training: DataFrame,
    keys: list[str],
    folds: int = 3,
    horizon_days: int = 7,
    target: str = "electricity_value_gwh",
    date: str = "date",
    penalty: float = RIDGE_PENALTY,
    min_rows: int = MIN_TRAINING_ROWS,
    level: float = INTERVAL_LEVEL,
    model: str = "ridge",
) -> DataFrame:
    """Accuracy of each trained series' model on rolling-origin hold-out folds.

    With L the series' last usable day, fold k holds out usable rows dated after L - h*k and up to
    L - h*(k-1) and trains on usable rows up to L - h*k; a fold with fewer than ``min_rows`` training
    rows is left out. All folds of all series are fitted together, as series keyed by (keys, fold).
    """
    usable = usable_rows(training, target, date)
    summary = series_summary(training, keys, target, date, min_rows).where(F.col("status") == "trained")
    last = summary.select(*keys, "last_day")
    # Folds are dealt out again in each pass: that costs less than storing the rows once for each fold.
    rows = join_on_keys(usable, last, keys)
    rows = rows.withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
    origin = F.date_sub(F.col("last_day"), F.col("fold") * F.lit(horizon_days))
    end = F.date_add(origin, F.lit(horizon_days))
    role = F.when(F.col("day") <= origin, F.lit("train")).when(F.col("day") <= end, F.lit("test"))
    rows = rows.withColumn("_role", role).where(F.col("_role").isNotNull())
    fold_keys = [*keys, "fold"]
    train_rows = rows.where(F.col("_role") == "train").drop("day")
    tests = rows.where(F.col("_role") == "test").drop("_role")
    if model == "baseline":
        models = baseline_fit(train_rows, fold_keys, target=target, date=date, min_rows=min_rows)
        scored = baseline_predict(models, tests, fold_keys, day="day", level=level)
    else:
        models = fit(train_rows, fold_keys, target=target, date=date, penalty=penalty, min_rows=min_rows)
        scored = predict(models, tests, fold_keys, day="day", level=level)
    y = F.col(target)
    f = F.col("forecast")
    lo = F.col("lower_bound")
    hi = F.col("upper_bound")
    err = F.abs(y - f)
    alpha = 1.0 - level
    score = (hi - lo) + F.lit(2.0 / alpha) * (
        F.greatest(lo - y, F.lit(0.0)) + F.greatest(y - hi, F.lit(0.0))
    )
    denom = F.abs(y) + F.abs(f)
    metrics = scored.groupBy(*keys).agg(
        F.count_distinct("fold").cast("int").alias("folds"),
        F.count(F.lit(1)).alias("n_points"),
        F.avg(err).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(F.when(y != 0, err / F.abs(y))) * 100).alias("mape"),
        (F.avg(F.when(denom != 0, F.lit(2.0) * err / denom)) * 100).alias("smape"),
        F.avg(((y >= lo) & (y <= hi)).cast("double")).alias("coverage"),
        F.avg(score).alias("interval_score"),
    )
    out = join_on_keys(summary.select(*keys), metrics, keys, "left")
    return out.select(
        *keys,
        F.coalesce(F.col("folds"), F.lit(0)).alias("folds"),
        F.coalesce(F.col("n_points"), F.lit(0)).cast("bigint").alias("n_points"),
        "mae",
        "rmse",
        "mape",
        "smape",
        "coverage",
        "interval_score",
    )

