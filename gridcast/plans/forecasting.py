"""Forecasting jobs: train one model per sub-region, predict the future grid, evaluate, compare.

Series keys are columns (``subba``, or ``subba`` and ``timezone`` for the many-series forecast), so
one job fits every series at once; see :mod:`gridcast.operators.forecast` for the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_RUN_DATE, INTERVAL_LEVEL, MIN_TRAINING_ROWS, WEATHER_COLUMNS
from gridcast.functions.values import demand_to_gwh, period_to_timestamp
from gridcast.operators import forecast, tables
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.session import checkpointed
from gridcast.sources.published import tables_built_from

MODEL_COLUMNS = ["subba", "status", "reason", "rows", "first_day", "last_day", "params"]


SERIES = ["run_date", "subba"]


def _training(inputs: RunInputs) -> DataFrame:
    """The run's training input, materialized once: fitting reads it in several passes, and each
    pass would otherwise decode the run's pages again."""
    return checkpointed(inputs.training)


def _models(inputs: RunInputs, on_error: str = "skip") -> DataFrame:
    return forecast.fit(_training(inputs), SERIES, on_error=on_error)


def forecast_train(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One weather-aware daily demand model per sub-region, fitted on all of one run's history.

    The table ``model`` is replaced together with its evaluation ``model_metrics``, and read back.
    """
    training = _training(RunInputs(spark, tables_dir, run_date))
    models = forecast.fit(training, SERIES).select(*MODEL_COLUMNS)
    published = tables_built_from(spark, tables_dir)
    return published.replace({"model": models, "model_metrics": forecast.evaluate(training, SERIES)}, run_date).read("model")


def forecast_skip_bad_series(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Sub-regions that cannot be trained; every other sub-region trains as usual."""
    models = _models(RunInputs(spark, tables_dir, run_date))
    return models.where(F.col("status") == "skipped").select("subba", "rows", "reason")


def predictions(models: DataFrame, future: DataFrame, level: float = INTERVAL_LEVEL) -> DataFrame:
    """Demand of every run's trained sub-regions on the days of its future grid: ``run_date`` and the forecast columns."""
    grid = future.select(*SERIES, "period", *WEATHER_COLUMNS)
    scored = forecast.predict(models, grid, SERIES, day="period", level=level)
    # A day listed twice in the grid (two forecast-weather rows) gives one prediction: the mean.
    per_day = scored.groupBy(*SERIES, "period").agg(
        F.avg("forecast").alias("forecast"),
        F.avg("lower_bound").alias("lower_bound"),
        F.avg("upper_bound").alias("upper_bound"),
    )
    return per_day.select(
        "run_date",
        F.col("subba").alias("series"),
        period_to_timestamp("period").alias("ts"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def forecast_predict(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Daily demand with a 95% interval for each trained sub-region and day of the future grid.

    The predictions replace the table ``forecast`` and are read back.
    """
    inputs = RunInputs(spark, tables_dir, run_date).stored()
    predicted = predictions(_models(inputs), inputs.future).select(*tables.FORECAST_COLUMNS)
    return tables_built_from(spark, tables_dir).replace({"forecast": predicted}, run_date).read("forecast")


def forecast_interval(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, level: float = INTERVAL_LEVEL
) -> DataFrame:
    """Point forecasts with their interval: the level, the half-width and both bounds."""
    inputs = RunInputs(spark, tables_dir, run_date)
    preds = predictions(_models(inputs), inputs.future, level)
    return preds.select(
        "series",
        "ts",
        "forecast",
        F.lit(level).alias("level"),
        ((F.col("upper_bound") - F.col("lower_bound")) / 2).alias("half_width"),
        "lower_bound",
        "upper_bound",
    )


def forecast_evaluate(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each sub-region model's accuracy on three rolling-origin folds of seven days."""
    metrics = forecast.evaluate(_training(RunInputs(spark, tables_dir, run_date)), SERIES)
    return metrics.drop("run_date")


def forecast_model_compare(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Per sub-region: the ridge model and the weekday baseline scored on the same rolling-origin
    folds, and which one had the lower mean absolute error."""
    training = _training(RunInputs(spark, tables_dir, run_date))
    ridge = forecast.evaluate(training, SERIES, model="ridge")
    base = forecast.evaluate(training, SERIES, model="baseline")
    pick = ["folds", "n_points", "mae", "rmse", "coverage", "interval_score"]
    joined = ridge.select(*SERIES, *[F.col(c).alias(f"ridge_{c}") for c in pick]).join(
        base.select(*SERIES, *[F.col(c).alias(f"baseline_{c}") for c in pick]), SERIES, "full_outer"
    )
    better = (
        F.when(F.col("ridge_mae").isNull() & F.col("baseline_mae").isNull(), F.lit(None).cast("string"))
        .when(F.col("baseline_mae").isNull() | (F.col("ridge_mae") <= F.col("baseline_mae")), F.lit("ridge"))
        .otherwise(F.lit("baseline"))
    )
    return joined.withColumn("better", better).drop("run_date")


def baseline_forecast(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The baseline model's forecast: weekday means plus a linear temperature effect, normal bounds."""
    inputs = RunInputs(spark, tables_dir, run_date)
    models = forecast.baseline_fit(_training(inputs), SERIES)
    grid = inputs.future.select(*SERIES, "period", *WEATHER_COLUMNS)
    scored = forecast.baseline_predict(models, grid, SERIES, day="period")
    return scored.select(
        F.col("subba").alias("series"),
        period_to_timestamp("period").alias("ts"),
        "forecast",
        "lower_bound",
        "upper_bound",
    )


def _all_operator_history(inputs: RunInputs) -> DataFrame:
    raw = inputs.raw_demand_all_operators
    joined = tables.demand_weather(raw, inputs.weather_history)
    return joined.select(
        "run_date",
        "subba",
        "timezone",
        period_to_timestamp("period").alias("date"),
        demand_to_gwh("value").alias("electricity_value_gwh"),
        *WEATHER_COLUMNS,
    )


def operator_models(inputs: RunInputs) -> tuple[DataFrame, DataFrame]:
    """One model per run, sub-region and time zone of every operator, and the coming days' weather for each."""
    keys = ["run_date", "subba", "timezone"]
    models = checkpointed(forecast.fit(checkpointed(_all_operator_history(inputs)), keys))
    trained = models.where(F.col("status") == "trained").select(*keys)
    # Every trained series meets every forecast day of its run: an equi-join on the run.
    days = inputs.weather_forecast.select("run_date", "period", *WEATHER_COLUMNS)
    return models, trained.join(days, "run_date", "inner")


def operator_forecasts(inputs: RunInputs) -> DataFrame:
    """Each run's forecasts from :func:`operator_models`: ``run_date``, series, ``ts`` and the forecast columns."""
    keys = ["run_date", "subba", "timezone"]
    models, grid = operator_models(inputs)
    scored = forecast.predict(models, grid, keys, day="period")
    per_day = scored.groupBy(*keys, "period").agg(
        F.avg("forecast").alias("forecast"),
        F.avg("lower_bound").alias("lower_bound"),
        F.avg("upper_bound").alias("upper_bound"),
    )
    return per_day.select(*keys, period_to_timestamp("period").alias("ts"), "forecast", "lower_bound", "upper_bound")


def forecast_all_operators(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Train and predict one model per sub-region and time zone of every operator."""
    return operator_forecasts(RunInputs(spark, tables_dir, run_date)).drop("run_date")


def temperature_sensitivity(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Least-squares line of daily GWh on average temperature, per sub-region and time zone."""
    hist = _all_operator_history(RunInputs(spark, tables_dir, run_date)).where(
        F.col("electricity_value_gwh").isNotNull() & F.col("avg_temperature").isNotNull()
    )
    y = F.col("electricity_value_gwh")
    t = F.col("avg_temperature")
    agg = hist.groupBy("subba", "timezone").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(t).alias("_vt"),
        F.var_pop(y).alias("_vy"),
        F.regr_slope(y, t).alias("_slope"),
        F.regr_intercept(y, t).alias("_intercept"),
        F.corr(y, t).alias("_corr"),
    )
    line_ok = (F.col("n") >= 2) & (F.col("_vt") > 0)
    return agg.select(
        "subba",
        "timezone",
        "n",
        F.when(line_ok, F.col("_slope")).alias("slope"),
        F.when(line_ok, F.col("_intercept")).alias("intercept"),
        F.when(line_ok & (F.col("_vy") > 0), F.col("_corr") * F.col("_corr")).alias("r2"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views) for the jobs whose values are fixed.

_WITH = "WITH " + ALL_FRAMES_SQL + "\n"
_D = f"DATE '{DEFAULT_RUN_DATE}'"

FORECAST_SKIP_BAD_SERIES_SQL = _WITH + f"""
SELECT subba, count(electricity_value_gwh) AS rows, 'too few rows' AS reason
FROM history WHERE run_date = {_D}
GROUP BY subba HAVING count(electricity_value_gwh) < {MIN_TRAINING_ROWS}"""

BASELINE_FORECAST_SQL = _WITH + f""",
tr AS (
  SELECT subba, electricity_value_gwh AS y, avg_temperature AS t, dayofweek(period) AS wd
  FROM history WHERE run_date = {_D} AND electricity_value_gwh IS NOT NULL
),
ser AS (SELECT subba, avg(y) AS m FROM tr GROUP BY subba HAVING count(*) >= {MIN_TRAINING_ROWS}),
wdm AS (SELECT subba, wd, avg(y) AS mw FROM tr GROUP BY subba, wd),
res AS (SELECT tr.subba, tr.t, tr.y - wdm.mw AS r FROM tr JOIN ser USING (subba) JOIN wdm USING (subba, wd)),
fit AS (
  SELECT subba, count(t) AS nt, var_pop(t) AS vt, regr_slope(r, t) AS b0, regr_intercept(r, t) AS a0
  FROM res GROUP BY subba
),
line AS (
  SELECT subba,
    CASE WHEN nt < 2 OR vt IS NULL OR vt = 0 OR b0 IS NULL THEN 0.0 ELSE b0 END AS b,
    CASE WHEN nt < 2 OR vt IS NULL OR vt = 0 OR b0 IS NULL THEN 0.0 ELSE a0 END AS a
  FROM fit
),
sig AS (
  SELECT subba, stddev_samp(r - CASE WHEN t IS NULL THEN 0.0 ELSE a + b * t END) AS sigma
  FROM res JOIN line USING (subba) GROUP BY subba
),
scored AS (
  SELECT f.subba, f.period,
    coalesce(wdm.mw, ser.m) + CASE WHEN f.avg_temperature IS NULL THEN 0.0 ELSE a + b * f.avg_temperature END
      AS forecast,
    coalesce(sigma, 0.0) AS sigma
  FROM future f JOIN ser USING (subba) JOIN line USING (subba) JOIN sig USING (subba)
    LEFT JOIN wdm ON wdm.subba = f.subba AND wdm.wd = dayofweek(f.period)
  WHERE f.run_date = {_D}
)
SELECT subba AS series, CAST(period AS TIMESTAMP) AS ts, forecast,
  forecast - {forecast.interval_z()!r} * sigma AS lower_bound, forecast + {forecast.interval_z()!r} * sigma AS upper_bound
FROM scored"""

TEMPERATURE_SENSITIVITY_SQL = _WITH + f""",
rows AS (
  SELECT d.subba, d.timezone, d.value / 1000 AS y, w.avg_temperature AS t
  FROM raw_demand_all d JOIN weather_history w ON d.run_date = w.run_date AND d.period = w.period
  WHERE d.run_date = {_D} AND d.value IS NOT NULL AND w.avg_temperature IS NOT NULL
)
SELECT subba, timezone, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(t) > 0 THEN regr_slope(y, t) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(t) > 0 THEN regr_intercept(y, t) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(t) > 0 AND var_pop(y) > 0 THEN corr(y, t) * corr(y, t) END AS r2
FROM rows GROUP BY subba, timezone"""
