"""Jobs that look after the models: keep them current, compare them, and make their forecasts consistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_RUN_DATE, HISTORY_START, MIN_TRAINING_ROWS, WEATHER_COLUMNS
from gridcast.functions.values import demand_to_gwh, period_to_timestamp, series_unquote, timestamp_to_day
from gridcast.operators import forecast, revisions
from gridcast.operators.keys import join_on_keys
from gridcast.operators.level_shifts import level_periods
from gridcast.operators.reconcile import reconciled
from gridcast.operators.weekday_models import update_models
from gridcast.plans.forecasting import operator_forecasts
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.plans.outlook import SERIES, active_series, demand_series_repair, readings, temperatures
from gridcast.plans.refresh import run_dates
from gridcast.session import checkpointed, new_workspace
from gridcast.sources.published import PublishedTables

OPERATOR = ["parent", "timezone"]


def run_histories(inputs: RunInputs) -> DataFrame:
    """The days with a reading that each run knows of: ``run_date``, the series, ``period``, ``gwh`` and ``t``."""
    known = F.col("value").isNotNull() & F.col("period").between(F.to_date(F.lit(HISTORY_START)), F.col("run_date"))
    demand = revisions.winning_readings(inputs.demand_readings).where(known)
    weather = inputs.weather_history.groupBy("run_date", "period").agg(F.avg("avg_temperature").alias("t"))
    # One row a run and day at one location, however many series there are.
    return demand.join(F.broadcast(weather), ["run_date", "period"], "left").select("run_date", *SERIES, "period", demand_to_gwh("value").alias("gwh"), "t")


def forecast_model_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all runs into one new set of stored models, each run changing them by its changed days alone.

    Returns the models after each run. A daily job calls ``update_models`` on its lasting set of tables.
    """
    published = PublishedTables(spark, new_workspace(spark, "models"))
    models = update_models(published, run_histories(RunInputs(spark, tables_dir)), run_dates(spark, tables_dir))
    if models is None:
        raise ValueError(f"no runs have landed in {tables_dir}")
    return models.select("run_date", *SERIES, F.col("rows").alias("days"), "changed_days", F.col("mean").alias("mean_gwh"), "slope", "intercept", "sigma")


def demand_level_shifts(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The periods of each sub-region between lasting shifts of its demand, beyond weather, weekday and growth."""
    weather = temperatures(RunInputs(spark, tables_dir, run_date)).select("period", "t")
    days = demand_series_repair(spark, tables_dir, run_date).where("state = 'reported'").join(weather, "period")
    return level_periods(days.select(*SERIES, "period", F.col("reported_gwh").alias("gwh"), "t"), SERIES)


def forecast_service_compare(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Whether the library's own model predicts each sub-region better than the external service.

    Both are judged by what they predicted at every past run, each own model being trained on that run's
    pages alone, against the demand known at ``run_date``.
    """
    run = F.to_date(F.lit(run_date))
    past = RunInputs(spark, tables_dir, before=run_date)
    own = operator_forecasts(past).withColumn("period", timestamp_to_day("ts"))
    columns = ["forecast", "lower_bound", "upper_bound"]
    latest = F.max(F.struct("scored_at", *columns)).alias("service")
    service = past.model_forecasts.groupBy("run_date", series_unquote("series").alias("subba"), timestamp_to_day("ts").alias("period")).agg(latest)
    known = revisions.winning_readings(RunInputs(spark, tables_dir, run_date).demand_readings)
    actual = known.where((F.col("period") < run) & F.col("value").isNotNull()).withColumn("gwh", demand_to_gwh("value"))
    pairs = own.select("run_date", *SERIES, "period", F.struct(*columns).alias("own")).join(service, ["run_date", "subba", "period"])
    pairs = join_on_keys(pairs, actual.select(*SERIES, "period", "gwh"), [*SERIES, "period"])
    mae = lambda side: F.avg(F.abs(F.col("gwh") - F.col(f"{side}.forecast"))).alias(f"{side}_mae")
    # An absent bound makes the comparison null, and the mean leaves it out.
    held = lambda side: F.expr(f"if({side}.lower_bound is null or {side}.upper_bound is null, null, double(gwh between {side}.lower_bound and {side}.upper_bound))")
    sides = ["service", "own"]
    found = pairs.groupBy(*SERIES).agg(F.count("*").alias("pairs"), *map(mae, sides), *[F.avg(held(side)).alias(f"{side}_coverage") for side in sides])
    return found.withColumn("better", F.when(F.col("own_mae") < F.col("service_mae"), "own").otherwise("service"))


def operator_days(days: DataFrame, members: DataFrame) -> DataFrame:
    """Each operator's demand on days when all of its ``members`` (series with their ``parent``) have a reading."""
    sums = join_on_keys(days.select(*SERIES, "period", "gwh"), members, SERIES).groupBy(*OPERATOR, "period").agg(F.sum("gwh").alias("gwh"), F.count("*").alias("_found"))
    sizes = members.groupBy(*OPERATOR).agg(F.count("*").alias("_members"))
    return join_on_keys(sums, sizes, OPERATOR).where("_found = _members").select(*OPERATOR, "period", "gwh")


def _predicted(days: DataFrame, weather: DataFrame, coming: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``ts``, ``base_gwh`` and ``half_width`` for each coming day, by models fitted on ``days``."""
    training = checkpointed(days.join(weather, "period", "left").withColumnRenamed("period", "date"))
    models = checkpointed(forecast.fit(training, keys, target="gwh"))
    # The days are few and all series take them all: joined on a constant key, as no other is needed.
    grid = models.select(*keys, F.lit(1).alias("_all")).join(F.broadcast(coming.withColumn("_all", F.lit(1))), "_all").drop("_all")
    scored = forecast.predict(models, grid, keys).groupBy(*keys, "period").agg(F.avg("forecast").alias("base_gwh"), _half_width())
    return scored.select(*keys, period_to_timestamp("period").alias("ts"), "base_gwh", "half_width")


def _half_width():
    return F.avg((F.col("upper_bound") - F.col("lower_bound")) / 2).alias("half_width")


def _with_operators(members: DataFrame, operators: DataFrame) -> DataFrame:
    """Forecasts of members, and one row with a null ``subba`` for their operator, reconciled."""
    days = members.select(*OPERATOR, "ts").distinct()
    operators = join_on_keys(days, operators, [*OPERATOR, "ts"], "left").withColumn("subba", F.lit(None).cast("string"))
    columns = ["parent", "timezone", "subba", "ts", "base_gwh", "half_width"]
    return reconciled(members.select(*columns).unionByName(operators.select(*columns)), [*OPERATOR, "ts"], "subba")


def _training_days(inputs: RunInputs) -> DataFrame:
    kept = F.col("period").between(F.to_date(F.lit(HISTORY_START)), F.to_date(F.lit(inputs.run_date)))
    return checkpointed(readings(inputs).where(kept & F.col("gwh").isNotNull()))


def _weather(days: DataFrame) -> DataFrame:
    return checkpointed(days.groupBy("period").agg(*[F.avg(c).alias(c) for c in WEATHER_COLUMNS]))


def forecast_reconcile(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Forecasts of every operator and its active sub-regions that add up, the least certain ones corrected most.

    An operator's row has no ``subba``; its own forecast comes from a model of its total demand.
    """
    inputs = RunInputs(spark, tables_dir, run_date)
    days = _training_days(inputs)
    forecasts = checkpointed(operator_forecasts(inputs))
    members = join_on_keys(active_series(days, run_date), forecasts.select(*SERIES).distinct(), SERIES)
    members = checkpointed(members)
    of_members = join_on_keys(members, forecasts, SERIES).withColumns({"base_gwh": F.col("forecast"), "half_width": (F.col("upper_bound") - F.col("lower_bound")) / 2})
    operators = _predicted(operator_days(days, members), _weather(inputs.weather_history), _weather(inputs.weather_forecast), OPERATOR)
    return _with_operators(of_members, operators)


def forecast_reconcile_error(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, held_out_days: int = 28) -> DataFrame:
    """What reconciling does to the forecasts' error on the last days before the run, which no model saw.

    One row for each operator and ``level`` ('operator' or 'sub-region'): the days and series predicted
    (``pairs``), and the mean absolute error before and after. The days' observed weather stands for a forecast.
    """
    inputs = RunInputs(spark, tables_dir, run_date)
    run = F.to_date(F.lit(run_date))
    days, weather = _training_days(inputs), _weather(inputs.weather_history)
    first = F.date_sub(run, held_out_days)
    seen, held_out = days.where(F.col("period") < first), (F.col("period") >= first) & (F.col("period") < run)
    enough = seen.groupBy(*SERIES).agg(F.count("*").alias("_days")).where(F.col("_days") >= MIN_TRAINING_ROWS).drop("_days")
    members = checkpointed(join_on_keys(active_series(days, run_date), enough, SERIES))
    coming = weather.where(held_out)
    of_members = join_on_keys(members, _predicted(join_on_keys(seen.drop("parent"), members.drop("parent"), SERIES), weather, coming, SERIES), SERIES)
    forecasts = _with_operators(of_members, _predicted(operator_days(seen, members), weather, coming, OPERATOR))
    actual = join_on_keys(days.where(held_out).drop("parent"), members, SERIES).select(*OPERATOR, "subba", "period", "gwh")
    totals = operator_days(days.where(held_out), members).withColumn("subba", F.lit(None).cast("string"))
    actual = actual.unionByName(totals.select(*actual.columns)).withColumn("ts", period_to_timestamp("period"))
    pairs = join_on_keys(forecasts.where("base_gwh is not null"), actual, [*OPERATOR, "subba", "ts"])
    level = F.when(F.col("subba").isNull(), "operator").otherwise("sub-region").alias("level")
    error = lambda forecast, name: F.avg(F.abs(F.col(forecast) - F.col("gwh"))).alias(name)
    return pairs.groupBy(*OPERATOR, level).agg(F.count("*").alias("pairs"), error("base_gwh", "mae_before"), error("forecast_gwh", "mae_after"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views): the models fitted afresh on each run's days.

FORECAST_MODEL_UPDATE_SQL = "WITH " + ALL_FRAMES_SQL + f""",
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS before FROM (SELECT DISTINCT run_date FROM demand_pages)),
temperatures AS (SELECT run_date, period, avg(avg_temperature) AS t FROM weather_history GROUP BY run_date, period),
days AS (
  SELECT r.run_date, r.subba, r.timezone, r.period, r.value / 1000 AS y, t.t, dayofweek(r.period) AS wd FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, subba, timezone, period
      ORDER BY fetched_at DESC, page_id DESC, value DESC NULLS LAST) AS rn
    FROM demand_records WHERE subba IS NOT NULL AND period BETWEEN DATE '{HISTORY_START}' AND run_date) r
  LEFT JOIN temperatures t ON t.run_date = r.run_date AND t.period = r.period
  WHERE rn = 1 AND value IS NOT NULL
),
changed AS (
  SELECT run_date, subba, timezone, count(*) AS n FROM (
    SELECT coalesce(n.run_date, o.run_date) AS run_date, coalesce(n.subba, o.subba) AS subba,
      CASE WHEN n.subba IS NULL THEN o.timezone ELSE n.timezone END AS timezone
    FROM days n FULL JOIN (SELECT d.* REPLACE (r.run_date AS run_date) FROM days d JOIN runs r ON r.before = d.run_date) o
      ON o.run_date = n.run_date AND o.subba = n.subba AND o.period = n.period
      AND coalesce(o.timezone, '') = coalesce(n.timezone, '')
    WHERE n.y IS DISTINCT FROM o.y OR n.t IS DISTINCT FROM o.t
  ) GROUP BY ALL
),
means AS (SELECT run_date, subba, timezone, wd, avg(y) AS m FROM days GROUP BY ALL),
rests AS (
  SELECT d.*, d.y - m.m AS r FROM days d JOIN means m
    ON m.run_date = d.run_date AND m.subba = d.subba AND m.timezone IS NOT DISTINCT FROM d.timezone AND m.wd = d.wd
),
lines AS (
  SELECT run_date, subba, timezone, count(*) AS days, avg(y) AS mean_gwh,
    CASE WHEN count(t) > 1 AND min(t) < max(t) THEN regr_slope(r, t) ELSE 0 END AS slope,
    CASE WHEN count(t) > 1 AND min(t) < max(t) THEN regr_intercept(r, t) ELSE 0 END AS intercept
  FROM rests GROUP BY ALL HAVING count(*) >= {MIN_TRAINING_ROWS}
)
SELECT l.run_date, l.subba, l.timezone, l.days, coalesce(any_value(c.n), 0) AS changed_days, l.mean_gwh, l.slope, l.intercept,
  stddev_samp(r.r - CASE WHEN r.t IS NULL THEN 0 ELSE l.intercept + l.slope * r.t END) AS sigma
FROM lines l JOIN rests r ON r.run_date = l.run_date AND r.subba = l.subba AND r.timezone IS NOT DISTINCT FROM l.timezone
  LEFT JOIN changed c ON c.run_date = l.run_date AND c.subba = l.subba AND c.timezone IS NOT DISTINCT FROM l.timezone
GROUP BY l.run_date, l.subba, l.timezone, l.days, l.mean_gwh, l.slope, l.intercept"""
