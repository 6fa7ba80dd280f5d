"""Jobs for planners: repaired and weather-normalized demand, the coming days' peaks, and what-if forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_RUN_DATE, HISTORY_START
from gridcast.functions.values import demand_to_gwh, period_to_timestamp
from gridcast.operators import forecast, revisions
from gridcast.operators.keys import join_on_keys
from gridcast.operators.selection import ranked_value
from gridcast.plans.forecasting import operator_models
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.plans.reports import service_pairs
from gridcast.session import checkpointed

SERIES = ["subba", "timezone"]
COMFORT = 18.0  # degrees C at which demand needs neither heating nor cooling


def readings(inputs: RunInputs) -> DataFrame:
    """One reading per sub-region, time zone and day of the run, the last landed one, in GWh."""
    current = revisions.current_view(revisions.merge_current(None, inputs.demand_records))
    return current.select(*SERIES, "period", "parent", demand_to_gwh("value").alias("gwh"))


def temperatures(inputs: RunInputs) -> DataFrame:
    """The mean temperature ``t`` of each past day at the run's location, and ``x``, its distance from comfort."""
    days = inputs.weather_history.groupBy("period").agg(F.avg("avg_temperature").alias("t")).where("t is not null")
    return days.withColumn("x", F.abs(F.col("t") - COMFORT))


def weather_slopes(days: DataFrame) -> DataFrame:
    """How much ``gwh`` rises per degree of ``x``, by series; 0 where all days had the same weather."""
    return days.groupBy(*SERIES).agg(F.when(F.min("x") < F.max("x"), F.regr_slope("gwh", "x")).otherwise(0.0).alias("slope"))


def demand_series_repair(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """A daily series without gaps per sub-region, with missing and implausible readings replaced and marked.

    A reading is compared with the median of the same weekday up to four weeks before and after.
    """
    days = F.col("period").between(F.to_date(F.lit(HISTORY_START)), F.to_date(F.lit(run_date)))
    read = readings(RunInputs(spark, tables_dir, run_date)).where(days).select(*SERIES, "period", "gwh", F.lit(True).alias("read"))
    span = read.groupBy(*SERIES).agg(F.explode(F.sequence(F.min("period"), F.max("period"))).alias("period"))
    every = join_on_keys(span, read, [*SERIES, "period"], "left")
    order = Window.partitionBy(*SERIES).orderBy("period")
    near = F.array(*[shift("gwh", 7 * week).over(order) for week in range(1, 5) for shift in (F.lag, F.lead)])
    every = every.withColumn("_near", F.array_sort(F.filter(near, lambda x: x > 0)))
    half = F.size("_near") / 2
    median = (F.get("_near", F.ceil(half).cast("int") - 1) + F.get("_near", F.floor(half).cast("int"))) / 2
    every = every.withColumn("expected_gwh", F.when(F.size("_near") > 0, median))
    gwh, expected = F.col("gwh"), F.col("expected_gwh")
    state = (
        F.when(F.col("read").isNull(), "missing")
        .when(gwh.isNull(), "null")
        .when((gwh <= 0) | (gwh > 2 * expected) | (gwh < expected / 2), "implausible")
        .otherwise("reported")
    )
    return every.select(*SERIES, "period", state.alias("state"), gwh.alias("reported_gwh"), "expected_gwh", F.when(state == "reported", gwh).otherwise(expected).alias("repaired_gwh"))


def weather_normalized_demand(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Monthly demand per sub-region as it would have been in the month's usual weather, and its yearly growth."""
    inputs = RunInputs(spark, tables_dir, run_date)
    weather = temperatures(inputs).drop("t")
    usual = weather.groupBy(F.month("period").alias("calendar_month")).agg(F.avg("x").alias("usual"))
    days = readings(inputs).where("gwh is not null").join(weather, "period").withColumn("month", F.trunc("period", "month"))
    slope = weather_slopes(days)
    months = days.groupBy(*SERIES, "month").agg(F.count("*").alias("days"), F.avg("gwh").alias("mean_gwh"), F.avg("x").alias("x"))
    months = join_on_keys(months, slope, SERIES).withColumn("calendar_month", F.month("month")).join(usual, "calendar_month")
    months = months.select(*SERIES, "month", "days", "mean_gwh", (F.col("mean_gwh") - F.col("slope") * (F.col("x") - F.col("usual"))).alias("normalized_gwh"))
    earlier = months.select(*SERIES, F.add_months("month", 12).alias("month"), F.col("normalized_gwh").alias("_earlier"))
    growth = F.when(F.col("_earlier") != 0, F.col("normalized_gwh") / F.col("_earlier") - 1)
    return join_on_keys(months, earlier, [*SERIES, "month"], "left").withColumn("growth", growth).drop("_earlier")


def active_series(days: DataFrame, run_date: str) -> DataFrame:
    """Series with a reading in the week before the run, and the operator (``parent``) of the newest one."""
    run = F.to_date(F.lit(run_date))
    week = days.where(F.col("gwh").isNotNull() & F.col("period").between(F.date_sub(run, 7), F.date_sub(run, 1)))
    return week.groupBy(*SERIES).agg(F.max_by("parent", "period").alias("parent"))


def operator_peak_outlook(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each operator's predicted daily demand against the highest of the past year.

    Both sides count the same sub-regions: those that reported within the last week and have a forecast.
    """
    inputs = RunInputs(spark, tables_dir, run_date)
    run = F.to_date(F.lit(run_date))
    past = checkpointed(readings(inputs).where("gwh is not null").where(F.col("period").between(F.date_sub(run, 365), F.date_sub(run, 1))))
    active = active_series(past, run_date)
    last = F.max(F.struct("scored_at", "forecast"))["forecast"].alias("forecast")
    predicted = inputs.model_forecasts.groupBy(F.replace("series", F.lit('"'), F.lit("")).alias("subba"), F.to_date("ts").alias("day")).agg(last)
    group = ["parent", "timezone"]
    pairs = active.join(predicted, "subba")
    outlook = pairs.groupBy(*group, "day").agg(F.sum("forecast").alias("forecast_gwh"), F.count("*").alias("subregions"))
    outlook = join_on_keys(outlook, active.groupBy(*group).agg(F.count("*").alias("_active")), group)
    sums = join_on_keys(pairs, past.drop("parent"), SERIES).groupBy(*group, "day", "period").agg(F.sum("gwh").alias("gwh"))
    compared = join_on_keys(sums, outlook, [*group, "day"]).groupBy(*group, "day", "forecast_gwh", "subregions", "_active")
    found = compared.agg(F.max("gwh").alias("past_peak_gwh"), F.count_if(F.col("gwh") > F.col("forecast_gwh")).alias("days_above"))
    return found.select(*group, F.col("day").alias("period"), "forecast_gwh", "subregions", (F.col("_active") - F.col("subregions")).alias("unpredicted"), "past_peak_gwh", "days_above")


def forecast_recalibrate(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The service's intervals of a run, rescaled so that they would have held 95% of its model's past actuals.

    The scale is the conformal quantile of past errors in units of the interval's half width.
    """
    run = F.to_date(F.lit(run_date))
    half = (F.col("upper_bound") - F.col("lower_bound")) / 2
    past = service_pairs(spark, tables_dir, run_date).where((F.col("run_date") < run) & (F.col("period") < run) & (half > 0))
    scores = past.select("model_name", (F.abs(F.col("actual") - F.col("forecast")) / half).alias("score"))
    factors = ranked_value(scores, "model_name", "score", lambda n: F.ceil(19 * (n + 1) / F.lit(20)))
    factors = factors.select("model_name", F.col("n").alias("scores"), F.col("score").alias("factor"))
    rows = RunInputs(spark, tables_dir, run_date).model_forecasts.distinct()
    rows = join_on_keys(rows, factors, ["model_name"], "left")
    scaled = F.col("factor").isNotNull() & (half > 0)
    lower = F.when(scaled, F.col("forecast") - F.col("factor") * half).otherwise(F.col("lower_bound"))
    upper = F.when(scaled, F.col("forecast") + F.col("factor") * half).otherwise(F.col("upper_bound"))
    return rows.select("model_name", "series", "ts", "scored_at", "forecast", F.coalesce("scores", F.lit(0)).alias("scores"), "factor", lower.alias("lower_bound"), upper.alias("upper_bound"))


def forecast_weather_scenarios(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, shifts: tuple[float, ...] = (-5.0, 0.0, 5.0)) -> DataFrame:
    """Every sub-region's predicted demand if the coming days turn out colder or warmer by ``shifts`` degrees C."""
    keys = ["run_date", *SERIES]
    models, grid = operator_models(RunInputs(spark, tables_dir, run_date))
    shift = F.explode(F.array(*[F.lit(float(s)) for s in sorted({0.0, *shifts})])).alias("shift")
    grid = grid.select("*", shift).withColumns({c: F.col(c) + F.col("shift") for c in ("min_temperature", "max_temperature", "avg_temperature")})
    scored = forecast.predict(models, grid, keys, day="period")
    rows = scored.groupBy(*keys, "period", "shift").agg(*[F.avg(c).alias(c) for c in ("forecast", "lower_bound", "upper_bound")])
    as_forecast = F.max(F.when(F.col("shift") == 0, F.col("forecast"))).over(Window.partitionBy(*keys, "period"))
    rows = rows.withColumn("change_gwh", F.col("forecast") - as_forecast).where(F.col("shift").isin(*map(float, shifts)))
    return rows.select(*SERIES, period_to_timestamp("period").alias("ts"), "shift", "forecast", "lower_bound", "upper_bound", "change_gwh")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views).

_D = f"DATE '{DEFAULT_RUN_DATE}'"
READINGS_SQL = "WITH " + ALL_FRAMES_SQL + f""",
readings AS (
  SELECT subba, timezone, period, parent, value / 1000 AS gwh FROM (
    SELECT *, row_number() OVER (PARTITION BY subba, timezone, period ORDER BY fetched_at DESC, page_id DESC,
      value DESC NULLS LAST, parent DESC NULLS LAST, subba_name DESC NULLS LAST) AS rn
    FROM demand_records WHERE run_date = {_D} AND period IS NOT NULL AND subba IS NOT NULL) WHERE rn = 1
)"""

DEMAND_SERIES_REPAIR_SQL = READINGS_SQL + f""",
kept AS (SELECT * FROM readings WHERE period BETWEEN DATE '{HISTORY_START}' AND {_D}),
days AS (
  SELECT subba, timezone, CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 DAY)) AS DATE) AS period
  FROM kept GROUP BY subba, timezone
),
expected AS (
  SELECT d.subba, d.timezone, d.period, median(n.gwh) AS expected_gwh
  FROM days d JOIN kept n ON n.subba = d.subba AND n.timezone IS NOT DISTINCT FROM d.timezone AND n.gwh > 0
    AND abs(n.period - d.period) IN (7, 14, 21, 28)
  GROUP BY d.subba, d.timezone, d.period
),
states AS (
  SELECT d.*, r.gwh, e.expected_gwh,
    CASE WHEN r.period IS NULL THEN 'missing' WHEN r.gwh IS NULL THEN 'null'
         WHEN r.gwh <= 0 OR r.gwh > 2 * e.expected_gwh OR r.gwh < e.expected_gwh / 2 THEN 'implausible'
         ELSE 'reported' END AS state
  FROM days d
    LEFT JOIN kept r ON r.subba = d.subba AND r.timezone IS NOT DISTINCT FROM d.timezone AND r.period = d.period
    LEFT JOIN expected e ON e.subba = d.subba AND e.timezone IS NOT DISTINCT FROM d.timezone AND e.period = d.period
)
SELECT subba, timezone, period, state, gwh AS reported_gwh, expected_gwh,
  CASE WHEN state = 'reported' THEN gwh ELSE expected_gwh END AS repaired_gwh
FROM states"""

WEATHER_NORMALIZED_DEMAND_SQL = READINGS_SQL + f""",
temperatures AS (
  SELECT period, abs(avg(avg_temperature) - {COMFORT}) AS x FROM weather_history
  WHERE run_date = {_D} GROUP BY period HAVING avg(avg_temperature) IS NOT NULL
),
usual AS (SELECT month(period) AS m, avg(x) AS usual FROM temperatures GROUP BY month(period)),
days AS (SELECT r.*, t.x FROM readings r JOIN temperatures t USING (period) WHERE gwh IS NOT NULL),
slopes AS (
  SELECT subba, timezone, CASE WHEN min(x) < max(x) THEN regr_slope(gwh, x) ELSE 0 END AS slope
  FROM days GROUP BY subba, timezone
),
months AS (
  SELECT d.subba, d.timezone, CAST(date_trunc('month', d.period) AS DATE) AS month, count(*) AS days,
    avg(gwh) AS mean_gwh, avg(gwh) - any_value(s.slope) * (avg(x) - any_value(u.usual)) AS normalized_gwh
  FROM days d JOIN slopes s ON s.subba = d.subba AND s.timezone IS NOT DISTINCT FROM d.timezone
    JOIN usual u ON u.m = month(d.period)
  GROUP BY ALL
)
SELECT a.*, CASE WHEN b.normalized_gwh <> 0 THEN a.normalized_gwh / b.normalized_gwh - 1 END AS growth
FROM months a LEFT JOIN months b
  ON b.subba = a.subba AND b.timezone IS NOT DISTINCT FROM a.timezone AND b.month + INTERVAL 1 YEAR = a.month"""

OPERATOR_PEAK_OUTLOOK_SQL = READINGS_SQL + f""",
past AS (SELECT * FROM readings WHERE gwh IS NOT NULL AND period BETWEEN {_D} - 365 AND {_D} - 1),
active AS (
  SELECT subba, timezone, arg_max(parent, period) AS parent FROM past WHERE period >= {_D} - 7 GROUP BY subba, timezone
),
predicted AS (
  SELECT replace(series, '"', '') AS subba, CAST(ts AS DATE) AS day,
    arg_max(forecast, struct_pack(s := scored_at, f := forecast)) AS forecast
  FROM model_forecasts WHERE run_date = {_D} GROUP BY ALL
),
pairs AS (SELECT a.*, p.day, p.forecast FROM active a JOIN predicted p USING (subba)),
outlook AS (
  SELECT parent, timezone, day, sum(forecast) AS forecast_gwh, count(*) AS subregions FROM pairs GROUP BY ALL
),
sums AS (
  SELECT p.parent, p.timezone, p.day, h.period, sum(h.gwh) AS gwh
  FROM pairs p JOIN past h ON h.subba = p.subba AND h.timezone IS NOT DISTINCT FROM p.timezone GROUP BY ALL
)
SELECT o.parent, o.timezone, o.day AS period, o.forecast_gwh, o.subregions,
  (SELECT count(*) FROM active a WHERE a.parent IS NOT DISTINCT FROM o.parent
     AND a.timezone IS NOT DISTINCT FROM o.timezone) - o.subregions AS unpredicted,
  max(s.gwh) AS past_peak_gwh, count(*) FILTER (WHERE s.gwh > o.forecast_gwh) AS days_above
FROM outlook o JOIN sums s ON s.parent IS NOT DISTINCT FROM o.parent AND s.timezone IS NOT DISTINCT FROM o.timezone
  AND s.day = o.day
GROUP BY o.parent, o.timezone, o.day, o.forecast_gwh, o.subregions"""
