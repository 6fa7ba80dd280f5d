"""Report and monitoring jobs: demand profiles, weather and forecast accuracy, change tracking.

They are aggregations keyed by series, operator, run or category. Every one aggregates partially on
the executors before shuffling (sums, counts, maxima of structs, mergeable sketches), so a key that
holds a third of all rows costs one row per task at the shuffle, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_RUN_DATE, DEMAND_COLUMNS, WEATHER_COLUMNS, WEATHER_MEASURES
from gridcast.functions.values import demand_to_gwh, series_unquote, timestamp_to_day
from gridcast.operators import revisions
from gridcast.operators.quality import duplicate_keys, key_text
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.sources import feeds, landed

# Theta sketch size (log2 of nominal entries): exact below 16,384 distinct values, and about 0.8%
# relative standard error above.
SERIES_SKETCH_LG_ENTRIES = 14
# Rank accuracy of the percentile sketch: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10000
STOPPED_AFTER_DAYS = 7


def _records(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return RunInputs(spark, tables_dir, run_date).demand_records


def distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sub-region code in all landed demand, with its operators and record count."""
    recs = _records(spark, tables_dir)
    return recs.groupBy("subba").agg(
        F.count_distinct("parent").alias("parents"), F.count(F.lit(1)).alias("records")
    )


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct sub-regions per operator, from a mergeable theta sketch."""
    recs = _records(spark, tables_dir).where(F.col("parent").isNotNull() & F.col("subba").isNotNull())
    # The sketch ignores empty texts, so each code gets a prefix.
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(concat('s', subba), {SERIES_SKETCH_LG_ENTRIES}))")
    return recs.groupBy("parent").agg(sketch.cast("double").alias("series_estimate"))


def approx_demand_quantiles(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of daily demand per sub-region and time zone."""
    recs = _records(spark, tables_dir, run_date).where(F.col("value").isNotNull())
    rows = recs.select(*DEMAND_COLUMNS).distinct()
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    agg = rows.groupBy("subba", "timezone").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "subba",
        "timezone",
        "n",
        F.col("_q")[0].alias("p05"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p95"),
    )


def operator_daily_totals(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Total daily demand per operator and time zone, with the number of reporting sub-regions."""
    raw = RunInputs(spark, tables_dir, run_date).raw_demand_all_operators
    return raw.groupBy("parent", "timezone", "period").agg(
        F.count_distinct(F.when(F.col("value").isNotNull(), F.col("subba"))).alias("subregions"),
        (F.sum("value") / F.lit(1000.0)).alias("total_gwh"),
    )


def _actual_final(spark: SparkSession, tables_dir: str, run_date: str) -> DataFrame:
    final = RunInputs(spark, tables_dir, run_date).final
    return final.where(
        (F.col("actual_predicted_flag") == "Actual") & F.col("electricity_value_gwh").isNotNull()
    )


def demand_by_weather_category(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Average actual demand per temperature and wind category of one run's final table."""
    rows = _actual_final(spark, tables_dir, run_date)
    return rows.groupBy("temperature_category", "wind_category").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("electricity_value_gwh").alias("mean_gwh"),
        F.count_if(F.col("is_extreme_weather_day") == 1).alias("extreme_days"),
    )


def extreme_day_demand(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each sub-region's actual demand on extreme-weather days against other days."""
    rows = _actual_final(spark, tables_dir, run_date)
    extreme = F.col("is_extreme_weather_day") == 1
    agg = rows.groupBy("subba").agg(
        F.count_if(extreme).alias("extreme_rows"),
        F.count_if(~extreme).alias("normal_rows"),
        F.avg(F.when(extreme, F.col("electricity_value_gwh"))).alias("extreme_mean"),
        F.avg(F.when(~extreme, F.col("electricity_value_gwh"))).alias("normal_mean"),
    )
    ratio = F.when(F.col("normal_mean") != 0, F.col("extreme_mean") / F.col("normal_mean"))
    return agg.withColumn("ratio", ratio)


def weather_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather forecasts scored against later archive values, per location and lead time."""
    pages = landed.weather_pages(spark, tables_dir)
    forecasts = feeds.weather_forecast_days(pages).select(
        "run_date", "latitude", "longitude", "period", *WEATHER_COLUMNS
    ).distinct()
    archive = feeds.weather_history_days(pages).where(F.col("period").isNotNull())

    def observed(measure: str) -> F.Column:
        rank = F.struct("run_date", "fetched_at", "page_id", (-F.col("pos")).alias("_np"), F.col(measure).alias("v"))
        return F.max(F.when(F.col(measure).isNotNull(), rank))["v"].alias(f"obs_{measure}")

    obs = archive.groupBy("latitude", "longitude", "period").agg(
        observed("avg_temperature"), observed("windspeed_10m_max")
    )
    pairs = forecasts.join(obs, ["latitude", "longitude", "period"], "inner").withColumn(
        "lead_days", F.datediff("period", "run_date")
    )
    t_ok = F.col("avg_temperature").isNotNull() & F.col("obs_avg_temperature").isNotNull()
    w_ok = F.col("windspeed_10m_max").isNotNull() & F.col("obs_windspeed_10m_max").isNotNull()
    agg = pairs.groupBy("latitude", "longitude", "lead_days").agg(
        F.count_if(t_ok).alias("temp_pairs"),
        F.avg(F.when(t_ok, F.abs(F.col("avg_temperature") - F.col("obs_avg_temperature")))).alias("temp_mae"),
        F.count_if(w_ok).alias("wind_pairs"),
        F.avg(F.when(w_ok, F.abs(F.col("windspeed_10m_max") - F.col("obs_windspeed_10m_max")))).alias("wind_mae"),
    )
    return agg.where((F.col("temp_pairs") + F.col("wind_pairs")) > 0).select(
        "latitude", "longitude", F.col("lead_days").cast("int"), "temp_pairs", "temp_mae", "wind_pairs", "wind_mae"
    )


def demand_completeness(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """How complete one run's daily series is, per sub-region and time zone."""
    recs = _records(spark, tables_dir, run_date).where(F.col("period").isNotNull() & F.col("subba").isNotNull())
    per_day = recs.groupBy("subba", "timezone", "period").agg(
        F.max(F.col("value").isNotNull()).alias("_has_value")
    )
    agg = per_day.groupBy("subba", "timezone").agg(
        F.min("period").alias("first_day"),
        F.max("period").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.count_if(~F.col("_has_value")).alias("null_days"),
    )
    cutoff = F.date_sub(F.to_date(F.lit(run_date)), STOPPED_AFTER_DAYS)
    return agg.select(
        "subba",
        "timezone",
        "first_day",
        "last_day",
        "days",
        (F.datediff("last_day", "first_day") + 1 - F.col("days")).cast("bigint").alias("missing_days"),
        "null_days",
        F.when(F.col("last_day") >= cutoff, F.lit("active")).otherwise(F.lit("stopped")).alias("status"),
    )


def series_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sub-region: first and last run holding it, first and last day with a value, time zones."""
    recs = _records(spark, tables_dir).where(F.col("subba").isNotNull())
    valued = F.when(F.col("value").isNotNull(), F.col("period"))
    return recs.groupBy("subba").agg(
        F.min("run_date").alias("first_run"),
        F.max("run_date").alias("last_run"),
        F.min(valued).alias("first_value_day"),
        F.max(valued).alias("last_value_day"),
        F.count_distinct("timezone").alias("timezones"),
    )


def history_weather_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: history rows, rows whose day has no weather, rows whose matched weather is NULL."""
    inputs = RunInputs(spark, tables_dir)
    days = inputs.weather_history.select("run_date", "period").distinct().withColumn("_has_day", F.lit(True))
    hist = inputs.history.join(days, ["run_date", "period"], "left")
    agg = hist.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_has_day").isNull()).alias("no_weather_day"),
        F.count_if(F.col("_has_day").isNotNull() & F.col("avg_temperature").isNull()).alias("null_weather"),
    )
    runs = inputs.demand_pages.select("run_date").distinct()
    out = runs.join(agg, "run_date", "left")
    return out.select(
        "run_date",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("no_weather_day", F.lit(0)).cast("bigint").alias("no_weather_day"),
        F.coalesce("null_weather", F.lit(0)).cast("bigint").alias("null_weather"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand days that first appeared in a later run than the one that should have carried them."""
    inputs = RunInputs(spark, tables_dir)
    recs = inputs.demand_records.where(F.col("period").isNotNull() & F.col("subba").isNotNull())
    first = recs.groupBy(*revisions.DEMAND_KEY).agg(F.min("run_date").alias("first_run"))
    runs = revisions.run_sequence(inputs.demand_pages)
    seq = runs.select(F.col("run_date").alias("first_run"), "prev_run")
    late = first.join(F.broadcast(seq), "first_run", "inner").where(
        F.col("prev_run").isNotNull() & (F.col("period") <= F.col("prev_run"))
    )
    return late.select(
        "subba", "timezone", "period", "first_run", F.datediff("first_run", "period").cast("int").alias("lag_days")
    )


def current_demand_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current demand table computed in one pass (the same rows the run-by-run upsert stores)."""
    recs = _records(spark, tables_dir)
    return revisions.current_view(revisions.merge_current(None, recs)).select(*revisions.CURRENT_COLUMNS)


def demand_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every demand value that changed between one run and the next (late corrections)."""
    inputs = RunInputs(spark, tables_dir)
    per_run = revisions.winning_demand(inputs.demand_records, per_run=True)
    runs = revisions.run_sequence(inputs.demand_pages)
    changed = revisions.consecutive_changes(per_run, revisions.DEMAND_KEY, ["value"], runs)
    return changed.select(
        "subba", "timezone", "period", "run_date", F.col("_prev_value").alias("previous_value"), "value"
    )


def weather_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive weather values that changed between consecutive runs, per location and day."""
    pages = landed.weather_pages(spark, tables_dir)
    per_run = revisions.winning_weather(feeds.weather_history_days(pages))
    runs = revisions.run_sequence(pages)
    changed = revisions.consecutive_changes(per_run, revisions.WEATHER_KEY, WEATHER_MEASURES, runs)
    return changed.select(
        "latitude", "longitude", "period", "run_date", F.col("_changed").cast("int").alias("changed")
    )


# ---------------------------------------------------------------------------------------------
# The service's forecasts scored against later actuals


def service_pairs(spark: SparkSession, tables_dir: str, actuals_run: str) -> DataFrame:
    forecasts = landed.model_forecasts(spark, tables_dir).distinct()
    recs = RunInputs(spark, tables_dir, actuals_run).demand_records
    actual = revisions.winning_demand(recs, per_run=True).where(F.col("value").isNotNull())
    actual = actual.select("subba", "timezone", "period", demand_to_gwh("value").alias("actual"))
    fc = forecasts.withColumns({"subba": series_unquote("series"), "period": timestamp_to_day("ts")})
    return fc.join(actual, ["subba", "period"], "inner")


def forecast_accuracy_backtest(spark: SparkSession, tables_dir: str, actuals_run: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The service's past predictions against the actuals that arrived later, per model, zone, lead."""
    pairs = service_pairs(spark, tables_dir, actuals_run)
    err = F.col("actual") - F.col("forecast")
    bounded = F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()
    inside = (F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))
    agg = pairs.withColumn("lead_days", F.datediff("period", "run_date").cast("int")).groupBy(
        "model_name", "timezone", "lead_days"
    ).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(-err).alias("bias"),
        F.avg(F.when(bounded, inside.cast("double"))).alias("coverage"),
    )
    return agg


def interval_coverage(spark: SparkSession, tables_dir: str, actuals_run: str = DEFAULT_RUN_DATE) -> DataFrame:
    """How often the service's 95% intervals held the actual demand, per sub-region and time zone."""
    pairs = service_pairs(spark, tables_dir, actuals_run).where(
        F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()
    )
    inside = (F.col("lower_bound") <= F.col("actual")) & (F.col("actual") <= F.col("upper_bound"))
    agg = pairs.groupBy("subba", "timezone").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(inside).alias("inside"),
        F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_width"),
    )
    return agg.select(
        "subba", "timezone", "pairs", "inside", (F.col("inside") / F.col("pairs")).alias("coverage"), "mean_width"
    )


# ---------------------------------------------------------------------------------------------
# Checks as reports


def not_null_check(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """NULL periods in one run's history and timeline, with pass or fail."""
    inputs = RunInputs(spark, tables_dir, run_date)
    hist = inputs.history.agg(F.count_if(F.col("period").isNull()).alias("failures")).withColumn(
        "table_name", F.lit("history")
    )
    tl = inputs.timeline.agg(F.count_if(F.col("period").isNull()).alias("failures")).withColumn(
        "table_name", F.lit("timeline")
    )
    both = hist.unionByName(tl)
    return both.select(
        "table_name",
        F.lit("period").alias("column_name"),
        "failures",
        (F.col("failures") == 0).alias("passed"),
    )


def primary_key_check(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Key values that occur more than once in the declared-unique tables of one run."""
    inputs = RunInputs(spark, tables_dir, run_date)
    checks = [
        ("raw_demand", inputs.raw_demand, ["period", "subba"]),
        ("weather_history", inputs.weather_history, ["period"]),
        ("weather_forecast", inputs.weather_forecast, ["period"]),
        ("history", inputs.history, ["unique_id"]),
        ("future", inputs.future, ["unique_id"]),
    ]
    parts = []
    for name, df, keys in checks:
        dup = duplicate_keys(df, keys)
        parts.append(dup.select(F.lit(name).alias("table_name"), key_text(keys).alias("key_value"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views) stating what each job returns.

_WITH = "WITH " + ALL_FRAMES_SQL + "\n"
_D = f"DATE '{DEFAULT_RUN_DATE}'"

_DEMAND_PER_RUN = """
demand_per_run AS (
  SELECT subba, timezone, period, run_date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY subba, timezone, period, run_date
      ORDER BY fetched_at DESC, page_id DESC, value DESC NULLS LAST, parent DESC NULLS LAST,
               subba_name DESC NULLS LAST) AS rn
    FROM demand_records WHERE period IS NOT NULL AND subba IS NOT NULL)
  WHERE rn = 1
)"""

DISTINCT_SERIES_SQL = _WITH + """
SELECT subba, count(DISTINCT parent) AS parents, count(*) AS records FROM demand_records GROUP BY subba"""

APPROX_SERIES_COUNT_SQL = _WITH + """
SELECT parent, CAST(count(DISTINCT subba) AS DOUBLE) AS series_estimate
FROM demand_records WHERE parent IS NOT NULL AND subba IS NOT NULL GROUP BY parent"""

OPERATOR_DAILY_TOTALS_SQL = _WITH + f"""
SELECT parent, timezone, period, count(DISTINCT subba) FILTER (WHERE value IS NOT NULL) AS subregions,
  sum(value) / 1000.0 AS total_gwh
FROM raw_demand_all WHERE run_date = {_D} GROUP BY parent, timezone, period"""

DEMAND_BY_WEATHER_CATEGORY_SQL = _WITH + f"""
SELECT temperature_category, wind_category, count(*) AS rows, avg(electricity_value_gwh) AS mean_gwh,
  count(*) FILTER (WHERE is_extreme_weather_day = 1) AS extreme_days
FROM final
WHERE run_date = {_D} AND actual_predicted_flag = 'Actual' AND electricity_value_gwh IS NOT NULL
GROUP BY temperature_category, wind_category"""

EXTREME_DAY_DEMAND_SQL = _WITH + f"""
SELECT subba, extreme_rows, normal_rows, extreme_mean, normal_mean,
  CASE WHEN normal_mean <> 0 THEN extreme_mean / normal_mean END AS ratio
FROM (
  SELECT subba, count(*) FILTER (WHERE is_extreme_weather_day = 1) AS extreme_rows,
    count(*) FILTER (WHERE is_extreme_weather_day = 0) AS normal_rows,
    avg(electricity_value_gwh) FILTER (WHERE is_extreme_weather_day = 1) AS extreme_mean,
    avg(electricity_value_gwh) FILTER (WHERE is_extreme_weather_day = 0) AS normal_mean
  FROM final
  WHERE run_date = {_D} AND actual_predicted_flag = 'Actual' AND electricity_value_gwh IS NOT NULL
  GROUP BY subba)"""

WEATHER_FORECAST_ERROR_SQL = _WITH + """,
fc AS (
  SELECT DISTINCT run_date, latitude, longitude, period, min_temperature, max_temperature, avg_temperature,
    precipitation_sum, snowfall_sum, windspeed_10m_max
  FROM weather_days WHERE endpoint = 'forecast'
),
arch AS (SELECT * FROM weather_days WHERE endpoint = 'archive' AND period IS NOT NULL),
obs_t AS (
  SELECT latitude, longitude, period, avg_temperature AS obs FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, period
      ORDER BY run_date DESC, fetched_at DESC, page_id DESC, pos ASC) AS rn
    FROM arch WHERE avg_temperature IS NOT NULL) WHERE rn = 1
),
obs_w AS (
  SELECT latitude, longitude, period, windspeed_10m_max AS obs FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, period
      ORDER BY run_date DESC, fetched_at DESC, page_id DESC, pos ASC) AS rn
    FROM arch WHERE windspeed_10m_max IS NOT NULL) WHERE rn = 1
),
pairs AS (
  SELECT fc.latitude, fc.longitude, CAST(fc.period - fc.run_date AS INTEGER) AS lead_days,
    fc.avg_temperature AS ft, t.obs AS ot, fc.windspeed_10m_max AS fw, w.obs AS ow
  FROM fc LEFT JOIN obs_t t USING (latitude, longitude, period) LEFT JOIN obs_w w USING (latitude, longitude, period)
)
SELECT latitude, longitude, lead_days,
  count(*) FILTER (WHERE ft IS NOT NULL AND ot IS NOT NULL) AS temp_pairs,
  avg(abs(ft - ot)) FILTER (WHERE ft IS NOT NULL AND ot IS NOT NULL) AS temp_mae,
  count(*) FILTER (WHERE fw IS NOT NULL AND ow IS NOT NULL) AS wind_pairs,
  avg(abs(fw - ow)) FILTER (WHERE fw IS NOT NULL AND ow IS NOT NULL) AS wind_mae
FROM pairs GROUP BY latitude, longitude, lead_days
HAVING count(*) FILTER (WHERE (ft IS NOT NULL AND ot IS NOT NULL) OR (fw IS NOT NULL AND ow IS NOT NULL)) > 0"""

DEMAND_COMPLETENESS_SQL = _WITH + f""",
per_day AS (
  SELECT subba, timezone, period, bool_or(value IS NOT NULL) AS has_value
  FROM demand_records WHERE run_date = {_D} AND period IS NOT NULL AND subba IS NOT NULL
  GROUP BY subba, timezone, period
)
SELECT subba, timezone, min(period) AS first_day, max(period) AS last_day, count(*) AS days,
  CAST(date_diff('day', min(period), max(period)) + 1 - count(*) AS BIGINT) AS missing_days,
  count(*) FILTER (WHERE NOT has_value) AS null_days,
  CASE WHEN max(period) >= {_D} - INTERVAL {STOPPED_AFTER_DAYS} DAY THEN 'active' ELSE 'stopped' END AS status
FROM per_day GROUP BY subba, timezone"""

SERIES_LIFECYCLE_SQL = _WITH + """
SELECT subba, min(run_date) AS first_run, max(run_date) AS last_run,
  min(period) FILTER (WHERE value IS NOT NULL) AS first_value_day,
  max(period) FILTER (WHERE value IS NOT NULL) AS last_value_day,
  count(DISTINCT timezone) AS timezones
FROM demand_records WHERE subba IS NOT NULL GROUP BY subba"""

HISTORY_WEATHER_COVERAGE_SQL = _WITH + """,
days AS (SELECT DISTINCT run_date, period FROM weather_history),
cov AS (
  SELECT h.run_date, count(*) AS rows, count(*) FILTER (WHERE d.period IS NULL) AS no_weather_day,
    count(*) FILTER (WHERE d.period IS NOT NULL AND h.avg_temperature IS NULL) AS null_weather
  FROM history h LEFT JOIN days d ON h.run_date = d.run_date AND h.period = d.period
  GROUP BY h.run_date
)
SELECT r.run_date, coalesce(rows, 0) AS rows, coalesce(no_weather_day, 0) AS no_weather_day,
  coalesce(null_weather, 0) AS null_weather
FROM (SELECT DISTINCT run_date FROM demand_pages) r LEFT JOIN cov USING (run_date)"""

LATE_ARRIVALS_SQL = _WITH + """,
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run FROM (SELECT DISTINCT run_date FROM demand_pages)),
firsts AS (
  SELECT subba, timezone, period, min(run_date) AS first_run FROM demand_records
  WHERE period IS NOT NULL AND subba IS NOT NULL GROUP BY subba, timezone, period
)
SELECT subba, timezone, period, first_run, CAST(first_run - period AS INTEGER) AS lag_days
FROM firsts JOIN runs ON firsts.first_run = runs.run_date
WHERE runs.prev_run IS NOT NULL AND period <= runs.prev_run"""

DEMAND_REVISIONS_SQL = _WITH + "," + _DEMAND_PER_RUN + """,
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run FROM (SELECT DISTINCT run_date FROM demand_pages)),
paired AS (
  SELECT *, lag(run_date) OVER w AS prev_held, lag(value) OVER w AS previous_value
  FROM demand_per_run WINDOW w AS (PARTITION BY subba, timezone, period ORDER BY run_date)
)
SELECT subba, timezone, period, paired.run_date, previous_value, value
FROM paired JOIN runs ON paired.run_date = runs.run_date
WHERE prev_held = runs.prev_run AND previous_value IS DISTINCT FROM value"""

WEATHER_REVISIONS_SQL = _WITH + """,
per_run AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY latitude, longitude, period, run_date
      ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS rn
    FROM weather_days WHERE endpoint = 'archive' AND period IS NOT NULL)
  WHERE rn = 1
),
runs AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_run FROM (SELECT DISTINCT run_date FROM weather_pages)),
paired AS (
  SELECT latitude, longitude, period, run_date, lag(run_date) OVER w AS prev_held,
    (CASE WHEN lag(max_temperature) OVER w IS DISTINCT FROM max_temperature THEN 1 ELSE 0 END
     + CASE WHEN lag(min_temperature) OVER w IS DISTINCT FROM min_temperature THEN 1 ELSE 0 END
     + CASE WHEN lag(precipitation_sum) OVER w IS DISTINCT FROM precipitation_sum THEN 1 ELSE 0 END
     + CASE WHEN lag(snowfall_sum) OVER w IS DISTINCT FROM snowfall_sum THEN 1 ELSE 0 END
     + CASE WHEN lag(windspeed_10m_max) OVER w IS DISTINCT FROM windspeed_10m_max THEN 1 ELSE 0 END) AS changed
  FROM per_run WINDOW w AS (PARTITION BY latitude, longitude, period ORDER BY run_date)
)
SELECT latitude, longitude, period, paired.run_date, CAST(changed AS INTEGER) AS changed
FROM paired JOIN runs ON paired.run_date = runs.run_date
WHERE prev_held = runs.prev_run AND changed > 0"""

SERVICE_PAIRS_SQL = "," + _DEMAND_PER_RUN + f""",
actuals AS (SELECT subba, timezone, period, value / 1000 AS actual FROM demand_per_run
            WHERE run_date = {_D} AND value IS NOT NULL),
fc AS (SELECT DISTINCT * FROM model_forecasts),
pairs AS (
  SELECT fc.*, a.timezone, a.actual, CAST(CAST(fc.ts AS DATE) - fc.run_date AS INTEGER) AS lead_days
  FROM fc JOIN actuals a ON a.subba = replace(fc.series, '"', '') AND a.period = CAST(fc.ts AS DATE)
)"""

FORECAST_ACCURACY_BACKTEST_SQL = _WITH + SERVICE_PAIRS_SQL + """
SELECT model_name, timezone, lead_days, count(*) AS pairs, avg(abs(actual - forecast)) AS mae,
  avg(forecast - actual) AS bias,
  avg(CASE WHEN lower_bound <= actual AND actual <= upper_bound THEN 1.0 ELSE 0.0 END)
    FILTER (WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL) AS coverage
FROM pairs GROUP BY model_name, timezone, lead_days"""

INTERVAL_COVERAGE_SQL = _WITH + SERVICE_PAIRS_SQL + """
SELECT replace(series, '"', '') AS subba, timezone, count(*) AS pairs,
  count(*) FILTER (WHERE lower_bound <= actual AND actual <= upper_bound) AS inside,
  count(*) FILTER (WHERE lower_bound <= actual AND actual <= upper_bound) / count(*) AS coverage,
  avg(upper_bound - lower_bound) AS mean_width
FROM pairs WHERE lower_bound IS NOT NULL AND upper_bound IS NOT NULL
GROUP BY replace(series, '"', ''), timezone"""

NOT_NULL_CHECK_SQL = _WITH + f"""
SELECT 'history' AS table_name, 'period' AS column_name, count(*) FILTER (WHERE period IS NULL) AS failures,
  count(*) FILTER (WHERE period IS NULL) = 0 AS passed
FROM history WHERE run_date = {_D}
UNION ALL
SELECT 'timeline', 'period', count(*) FILTER (WHERE period IS NULL), count(*) FILTER (WHERE period IS NULL) = 0
FROM timeline WHERE run_date = {_D}"""

PRIMARY_KEY_CHECK_SQL = _WITH + f"""
SELECT 'raw_demand' AS table_name, coalesce(CAST(period AS VARCHAR), '') || '|' || coalesce(subba, '') AS key_value,
  count(*) AS rows
FROM raw_demand WHERE run_date = {_D} GROUP BY period, subba HAVING count(*) > 1
UNION ALL
SELECT 'weather_history', coalesce(CAST(period AS VARCHAR), ''), count(*)
FROM weather_history WHERE run_date = {_D} GROUP BY period HAVING count(*) > 1
UNION ALL
SELECT 'weather_forecast', coalesce(CAST(period AS VARCHAR), ''), count(*)
FROM weather_forecast WHERE run_date = {_D} GROUP BY period HAVING count(*) > 1
UNION ALL
SELECT 'history', coalesce(unique_id, ''), count(*)
FROM history WHERE run_date = {_D} GROUP BY unique_id HAVING count(*) > 1
UNION ALL
SELECT 'future', coalesce(unique_id, ''), count(*)
FROM future WHERE run_date = {_D} GROUP BY unique_id HAVING count(*) > 1"""

DEMAND_CURRENT_UPSERT_SQL = _WITH + """
SELECT subba, timezone, period, parent, subba_name, value, run_date AS last_run FROM (
  SELECT *, row_number() OVER (PARTITION BY subba, timezone, period
    ORDER BY run_date DESC, fetched_at DESC, page_id DESC, value DESC NULLS LAST, parent DESC NULLS LAST,
             subba_name DESC NULLS LAST) AS rn
  FROM demand_records WHERE period IS NOT NULL AND subba IS NOT NULL)
WHERE rn = 1"""
