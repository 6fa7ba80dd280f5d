"""Jobs that build the raw and analytic tables of a run, and the views that present them.

Each function returns the rows its step builds; the daily refresh (:mod:`gridcast.plans.refresh`)
adds the checks, the stored tables and the replace-only-on-success around the same frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import DEFAULT_RUN_DATE, DEMAND_COLUMNS, LATEST_DEMAND_ROWS, WEATHER_COLUMNS
from gridcast.functions.labels import extreme_weather_flag, temperature_category, wind_category
from gridcast.operators import tables
from gridcast.operators.ordering import number_rows
from gridcast.operators.quality import check_unique
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.session import checkpointed
from gridcast.sources import landed
from gridcast.sources.published import tables_built_from


def demand_ingest(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The typed raw demand table of one run (operator CISO, Pacific time, 2022-01-01 to the run)."""
    return RunInputs(spark, tables_dir, run_date).raw_demand.select(*DEMAND_COLUMNS)


def weather_history_ingest(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The raw weather history table of one run, for the requested location."""
    return RunInputs(spark, tables_dir, run_date).weather_history.select("period", *WEATHER_COLUMNS)


def weather_forecast_ingest(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The raw weather forecast table of one run, for the requested location."""
    return RunInputs(spark, tables_dir, run_date).weather_forecast.select("period", *WEATHER_COLUMNS)


def staging_project(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The raw demand table staged: ``value`` renamed to ``electricity_value``, nothing else changed."""
    raw = RunInputs(spark, tables_dir, run_date).raw_demand
    return raw.select(
        "period",
        "subba",
        "subba_name",
        "parent",
        "parent_name",
        "timezone",
        F.col("value").alias("electricity_value"),
        "value_units",
    )


def history_build(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One run's demand in GWh joined with that day's weather, keyed by day and sub-region."""
    return RunInputs(spark, tables_dir, run_date).history.select(*tables.HISTORY_COLUMNS)


def future_build(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Every forecast-weather day of one run crossed with every sub-region of its raw demand."""
    return RunInputs(spark, tables_dir, run_date).future.select(*tables.FUTURE_COLUMNS)


def demand_weather_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run at once: the run's CISO Pacific demand joined with its archive weather by day."""
    inputs = RunInputs(spark, tables_dir)
    joined = tables.demand_weather(inputs.raw_demand, inputs.weather_history)
    return joined.select("run_date", "period", "subba", "value", *WEATHER_COLUMNS)


def future_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run at once: the run's forecast-weather days crossed with its distinct sub-regions."""
    inputs = RunInputs(spark, tables_dir)
    grid = tables.future(inputs.weather_forecast, inputs.raw_demand)
    return grid.select("run_date", "period", "subba", *WEATHER_COLUMNS)


def training_set(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The trainer's input of one run: midnight timestamp, target, series and six regressors."""
    return RunInputs(spark, tables_dir, run_date).training.select(*tables.TRAINING_COLUMNS)


def demand_weather_labels(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """For each sub-region and day of one run: demand in GWh and what kind of weather it was."""
    h = RunInputs(spark, tables_dir, run_date).history
    return h.select(
        "period",
        "subba",
        "electricity_value_gwh",
        "avg_temperature",
        temperature_category("avg_temperature").alias("temperature_category"),
        wind_category("windspeed_10m_max").alias("wind_category"),
        extreme_weather_flag("precipitation_sum", "snowfall_sum", "windspeed_10m_max").alias(
            "is_extreme_weather_day"
        ),
    )


def latest_n_demand(
    spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, n: int = LATEST_DEMAND_ROWS
) -> DataFrame:
    """The newest ``n`` raw demand rows of one run, newest day first, ranked 1..n.

    A top-k: each task keeps its best ``n`` rows and only those are merged, so at most ``n`` rows
    ever meet in one place.
    """
    raw = RunInputs(spark, tables_dir, run_date).raw_demand.select(*DEMAND_COLUMNS)
    order = [F.col("period").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in DEMAND_COLUMNS[1:]]
    top = raw.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *DEMAND_COLUMNS)


def future_sorted(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The future grid of one run numbered in day order (then sub-region, then weather)."""
    grid = RunInputs(spark, tables_dir, run_date).future.select(*tables.FUTURE_COLUMNS)
    order = [F.col("period").asc_nulls_first(), F.col("subba").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in WEATHER_COLUMNS
    ]
    return number_rows(grid, order, "position").select("position", *tables.FUTURE_COLUMNS)


def forecast_weather_join(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Each returned forecast of one run with its day, sub-region and forecast weather from the grid."""
    return RunInputs(spark, tables_dir, run_date).forecast_weather.select(*tables.FORECAST_WEATHER_COLUMNS)


def timeline_align(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Actuals and predictions of one run cut to the same columns, with their side."""
    inputs = RunInputs(spark, tables_dir, run_date)
    sides = tables.timeline_sides(inputs.history, inputs.forecast_weather)
    return sides.select("side", *tables.TIMELINE_VALUE_COLUMNS)


def actual_forecast_union(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The set union of one run's actuals and predictions, each row keyed."""
    return RunInputs(spark, tables_dir, run_date).timeline.select(*tables.TIMELINE_COLUMNS)


def timeline_build(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The published timeline of one run (tested for NULL periods by the daily refresh)."""
    return RunInputs(spark, tables_dir, run_date).timeline.select(*tables.TIMELINE_COLUMNS)


def final_build(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The timeline of one run with its four report labels."""
    return RunInputs(spark, tables_dir, run_date).stored().final.select(*tables.FINAL_COLUMNS)


def timeline_sorted(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The timeline of one run numbered newest day first."""
    t = RunInputs(spark, tables_dir, run_date).timeline.select(*tables.TIMELINE_COLUMNS)
    order = [
        F.col("period").desc_nulls_last(),
        F.col("subba").asc_nulls_first(),
        F.col("upper_bound").isNotNull().asc(),
        F.col("electricity_value_gwh").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in WEATHER_COLUMNS],
        F.col("lower_bound").asc_nulls_first(),
        F.col("upper_bound").asc_nulls_first(),
    ]
    return number_rows(t, order, "position").select("position", *tables.TIMELINE_COLUMNS)


def final_key_resolve(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One final row per key of one run: the actual with a value, else the prediction."""
    resolved = tables.resolve_keys(RunInputs(spark, tables_dir, run_date).final)
    return resolved.select(*tables.FINAL_COLUMNS)


def forecast_orphans(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Returned forecasts of one run that match no day and sub-region of its future grid."""
    inputs = RunInputs(spark, tables_dir, run_date)
    return tables.forecast_orphans(inputs.service_forecasts, inputs.future).select("series", "ts", "subba", "reason")


def timeline_key_conflicts(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Keys of one run's timeline that carry both an actual and a prediction."""
    t = RunInputs(spark, tables_dir, run_date).timeline
    return tables.key_conflicts(t).select("unique_id", "actual_rows", "predicted_rows")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views) stating what each job returns for the default run.

_WITH = "WITH " + ALL_FRAMES_SQL + "\n"
_RUN = f"run_date = DATE '{DEFAULT_RUN_DATE}'"
_W = ", ".join(WEATHER_COLUMNS)
_DEMAND = ", ".join(DEMAND_COLUMNS)
_HISTORY = ", ".join(tables.HISTORY_COLUMNS)
_FUTURE = ", ".join(tables.FUTURE_COLUMNS)
_TIMELINE = ", ".join(tables.TIMELINE_COLUMNS)
_FINAL = ", ".join(tables.FINAL_COLUMNS)
_FORECAST_WEATHER = ", ".join(tables.FORECAST_WEATHER_COLUMNS)

DEMAND_INGEST_SQL = _WITH + f"SELECT {_DEMAND} FROM raw_demand WHERE {_RUN}"
WEATHER_HISTORY_INGEST_SQL = _WITH + f"SELECT period, {_W} FROM weather_history WHERE {_RUN}"
WEATHER_FORECAST_INGEST_SQL = _WITH + f"SELECT period, {_W} FROM weather_forecast WHERE {_RUN}"

STAGING_PROJECT_SQL = _WITH + f"""
SELECT period, subba, subba_name, parent, parent_name, timezone, value AS electricity_value, value_units
FROM raw_demand WHERE {_RUN}"""

HISTORY_BUILD_SQL = _WITH + f"SELECT {_HISTORY} FROM history WHERE {_RUN}"
FUTURE_BUILD_SQL = _WITH + f"SELECT {_FUTURE} FROM future WHERE {_RUN}"

DEMAND_WEATHER_JOIN_SQL = _WITH + f"""
SELECT d.run_date, d.period, d.subba, d.value, {", ".join("w." + c for c in WEATHER_COLUMNS)}
FROM raw_demand d LEFT JOIN weather_history w ON d.run_date = w.run_date AND d.period = w.period"""

FUTURE_GRID_SQL = _WITH + f"SELECT run_date, period, subba, {_W} FROM future"

TRAINING_SET_SQL = _WITH + f"""
SELECT CAST(period AS TIMESTAMP) AS date, electricity_value_gwh, subba, {_W} FROM history WHERE {_RUN}"""

DEMAND_WEATHER_LABELS_SQL = _WITH + f"""
SELECT period, subba, electricity_value_gwh, avg_temperature,
  CASE WHEN avg_temperature IS NULL THEN 'Unknown' WHEN avg_temperature < 0 THEN 'Cold'
       WHEN avg_temperature <= 15 THEN 'Cool' ELSE 'Warm' END AS temperature_category,
  CASE WHEN windspeed_10m_max > 20 THEN 'High Wind' WHEN windspeed_10m_max >= 10 THEN 'Moderate Wind'
       ELSE 'Low Wind' END AS wind_category,
  CASE WHEN precipitation_sum > 50 OR snowfall_sum > 10 OR windspeed_10m_max > 25 THEN 1 ELSE 0 END
    AS is_extreme_weather_day
FROM history WHERE {_RUN}"""

LATEST_N_DEMAND_SQL = _WITH + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY period DESC NULLS LAST, subba ASC NULLS FIRST,
      subba_name ASC NULLS FIRST, parent ASC NULLS FIRST, parent_name ASC NULLS FIRST,
      timezone ASC NULLS FIRST, value ASC NULLS FIRST, value_units ASC NULLS FIRST) AS INTEGER) AS rank,
    {_DEMAND}
  FROM raw_demand WHERE {_RUN})
WHERE rank <= {LATEST_DEMAND_ROWS}"""

FUTURE_SORTED_SQL = _WITH + f"""
SELECT CAST(row_number() OVER (ORDER BY period ASC NULLS FIRST, subba ASC NULLS FIRST,
    {", ".join(c + " ASC NULLS FIRST" for c in WEATHER_COLUMNS)}) AS INTEGER) AS position, {_FUTURE}
FROM future WHERE {_RUN}"""

FORECAST_WEATHER_JOIN_SQL = _WITH + f"SELECT {_FORECAST_WEATHER} FROM forecast_weather WHERE {_RUN}"

TIMELINE_ALIGN_SQL = _WITH + f"""
SELECT side, period, electricity_value_gwh, subba, {_W}, lower_bound, upper_bound
FROM timeline_sides WHERE {_RUN}"""

ACTUAL_FORECAST_UNION_SQL = _WITH + f"SELECT {_TIMELINE} FROM timeline WHERE {_RUN}"
TIMELINE_BUILD_SQL = ACTUAL_FORECAST_UNION_SQL
FINAL_BUILD_SQL = _WITH + f"SELECT {_FINAL} FROM final WHERE {_RUN}"

TIMELINE_SORTED_SQL = _WITH + f"""
SELECT CAST(row_number() OVER (ORDER BY period DESC NULLS LAST, subba ASC NULLS FIRST,
    (upper_bound IS NOT NULL) ASC, electricity_value_gwh ASC NULLS FIRST,
    {", ".join(c + " ASC NULLS FIRST" for c in WEATHER_COLUMNS)}, lower_bound ASC NULLS FIRST,
    upper_bound ASC NULLS FIRST) AS INTEGER) AS position, {_TIMELINE}
FROM timeline WHERE {_RUN}"""

FINAL_KEY_RESOLVE_SQL = _WITH + f"""
SELECT {_FINAL} FROM (
  SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY
      CASE WHEN upper_bound IS NULL AND electricity_value_gwh IS NOT NULL THEN 0
           WHEN upper_bound IS NOT NULL THEN 1 ELSE 2 END,
      electricity_value_gwh DESC NULLS LAST, lower_bound DESC NULLS LAST,
      {", ".join(c + " ASC NULLS FIRST" for c in WEATHER_COLUMNS)}, upper_bound ASC NULLS FIRST) AS rn
  FROM final WHERE {_RUN} AND unique_id IS NOT NULL)
WHERE rn = 1"""

FORECAST_ORPHANS_SQL = _WITH + f"""
SELECT DISTINCT f.series, f.ts, replace(f.series, '"', '') AS subba,
  CASE WHEN EXISTS (SELECT 1 FROM future g WHERE g.{_RUN} AND g.subba = replace(f.series, '"', ''))
       THEN 'day outside grid' ELSE 'unknown series' END AS reason
FROM service_forecasts f
WHERE f.{_RUN} AND NOT EXISTS (
  SELECT 1 FROM future g WHERE g.{_RUN} AND g.subba = replace(f.series, '"', '') AND g.period = CAST(f.ts AS DATE))"""

TIMELINE_KEY_CONFLICTS_SQL = _WITH + f"""
SELECT unique_id, count(*) FILTER (WHERE upper_bound IS NULL) AS actual_rows,
  count(*) FILTER (WHERE upper_bound IS NOT NULL) AS predicted_rows
FROM timeline WHERE {_RUN} AND unique_id IS NOT NULL
GROUP BY unique_id
HAVING count(*) FILTER (WHERE upper_bound IS NULL) > 0 AND count(*) FILTER (WHERE upper_bound IS NOT NULL) > 0"""


# ---------------------------------------------------------------------------------------------
# Loading steps as jobs of their own: scan by logical name, normalize, load, materialize.


def source_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed responses of both feeds read by their logical names, without bodies: one row per
    response with its feed, run, landing time, HTTP status and body size."""
    demand = landed.demand_pages(spark, tables_dir).select(
        F.lit("demand_pages").alias("source"),
        "page_id",
        "run_date",
        "fetched_at",
        "status",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    weather = landed.weather_pages(spark, tables_dir).select(
        F.lit("weather_pages").alias("source"),
        "page_id",
        "run_date",
        "fetched_at",
        "status",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    return demand.unionByName(weather)


def demand_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded demand record as the eight typed record columns (hyphens renamed, value as
    DOUBLE, a missing value NULL)."""
    return RunInputs(spark, tables_dir).demand_records.select(*DEMAND_COLUMNS)


def weather_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded weather day (archive and forecast) as period and the six weather doubles."""
    inputs = RunInputs(spark, tables_dir)
    days = inputs.weather_history_days.unionByName(inputs.weather_forecast_days)
    return days.select("period", *WEATHER_COLUMNS)


def _load(spark: SparkSession, tables_dir: str, name: str, table: DataFrame, keys: list[str], run_date: str) -> DataFrame:
    """Check ``keys`` are unique, replace the published table ``name`` and return its rows."""
    table = checkpointed(table)
    check_unique(table, keys, f"{name} key").raise_if_failed()
    return tables_built_from(spark, tables_dir).replace({name: table}, run_date).read(name)


def demand_load(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Replace the table ``raw_demand`` with one run's rows, after a key check on (period, subba), and read it back.

    Raises when the key check fails, leaving the table as it was.
    """
    raw = RunInputs(spark, tables_dir, run_date).raw_demand.select(*DEMAND_COLUMNS)
    return _load(spark, tables_dir, "raw_demand", raw, ["period", "subba"], run_date)


def weather_load(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE, table: str = "weather_history") -> DataFrame:
    """Replace ``weather_history`` or ``weather_forecast`` with one run's rows, after a key check on period, and read it back."""
    raw = getattr(RunInputs(spark, tables_dir, run_date), table).select("period", *WEATHER_COLUMNS)
    return _load(spark, tables_dir, table, raw, ["period"], run_date)


def materialize_table(spark: SparkSession, tables_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Replace the table ``final`` with one run's rows and read it back."""
    final = RunInputs(spark, tables_dir, run_date).final.select(*tables.FINAL_COLUMNS)
    return tables_built_from(spark, tables_dir).replace({"final": final}, run_date).read("final")


SOURCE_SCAN_SQL = """
SELECT 'demand_pages' AS source, page_id, run_date, fetched_at, status, CAST(octet_length(encode(body)) AS BIGINT) AS body_bytes
FROM demand_pages
UNION ALL
SELECT 'weather_pages', page_id, run_date, fetched_at, status, CAST(octet_length(encode(body)) AS BIGINT)
FROM weather_pages"""

DEMAND_NORMALIZE_SQL = _WITH + f"SELECT {_DEMAND} FROM demand_records"

WEATHER_NORMALIZE_SQL = _WITH + f"SELECT period, {_W} FROM weather_days WHERE endpoint IN ('archive', 'forecast')"
