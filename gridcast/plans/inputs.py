"""The frames a job derives from a folder of landed tables, built lazily and only once.

``RunInputs(spark, tables_dir, run_date)`` restricts every landed table to one run (the filter on
``run_date`` is pushed into the Parquet scan); with ``run_date=None`` it covers every run, or every run
``before`` a date, and every derived frame keeps ``run_date`` as a key column so the runs stay apart.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import HISTORY_START, LATITUDE, LONGITUDE, PARENT, SERVICE_MODEL_NAME, TIMEZONE
from gridcast.operators import ingest, tables
from gridcast.session import checkpointed
from gridcast.sources import feeds, landed


class RunInputs:
    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        run_date: str | None = None,
        parent: str | None = PARENT,
        timezone: str | None = TIMEZONE,
        latitude: float = LATITUDE,
        longitude: float = LONGITUDE,
        start: str = HISTORY_START,
        model_name: str | None = SERVICE_MODEL_NAME,
        before: str | None = None,
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.run_date = run_date
        self.parent = parent
        self.timezone = timezone
        self.latitude = latitude
        self.longitude = longitude
        self.start = start
        self.model_name = model_name
        self.before = before

    def _restrict(self, df: DataFrame) -> DataFrame:
        if self.before is not None:
            df = df.where(F.col("run_date") < F.to_date(F.lit(self.before)))
        if self.run_date is None:
            return df
        return df.where(F.col("run_date") == F.to_date(F.lit(self.run_date)))

    def stored(self) -> RunInputs:
        """Store the raw tables, so that everything built on them decodes each feed once."""
        for name in ("raw_demand", "weather_history", "weather_forecast"):
            self.__dict__[name] = checkpointed(getattr(self, name))
        return self

    # -- landed ---------------------------------------------------------------------------------

    @cached_property
    def demand_pages(self) -> DataFrame:
        return self._restrict(landed.demand_pages(self.spark, self.tables_dir))

    @cached_property
    def weather_pages(self) -> DataFrame:
        return self._restrict(landed.weather_pages(self.spark, self.tables_dir))

    @cached_property
    def model_forecasts(self) -> DataFrame:
        return self._restrict(landed.model_forecasts(self.spark, self.tables_dir))

    # -- decoded --------------------------------------------------------------------------------

    @cached_property
    def demand_records(self) -> DataFrame:
        return feeds.demand_records(self.demand_pages)

    @cached_property
    def demand_readings(self) -> DataFrame:
        return feeds.demand_readings(self.demand_pages)

    @cached_property
    def weather_history_days(self) -> DataFrame:
        return feeds.weather_history_days(self.weather_pages)

    @cached_property
    def weather_forecast_days(self) -> DataFrame:
        return feeds.weather_forecast_days(self.weather_pages)

    # -- raw tables -----------------------------------------------------------------------------

    @cached_property
    def raw_demand(self) -> DataFrame:
        return ingest.raw_demand(self.demand_records, self.parent, self.timezone, self.start)

    @cached_property
    def raw_demand_all_operators(self) -> DataFrame:
        return ingest.raw_demand(self.demand_records, None, None, self.start)

    @cached_property
    def weather_history(self) -> DataFrame:
        return ingest.raw_weather_history(self.weather_history_days, self.latitude, self.longitude, self.start)

    @cached_property
    def weather_forecast(self) -> DataFrame:
        return ingest.raw_weather_forecast(self.weather_forecast_days, self.latitude, self.longitude)

    # -- analytic tables ------------------------------------------------------------------------

    @cached_property
    def history(self) -> DataFrame:
        return tables.history(self.raw_demand, self.weather_history)

    @cached_property
    def future(self) -> DataFrame:
        return tables.future(self.weather_forecast, self.raw_demand)

    @cached_property
    def training(self) -> DataFrame:
        return tables.training_input(self.history)

    @cached_property
    def service_forecasts(self) -> DataFrame:
        return tables.service_forecasts(self.model_forecasts, self.model_name)

    @cached_property
    def forecast_weather(self) -> DataFrame:
        return tables.forecast_weather(self.service_forecasts, self.future)

    @cached_property
    def timeline(self) -> DataFrame:
        return tables.timeline(self.history, self.forecast_weather)

    @cached_property
    def final(self) -> DataFrame:
        return tables.final(self.timeline)


# ---------------------------------------------------------------------------------------------
# The same derivations as DuckDB SQL over the landed tables, to check the jobs against. They are
# common table expressions; a job's reference query prefixes them with WITH. Every frame keeps
# ``run_date`` as the frames above do.


def _json_day(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST({text} AS DATE) END"
    )


_DECIMAL_TEXT = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)"
_ARRAYS = [
    ("temperature_2m_max", "max_temperature"),
    ("temperature_2m_min", "min_temperature"),
    ("precipitation_sum", "precipitation_sum"),
    ("snowfall_sum", "snowfall_sum"),
    ("windspeed_10m_max", "windspeed_10m_max"),
]
_W = "min_temperature, max_temperature, avg_temperature, precipitation_sum, snowfall_sum, windspeed_10m_max"

DECODED_FEEDS_SQL = f"""
demand_checked AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN body IS NULL THEN 'empty'
         WHEN NOT json_valid(body) THEN 'parse'
         WHEN coalesce(json_type(body, '$.response.data'), '') <> 'ARRAY' THEN 'envelope'
    END AS reason
  FROM demand_pages
),
demand_elements AS (
  SELECT page_id, run_date, fetched_at, unnest(json_extract(body, '$.response.data[*]')) AS r
  FROM demand_checked WHERE reason IS NULL
),
demand_records AS (
  SELECT page_id, run_date, fetched_at,
    {_json_day("json_extract_string(r, '$.period')")} AS period,
    json_extract_string(r, '$.subba') AS subba,
    json_extract_string(r, '$."subba-name"') AS subba_name,
    json_extract_string(r, '$.parent') AS parent,
    json_extract_string(r, '$."parent-name"') AS parent_name,
    json_extract_string(r, '$.timezone') AS timezone,
    CASE WHEN json_type(r, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
           THEN TRY_CAST(json_extract_string(r, '$.value') AS DOUBLE)
         WHEN json_type(r, '$.value') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(r, '$.value'), '{_DECIMAL_TEXT}')
           THEN CAST(json_extract_string(r, '$.value') AS DOUBLE)
    END AS value,
    json_extract_string(r, '$."value-units"') AS value_units,
    json_extract_string(r, '$.period') AS period_text,
    r
  FROM demand_elements
),
weather_checked AS (
  SELECT *,
    CASE WHEN status IS NULL OR status <> 200 THEN 'status'
         WHEN body IS NULL THEN 'empty'
         WHEN NOT json_valid(body) THEN 'parse'
         WHEN coalesce(json_type(body, '$.daily.time'), '') <> 'ARRAY'
{chr(10).join(f"           OR coalesce(json_type(body, '$.daily.{a}'), '') <> 'ARRAY'" for a, _ in _ARRAYS)}
           THEN 'envelope'
         WHEN {" OR ".join(f"json_array_length(body, '$.daily.{a}') <> json_array_length(body, '$.daily.time')" for a, _ in _ARRAYS)}
           THEN 'length'
    END AS reason
  FROM weather_pages
),
weather_lists AS (
  SELECT page_id, run_date, fetched_at, endpoint, latitude, longitude,
    json_extract_string(body, '$.daily.time[*]') AS l_time,
{("," + chr(10)).join(f"    list_transform(json_extract(body, '$.daily.{a}[*]'), lambda x: TRY_CAST(x AS DOUBLE)) AS l_{c}" for a, c in _ARRAYS)}
  FROM weather_checked WHERE reason IS NULL
),
weather_unnested AS (
  SELECT page_id, run_date, fetched_at, endpoint, latitude, longitude,
    unnest(range(len(l_time))) AS pos, unnest(l_time) AS time_text,
{("," + chr(10)).join(f"    unnest(l_{c}) AS {c}" for _, c in _ARRAYS)}
  FROM weather_lists
),
weather_days AS (
  SELECT page_id, run_date, fetched_at, endpoint, latitude, longitude, pos,
    {_json_day("time_text")} AS period,
    min_temperature, max_temperature, (max_temperature + min_temperature) / 2 AS avg_temperature,
    precipitation_sum, snowfall_sum, windspeed_10m_max
  FROM weather_unnested
)"""

RUN_TABLES_SQL = f"""
raw_demand AS (
  SELECT DISTINCT run_date, period, subba, subba_name, parent, parent_name, timezone, value, value_units
  FROM demand_records
  WHERE parent = '{PARENT}' AND timezone = '{TIMEZONE}' AND period IS NOT NULL
    AND period BETWEEN DATE '{HISTORY_START}' AND run_date
),
raw_demand_all AS (
  SELECT DISTINCT run_date, period, subba, subba_name, parent, parent_name, timezone, value, value_units
  FROM demand_records
  WHERE period IS NOT NULL AND period BETWEEN DATE '{HISTORY_START}' AND run_date
),
weather_history AS (
  SELECT DISTINCT run_date, period, {_W}
  FROM weather_days
  WHERE endpoint = 'archive' AND latitude = {LATITUDE} AND longitude = {LONGITUDE}
    AND period IS NOT NULL AND period BETWEEN DATE '{HISTORY_START}' AND run_date
),
weather_forecast AS (
  SELECT DISTINCT run_date, period, {_W}
  FROM weather_days
  WHERE endpoint = 'forecast' AND latitude = {LATITUDE} AND longitude = {LONGITUDE} AND period IS NOT NULL
),
history AS (
  SELECT d.run_date, d.period, d.subba, d.subba_name, d.parent, d.parent_name, d.timezone,
    d.value / 1000 AS electricity_value_gwh,
    w.min_temperature, w.max_temperature, w.avg_temperature, w.precipitation_sum, w.snowfall_sum,
    w.windspeed_10m_max,
    strftime(d.period, '%Y-%m-%d') || d.subba AS unique_id
  FROM raw_demand d LEFT JOIN weather_history w ON d.run_date = w.run_date AND d.period = w.period
),
future AS (
  SELECT f.run_date, f.period, f.min_temperature, f.max_temperature, f.avg_temperature,
    f.precipitation_sum, f.snowfall_sum, f.windspeed_10m_max, s.subba,
    strftime(f.period, '%Y-%m-%d') || s.subba AS unique_id
  FROM weather_forecast f JOIN (SELECT DISTINCT run_date, subba FROM raw_demand) s ON f.run_date = s.run_date
),
service_forecasts AS (
  SELECT * FROM model_forecasts WHERE model_name = '{SERVICE_MODEL_NAME}'
),
forecast_weather AS (
  SELECT fc.run_date, fc.forecast AS electricity_value_gwh, fc.lower_bound, fc.upper_bound,
    fu.period, fu.min_temperature, fu.max_temperature, fu.avg_temperature, fu.precipitation_sum,
    fu.snowfall_sum, fu.windspeed_10m_max, fu.subba, fu.unique_id
  FROM service_forecasts fc LEFT JOIN future fu
    ON fc.run_date = fu.run_date AND replace(fc.series, '"', '') = fu.subba AND CAST(fc.ts AS DATE) = fu.period
),
timeline_sides AS (
  SELECT run_date, 'actual' AS side, period, electricity_value_gwh, subba, {_W},
    CAST(NULL AS DOUBLE) AS lower_bound, CAST(NULL AS DOUBLE) AS upper_bound
  FROM history
  UNION ALL
  SELECT run_date, 'predicted' AS side, period, electricity_value_gwh, subba, {_W}, lower_bound, upper_bound
  FROM forecast_weather
),
timeline AS (
  SELECT *, strftime(period, '%Y-%m-%d') || subba AS unique_id FROM (
    SELECT DISTINCT run_date, period, electricity_value_gwh, subba, {_W}, lower_bound, upper_bound
    FROM timeline_sides)
),
final AS (
  SELECT *,
    CASE WHEN avg_temperature IS NULL THEN 'Unknown' WHEN avg_temperature < 0 THEN 'Cold'
         WHEN avg_temperature <= 15 THEN 'Cool' ELSE 'Warm' END AS temperature_category,
    CASE WHEN windspeed_10m_max > 20 THEN 'High Wind' WHEN windspeed_10m_max >= 10 THEN 'Moderate Wind'
         ELSE 'Low Wind' END AS wind_category,
    CASE WHEN precipitation_sum > 50 OR snowfall_sum > 10 OR windspeed_10m_max > 25 THEN 1 ELSE 0 END
      AS is_extreme_weather_day,
    CASE WHEN upper_bound IS NULL THEN 'Actual' ELSE 'Predicted' END AS actual_predicted_flag
  FROM timeline
)"""

ALL_FRAMES_SQL = DECODED_FEEDS_SQL + "," + RUN_TABLES_SQL
