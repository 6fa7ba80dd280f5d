"""Jobs over the landed responses themselves: decoding, validation, quarantine and feed profiling.

All of them read every run. Decoding and validation are map-only; the reports aggregate per run
(partial aggregation, then one small shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import (
    DEMAND_RECORD_FIELDS,
    HISTORY_START,
    LATITUDE,
    LONGITUDE,
    PARENT,
    RUN_CLOCK,
    RUN_ZONE,
    TIMEZONE,
    WEATHER_COLUMNS,
    WEATHER_MEASURES,
)
from gridcast.functions.labels import (
    actual_predicted_flag as predicted_flag,
    extreme_weather_flag as extreme_flag,
    temperature_category as temp_category,
    wind_category as wind_label,
)
from gridcast.functions.values import (
    demand_value,
    demand_to_gwh as to_gwh,
    period_to_timestamp as to_midnight,
    run_start_instant,
    series_unquote as unquote,
    surrogate_key as key_of,
    timestamp_to_day as day_of,
)
from gridcast.operators import ingest
from gridcast.plans.inputs import DECODED_FEEDS_SQL
from gridcast.sources import feeds, landed

LATE_AFTER_HOURS = 6


def _decoded_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feeds.demand_records(landed.demand_pages(spark, tables_dir))


def _all_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded archive and forecast days together."""
    pages = landed.weather_pages(spark, tables_dir)
    return feeds.weather_days(pages.where(F.col("endpoint").isin("archive", "forecast")))


def demand_feed_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every valid demand page of every run, typed (repeats kept)."""
    return _decoded_demand(spark, tables_dir).select(*feeds.DECODED_DEMAND_COLUMNS)


def weather_history_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of every valid weather archive page, typed (repeats kept)."""
    days = feeds.weather_history_days(landed.weather_pages(spark, tables_dir))
    return days.select(*feeds.DECODED_WEATHER_COLUMNS)


def weather_forecast_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day of every valid weather forecast page, typed (repeats kept)."""
    days = feeds.weather_forecast_days(landed.weather_pages(spark, tables_dir))
    return days.select(*feeds.DECODED_WEATHER_COLUMNS)


def rejected_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed page of both feeds: source, page columns used by reports, and rejection reason."""
    demand = feeds.demand_page_reasons(landed.demand_pages(spark, tables_dir)).select(
        F.lit("demand_pages").alias("source"),
        "page_id",
        "run_date",
        "fetched_at",
        F.concat_ws(
            "|",
            F.col("request_parent"),
            F.col("request_start"),
            F.col("request_end"),
            F.col("request_offset").cast("string"),
        ).alias("request"),
        "reason",
    )
    weather = feeds.weather_page_reasons(landed.weather_pages(spark, tables_dir)).select(
        F.lit("weather_pages").alias("source"),
        "page_id",
        "run_date",
        "fetched_at",
        F.concat_ws(
            "|", F.col("endpoint"), F.col("latitude").cast("string"), F.col("longitude").cast("string")
        ).alias("request"),
        "reason",
    )
    return demand.unionByName(weather)


def feed_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed demand or weather response that must be rejected, with the first reason."""
    pages = rejected_pages(spark, tables_dir)
    # A filter on the exploded reason isn't moved below the parsing, so each body is parsed once.
    reason = F.explode_outer(F.array("reason")).alias("reason")
    return pages.select("source", "page_id", "run_date", reason).where(F.col("reason").isNotNull())


def page_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected pages per feed, run and reason, and how many a later valid retry recovered."""
    request = Window.partitionBy("source", "run_date", "request")
    valid_at = F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).over(request)
    pages = rejected_pages(spark, tables_dir).withColumn("_valid_at", valid_at).where(F.col("reason").isNotNull())
    return pages.groupBy("source", "run_date", "reason").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("_valid_at") > F.col("fetched_at")).alias("recovered"),
    )


def demand_facet_filter(
    spark: SparkSession, tables_dir: str, parent: str = PARENT, timezone: str = TIMEZONE
) -> DataFrame:
    """Decoded demand records of one operator and reporting time zone, every run."""
    return ingest.facet_filter(_decoded_demand(spark, tables_dir), parent, timezone).select(
        *feeds.DECODED_DEMAND_COLUMNS
    )


def date_range_filter(
    spark: SparkSession, tables_dir: str, start: str = HISTORY_START, end: str = "2024-11-26"
) -> DataFrame:
    """Decoded demand records whose day lies in [start, end], every run."""
    return ingest.date_range_filter(_decoded_demand(spark, tables_dir), start, end).select(
        *feeds.DECODED_DEMAND_COLUMNS
    )


def weather_location_select(
    spark: SparkSession, tables_dir: str, latitude: float = LATITUDE, longitude: float = LONGITUDE
) -> DataFrame:
    """Decoded archive weather of the one requested location, every run."""
    days = feeds.weather_history_days(landed.weather_pages(spark, tables_dir))
    return ingest.location_filter(days, latitude, longitude).select(
        "page_id", "run_date", "period", *WEATHER_COLUMNS
    )


def quarantined_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand records set aside because their day is missing or not a valid YYYY-MM-DD date."""
    return ingest.quarantined(_decoded_demand(spark, tables_dir))


def record_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and expected field: records, records missing the field, records with unknown fields."""
    elements = feeds.demand_elements(landed.demand_pages(spark, tables_dir))
    records = feeds.valid_elements(elements)
    flags = records.select(
        "run_date", *feeds.record_field_flags("record"), feeds.has_unknown_field("record").alias("_unknown")
    )
    per_run = flags.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_unknown")).alias("unknown"),
        *[F.count_if(F.col(f"`{name}`")).alias(f"m{i}") for i, name in enumerate(DEMAND_RECORD_FIELDS)],
    )
    stack = ", ".join(f"'{name}', m{i}" for i, name in enumerate(DEMAND_RECORD_FIELDS))
    return per_run.selectExpr(
        "run_date", f"stack({len(DEMAND_RECORD_FIELDS)}, {stack}) as (field, missing)", "records", "unknown"
    ).select("run_date", "field", "records", "missing", "unknown")


def demand_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: demand records by the raw form of their value, and how many are negative."""
    elements = feeds.demand_elements(landed.demand_pages(spark, tables_dir))
    records = feeds.valid_elements(elements)
    kinds = records.select(
        "run_date",
        feeds.value_kind("record").alias("kind"),
        demand_value(feeds.field("record", "value")).alias("_v"),
    )
    return kinds.groupBy("run_date", "kind").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("_v") < 0).alias("negative")
    )


def run_landing_summary(
    spark: SparkSession, tables_dir: str, late_after_hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Per feed and run: pages landed, valid pages, first and last landing, pages that came late."""
    pages = rejected_pages(spark, tables_dir)
    start = run_start_instant("run_date", RUN_CLOCK, RUN_ZONE)
    late = F.col("fetched_at") > start + F.expr(f"INTERVAL {late_after_hours} HOURS")
    return pages.groupBy("source", "run_date").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if(F.col("reason").isNull()).alias("valid_pages"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.count_if(late).alias("late_pages"),
    )


def weather_duplicate_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive pages that list the same day more than once, with how many distinct value sets."""
    days = feeds.weather_history_days(landed.weather_pages(spark, tables_dir)).where(F.col("period").isNotNull())
    grouped = days.groupBy("page_id", "run_date", "latitude", "longitude", "period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*WEATHER_MEASURES)).alias("distinct_values"),
    )
    return grouped.where(F.col("rows") >= 2)


# ---------------------------------------------------------------------------------------------
# Column functions applied to the decoded feeds


def avg_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day's average temperature of every decoded weather row (archive and forecast)."""
    days = _all_weather_days(spark, tables_dir)
    return days.select("page_id", "period", "max_temperature", "min_temperature", "avg_temperature")


def temperature_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _all_weather_days(spark, tables_dir)
    return days.select(
        "page_id", "period", "avg_temperature", temp_category("avg_temperature").alias("temperature_category")
    )


def wind_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _all_weather_days(spark, tables_dir)
    return days.select(
        "page_id", "period", "windspeed_10m_max", wind_label("windspeed_10m_max").alias("wind_category")
    )


def extreme_weather_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = _all_weather_days(spark, tables_dir)
    return days.select(
        "page_id",
        "period",
        "precipitation_sum",
        "snowfall_sum",
        "windspeed_10m_max",
        extreme_flag("precipitation_sum", "snowfall_sum", "windspeed_10m_max").alias("is_extreme_weather_day"),
    )


def demand_to_gwh(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _decoded_demand(spark, tables_dir)
    return recs.select("page_id", "subba", "period", "value", to_gwh("value").alias("electricity_value_gwh"))


def surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _decoded_demand(spark, tables_dir)
    return recs.select("page_id", "period", "subba", key_of("period", "subba").alias("unique_id"))


def period_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    recs = _decoded_demand(spark, tables_dir)
    return recs.select("page_id", "period", to_midnight("period").alias("date"))


def series_unquote(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = landed.model_forecasts(spark, tables_dir)
    return fc.select("model_name", "series", "ts", unquote("series").alias("subba"))


def timestamp_to_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = landed.model_forecasts(spark, tables_dir)
    return fc.select("model_name", "series", "ts", day_of("ts").alias("period"))


def actual_predicted_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    fc = landed.model_forecasts(spark, tables_dir)
    return fc.select(
        "model_name", "series", "ts", "upper_bound", predicted_flag("upper_bound").alias("actual_predicted_flag")
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views) stating what each job returns.

_WITH = "WITH " + DECODED_FEEDS_SQL + "\n"
_DECODED = "page_id, run_date, period, subba, subba_name, parent, parent_name, timezone, value, value_units"
_WCOLS = "min_temperature, max_temperature, avg_temperature, precipitation_sum, snowfall_sum, windspeed_10m_max"

DEMAND_FEED_DECODE_SQL = _WITH + f"SELECT {_DECODED} FROM demand_records"

WEATHER_HISTORY_DECODE_SQL = (
    _WITH + f"SELECT page_id, run_date, latitude, longitude, period, {_WCOLS} FROM weather_days WHERE endpoint = 'archive'"
)

WEATHER_FORECAST_DECODE_SQL = (
    _WITH + f"SELECT page_id, run_date, latitude, longitude, period, {_WCOLS} FROM weather_days WHERE endpoint = 'forecast'"
)

FEED_VALIDATE_SQL = _WITH + """
SELECT 'demand_pages' AS source, page_id, run_date, reason FROM demand_checked WHERE reason IS NOT NULL
UNION ALL
SELECT 'weather_pages' AS source, page_id, run_date, reason FROM weather_checked WHERE reason IS NOT NULL"""

PAGE_QUARANTINE_REPORT_SQL = _WITH + """,
pages AS (
  SELECT 'demand_pages' AS source, page_id, run_date, fetched_at, reason,
    concat_ws('|', request_parent, request_start, request_end, CAST(request_offset AS VARCHAR)) AS request
  FROM demand_checked
  UNION ALL
  SELECT 'weather_pages', page_id, run_date, fetched_at, reason,
    concat_ws('|', endpoint, CAST(latitude AS VARCHAR), CAST(longitude AS VARCHAR))
  FROM weather_checked
)
SELECT b.source, b.run_date, b.reason, count(*) AS pages,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM pages g WHERE g.reason IS NULL AND g.source = b.source AND g.run_date = b.run_date
      AND g.request = b.request AND g.fetched_at > b.fetched_at)) AS recovered
FROM pages b WHERE b.reason IS NOT NULL
GROUP BY b.source, b.run_date, b.reason"""

DEMAND_FACET_FILTER_SQL = _WITH + f"SELECT {_DECODED} FROM demand_records WHERE parent = '{PARENT}' AND timezone = '{TIMEZONE}'"

DATE_RANGE_FILTER_SQL = (
    _WITH + f"SELECT {_DECODED} FROM demand_records WHERE period BETWEEN DATE '{HISTORY_START}' AND DATE '2024-11-26'"
)

WEATHER_LOCATION_SELECT_SQL = _WITH + f"""
SELECT page_id, run_date, period, {_WCOLS} FROM weather_days
WHERE endpoint = 'archive' AND latitude = {LATITUDE} AND longitude = {LONGITUDE}"""

QUARANTINED_RECORDS_SQL = _WITH + "SELECT page_id, run_date, period_text, subba, timezone FROM demand_records WHERE period IS NULL"

RECORD_FIELD_CHECK_SQL = _WITH + ",\nfields(field) AS (VALUES " + ", ".join(
    f"('{f}')" for f in DEMAND_RECORD_FIELDS
) + "),\nflags AS (SELECT run_date, r, len(list_filter(json_keys(r), lambda k: NOT list_contains([" + ", ".join(
    f"'{f}'" for f in DEMAND_RECORD_FIELDS
) + """], k))) > 0 AS unknown FROM demand_records)
SELECT run_date, field, count(*) AS records,
  count(*) FILTER (WHERE json_type(r, '$."' || field || '"') IS NULL) AS missing,
  count(*) FILTER (WHERE unknown) AS unknown
FROM flags CROSS JOIN fields
GROUP BY run_date, field"""

DEMAND_VALUE_PROFILE_SQL = _WITH + """,
kinds AS (
  SELECT run_date, value,
    CASE WHEN json_type(r, '$.value') IS NULL THEN 'missing'
         WHEN json_type(r, '$.value') = 'NULL' THEN 'null'
         WHEN json_type(r, '$.value') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN 'number'
         WHEN json_type(r, '$.value') = 'VARCHAR' AND lower(json_extract_string(r, '$.value')) = 'nan' THEN 'nan'
         WHEN json_type(r, '$.value') = 'VARCHAR' AND json_extract_string(r, '$.value') = '' THEN 'empty'
         WHEN json_type(r, '$.value') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(r, '$.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
           THEN 'numeric text'
         ELSE 'other text' END AS kind
  FROM demand_records
)
SELECT run_date, kind, count(*) AS records, count(*) FILTER (WHERE value < 0) AS negative
FROM kinds GROUP BY run_date, kind"""

RUN_LANDING_SUMMARY_SQL = _WITH + f""",
pages AS (
  SELECT 'demand_pages' AS source, run_date, fetched_at, reason FROM demand_checked
  UNION ALL
  SELECT 'weather_pages', run_date, fetched_at, reason FROM weather_checked
)
SELECT source, run_date, count(*) AS pages, count(*) FILTER (WHERE reason IS NULL) AS valid_pages,
  min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
  count(*) FILTER (WHERE fetched_at > timezone('{RUN_ZONE}', run_date + TIME '{RUN_CLOCK}')
                                      + INTERVAL {LATE_AFTER_HOURS} HOUR) AS late_pages
FROM pages GROUP BY source, run_date"""

WEATHER_DUPLICATE_DAYS_SQL = _WITH + """
SELECT page_id, run_date, latitude, longitude, period, count(*) AS rows,
  count(DISTINCT {'a': max_temperature, 'b': min_temperature, 'c': precipitation_sum,
                  'd': snowfall_sum, 'e': windspeed_10m_max}) AS distinct_values
FROM weather_days WHERE endpoint = 'archive' AND period IS NOT NULL
GROUP BY page_id, run_date, latitude, longitude, period HAVING count(*) >= 2"""

_BOTH = "FROM weather_days WHERE endpoint IN ('archive', 'forecast')"

AVG_TEMPERATURE_SQL = _WITH + f"SELECT page_id, period, max_temperature, min_temperature, avg_temperature {_BOTH}"

TEMPERATURE_CATEGORY_SQL = _WITH + f"""
SELECT page_id, period, avg_temperature,
  CASE WHEN avg_temperature IS NULL THEN 'Unknown' WHEN avg_temperature < 0 THEN 'Cold'
       WHEN avg_temperature <= 15 THEN 'Cool' ELSE 'Warm' END AS temperature_category
{_BOTH}"""

WIND_CATEGORY_SQL = _WITH + f"""
SELECT page_id, period, windspeed_10m_max,
  CASE WHEN windspeed_10m_max > 20 THEN 'High Wind' WHEN windspeed_10m_max >= 10 THEN 'Moderate Wind'
       ELSE 'Low Wind' END AS wind_category
{_BOTH}"""

EXTREME_WEATHER_FLAG_SQL = _WITH + f"""
SELECT page_id, period, precipitation_sum, snowfall_sum, windspeed_10m_max,
  CASE WHEN precipitation_sum > 50 OR snowfall_sum > 10 OR windspeed_10m_max > 25 THEN 1 ELSE 0 END
    AS is_extreme_weather_day
{_BOTH}"""

DEMAND_TO_GWH_SQL = _WITH + "SELECT page_id, subba, period, value, value / 1000 AS electricity_value_gwh FROM demand_records"

SURROGATE_KEY_SQL = (
    _WITH + "SELECT page_id, period, subba, strftime(period, '%Y-%m-%d') || subba AS unique_id FROM demand_records"
)

PERIOD_TO_TIMESTAMP_SQL = _WITH + "SELECT page_id, period, CAST(period AS TIMESTAMP) AS date FROM demand_records"

SERIES_UNQUOTE_SQL = "SELECT model_name, series, ts, replace(series, '\"', '') AS subba FROM model_forecasts"

TIMESTAMP_TO_DAY_SQL = "SELECT model_name, series, ts, CAST(ts AS DATE) AS period FROM model_forecasts"

ACTUAL_PREDICTED_FLAG_SQL = """
SELECT model_name, series, ts, upper_bound,
  CASE WHEN upper_bound IS NULL THEN 'Actual' ELSE 'Predicted' END AS actual_predicted_flag
FROM model_forecasts"""
