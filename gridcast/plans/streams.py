"""Streaming jobs run to the end of what has landed, returning the table each one maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.operators import revisions
from gridcast.plans.inputs import DECODED_FEEDS_SQL
from gridcast.session import new_workspace
from gridcast.sources import feeds
from gridcast.streaming import landing


def demand_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand pages decoded as they land (rejected pages set aside), read back from the sink."""
    workspace = new_workspace(spark, "demand-stream")
    sink = landing.demand_stream_ingest(spark, tables_dir, workspace)
    return feeds.landed_records(spark.read.parquet(sink)).select(*feeds.DECODED_DEMAND_COLUMNS)


def demand_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current demand table kept merged from the landed stream."""
    workspace = new_workspace(spark, "demand-upsert-stream")
    table = landing.demand_stream_upsert(spark, tables_dir, workspace)
    return revisions.current_view(table.read()).select(*revisions.CURRENT_COLUMNS)


def weather_forecast_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest issued weather forecast per location and day, kept from the landed stream."""
    workspace = new_workspace(spark, "forecast-stream")
    table = landing.weather_forecast_stream_latest(spark, tables_dir, workspace)
    return landing.latest_forecast_view(table.read()).select(*landing.LATEST_FORECAST_COLUMNS)


# Reference SQL (DuckDB, landed tables as views): the state the latest-forecast stream converges to.
WEATHER_FORECAST_STREAM_LATEST_SQL = "WITH " + DECODED_FEEDS_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY latitude, longitude, period
    ORDER BY fetched_at DESC, page_id DESC, pos ASC) AS rn
  FROM weather_days WHERE endpoint = 'forecast' AND period IS NOT NULL
)
SELECT latitude, longitude, period, min_temperature, max_temperature, avg_temperature, precipitation_sum,
  snowfall_sum, windspeed_10m_max, run_date, fetched_at AS issued_at
FROM ranked WHERE rn = 1"""
