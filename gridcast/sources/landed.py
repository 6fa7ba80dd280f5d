"""Reading the landed inputs with explicit schemas.

Three tables arrive in one folder, one Parquet table each:

- ``demand_pages``: one row per landed demand API response (raw JSON body, HTTP status, paging);
- ``weather_pages``: one row per landed weather API response (archive or forecast endpoint);
- ``model_forecasts``: predictions returned by the external forecasting service.

Schemas are fixed here instead of inferred, so a drifting file fails loudly at the scan and every
filter on ``run_date`` or ``status`` is pushed into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEMAND_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("request_parent", T.StringType()),
        T.StructField("request_start", T.StringType()),
        T.StructField("request_end", T.StringType()),
        T.StructField("request_offset", T.IntegerType()),
        T.StructField("request_length", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

WEATHER_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("request_start", T.StringType()),
        T.StructField("request_end", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_FORECASTS_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("series", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

LANDED_SCHEMAS = {
    "demand_pages": DEMAND_PAGES_SCHEMA,
    "weather_pages": WEATHER_PAGES_SCHEMA,
    "model_forecasts": MODEL_FORECASTS_SCHEMA,
}


def read_landed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table from ``tables_dir`` (a file ``<name>.parquet`` or a folder of that name)."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def demand_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "demand_pages")


def weather_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "weather_pages")


def model_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, tables_dir, "model_forecasts")
