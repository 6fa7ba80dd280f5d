"""The analytic tables of a run: history, future grid, training input, timeline and final.

All joins carry ``run_date`` among their keys, so the same code builds one run or all runs at once.
The weather sides are one location's days per run, which Spark broadcasts while they are small; the
demand and forecast sides grow with the number of sub-regions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import SERVICE_MODEL_NAME, WEATHER_COLUMNS
from gridcast.functions.labels import with_report_labels
from gridcast.functions.values import (
    demand_to_gwh,
    period_to_timestamp,
    series_unquote,
    surrogate_key,
    timestamp_to_day,
)

HISTORY_COLUMNS = [
    "period",
    "subba",
    "subba_name",
    "parent",
    "parent_name",
    "timezone",
    "electricity_value_gwh",
    *WEATHER_COLUMNS,
    "unique_id",
]

FUTURE_COLUMNS = ["period", *WEATHER_COLUMNS, "subba", "unique_id"]

TRAINING_COLUMNS = ["date", "electricity_value_gwh", "subba", *WEATHER_COLUMNS]

FORECAST_COLUMNS = ["series", "ts", "forecast", "lower_bound", "upper_bound"]

TIMELINE_VALUE_COLUMNS = [
    "period",
    "electricity_value_gwh",
    "subba",
    *WEATHER_COLUMNS,
    "lower_bound",
    "upper_bound",
]

TIMELINE_COLUMNS = [*TIMELINE_VALUE_COLUMNS, "unique_id"]

FINAL_COLUMNS = [
    *TIMELINE_COLUMNS,
    "temperature_category",
    "wind_category",
    "is_extreme_weather_day",
    "actual_predicted_flag",
]

FORECAST_WEATHER_COLUMNS = [
    "electricity_value_gwh",
    "lower_bound",
    "upper_bound",
    "period",
    *WEATHER_COLUMNS,
    "subba",
    "unique_id",
]


def demand_weather(raw_demand: DataFrame, weather_history: DataFrame) -> DataFrame:
    """Left join of each run's demand with that run's weather on the day alone.

    A day without weather keeps its demand with NULL weather; two weather rows for one day give two
    rows; weather days without demand are dropped.
    """
    weather = weather_history.select("run_date", "period", *WEATHER_COLUMNS)
    return raw_demand.join(weather, ["run_date", "period"], "left")


def history(raw_demand: DataFrame, weather_history: DataFrame) -> DataFrame:
    """The history table of each run: demand in GWh with the day's weather and a day+sub-region key."""
    joined = demand_weather(raw_demand, weather_history)
    return joined.select(
        "run_date",
        "period",
        "subba",
        "subba_name",
        "parent",
        "parent_name",
        "timezone",
        demand_to_gwh("value").alias("electricity_value_gwh"),
        *WEATHER_COLUMNS,
        surrogate_key("period", "subba").alias("unique_id"),
    )


def distinct_series(raw_demand: DataFrame) -> DataFrame:
    """Distinct sub-region codes of each run's raw demand (including ones that stopped reporting)."""
    return raw_demand.select("run_date", "subba").distinct()


def future(weather_forecast: DataFrame, raw_demand: DataFrame) -> DataFrame:
    """The future grid of each run: every forecast-weather row with every sub-region of the run.

    The product is an equi-join on ``run_date``. The forecast side is a week of days per run, which
    Spark broadcasts as long as it is small, so the grid is built where the sub-regions already are.
    """
    days = weather_forecast.select("run_date", "period", *WEATHER_COLUMNS)
    grid = distinct_series(raw_demand).join(days, "run_date", "inner")
    return grid.select(
        "run_date",
        "period",
        *WEATHER_COLUMNS,
        "subba",
        surrogate_key("period", "subba").alias("unique_id"),
    )


def training_input(history_table: DataFrame) -> DataFrame:
    """The trainer's input: timestamp, target, series and the six weather regressors."""
    return history_table.select(
        "run_date",
        period_to_timestamp("period").alias("date"),
        "electricity_value_gwh",
        "subba",
        *WEATHER_COLUMNS,
    )


def service_forecasts(forecasts: DataFrame, model_name: str | None = SERVICE_MODEL_NAME) -> DataFrame:
    """The forecasting service's predictions of one model (repeats kept)."""
    if model_name is None:
        return forecasts
    return forecasts.where(F.col("model_name") == F.lit(model_name))


def forecast_weather(forecasts: DataFrame, future_grid: DataFrame) -> DataFrame:
    """Attach to each returned forecast its day, sub-region and forecast weather from the grid.

    Left join on the series label without double quotes and the calendar day of ``ts``; day,
    sub-region and key come from the grid, so an unmatched forecast has NULL ones.
    """
    fc = forecasts.select(
        "run_date",
        F.col("forecast").alias("electricity_value_gwh"),
        "lower_bound",
        "upper_bound",
        series_unquote("series").alias("_subba"),
        timestamp_to_day("ts").alias("_day"),
    )
    grid = future_grid.select(
        "run_date",
        F.col("subba").alias("_gsubba"),
        F.col("period").alias("_gday"),
        *FUTURE_COLUMNS,
    )
    cond = (
        (fc["run_date"] == grid["run_date"])
        & (fc["_subba"] == grid["_gsubba"])
        & (fc["_day"] == grid["_gday"])
    )
    joined = fc.join(grid, cond, "left")
    return joined.select(fc["run_date"], *FORECAST_WEATHER_COLUMNS)


def timeline_sides(history_table: DataFrame, forecast_weather_table: DataFrame) -> DataFrame:
    """Actuals and predictions cut to the same columns; actuals get NULL bounds."""
    actual = history_table.select(
        "run_date",
        F.lit("actual").alias("side"),
        "period",
        "electricity_value_gwh",
        "subba",
        *WEATHER_COLUMNS,
        F.lit(None).cast("double").alias("lower_bound"),
        F.lit(None).cast("double").alias("upper_bound"),
    )
    predicted = forecast_weather_table.select(
        "run_date",
        F.lit("predicted").alias("side"),
        *TIMELINE_VALUE_COLUMNS,
    )
    return actual.unionByName(predicted)


def timeline(history_table: DataFrame, forecast_weather_table: DataFrame) -> DataFrame:
    """Set union of actuals and predictions (equal rows appear once), then keyed.

    An actual and a prediction of the same day and sub-region both stay, sharing one key.
    """
    rows = timeline_sides(history_table, forecast_weather_table).drop("side").distinct()
    return rows.withColumn("unique_id", surrogate_key("period", "subba"))


def final(timeline_table: DataFrame) -> DataFrame:
    """The timeline labelled with temperature, wind, extreme-day and actual-or-predicted categories."""
    return with_report_labels(timeline_table)


def resolve_keys(final_table: DataFrame) -> DataFrame:
    """One row per key of the final table, for its change history.

    Preference: an actual (no upper bound) with a value, then a prediction, then any actual; ties go
    to the greater value, then the greater lower bound, then the remaining columns.
    """
    is_actual = F.col("upper_bound").isNull()
    rank = (
        F.when(is_actual & F.col("electricity_value_gwh").isNotNull(), F.lit(0))
        .when(~is_actual, F.lit(1))
        .otherwise(F.lit(2))
    )
    order = [
        rank.asc(),
        F.col("electricity_value_gwh").desc_nulls_last(),
        F.col("lower_bound").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in WEATHER_COLUMNS],
        F.col("upper_bound").asc_nulls_first(),
    ]
    w = Window.partitionBy("run_date", "unique_id").orderBy(*order)
    keyed = final_table.where(F.col("unique_id").isNotNull())
    return keyed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def forecast_orphans(forecasts: DataFrame, future_grid: DataFrame) -> DataFrame:
    """Distinct (series, ts) of returned forecasts that match no row of the future grid.

    ``reason`` is 'unknown series' when no grid row has that sub-region, else 'day outside grid'.
    """
    fc = forecasts.select("run_date", "series", "ts").distinct().select(
        "run_date",
        "series",
        "ts",
        series_unquote("series").alias("subba"),
        timestamp_to_day("ts").alias("_day"),
    )
    days = future_grid.select("run_date", "subba", F.col("period").alias("_day")).distinct()
    known = future_grid.select("run_date", "subba").distinct().withColumn("_known", F.lit(True))
    unmatched = fc.join(days, ["run_date", "subba", "_day"], "left_anti")
    labelled = unmatched.join(known, ["run_date", "subba"], "left")
    return labelled.select(
        "run_date",
        "series",
        "ts",
        "subba",
        F.when(F.col("_known").isNull(), F.lit("unknown series"))
        .otherwise(F.lit("day outside grid"))
        .alias("reason"),
    )


def key_conflicts(timeline_table: DataFrame) -> DataFrame:
    """Keys that carry both an actual and a prediction, with the count of each."""
    counted = (
        timeline_table.where(F.col("unique_id").isNotNull())
        .groupBy("run_date", "unique_id")
        .agg(
            F.count_if(F.col("upper_bound").isNull()).alias("actual_rows"),
            F.count_if(F.col("upper_bound").isNotNull()).alias("predicted_rows"),
        )
    )
    return counted.where((F.col("actual_rows") > 0) & (F.col("predicted_rows") > 0))
