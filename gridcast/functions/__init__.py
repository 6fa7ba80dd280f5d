"""Column expressions used across the jobs."""

from gridcast.functions.labels import (
    actual_predicted_flag,
    avg_temperature,
    extreme_weather_flag,
    temperature_category,
    wind_category,
    with_report_labels,
)
from gridcast.functions.values import (
    day_from_text,
    demand_to_gwh,
    demand_value,
    period_to_timestamp,
    series_unquote,
    surrogate_key,
    timestamp_to_day,
)

__all__ = [
    "actual_predicted_flag",
    "avg_temperature",
    "day_from_text",
    "demand_to_gwh",
    "demand_value",
    "extreme_weather_flag",
    "period_to_timestamp",
    "series_unquote",
    "surrogate_key",
    "temperature_category",
    "timestamp_to_day",
    "wind_category",
    "with_report_labels",
]
