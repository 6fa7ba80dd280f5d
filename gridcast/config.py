"""Defaults of the daily job: what it requests, where it looks and what it calls things.

Every operator takes these as arguments; the values here are the defaults a daily run uses.
"""

from __future__ import annotations

# The run whose inputs a single-run job reads unless told otherwise.
DEFAULT_RUN_DATE = "2024-11-26"

# First day of demand and weather history that a run loads.
HISTORY_START = "2022-01-01"

# Operator and reporting time zone the daily demand request asks for.
PARENT = "CISO"
TIMEZONE = "Pacific"

# The weather location the daily run requests, compared exactly with the request coordinates.
LATITUDE = 36.7783
LONGITUDE = 119.4179

# Name under which the external forecasting service returns the operator's predictions.
SERVICE_MODEL_NAME = "energy_usage_ciso"

# Local wall-clock time at which a daily run starts, and the zone of that clock.
RUN_CLOCK = "20:40:00"
RUN_ZONE = "America/Los_Angeles"

# Maximum number of demand rows the daily request returns, newest day first.
LATEST_DEMAND_ROWS = 10000

# Prediction interval level of every forecast.
INTERVAL_LEVEL = 0.95

# Minimum number of usable daily rows a sub-region needs before a model is fitted.
MIN_TRAINING_ROWS = 14

# The six daily weather measures, in table order.
WEATHER_COLUMNS = [
    "min_temperature",
    "max_temperature",
    "avg_temperature",
    "precipitation_sum",
    "snowfall_sum",
    "windspeed_10m_max",
]

# The five measures the weather feed delivers (the average is derived from two of them).
WEATHER_MEASURES = [
    "max_temperature",
    "min_temperature",
    "precipitation_sum",
    "snowfall_sum",
    "windspeed_10m_max",
]

# Fields of one demand record in the feed, as the feed spells them.
DEMAND_RECORD_FIELDS = [
    "period",
    "subba",
    "subba-name",
    "parent",
    "parent-name",
    "timezone",
    "value",
    "value-units",
]

# The same fields as table columns.
DEMAND_COLUMNS = [f.replace("-", "_") for f in DEMAND_RECORD_FIELDS]

# Arrays of the weather feed's "daily" object: feed name and table column.
WEATHER_FEED_ARRAYS = [
    ("temperature_2m_max", "max_temperature"),
    ("temperature_2m_min", "min_temperature"),
    ("precipitation_sum", "precipitation_sum"),
    ("snowfall_sum", "snowfall_sum"),
    ("windspeed_10m_max", "windspeed_10m_max"),
]
