"""Report labels of a weather day and of a timeline row, as column expressions.

Thresholds (degrees Celsius, km/h, mm, cm) are those of the published report:

- temperature: below 0 is Cold, 0 to 15 inclusive is Cool, above 15 is Warm, missing is Unknown;
- wind: above 20 is High Wind, 10 to 20 inclusive is Moderate Wind, anything else (missing too) is
  Low Wind;
- extreme day: precipitation above 50, snowfall above 10 or wind above 25, all strict; a missing
  measure never triggers it and the flag is never NULL;
- a row without an upper bound is an Actual, one with an upper bound a Prediction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COLD_BELOW = 0.0
WARM_ABOVE = 15.0
MODERATE_WIND_FROM = 10.0
HIGH_WIND_ABOVE = 20.0
EXTREME_PRECIPITATION_ABOVE = 50.0
EXTREME_SNOWFALL_ABOVE = 10.0
EXTREME_WIND_ABOVE = 25.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def avg_temperature(max_temperature, min_temperature) -> Column:
    """Midpoint of the day's maximum and minimum, unrounded; NULL if either is NULL."""
    return (_col(max_temperature) + _col(min_temperature)) / F.lit(2.0)


def temperature_category(avg_temp) -> Column:
    t = _col(avg_temp)
    return (
        F.when(t.isNull(), F.lit("Unknown"))
        .when(t < COLD_BELOW, F.lit("Cold"))
        .when(t <= WARM_ABOVE, F.lit("Cool"))
        .otherwise(F.lit("Warm"))
    )


def wind_category(windspeed) -> Column:
    w = _col(windspeed)
    return (
        F.when(w > HIGH_WIND_ABOVE, F.lit("High Wind"))
        .when(w >= MODERATE_WIND_FROM, F.lit("Moderate Wind"))
        .otherwise(F.lit("Low Wind"))
    )


def extreme_weather_flag(precipitation, snowfall, windspeed) -> Column:
    hit = (
        F.coalesce(_col(precipitation) > EXTREME_PRECIPITATION_ABOVE, F.lit(False))
        | F.coalesce(_col(snowfall) > EXTREME_SNOWFALL_ABOVE, F.lit(False))
        | F.coalesce(_col(windspeed) > EXTREME_WIND_ABOVE, F.lit(False))
    )
    return F.when(hit, F.lit(1)).otherwise(F.lit(0)).cast("int")


def actual_predicted_flag(upper_bound) -> Column:
    return F.when(_col(upper_bound).isNull(), F.lit("Actual")).otherwise(F.lit("Predicted"))


def with_report_labels(df):
    """Add the four report labels to a frame carrying the weather columns and ``upper_bound``."""
    return df.withColumns(
        {
            "temperature_category": temperature_category("avg_temperature"),
            "wind_category": wind_category("windspeed_10m_max"),
            "is_extreme_weather_day": extreme_weather_flag(
                "precipitation_sum", "snowfall_sum", "windspeed_10m_max"
            ),
            "actual_predicted_flag": actual_predicted_flag("upper_bound"),
        }
    )
