"""Loading decoded feeds into the typed raw tables of a run.

Every function here keeps ``run_date`` as a column: given the pages of one run it builds that run's
table, given the pages of many runs it builds all of them in the same job, each run seeing only its
own pages. That is what lets a backfill run as one distributed job instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.config import (
    DEMAND_COLUMNS,
    HISTORY_START,
    LATITUDE,
    LONGITUDE,
    PARENT,
    TIMEZONE,
    WEATHER_COLUMNS,
)


def facet_filter(records: DataFrame, parent: str | None = PARENT, timezone: str | None = TIMEZONE) -> DataFrame:
    """Keep the records of one operator and one reporting time zone (exact text; NULL never matches)."""
    cond = F.lit(True)
    if parent is not None:
        cond = cond & (F.col("parent") == F.lit(parent))
    if timezone is not None:
        cond = cond & (F.col("timezone") == F.lit(timezone))
    return records.where(cond)


def date_range_filter(df: DataFrame, start, end) -> DataFrame:
    """Keep rows whose ``period`` lies in [start, end]; a NULL period is dropped.

    ``start`` and ``end`` are dates, ISO texts or columns (such as ``run_date``).
    """
    lo = F.to_date(F.lit(start)) if isinstance(start, str) else start
    hi = F.to_date(F.lit(end)) if isinstance(end, str) else end
    return df.where(F.col("period").between(lo, hi))


def location_filter(days: DataFrame, latitude: float = LATITUDE, longitude: float = LONGITUDE) -> DataFrame:
    """Keep decoded weather of the requested coordinates, compared exactly."""
    return days.where((F.col("latitude") == F.lit(latitude)) & (F.col("longitude") == F.lit(longitude)))


def raw_demand(
    records: DataFrame,
    parent: str | None = PARENT,
    timezone: str | None = TIMEZONE,
    start: str = HISTORY_START,
) -> DataFrame:
    """The typed raw demand table of each run.

    Keeps one operator and time zone (``None`` keeps all), drops records whose day cannot be read
    (they are quarantined, see :func:`quarantined`), keeps days from ``start`` to the run date
    inclusive, and collapses records equal in all eight columns. Columns: ``run_date`` and the eight
    record columns.
    """
    kept = facet_filter(records, parent, timezone)
    kept = kept.where(F.col("period").isNotNull())
    kept = date_range_filter(kept, start, F.col("run_date"))
    return kept.select("run_date", *DEMAND_COLUMNS).distinct()


def quarantined(records: DataFrame) -> DataFrame:
    """Records set aside because their day is missing, NULL or not a valid YYYY-MM-DD date."""
    return records.where(F.col("period").isNull()).select(
        "page_id", "run_date", "period_text", "subba", "timezone"
    )


def raw_weather_history(
    days: DataFrame,
    latitude: float = LATITUDE,
    longitude: float = LONGITUDE,
    start: str = HISTORY_START,
) -> DataFrame:
    """The raw weather history table of each run: one location, readable days up to the run date.

    Rows equal in all seven columns collapse; a day with differing values keeps every variant.
    """
    kept = location_filter(days, latitude, longitude).where(F.col("period").isNotNull())
    kept = date_range_filter(kept, start, F.col("run_date"))
    return kept.select("run_date", "period", *WEATHER_COLUMNS).distinct()


def raw_weather_forecast(
    days: DataFrame,
    latitude: float = LATITUDE,
    longitude: float = LONGITUDE,
) -> DataFrame:
    """The raw weather forecast table of each run: one location, every readable day the body holds."""
    kept = location_filter(days, latitude, longitude).where(F.col("period").isNotNull())
    return kept.select("run_date", "period", *WEATHER_COLUMNS).distinct()

