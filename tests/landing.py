"""Building small landed tables for tests. All values here are made up for the tests."""

from __future__ import annotations

import datetime
import json

from gridcast.sources.landed import DEMAND_PAGES_SCHEMA, MODEL_FORECASTS_SCHEMA, WEATHER_PAGES_SCHEMA

RUN = datetime.date(2024, 11, 26)
LANDED_AT = datetime.datetime(2024, 11, 27, 4, 40, 0)


def record(period="2024-01-01", subba="A", value="250000", **extra):
    rec = {
        "period": period,
        "subba": subba,
        "subba-name": f"Zone {subba}",
        "parent": "CISO",
        "parent-name": "Operator",
        "timezone": "Pacific",
        "value": value,
        "value-units": "megawatthours",
    }
    rec.update(extra)
    return {k: v for k, v in rec.items() if v is not _MISSING}


class _Missing:
    pass


_MISSING = _Missing()
MISSING = _MISSING


def demand_body(records) -> str:
    return json.dumps({"response": {"total": len(records), "data": records}})


def demand_page(page_id, body, status=200, run_date=RUN, fetched_at=LANDED_AT, offset=0, parent="CISO"):
    return (page_id, run_date, fetched_at, parent, "2022-01-01", str(run_date), offset, 2000, status, body)


def weather_body(days, tmax, tmin, precip=None, snow=None, wind=None) -> str:
    n = len(days)
    daily = {
        "time": days,
        "temperature_2m_max": tmax,
        "temperature_2m_min": tmin,
        "precipitation_sum": precip if precip is not None else [0.0] * n,
        "snowfall_sum": snow if snow is not None else [0.0] * n,
        "windspeed_10m_max": wind if wind is not None else [5.0] * n,
    }
    return json.dumps({"latitude": 36.75, "longitude": 119.5, "daily": daily})


def weather_page(
    page_id,
    body,
    endpoint="archive",
    status=200,
    run_date=RUN,
    fetched_at=LANDED_AT,
    latitude=36.7783,
    longitude=119.4179,
):
    start, end = ("2022-01-01", str(run_date)) if endpoint == "archive" else (None, None)
    return (page_id, run_date, fetched_at, endpoint, latitude, longitude, start, end, status, body)


def forecast_row(series, day, forecast, lower=None, upper=None, run_date=RUN, model="energy_usage_ciso"):
    ts = datetime.datetime.combine(day, datetime.time())
    return (run_date, model, series, ts, forecast, lower, upper, LANDED_AT)


def write_landed(spark, folder, demand=(), weather=(), forecasts=()):
    """Write the three landed tables of a test into ``folder`` and return it."""
    spark.createDataFrame(list(demand), DEMAND_PAGES_SCHEMA).coalesce(1).write.parquet(f"{folder}/demand_pages.parquet")
    spark.createDataFrame(list(weather), WEATHER_PAGES_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/weather_pages.parquet"
    )
    spark.createDataFrame(list(forecasts), MODEL_FORECASTS_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/model_forecasts.parquet"
    )
    return folder
