"""gridcast: daily electricity demand and weather, decoded, joined, forecast and versioned on Spark.

The package turns landed API responses (one row per response, raw JSON body) into typed demand and
weather tables, joins them, forecasts demand per sub-region, publishes one labelled timeline of actual
and predicted demand and keeps type-2 change history of the published tables.

Layout:

- ``functions``: column expressions (labels, unit conversion, keys, value and date parsing).
- ``sources``: reading the landed tables, validating and decoding their JSON bodies, table storage.
- ``operators``: DataFrame-to-DataFrame steps (ingest, joins, timeline, quality checks, forecasting,
  snapshots, upserts, reports).
- ``plans``: ready-made jobs over a folder of landed tables, one function per job.
- ``streaming``: the same decoding and merging run continuously with Structured Streaming.
"""

from gridcast.config import (
    DEFAULT_RUN_DATE,
    HISTORY_START,
    LATITUDE,
    LONGITUDE,
    PARENT,
    TIMEZONE,
    WEATHER_COLUMNS,
)

__all__ = [
    "DEFAULT_RUN_DATE",
    "HISTORY_START",
    "LATITUDE",
    "LONGITUDE",
    "PARENT",
    "TIMEZONE",
    "WEATHER_COLUMNS",
]
