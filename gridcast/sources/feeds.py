"""Validating and decoding the landed API responses.

Each body is parsed once, strictly, into a VARIANT (``try_parse_json``: NULL for anything that is not
valid JSON). The VARIANT keeps what a typed ``from_json`` would lose and the checks need: whether a
field is missing or JSON null, and whether a value was a number or text.

A page's rejection reason is the first that applies: ``status`` (not HTTP 200), ``empty`` (no body),
``parse`` (not valid JSON), ``envelope`` (the expected container is missing) and, for weather only,
``length`` (a measure array not as long as the day array). Valid pages have a NULL reason.

Pages are dealt out to tasks by their number before they are parsed. Bodies compress to a small part of
their size, so the tasks that Spark makes by the size of files would each parse gigabytes. After that,
decoding is a map-only step (``posexplode`` of the record or day arrays).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.config import DEMAND_RECORD_FIELDS, WEATHER_FEED_ARRAYS
from gridcast.functions.labels import avg_temperature
from gridcast.functions.values import day_from_text, demand_value, variant_kind

_DOC = "_doc"


#: Follows the body in the array that is parsed in its place.
_END = "end-of-body"

#: Pages that one task parses: at most, and at least if there are cores for more tasks. A page has up to 2,000 records.
PAGES_PER_TASK = 128
MIN_PAGES_PER_TASK = 4


def spread(pages: DataFrame) -> DataFrame:
    """Deal pages out so that a task's share doesn't grow with the table. Streamed pages come in small batches anyway."""
    if pages.isStreaming:
        return pages
    n = pages.count()
    tasks = max(math.ceil(n / PAGES_PER_TASK), min(n // MIN_PAGES_PER_TASK, pages.sparkSession.sparkContext.defaultParallelism))
    return pages.repartition(tasks, "page_id") if tasks > 1 else pages


def _parsed(pages: DataFrame) -> DataFrame:
    """Pages with their body parsed once; non-200 pages are not parsed at all.

    The parser ignores what follows the first JSON value. So each body is parsed as the first element
    of an array with an end mark as the second, and counts only if the mark is found there. It stays in
    that array, as taking it out would build it anew.
    """
    framed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(f',"{_END}"]')))
    pages = spread(pages).withColumn("_framed", F.when((F.col("status") == 200) & F.col("body").isNotNull(), framed))
    whole = F.try_variant_get("_framed", "$[1]", "string") == _END
    return pages.withColumn(_DOC, F.when(whole, F.col("_framed"))).drop("_framed")


def _reason(envelope_ok: Column, length_ok: Column | None = None) -> Column:
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(F.col("body").isNull(), F.lit("empty"))
        .when(F.col(_DOC).isNull(), F.lit("parse"))
        .when(~envelope_ok, F.lit("envelope"))
    )
    if length_ok is not None:
        reason = reason.when(~length_ok, F.lit("length"))
    return reason


def field(record: str | Column, name: str) -> Column:
    """A field of a VARIANT object by its exact name (names may hold '-')."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.variant_get(rec, f'$["{name}"]', "variant")


def text_field(record: str | Column, name: str) -> Column:
    """A field as text, exactly as sent; NULL when missing or JSON null."""
    rec = F.col(record) if isinstance(record, str) else record
    return F.try_variant_get(rec, f'$["{name}"]', "string")


# ---------------------------------------------------------------------------------------------
# Demand


def _record_type(fields: list[str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: {'variant' if name == 'value' else 'string'}" for name in fields) + ">"


#: A record's fields, taken out together; one by one, each would be searched for in the record again.
_DEMAND_RECORD = _record_type(DEMAND_RECORD_FIELDS)
#: The fields of a record that make a reading. Taking out all eight costs about twice as much.
_DEMAND_READING = _record_type(["period", "subba", "timezone", "value"])


def demand_elements(pages: DataFrame, record_type: str = "variant") -> DataFrame:
    """One row per element of ``response.data`` of every page, plus one row per page with none.

    Columns: the page's ``page_id``, ``run_date``, ``fetched_at`` and request columns, ``reason``
    (NULL for a valid page), ``total`` (the length that the feed declares for the whole answer, a number
    or digits), ``pos`` (element position, NULL on a page's placeholder row) and ``record`` (the element
    as ``record_type``).
    """
    data = F.try_variant_get(F.col(_DOC), "$[0].response.data", f"array<{record_type}>")
    declared = F.try_variant_get(F.col(_DOC), "$[0].response.total", "string")
    parsed = _parsed(pages).withColumn("_data", data)
    keep = [c for c in pages.columns if c != "body"]
    return parsed.select(
        *keep,
        _reason(F.col("_data").isNotNull()).alias("reason"),
        F.when(declared.rlike(r"^[0-9]+\z"), declared.try_cast("bigint")).alias("total"),
        F.posexplode_outer("_data").alias("pos", "record"),
    )


def demand_page_reasons(pages: DataFrame) -> DataFrame:
    """Per demand page: its page columns and rejection ``reason`` (NULL when valid)."""
    envelope = F.try_variant_get(F.col(_DOC), "$[0].response.data", "array<variant>").isNotNull()
    keep = [c for c in pages.columns if c != "body"]
    return _parsed(pages).select(*keep, _reason(envelope).alias("reason"))


def _typed_demand_columns() -> list[Column]:
    return [
        day_from_text("record.period").alias("period"),
        F.col("record.subba").alias("subba"),
        F.col("record.`subba-name`").alias("subba_name"),
        F.col("record.parent").alias("parent"),
        F.col("record.`parent-name`").alias("parent_name"),
        F.col("record.timezone").alias("timezone"),
        demand_value("record.value").alias("value"),
        F.col("record.`value-units`").alias("value_units"),
        F.col("record.period").alias("period_text"),
    ]


def typed_demand(elements: DataFrame) -> DataFrame:
    """Type the record elements (``_DEMAND_RECORD``) of valid pages.

    ``period`` is a DATE only when written YYYY-MM-DD (else NULL, with the raw text kept in
    ``period_text``); ``value`` as in :func:`gridcast.functions.values.demand_value`; other fields
    as exact text.
    """
    return valid_elements(elements).select("page_id", "run_date", "fetched_at", "pos", *_typed_demand_columns())


def valid_elements(elements: DataFrame) -> DataFrame:
    """The record elements of valid pages.

    A rejected page has no array to explode, so its placeholder row is the only one with a NULL
    ``pos``. Filtering on ``pos`` alone keeps the filter above the explode: a filter on ``reason``
    would be pushed into the scan and parse every body a second time.
    """
    return elements.where(F.col("pos").isNotNull())


def demand_landing(pages: DataFrame) -> DataFrame:
    """Pages decoded in one pass: a typed row per record of a valid page, and one row per rejected
    page (with its ``reason``; ``pos`` and the typed fields NULL)."""
    elements = demand_elements(pages, _DEMAND_RECORD)
    return elements.select("page_id", "run_date", "fetched_at", "reason", "pos", *_typed_demand_columns())


def landed_records(landing: DataFrame) -> DataFrame:
    """The decoded records of a landing table (valid pages only)."""
    return landing.where(F.col("reason").isNull() & F.col("pos").isNotNull())


def landed_rejections(landing: DataFrame) -> DataFrame:
    """The rejected pages of a landing table, with their reason."""
    return landing.where(F.col("reason").isNotNull()).select("page_id", "run_date", "fetched_at", "reason")


def demand_records(pages: DataFrame) -> DataFrame:
    """Every record of every valid page, typed: the decoded demand feed (repeats kept)."""
    return typed_demand(demand_elements(pages, _DEMAND_RECORD))


def demand_readings(pages: DataFrame) -> DataFrame:
    """The same records as :func:`demand_records`, with only their day, series and value."""
    typed = [day_from_text("record.period").alias("period"), "record.subba", "record.timezone", demand_value("record.value").alias("value")]
    return valid_elements(demand_elements(pages, _DEMAND_READING)).select("page_id", "run_date", "fetched_at", *typed)


DECODED_DEMAND_COLUMNS = [
    "page_id",
    "run_date",
    "period",
    "subba",
    "subba_name",
    "parent",
    "parent_name",
    "timezone",
    "value",
    "value_units",
]


def value_kind(record: str | Column) -> Column:
    """The raw form of a record's value: number, numeric text, null, missing, nan, empty, other text."""
    v = field(record, "value")
    kind = variant_kind(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind.isNull(), F.lit("missing"))
        .when(kind == F.lit("VOID"), F.lit("null"))
        .when(kind.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"), F.lit("number"))
        .when((kind == F.lit("STRING")) & (F.lower(text) == F.lit("nan")), F.lit("nan"))
        .when((kind == F.lit("STRING")) & (text == F.lit("")), F.lit("empty"))
        .when(
            (kind == F.lit("STRING")) & text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
            F.lit("numeric text"),
        )
        .otherwise(F.lit("other text"))
    )


def record_field_flags(record: str | Column) -> list[Column]:
    """Per expected field, whether the record lacks it (JSON null counts as present)."""
    return [field(record, name).isNull().alias(name) for name in DEMAND_RECORD_FIELDS]


def has_unknown_field(record: str | Column) -> Column:
    """Whether the record holds any field outside the expected eight."""
    rec = F.col(record) if isinstance(record, str) else record
    keys = F.map_keys(F.try_variant_get(rec, "$", "map<string,variant>"))
    expected = F.array(*[F.lit(n) for n in DEMAND_RECORD_FIELDS])
    return F.coalesce(F.size(F.array_except(keys, expected)) > 0, F.lit(False))


# ---------------------------------------------------------------------------------------------
# Weather


def _weather_arrays() -> dict[str, Column]:
    doc = F.col(_DOC)
    arrays = {"time": F.try_variant_get(doc, "$[0].daily.time", "array<string>")}
    for feed_name, column in WEATHER_FEED_ARRAYS:
        arrays[column] = F.try_variant_get(doc, f"$[0].daily.{feed_name}", "array<double>")
    return arrays


def weather_page_reasons(pages: DataFrame) -> DataFrame:
    """Per weather page: its page columns and rejection ``reason`` (NULL when valid)."""
    arrays = _weather_arrays()
    parsed = _parsed(pages).withColumns({f"_{k}": v for k, v in arrays.items()})
    envelope = F.lit(True)
    for k in arrays:
        envelope = envelope & F.col(f"_{k}").isNotNull()
    length = F.lit(True)
    for k in arrays:
        if k != "time":
            length = length & (F.size(f"_{k}") == F.size("_time"))
    keep = [c for c in pages.columns if c != "body"]
    return parsed.select(*keep, _reason(envelope, length).alias("reason"))


def _weather_exploded(pages: DataFrame, outer: bool) -> DataFrame:
    arrays = _weather_arrays()
    parsed = _parsed(pages).withColumns({f"_{k}": v for k, v in arrays.items()})
    envelope = F.lit(True)
    length = F.lit(True)
    for k in arrays:
        envelope = envelope & F.col(f"_{k}").isNotNull()
        if k != "time":
            length = length & (F.size(f"_{k}") == F.size("_time"))
    parsed = parsed.withColumn("reason", _reason(envelope, length))
    zipped = F.arrays_zip(*[F.col(f"_{k}").alias(k) for k in arrays])
    keep = ["page_id", "run_date", "fetched_at", "endpoint", "latitude", "longitude", "reason"]
    exploded = parsed.select(*keep, F.posexplode_outer(F.when(F.col("reason").isNull(), zipped)).alias("pos", "day"))
    if not outer:
        # Filtering on the exploded position (never on ``reason``) keeps the body parsed once.
        exploded = exploded.where(F.col("pos").isNotNull())

    def measure(name: str) -> Column:
        return F.nullif(F.col(f"day.{name}"), F.lit(float("nan")))  # sent as the text "NaN"

    return exploded.select(
        *keep,
        "pos",
        day_from_text(F.col("day.time")).alias("period"),
        measure("min_temperature").alias("min_temperature"),
        measure("max_temperature").alias("max_temperature"),
        avg_temperature(measure("max_temperature"), measure("min_temperature")).alias("avg_temperature"),
        *[measure(c).alias(c) for c in ("precipitation_sum", "snowfall_sum", "windspeed_10m_max")],
    )


def weather_days(pages: DataFrame) -> DataFrame:
    """One row per day of every valid weather page (archive and forecast alike).

    Columns: ``page_id``, ``run_date``, ``fetched_at``, ``endpoint``, request ``latitude`` and
    ``longitude`` (body coordinates are ignored), ``pos`` (position in the body), ``period`` and the
    six weather doubles, ``avg_temperature`` being the midpoint of maximum and minimum.
    """
    return _weather_exploded(pages, outer=False).drop("reason")


def weather_landing(pages: DataFrame) -> DataFrame:
    """Weather pages decoded in one pass: a row per day of a valid page, one row per rejected page."""
    return _weather_exploded(pages, outer=True)


DECODED_WEATHER_COLUMNS = [
    "page_id",
    "run_date",
    "latitude",
    "longitude",
    "period",
    "min_temperature",
    "max_temperature",
    "avg_temperature",
    "precipitation_sum",
    "snowfall_sum",
    "windspeed_10m_max",
]


def weather_history_days(pages: DataFrame) -> DataFrame:
    """Decoded days of the archive (past weather) pages."""
    return weather_days(pages.where(F.col("endpoint") == "archive"))


def weather_forecast_days(pages: DataFrame) -> DataFrame:
    """Decoded days of the forecast (coming weather) pages; the body alone sets the horizon."""
    return weather_days(pages.where(F.col("endpoint") == "forecast"))
