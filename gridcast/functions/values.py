"""Column expressions that type, convert and key the decoded feed values.

All of them run inside the JVM (no Python UDF), so they stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar day written exactly as YYYY-MM-DD.
DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A decimal number written as text: optional sign, digits with an optional fraction, no exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Variant type names that mean the JSON held a number.
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"

MWH_PER_GWH = 1000.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_from_text(text) -> Column:
    """A DATE if ``text`` is a valid day written YYYY-MM-DD, else NULL (never an error)."""
    t = _col(text)
    return F.when(t.rlike(DAY_TEXT), t.try_cast("date"))


def variant_kind(value) -> Column:
    """Type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, VOID (JSON null), ...

    NULL when the value is absent (a missing JSON field).
    """
    return F.schema_of_variant(_col(value))


def is_json_number(kind: Column) -> Column:
    return kind.rlike(_NUMBER_TYPES)


def demand_value(value) -> Column:
    """The demand value of a record as DOUBLE.

    A JSON number, or a JSON string holding a decimal number, gives its value (zero and negative
    kept). JSON null, 'NaN', the empty string, other text and a missing field give NULL.
    """
    v = _col(value)
    kind = variant_kind(v)
    text = F.try_variant_get(v, "$", "string")
    # Plain decimals read the same as a number and as text; only for others does the type have to be found out.
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double")).when(is_json_number(kind), F.try_variant_get(v, "$", "double"))


def demand_to_gwh(value) -> Column:
    """MWh to GWh, unrounded; the value's unit text is not consulted."""
    return _col(value) / F.lit(MWH_PER_GWH)


def surrogate_key(period, subba) -> Column:
    """Day written YYYY-MM-DD followed directly by the sub-region code; NULL if either is NULL."""
    return F.concat(F.date_format(_col(period), "yyyy-MM-dd"), _col(subba))


def period_to_timestamp(period) -> Column:
    """The day at midnight as a timestamp without time zone."""
    return _col(period).cast("timestamp_ntz")


def series_unquote(series) -> Column:
    """The series label with every double-quote character removed."""
    return F.replace(_col(series), F.lit('"'), F.lit(""))


def timestamp_to_day(ts) -> Column:
    """The calendar day of a timestamp without time zone."""
    return _col(ts).cast("date")


def run_time(run_date, clock: str = "20:40:00") -> Column:
    """A run's logical start as a timestamp without time zone: the run date at the given clock."""
    return F.to_timestamp_ntz(F.concat(F.date_format(_col(run_date), "yyyy-MM-dd"), F.lit(" " + clock)))


def run_start_instant(run_date, clock: str = "20:40:00", zone: str = "America/Los_Angeles") -> Column:
    """The instant a run starts: the run date at ``clock`` on the wall clock of ``zone``."""
    h, m, s = (int(p) for p in clock.split(":"))
    d = _col(run_date)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(h), F.lit(m), F.lit(s), F.lit(zone)
    )
