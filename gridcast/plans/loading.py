"""Reports that account for what was landed and what of it was loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import DEMAND_COLUMNS, HISTORY_START, LATITUDE, LONGITUDE, PARENT, TIMEZONE, WEATHER_COLUMNS
from gridcast.plans.inputs import ALL_FRAMES_SQL, RunInputs
from gridcast.sources import feeds, landed

_FATES = ["elsewhere", "quarantined", "out_of_range"]


def _load(rows: DataFrame, table: str, wanted: Column, in_range: Column, columns: list[str], key: list[str]) -> DataFrame:
    """Per run, how many decoded rows met each fate on their way into one raw table."""
    fate = (
        F.when(~F.coalesce(wanted, F.lit(False)), "elsewhere")
        .when(F.col("period").isNull(), "quarantined")
        .when(~in_range, "out_of_range")
        .otherwise("candidate")
    )
    rows = rows.withColumn("_fate", fate)
    candidate = F.col("_fate") == "candidate"
    rows = rows.select("run_date", "_fate", *[F.when(candidate, F.col(c)).alias(c) for c in columns])
    distinct = rows.groupBy("run_date", "_fate", *columns).agg(F.count("*").alias("n"))
    keys = distinct.groupBy("run_date", "_fate", *key).agg(F.sum("n").alias("n"), F.count("*").alias("kept"))
    kept = F.when(candidate, F.col("kept")).otherwise(0)
    found = keys.groupBy("run_date").agg(
        F.sum("n").alias("decoded"),
        *[F.sum(F.when(F.col("_fate") == f, F.col("n")).otherwise(0)).alias(f) for f in _FATES],
        F.sum(F.when(candidate, F.col("n")).otherwise(0) - kept).alias("repeats"),
        F.sum(kept).alias("kept"),
        F.count_if(kept > 1).alias("key_repeats"),
    )
    return found.withColumn("table_name", F.lit(table))


def raw_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every run and raw table, the rows loaded, and why every other decoded row was not.

    A table whose key repeats isn't loaded at all: its run fails and the previous table stays.
    """
    inputs = RunInputs(spark, tables_dir)
    in_range = F.col("period").between(F.to_date(F.lit(HISTORY_START)), F.col("run_date"))
    here = (F.col("latitude") == LATITUDE) & (F.col("longitude") == LONGITUDE)
    weather = ["period", *WEATHER_COLUMNS]
    loads = [
        _load(inputs.demand_records, "raw_demand", (F.col("parent") == PARENT) & (F.col("timezone") == TIMEZONE), in_range, DEMAND_COLUMNS, ["period", "subba"]),
        _load(inputs.weather_history_days, "weather_history", here, in_range, weather, ["period"]),
        _load(inputs.weather_forecast_days, "weather_forecast", here, F.lit(True), weather, ["period"]),
    ]
    names = F.explode(F.array(*map(F.lit, ("raw_demand", "weather_history", "weather_forecast")))).alias("table_name")
    runs = landed.demand_pages(spark, tables_dir).select("run_date").distinct().select("run_date", names)
    report = runs.join(reduce(DataFrame.unionByName, loads), ["run_date", "table_name"], "left")
    counts = ["decoded", *_FATES, "repeats", "kept", "key_repeats"]
    report = report.select("run_date", "table_name", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])
    return report.withColumn("loaded", F.when(F.col("key_repeats") == 0, F.col("kept")).otherwise(0))


def demand_paging_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and operator, whether all records that the feed declared have landed.

    Fields of a record come in any order; as text, a VARIANT has them in the order of their names, so
    equal records have equal texts.
    """
    elements = feeds.demand_elements(landed.demand_pages(spark, tables_dir))
    valid = F.col("reason").isNull()
    element = F.when(valid & F.col("pos").isNotNull(), F.sha2(F.to_json("record"), 256))
    group = ["run_date", "request_parent"]
    distinct = elements.select(*group, F.when(valid, F.col("total")).alias("total"), element.alias("element")).groupBy(*group, "element").agg(F.max("total").alias("total"))
    found = distinct.groupBy(*group).agg(F.max("total").alias("declared"), F.count("element").alias("received"))
    missing = F.greatest(F.col("declared") - F.col("received"), F.lit(0))
    found = found.withColumn("missing", F.when(F.col("declared").isNotNull(), missing))
    return found.withColumn("complete", F.coalesce(F.col("missing") == 0, F.lit(False)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views).


def _load_sql(source: str, table: str, wanted: str, in_range: str, columns: list[str], key: str) -> str:
    return f"""
{table}_fates AS (
  SELECT *, CASE WHEN NOT coalesce({wanted}, FALSE) THEN 'elsewhere' WHEN period IS NULL THEN 'quarantined'
    WHEN NOT ({in_range}) THEN 'out_of_range' ELSE 'candidate' END AS fate
  FROM {source}
),
{table}_kept AS (SELECT DISTINCT run_date, {", ".join(columns)} FROM {table}_fates WHERE fate = 'candidate'),
{table}_counts AS (
  SELECT run_date, count(*) AS decoded, {" ".join(f"count(*) FILTER (WHERE fate = '{f}') AS {f}," for f in _FATES)}
    count(*) FILTER (WHERE fate = 'candidate') AS candidates
  FROM {table}_fates GROUP BY run_date
),
{table}_keys AS (
  SELECT run_date, CAST(sum(n) AS BIGINT) AS kept, count(*) FILTER (WHERE n > 1) AS key_repeats
  FROM (SELECT run_date, {key}, count(*) AS n FROM {table}_kept GROUP BY run_date, {key}) GROUP BY run_date
),
{table}_load AS (
  SELECT run_date, '{table}_table' AS table_name, coalesce(decoded, 0) AS decoded,
    {" ".join(f"coalesce({f}, 0) AS {f}," for f in _FATES)} coalesce(candidates, 0) AS candidates,
    coalesce(kept, 0) AS kept, coalesce(key_repeats, 0) AS key_repeats
  FROM (SELECT DISTINCT run_date FROM demand_pages) LEFT JOIN {table}_counts USING (run_date)
    LEFT JOIN {table}_keys USING (run_date)
)"""


_RANGE = f"period BETWEEN DATE '{HISTORY_START}' AND run_date"
_HERE = f"latitude = {LATITUDE} AND longitude = {LONGITUDE}"
_WEATHER = ["period", *WEATHER_COLUMNS]

RAW_LOAD_REPORT_SQL = (
    "WITH "
    + ALL_FRAMES_SQL
    + ","
    + ",".join(
        [
            _load_sql("demand_records", "d", f"parent = '{PARENT}' AND timezone = '{TIMEZONE}'", _RANGE, DEMAND_COLUMNS, "period, subba"),
            _load_sql("(SELECT * FROM weather_days WHERE endpoint = 'archive')", "a", _HERE, _RANGE, _WEATHER, "period"),
            _load_sql("(SELECT * FROM weather_days WHERE endpoint = 'forecast')", "f", _HERE, "TRUE", _WEATHER, "period"),
        ]
    )
    + """
SELECT run_date,
  CASE table_name WHEN 'd_table' THEN 'raw_demand' WHEN 'a_table' THEN 'weather_history' ELSE 'weather_forecast' END AS table_name,
  decoded, elsewhere, quarantined, out_of_range, candidates - kept AS repeats, kept, key_repeats,
  CASE WHEN key_repeats = 0 THEN kept ELSE 0 END AS loaded
FROM (SELECT * FROM d_load UNION ALL SELECT * FROM a_load UNION ALL SELECT * FROM f_load)"""
)

DEMAND_PAGING_CHECK_SQL = "WITH " + ALL_FRAMES_SQL + """,
received AS (
  SELECT run_date, request_parent, count(DISTINCT list_sort(list_transform(json_keys(r), lambda k: k || '=' || coalesce(CAST(json_extract(r, '$."' || k || '"') AS VARCHAR), '')))) AS received
  FROM (SELECT run_date, request_parent, unnest(json_extract(body, '$.response.data[*]')) AS r FROM demand_checked WHERE reason IS NULL)
  GROUP BY ALL
),
declared AS (
  SELECT run_date, request_parent, max(CASE WHEN reason IS NULL AND regexp_full_match(json_extract_string(body, '$.response.total'), '[0-9]+')
    THEN CAST(json_extract_string(body, '$.response.total') AS BIGINT) END) AS declared
  FROM demand_checked GROUP BY ALL
)
SELECT d.run_date, d.request_parent, declared, coalesce(received, 0) AS received,
  greatest(declared - coalesce(received, 0), 0) AS missing,
  coalesce(declared - coalesce(received, 0) <= 0, FALSE) AS complete
FROM declared d LEFT JOIN received r ON r.run_date = d.run_date AND r.request_parent IS NOT DISTINCT FROM d.request_parent"""
