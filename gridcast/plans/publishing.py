"""Publishing each run's tables under fixed names, where later jobs and readers find them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.config import MIN_TRAINING_ROWS
from gridcast.operators import forecast, tables
from gridcast.plans import forecasting, refresh
from gridcast.plans.history import RUN_STATUS_SQL
from gridcast.plans.inputs import ALL_FRAMES_SQL
from gridcast.session import checkpointed, new_workspace
from gridcast.sources.published import PublishedTables

#: Tables that the daily refresh builds, and those that its own forecasts add.
BUILT = ["raw_demand", "weather_history", "weather_forecast", "history", "future", "timeline", "final"]
FORECAST = ["model", "forecast"]


def published_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay all runs into one new set of published tables, and report what a reader finds afterwards.

    A run replaces all nine tables together, unless it failed before its reports were out.
    """
    warehouse = refresh.replayed_warehouse(spark, tables_dir)
    published = PublishedTables(spark, new_workspace(spark, "published"))
    outcomes = [warehouse.outcome(run) for run in refresh.run_dates(spark, tables_dir)]
    runs = [o.run_date for o in outcomes if o.status == "ok" or o.failed_check == refresh.CHECK_ORDER[4]]
    if runs:
        built = {run: {name: warehouse.run_table(run, name) for name in BUILT} for run in runs}
        with_run = lambda name: reduce(DataFrame.unionByName, [built[run][name].withColumn("run_date", F.to_date(F.lit(run))) for run in runs])
        models = checkpointed(forecast.fit(checkpointed(tables.training_input(with_run("history"))), forecasting.SERIES))
        predicted = checkpointed(forecasting.predictions(models, with_run("future")))
        for run in runs:
            of_run = F.col("run_date") == F.to_date(F.lit(run))
            own = {"model": models.where(of_run).select(*forecasting.MODEL_COLUMNS), "forecast": predicted.where(of_run).select(*tables.FORECAST_COLUMNS)}
            published.replace(built[run] | own, run)
    return published_report(published)


def published_report(published: PublishedTables) -> DataFrame:
    """For each table: the run whose rows it holds, how many, and how often the table was written."""
    found, spark = published.current(), published.spark
    report = [(name, *((entry.run_date, entry.replacements) if (entry := found.entries.get(name)) else (None, 0))) for name in BUILT + FORECAST]
    counts = [found.read(name).select(F.lit(name).alias("table_name")) for name in BUILT + FORECAST if name in found.entries]
    rows = spark.createDataFrame(report, "table_name string, run_date string, replacements long")
    if counts:
        rows = rows.join(reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(F.count("*").alias("rows")), "table_name", "left")
    else:
        rows = rows.withColumn("rows", F.lit(0).cast("long"))
    return rows.select("table_name", F.to_date("run_date").alias("run_date"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "replacements")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, landed tables as views).

PUBLISHED_TABLES_SQL = "WITH " + ALL_FRAMES_SQL + "," + RUN_STATUS_SQL + f""",
published AS (SELECT max(run_date) AS run_date, count(*) AS n FROM run_status WHERE failed_check IS NULL OR failed_check = 'timeline not null'),
series AS (SELECT run_date, subba, count(electricity_value_gwh) AS days FROM history GROUP BY run_date, subba),
counted AS (
  SELECT 'raw_demand' AS table_name, run_date FROM raw_demand
  UNION ALL SELECT 'weather_history', run_date FROM weather_history
  UNION ALL SELECT 'weather_forecast', run_date FROM weather_forecast
  UNION ALL SELECT 'history', run_date FROM history
  UNION ALL SELECT 'future', run_date FROM future
  UNION ALL SELECT 'timeline', run_date FROM timeline
  UNION ALL SELECT 'final', run_date FROM final
  UNION ALL SELECT 'model', run_date FROM series
  UNION ALL SELECT 'forecast', run_date FROM (
    SELECT DISTINCT f.run_date, f.subba, f.period FROM future f JOIN series s USING (run_date, subba) WHERE s.days >= {MIN_TRAINING_ROWS})
)
SELECT t.table_name, p.run_date, (SELECT count(*) FROM counted c WHERE c.table_name = t.table_name AND c.run_date = p.run_date) AS rows,
  p.n AS replacements
FROM published p CROSS JOIN (SELECT unnest([{", ".join(repr(name) for name in BUILT + FORECAST)}]) AS table_name) t"""
