"""Refresh every run from its first responses, and repeat failed runs with the retried ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.config import LATITUDE, LONGITUDE, PARENT
from gridcast.plans import feeds, refresh
from gridcast.session import checkpointed, new_workspace
from gridcast.sources import landed

NOT_FETCHED = "fetch"


def _keep(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Copy what the daily run requests: one operator's demand, one location's weather, all predictions."""
    here = (F.col("latitude") == LATITUDE) & (F.col("longitude") == LONGITUDE)
    landed.demand_pages(spark, tables_dir).where(F.col("request_parent") == PARENT).write.parquet(f"{folder}/demand_pages.parquet")
    landed.weather_pages(spark, tables_dir).where(here).write.parquet(f"{folder}/weather_pages.parquet")
    landed.model_forecasts(spark, tables_dir).write.parquet(f"{folder}/model_forecasts.parquet")


def failed_run_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of each run's first attempt, and of its repeat if the first failed.

    A first attempt sees only the earliest response to each request; a repeat sees the retries too,
    decodes its pages afresh and replaces what the failed attempt stored. An attempt fails at once if a
    request has no valid response.
    """
    folder = new_workspace(spark, "repeats")
    first, every = f"{folder}/first", f"{folder}/every"
    _keep(spark, tables_dir, every)
    order = Window.partitionBy("source", "run_date", "request").orderBy("fetched_at", "page_id")
    pages = feeds.rejected_pages(spark, every).withColumn("first", F.row_number().over(order) == 1)
    pages = checkpointed(pages.select("source", "run_date", "request", "page_id", "first", F.col("reason").isNull().alias("valid")))
    for name in ("demand_pages", "weather_pages"):
        earliest = pages.where(F.col("first") & (F.col("source") == name)).select("page_id")
        spark.read.parquet(f"{every}/{name}.parquet").join(earliest, "page_id", "left_semi").write.parquet(f"{first}/{name}.parquet")
    landed.model_forecasts(spark, every).write.parquet(f"{first}/model_forecasts.parquet")
    requests = pages.groupBy("source", "run_date", "request").agg(F.max(F.col("first") & F.col("valid")).alias("first"), F.max("valid").alias("every"))
    fetched = {str(r.run_date): (r["first"], r["every"]) for r in requests.groupBy("run_date").agg(F.min("first").alias("first"), F.min("every").alias("every")).collect()}

    warehouse = refresh.Warehouse(spark, f"{folder}/warehouse")
    attempts = []
    for run in refresh.run_dates(spark, tables_dir):
        for attempt, source in enumerate((first, every)):
            if fetched.get(run, (True, True))[attempt]:
                outcome = refresh.refresh_run(spark, source, run, warehouse, repeat_failed=True)
            else:
                outcome = refresh.RunOutcome(run, "failed", NOT_FETCHED)
            attempts.append((attempt + 1, outcome))
            if outcome.status == "ok":
                break
    return refresh.outcomes_frame(spark, [o for _, o in attempts], [n for n, _ in attempts])
