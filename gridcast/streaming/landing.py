"""The landed responses read as streams, decoded and merged as they arrive.

Sources are the landing folders themselves (Parquet files appear as responses land); each query
keeps its progress in a checkpoint under the shared folder, so a restarted query neither loses nor
repeats a file. Sinks are either Spark's file sink (exactly-once through its commit log) or a
``foreachBatch`` that appends the batch's per-key winners to a merged table, keyed by batch id, so
replaying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from gridcast.config import WEATHER_COLUMNS
from gridcast.operators import revisions
from gridcast.operators.revisions import WEATHER_KEY
from gridcast.sources import feeds
from gridcast.sources.landed import LANDED_SCHEMAS
from gridcast.sources.storage import MergedTable

FILES_PER_BATCH = 64


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def landed_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A landed table read as a stream: a folder of files, or one file in the landing folder."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader: DataStreamReader = spark.readStream.schema(LANDED_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_end(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def demand_stream_ingest(spark: SparkSession, tables_dir: str, workspace: str) -> str:
    """Decode landed demand pages as they arrive, into ``<workspace>/demand_landing``.

    One query parses each body once and appends, partitioned by ``run_date``, a typed row per record
    of every valid page and one row per rejected page with its reason (the reason of
    :mod:`gridcast.plans.feeds`' validation); read them apart with
    :func:`gridcast.sources.feeds.landed_records` and :func:`gridcast.sources.feeds.landed_rejections`.
    Returns the sink folder.
    """
    pages = landed_stream(spark, tables_dir, "demand_pages")
    out = f"{workspace}/demand_landing"
    query = (
        feeds.demand_landing(pages)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", f"{workspace}/_checkpoints/demand_landing")
        .partitionBy("run_date")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return out


def _batch_merger(table: MergedTable, candidates):
    """A foreachBatch function appending each batch's per-key winners to ``table``; a repeat does no harm."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(candidates(batch), f"{batch_id:012d}")

    return apply


def demand_stream_upsert(spark: SparkSession, tables_dir: str, workspace: str) -> MergedTable:
    """Keep the current demand table merged from the landed stream; returns the table.

    The merge keeps, per key, the record of the newest run (then latest landing), so the result is
    the same whatever order pages arrive in: a late retry of an older run never overwrites a newer
    run's value. Each micro-batch writes only its own winners.
    """
    pages = landed_stream(spark, tables_dir, "demand_pages")
    records = feeds.demand_records(pages)
    table = MergedTable(spark, f"{workspace}/current_demand", revisions.DEMAND_KEY)
    query = (
        records.writeStream.foreachBatch(_batch_merger(table, revisions.current_rank))
        .option("checkpointLocation", f"{workspace}/_checkpoints/current_demand")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return table


LATEST_FORECAST_COLUMNS = [
    "latitude",
    "longitude",
    "period",
    *WEATHER_COLUMNS,
    "run_date",
    "issued_at",
]


def _latest_rank() -> F.Column:
    return F.struct(
        F.col("fetched_at").alias("issued_at"),
        F.col("page_id"),
        (-F.col("pos")).alias("_neg_pos"),
        F.col("run_date"),
        *[F.col(c) for c in WEATHER_COLUMNS],
    )


def weather_forecast_stream_latest(spark: SparkSession, tables_dir: str, workspace: str) -> MergedTable:
    """Keep the latest issued forecast per location and day from the landed weather stream.

    Each micro-batch adds its own latest row per key to the stored table; the stream keeps no state.
    """
    pages = landed_stream(spark, tables_dir, "weather_pages")
    days = feeds.weather_forecast_days(pages).where(F.col("period").isNotNull())
    table = MergedTable(spark, f"{workspace}/latest_forecast", WEATHER_KEY, rank="_latest")
    query = (
        days.withColumn("_latest", _latest_rank())
        .writeStream.foreachBatch(_batch_merger(table, lambda batch: batch))
        .option("checkpointLocation", f"{workspace}/_checkpoints/latest_forecast")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    return table


def latest_forecast_view(table: DataFrame) -> DataFrame:
    return table.select(
        "latitude",
        "longitude",
        "period",
        *[F.col(f"_latest.{c}").alias(c) for c in WEATHER_COLUMNS],
        F.col("_latest.run_date").alias("run_date"),
        F.col("_latest.issued_at").alias("issued_at"),
    )
