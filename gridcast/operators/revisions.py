"""Which landed value of a key wins, how a current table absorbs runs, and what changed between runs.

Within a run, the record from the valid page landed last wins (ties: greater ``page_id``, then the
greater value, or for weather the first position in the body). Across runs the newest run wins.
Both rules are one ``max`` over a struct ordered by those fields: a commutative, associative merge,
so partial aggregation applies, a hot key is combined on every executor before the shuffle, and
merging batches in any order (or twice) gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.config import WEATHER_MEASURES

DEMAND_KEY = ["subba", "timezone", "period"]
WEATHER_KEY = ["latitude", "longitude", "period"]
CURRENT_COLUMNS = ["subba", "timezone", "period", "parent", "subba_name", "value", "last_run"]


def _demand_rank(with_run: bool) -> list[Column]:
    lead = [F.col("run_date")] if with_run else []
    return [*lead, F.col("fetched_at"), F.col("page_id"), F.col("value")]


def winning_demand(records: DataFrame, per_run: bool) -> DataFrame:
    """The winning record per demand key, either per run (``per_run``) or over all runs.

    Input: decoded demand records with ``fetched_at``. Records with NULL period or subba are ignored.
    Output columns: the key, ``run_date``, ``parent``, ``subba_name``, ``value``.
    """
    keyed = records.where(F.col("period").isNotNull() & F.col("subba").isNotNull())
    best = F.max(
        F.struct(*_demand_rank(not per_run), F.col("run_date").alias("_run"), "parent", "subba_name")
    ).alias("_best")
    group = [*DEMAND_KEY, "run_date"] if per_run else DEMAND_KEY
    won = keyed.groupBy(*group).agg(best)
    out = won.select(
        *DEMAND_KEY,
        F.col("_best._run").alias("run_date"),
        F.col("_best.parent").alias("parent"),
        F.col("_best.subba_name").alias("subba_name"),
        F.col("_best.value").alias("value"),
    )
    return out


def winning_readings(readings: DataFrame) -> DataFrame:
    """The winning ``value`` per demand key and run, as :func:`winning_demand` finds it, without the other fields.

    Few keys repeat within a task, so readings are sorted only once each key's are together.
    """
    keyed = readings.where(F.col("period").isNotNull() & F.col("subba").isNotNull()).repartition(*DEMAND_KEY)
    best = F.max(F.struct(*_demand_rank(with_run=False))).alias("_best")
    return keyed.groupBy(*DEMAND_KEY, "run_date").agg(best).select(*DEMAND_KEY, "run_date", F.col("_best.value").alias("value"))


def current_rank(records: DataFrame) -> DataFrame:
    """Decoded records as merge candidates of the current demand table: key and ranked struct.

    The struct orders candidates by run, then landing time, page and value, so its maximum is the
    record of the newest run (within it the last landed), whatever order the candidates come in.
    """
    keyed = records.where(F.col("period").isNotNull() & F.col("subba").isNotNull())
    return keyed.select(
        *DEMAND_KEY,
        F.struct(
            F.col("run_date").alias("r"),
            F.col("fetched_at").alias("f"),
            F.col("page_id").alias("p"),
            F.col("value").alias("v"),
            F.col("parent").alias("parent"),
            F.col("subba_name").alias("subba_name"),
        ).alias("_rank"),
    )


def merge_current(current: DataFrame | None, batch_records: DataFrame) -> DataFrame:
    """Merge decoded records into the current demand table (newest run wins, nothing deleted)."""
    incoming = current_rank(batch_records)
    if current is not None:
        incoming = incoming.unionByName(current.select(*DEMAND_KEY, "_rank"))
    return incoming.groupBy(*DEMAND_KEY).agg(F.max("_rank").alias("_rank"))


def current_view(merged: DataFrame) -> DataFrame:
    """The published columns of a merged current table."""
    return merged.select(
        *DEMAND_KEY,
        F.col("_rank.parent").alias("parent"),
        F.col("_rank.subba_name").alias("subba_name"),
        F.col("_rank.v").alias("value"),
        F.col("_rank.r").alias("last_run"),
    )


def run_sequence(df: DataFrame) -> DataFrame:
    """Distinct run dates with their predecessor in the run sequence (``prev_run``)."""
    runs = df.select("run_date").distinct()
    return runs.withColumn("prev_run", F.lag("run_date").over(Window.orderBy("run_date")))


def consecutive_changes(
    per_run: DataFrame, key: list[str], value_cols: list[str], runs: DataFrame
) -> DataFrame:
    """Rows of ``per_run`` whose values differ from the key's row in the directly preceding run.

    ``per_run`` holds at most one row per key and run. Only pairs of consecutive run dates (in
    ``runs``' sequence) that both hold the key are compared; NULL against a value counts as a change.
    """
    w = Window.partitionBy(*key).orderBy("run_date")
    with_prev = per_run.withColumn("_prev_held", F.lag("run_date").over(w))
    for c in value_cols:
        with_prev = with_prev.withColumn(f"_prev_{c}", F.lag(c).over(w))
    with_prev = with_prev.join(F.broadcast(runs), "run_date", "inner")
    paired = with_prev.where(F.col("_prev_held").isNotNull() & (F.col("_prev_held") == F.col("prev_run")))
    differs = [~F.col(f"_prev_{c}").eqNullSafe(F.col(c)) for c in value_cols]
    changed = F.lit(0)
    for d in differs:
        changed = changed + d.cast("int")
    return paired.withColumn("_changed", changed).where(F.col("_changed") > 0)


def winning_weather(days: DataFrame) -> DataFrame:
    """Per (latitude, longitude, period) and run: the archive row landed last (first position on ties)."""
    keyed = days.where(F.col("period").isNotNull())
    best = F.max(
        F.struct(
            F.col("fetched_at"),
            F.col("page_id"),
            (-F.col("pos")).alias("_neg_pos"),
            *[F.col(m) for m in WEATHER_MEASURES],
        )
    ).alias("_best")
    won = keyed.groupBy(*WEATHER_KEY, "run_date").agg(best)
    return won.select(*WEATHER_KEY, "run_date", *[F.col(f"_best.{m}").alias(m) for m in WEATHER_MEASURES])
