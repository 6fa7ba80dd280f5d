"""The k-th smallest value of groups of any size, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import checkpointed


def ranked_value(rows: DataFrame, group: str, value: str, rank: Callable[[Column], Column]) -> DataFrame:
    """For each ``group``: its number ``n`` of non-null values, and the ``value`` with the rank made from n.

    Ranks count from 1, the smallest; a rank outside 1 to n gives null. Different values are dealt over
    partitions by range. Their counts tell which partition holds the wanted one, and only that one's rows
    are put in order. Groups without values are left out; the null group is one group.
    """
    counted = rows.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), F.col(value).alias("value")).agg(F.count("*").alias("times"))
    dealt = checkpointed(counted.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()))
    parts = dealt.groupBy("group", "part").agg(F.sum("times").alias("times"))  # a row for each partition that a group has
    of_group = Window.partitionBy("group")
    parts = parts.withColumns({"n": F.sum("times").over(of_group), "until": F.sum("times").over(of_group.orderBy("part"))})
    wanted = rank(F.col("n")).cast("long")
    parts = parts.select("group", "part", "n", "until", (F.col("until") - F.col("times")).alias("before"), wanted.alias("wanted"))
    holds = (F.col("before") < F.col("wanted")) & (F.col("wanted") <= F.col("until"))
    sizes = parts.groupBy("group").agg(F.max("n").alias("n"), F.max(F.when(holds, F.struct("part", (F.col("wanted") - F.col("before")).alias("rank")))).alias("at"))
    near = sizes.where("at is not null").select(F.col("group").alias("of"), F.col("at.part").alias("in"), "at.rank")
    near = dealt.join(near, F.col("group").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    near = near.withColumn("until", F.sum("times").over(of_group.orderBy("value"))).where(F.col("until") >= F.col("rank"))
    found = near.groupBy(F.col("group").alias("of")).agg(F.min("value").alias("value"))
    return sizes.join(found, F.col("group").eqNullSafe(F.col("of")), "left").select(F.col("group").alias(group), "n", F.col("value").alias(value))
