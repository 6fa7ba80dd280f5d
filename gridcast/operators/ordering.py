"""Numbering the rows of a whole table in a total order, without funnelling it into one task.

A window over the whole table (``row_number() OVER (ORDER BY ...)``) moves every row into a single
partition. Instead the table is range-partitioned and sorted by the order, checkpointed (which fixes
each row's partition and place), and numbered as ``offset of its partition + place in it``. The
offsets come from one count per partition: a table with as many rows as there are partitions, the
only thing that is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.session import checkpointed

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order`` across the whole table."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    frozen = checkpointed(ranged)
    # monotonically_increasing_id holds the partition in its upper bits and the place within the
    # partition in its lower 33 bits; on checkpointed data both are stable.
    with_id = frozen.withColumn("_mid", F.monotonically_increasing_id())
    with_id = with_id.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
            "_place": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    sizes = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = with_id.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_place") + 1).cast("int")).drop(
        "_mid", "_part", "_place", "_offset"
    )
