"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node`` and ``root``, one row for each
    node of a link between two different nodes, roots included. Each pass hangs a node's neighbours
    on its smallest neighbour, first the larger ones, then the smaller ones; the table turns into
    stars after a number of passes that grows with the logarithm of a component's size. Nothing is
    gathered on the driver but two numbers that tell whether a pass changed anything.
    """
    edges = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = _hang(both, both.where("b > a"), itself=False)
        edges = checkpointed(_hang(edges, edges, itself=True))
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _hang(neighbours: DataFrame, moved: DataFrame, itself: bool) -> DataFrame:
    """Hang each node's ``moved`` neighbours, and with ``itself`` the node too, on its smallest neighbour."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    onto = moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if itself:
        onto = onto.unionByName(least.select("a", F.col("least").alias("b")))
    return onto.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)
