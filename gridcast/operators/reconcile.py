"""Forecasts of a whole and of its parts that add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reconciled(forecasts: DataFrame, whole: list[str], part: str) -> DataFrame:
    """Add ``forecast_gwh``: ``base_gwh`` changed so that the parts of each ``whole`` sum to it.

    The row of the whole has a null ``part``. What is missing is spread by the square of ``half_width``,
    which changes all rows as little as possible, measured in half widths (weighted least squares). A row
    of half width 0 keeps its value. Where no row can change, or the whole has no forecast of its own, the
    whole becomes the sum of its parts. Forecasts that add up already stay.
    """
    is_whole = F.col(part).isNull()
    group = Window.partitionBy(*whole)
    parts = F.sum(F.when(~is_whole, F.col("base_gwh"))).over(group)
    own = F.max(F.when(is_whole, F.col("base_gwh"))).over(group)
    slack = F.col("half_width") * F.col("half_width")
    rows = forecasts.withColumns({"_parts": parts, "_gap": own - parts, "_slack": F.sum(slack).over(group)})
    spread = F.col("_gap").isNotNull() & (F.col("_slack") > 0)
    change = F.col("_gap") * slack / F.col("_slack")
    forecast = (
        F.when(spread, F.when(is_whole, F.col("base_gwh") - change).otherwise(F.col("base_gwh") + change))
        .when(is_whole, F.col("_parts"))
        .otherwise(F.col("base_gwh"))
    )
    return rows.withColumn("forecast_gwh", forecast).drop("_parts", "_gap", "_slack")
