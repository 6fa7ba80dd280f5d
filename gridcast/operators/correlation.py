"""How well each of many daily series follows each of many others, and which one it follows best.

All pairs are tried, but none is stored. Series are dealt out in tiles of up to ``TILE`` on either side. A task
gets one tile of each side, with a value for each day, adds up the sums of all their pairs as products of
matrices, and keeps the best match of each series. So what is shuffled grows with the days, not with the pairs.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.session import checkpointed

# Executors then need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE = 2000
#: Series of a tile whose pairs are held in memory at once.
ROWS = 200
#: A variance that is a smaller part of its squares than this has lost digits, and is taken from the days themselves.
CANCELLED = 1e-6


def best_matches(series: DataFrame, keys: list[str], places: DataFrame, place: tuple[float, float], min_days: int) -> DataFrame:
    """The location in ``places`` that each of ``series`` correlates with best, and ``place`` too, if it does at all.

    ``series`` holds ``keys``, ``period`` and ``y``, ``places`` holds ``latitude``, ``longitude``, ``period`` and
    ``x``, one row a day. Returns ``keys``, ``latitude``, ``longitude``, the shared ``days`` and ``r2``, the squared
    correlation over these. Pairs with fewer than ``min_days`` of them, or with a side that is constant on them,
    have none. A series has a best match for each tile of locations, the southernmost, then westernmost of equals.
    """
    location = ["latitude", "longitude"]
    series = checkpointed(_by_day(series, keys, "y"))
    places = checkpointed(_by_day(places, location, "x"))
    series_tiles, place_tiles = (max(1, math.ceil(side.count() / TILE)) for side in (series, places))
    own, every = (lambda columns, n: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    series = series.withColumn("series_tile", own(keys, series_tiles)).withColumn("place_tile", every(place_tiles))
    places = places.withColumn("place_tile", own(location, place_tiles)).withColumn("series_tile", every(series_tiles))
    tile = ["series_tile", "place_tile"]
    columns = ", ".join([f"{key} string" for key in keys]) + ", latitude double, longitude double, days long, r2 double"
    return series.groupBy(*tile).cogroup(places.groupBy(*tile)).applyInArrow(_matched(keys, place, min_days), columns)


def _by_day(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.collect_list(F.struct(F.unix_date("period").alias("day"), F.col(value).alias("value"))).alias("by_day"))


def _flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, day and value of each reading."""
    lists = table.column("by_day").combine_chunks()
    rows, readings = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten()
    return rows, readings.field("day").to_numpy(), readings.field("value").to_numpy()


def _matrices(flat: tuple[np.ndarray, np.ndarray, np.ndarray], n: int, days: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values by row and day, those less the row's mean (0 where there is none), and where there are any."""
    rows, day, value = flat
    kept = np.isin(day, days)
    at = rows[kept], np.searchsorted(days, day[kept])
    values, known = np.zeros((n, len(days))), np.zeros((n, len(days)))
    values[at], known[at] = value[kept], 1.0
    means = values.sum(axis=1) / np.maximum(known.sum(axis=1), 1)
    return values, (values - means[:, None]) * known, known


def _exact(y: np.ndarray, x: np.ndarray) -> float:
    """The squared correlation of two series of a length, or NaN if one of them is constant."""
    if not (y.min() < y.max() and x.min() < x.max()):
        return np.nan
    y, x = y - y.mean(), x - x.mean()
    return float((y @ x) ** 2 / ((y @ y) * (x @ x)))


def _matched(keys: list[str], place: tuple[float, float], min_days: int):
    def run(series: pa.Table, places: pa.Table) -> pa.Table:
        places = places.sort_by([("latitude", "ascending"), ("longitude", "ascending")])
        latitude, longitude = (places.column(c).to_numpy() for c in ("latitude", "longitude"))
        flat_y, flat_x = _flat(series), _flat(places)
        shared = np.intersect1d(flat_y[1], flat_x[1])
        all_y, all_x = _matrices(flat_y, len(series), shared), _matrices(flat_x, len(places), shared)
        raw_x, x, has_x = all_x
        found = []  # row of the series, row of the place, days, r2
        wanted = np.flatnonzero((latitude == place[0]) & (longitude == place[1]))
        for start in range(0, len(series) if len(places) else 0, ROWS):
            raw_y, y, has_y = (side[start : start + ROWS] for side in all_y)
            n = has_y @ has_x.T
            few, count = n < min_days, np.maximum(n, 1)
            sum_y, sum_x, yy, xx = y @ has_x.T, has_y @ x.T, (y * y) @ has_x.T, has_y @ (x * x).T
            var_y, var_x = yy - sum_y * sum_y / count, xx - sum_x * sum_x / count
            with np.errstate(all="ignore"):
                r2 = (y @ x.T - sum_y * sum_x / count) ** 2 / (var_y * var_x)
            sure = (var_y > CANCELLED * yy) & (var_x > CANCELLED * xx) & np.isfinite(r2)
            for i, j in np.argwhere(~sure & ~few):
                both = (has_y[i] * has_x[j]) > 0
                r2[i, j] = _exact(raw_y[i][both], raw_x[j][both])
            # Equally good places differ in the last digits, by the order in which sums were added.
            rank = np.where(few | np.isnan(r2), -1.0, np.round(r2, 12))
            rows = np.arange(len(y))
            for column in (rank.argmax(axis=1), *(np.full(len(y), j) for j in wanted)):
                fits = rank[rows, column] >= 0
                i, j = rows[fits], column[fits]
                found.append((i + start, j, n[i, j].astype(np.int64), r2[i, j]))
        i, j, days, r2 = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3 + (np.zeros(0),)
        named = series.select(keys).take(pa.array(i))
        return pa.table([*named.columns, pa.array(latitude[j]), pa.array(longitude[j]), pa.array(days), pa.array(r2)], [*keys, "latitude", "longitude", "days", "r2"])

    return run
