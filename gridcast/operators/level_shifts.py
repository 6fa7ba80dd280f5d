"""Lasting shifts in the level of daily series, beyond weekday, steady growth and temperature."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.forecast import DEGREE_DAY_BASE

# Executors then need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def level_periods(days: DataFrame, keys: list[str], min_days: int = 28, least_share: float = 0.1) -> DataFrame:
    """The periods of each series between lasting shifts of its level.

    ``days`` has ``keys``, ``period``, ``gwh`` and ``t``, none of the last three null and one row a day, so a
    series has as many rows as the calendar has days. Least squares explain ``gwh`` by weekday, date, heating
    and cooling degrees and one step for each shift. Shifts are searched one at a time: the next is the day
    whose step removes the greatest share of the squared error left, and the search ends below ``least_share``.
    Each period has at least ``min_days`` days.

    Returns ``first_day``, ``last_day``, ``days``, ``mean_gwh``, ``change_gwh`` (the step that begins the
    period, null for the first) and ``best_share`` (what the best further step would have removed; null
    if none was possible or no error was left).
    """
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in days.schema.fields if f.name in keys)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number", ignore_index=True)
        y = rows["gwh"].to_numpy(float)
        starts, changes, share = find_steps(rows["number"].to_numpy(), y, rows["t"].to_numpy(float), min_days, least_share)
        ends = [*starts[1:], len(rows)]
        found = pd.DataFrame({k: [rows[k].iloc[0]] * len(starts) for k in keys})
        found["first_number"], found["last_number"] = rows["number"].to_numpy()[starts], rows["number"].to_numpy()[np.array(ends) - 1]
        found["days"] = np.diff([*starts, len(rows)])
        found["mean_gwh"] = [y[a:b].mean() for a, b in zip(starts, ends)]
        found["change_gwh"], found["best_share"] = [None, *changes], share
        return found

    days = days.select(*keys, F.unix_date("period").alias("number"), "gwh", "t")
    columns = "first_number int, last_number int, days long, mean_gwh double, change_gwh double, best_share double"
    found = days.groupBy(*keys).applyInPandas(search, f"{types}, {columns}")
    first, last = (F.date_from_unix_date(f"{end}_number").alias(f"{end}_day") for end in ("first", "last"))
    return found.select(*keys, first, last, "days", "mean_gwh", "change_gwh", "best_share")


def find_steps(day: np.ndarray, y: np.ndarray, t: np.ndarray, min_days: int, least_share: float) -> tuple[list[int], list[float], float | None]:
    """Where periods start (positions, the first is 0), the step at each later start, and the share that ended the search."""
    weekday = np.eye(7)[day % 7]
    known = np.c_[weekday, (day - day.mean()) / max(np.ptp(day), 1), np.maximum(DEGREE_DAY_BASE - t, 0), np.maximum(t - DEGREE_DAY_BASE, 0)]
    left, sizes, _ = np.linalg.svd(known, full_matrices=False)
    basis = left[:, sizes > 1e-10 * sizes[0]]
    rest = _without(y, basis)
    starts, share, n = [0], None, len(y)
    from_here_on = lambda x: np.cumsum(x[::-1], axis=0)[::-1]
    while rest @ rest > 1e-20 * (y @ y):
        bounds = np.array([*sorted(starts), n])
        after = np.searchsorted(bounds, np.arange(n), "right")
        far = np.minimum(np.arange(n) - bounds[after - 1], bounds[after] - np.arange(n)) >= min_days
        if not far.any():
            share = None
            break
        # A step is one from its day on, so its products with all else are sums from that day on.
        length = np.arange(n, 0, -1.0)
        new = length - np.square(from_here_on(basis)).sum(axis=1)
        removed = np.where(far & (new > 1e-9 * length), from_here_on(rest) ** 2 / np.maximum(new, 1e-9), 0) / (rest @ rest)
        removed[~far] = -1
        share = float(removed.max())
        if share < least_share:
            break
        at = int(np.argmax(removed >= share - 1e-12))
        starts.append(at)
        step = _without((np.arange(n) >= at).astype(float), basis)
        basis = np.c_[basis, step / np.linalg.norm(step)]
        rest, share = _without(rest, basis), None
    starts.sort()
    steps = np.arange(n)[:, None] >= np.array(starts[1:], int)
    changes = np.linalg.lstsq(np.c_[known, steps], y, rcond=None)[0][known.shape[1] :]
    return starts, changes.tolist(), share


def _without(x: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``basis`` leaves of ``x``; done twice, as rounding leaves traces the first time."""
    x = x - basis @ (basis.T @ x)
    return x - basis @ (basis.T @ x)
