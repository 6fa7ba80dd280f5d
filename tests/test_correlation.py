"""Matching series with locations, against the correlation of each pair."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from gridcast.operators import correlation


def test_best_matches_over_several_tiles(spark, monkeypatch):
    monkeypatch.setattr(correlation, "TILE", 3)
    monkeypatch.setattr(correlation, "ROWS", 2)
    draw = random.Random(1)
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(i) for i in range(40)]
    held = lambda make: {day: make(i) for i, day in enumerate(days) if draw.random() < 0.9}
    places = {(float(i), 1.0): held(lambda _: draw.random()) for i in range(7)}
    places[9.0, 1.0] = dict(places[0.0, 1.0])  # as good as its twin, which lies further south
    series = {f"s{i}": held(lambda _: 1e6 + draw.random()) for i in range(7)}
    series["twin"] = {day: 5 - 2 * x for day, x in places[0.0, 1.0].items()}
    series["constant"] = held(lambda _: 0.1)
    series["once"] = held(lambda i: 7.0 if i else 8.0)
    series["short"] = dict(list(series["s1"].items())[:19])
    series_rows = [(name, None, day, y) for name, by_day in series.items() for day, y in by_day.items()]
    place_rows = [(*place, day, x) for place, by_day in places.items() for day, x in by_day.items()]
    found = correlation.best_matches(
        spark.createDataFrame(series_rows, "subba string, timezone string, period date, y double"), ["subba", "timezone"],
        spark.createDataFrame(place_rows, "latitude double, longitude double, period date, x double"), (4.0, 1.0), 20,
    ).collect()
    assert {row.subba for row in found} == set(series) - {"constant", "short"}
    for name in {row.subba for row in found}:
        fits = {}
        for place, by_day in places.items():
            both = [(series[name][day], x) for day, x in by_day.items() if day in series[name]]
            y, x = np.array(both).T
            if len(both) >= 20 and y.min() < y.max():
                fits[place] = len(both), np.corrcoef(y, x)[0, 1] ** 2
        own = {(row.latitude, row.longitude): (row.days, row.r2) for row in found if row.subba == name}
        best = max(fits, key=lambda place: (round(fits[place][1], 9), -place[0]))
        assert best in own and (4.0, 1.0) in own
        for place, (n, r2) in own.items():
            assert n == fits[place][0] and r2 == pytest.approx(fits[place][1], rel=1e-6)
