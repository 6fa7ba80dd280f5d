"""Updated models, level shifts, reconciled forecasts and the comparison with the service, on made-up rows."""

from __future__ import annotations

import datetime
import statistics

import numpy as np
import pytest
from landing import demand_body, demand_page, forecast_row, record, weather_body, weather_page, write_landed

from gridcast.operators.level_shifts import find_steps, level_periods
from gridcast.operators.reconcile import reconciled
from gridcast.operators.weekday_models import update_models
from gridcast.plans import model_upkeep
from gridcast.plans.inputs import RunInputs
from gridcast.sources.published import PublishedTables

DAYS = "run_date date, subba string, timezone string, period date, gwh double, t double"
START = datetime.date(2024, 1, 1)


def day(n: int) -> datetime.date:
    return START + datetime.timedelta(days=n)


def history(run: int) -> list[tuple]:
    """What run ``run`` knows: late, revised and withdrawn days, one absurd reading, and a day without weather."""
    rows = []
    for zone in ("Pacific", None):
        rng = np.random.default_rng(0)
        for n in range(30 + run):
            gwh, t = float(np.round(rng.uniform(50, 90), 3)), float(np.round(rng.uniform(-5, 30), 1))
            if n == 5 and run < 2 or n == 7 and run == 2:
                continue
            gwh = 9e8 if n == 9 and run == 1 else gwh + (run if n == 11 else 0)
            rows.append((day(100 + run), "A", zone, day(n), gwh, None if n == 3 and run != 2 else t))
    return rows + [(day(100 + run), "short", "Pacific", day(n), 1.0, 1.0) for n in range(13)]


def fresh(rows: list[tuple]) -> tuple:
    """The model of one series, fitted by the book."""
    means = {w: statistics.fmean(r[4] for r in rows if r[3].weekday() == w) for w in {r[3].weekday() for r in rows}}
    rest = [(r[5], r[4] - means[r[3].weekday()]) for r in rows]
    slope, intercept = statistics.linear_regression(*zip(*[r for r in rest if r[0] is not None]))
    errors = [r if t is None else r - intercept - slope * t for t, r in rest]
    return len(rows), statistics.fmean(r[4] for r in rows), slope, intercept, statistics.stdev(errors)


def found(models) -> dict:
    return {(r.run_date, r.timezone): (r.rows, r["mean"], r.slope, r.intercept, r.sigma, r.changed_days) for r in models.collect()}


def test_updated_models_equal_models_fitted_afresh(spark, scratch):
    histories = [history(run) for run in range(4)]
    runs = [str(day(100 + run)) for run in range(4)]
    frame = spark.createDataFrame(sum(histories, []), DAYS)
    at_once = found(update_models(PublishedTables(spark, f"{scratch}/once"), frame, runs))
    store, by_run = PublishedTables(spark, f"{scratch}/daily"), {}
    for rows, run in zip(histories, runs):
        by_run |= found(update_models(store, spark.createDataFrame(rows, DAYS), [run]))
    assert by_run == at_once and len(at_once) == 8
    for run, rows in enumerate(histories):
        for zone in ("Pacific", None):
            own = [r for r in rows if r[1] == "A" and r[2] == zone]
            assert at_once[day(100 + run), zone][:5] == pytest.approx(fresh(own), rel=1e-6 if run == 1 else 1e-9)
    # Run 1: the absurd reading, a revision and a new day. Run 2: both again, a late day, weather, and one withdrawn.
    assert [at_once[day(100 + run), None][5] for run in range(3)] == [29, 3, 6]
    again = update_models(store, frame, runs)
    assert again is None and store.current().entries["models"].replacements == 4


def test_histories_take_only_readings_out_of_the_pages(spark, scratch):
    # Page 2 landed last, so its reading counts; its day without a value has none.
    first, last = [record(value="1000"), record(period="2024-01-02")], [record(value=2000, parent="X"), record(period="2024-01-02", value=None)]
    days = model_upkeep.run_histories(RunInputs(spark, write_landed(spark, scratch, [demand_page(1, demand_body(first)), demand_page(2, demand_body(last))])))
    assert [(str(r.period), r.subba, r.timezone, r.gwh, r.t) for r in days.collect()] == [("2024-01-01", "A", "Pacific", 2.0, None)]
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "response.data" in plan and "parent" not in plan.split("response.data")[1].split("\n")[0]


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    rng = np.random.default_rng(1)
    rows = []
    for n in range(400):
        t = float(15 + 12 * np.sin(n / 58))
        usual = 100 + 5 * (day(n).weekday() < 5) + 0.02 * n + 0.8 * max(t - 18, 0) + float(rng.normal(0, 0.5))
        rows += [("steady", None, day(n), usual, t), ("shifted", None, day(n), usual + 20 * (n >= 150) - 12 * (n >= 290), t)]
        rows += [("exact", None, day(n), 7.0 + 3 * (n >= 200), t)]
    days = spark.createDataFrame(rows + [("short", None, day(0), 1.0, 1.0)], "subba string, timezone string, period date, gwh double, t double")
    periods = {}
    for r in sorted(level_periods(days, ["subba", "timezone"]).collect(), key=lambda r: r.first_day):
        periods.setdefault(r.subba, []).append(r)
    assert [r.first_day for r in periods["shifted"]] == [day(0), day(150), day(290)]
    assert [r.change_gwh for r in periods["shifted"][1:]] == pytest.approx([20, -12], abs=0.5)
    assert sum(r.days for r in periods["shifted"]) == 400 and periods["shifted"][0].last_day == day(149)
    assert len(periods["steady"]) == 1 and 0 <= periods["steady"][0].best_share < 0.1
    assert [(r.days, r.best_share) for r in periods["exact"]] == [(200, None), (200, None)]
    assert [(r.days, r.change_gwh, r.best_share) for r in periods["short"]] == [(1, None, None)]


def test_the_next_shift_is_the_best_of_all_days():
    rng = np.random.default_rng(2)
    number, t = np.arange(120), rng.uniform(0, 30, 120)
    y = rng.normal(0, 1, 120) + 3 * (number >= 60)
    known = np.c_[np.eye(7)[number % 7], number, np.maximum(18 - t, 0), np.maximum(t - 18, 0)]
    error = lambda x: np.square(y - x @ np.linalg.lstsq(x, y, rcond=None)[0]).sum()
    errors = {at: error(np.c_[known, number >= at]) for at in range(28, 93)}
    starts, _, share = find_steps(number, y, t, 28, 0.1)
    assert starts[:2] == [0, min(errors, key=errors.get)]
    assert find_steps(number, y, t, 28, 1.0)[2] == pytest.approx(1 - min(errors.values()) / error(known))


def test_reconciled_forecasts_add_up_with_the_least_change(spark):
    rows = [("P", None, 100.0, 4.0), ("P", "a", 30.0, 1.0), ("P", "b", 60.0, 2.0), ("P", "c", 1.0, 0.0)]
    rows += [("fits", None, 3.0, 1.0), ("fits", "a", 1.0, 1.0), ("fits", "b", 2.0, 1.0)]
    rows += [("none", None, None, None), ("none", "a", 1.0, 1.0), ("fixed", None, 9.0, 0.0), ("fixed", "a", 1.0, 0.0)]
    frame = spark.createDataFrame(rows, "parent string, subba string, base_gwh double, half_width double")
    got = {(r.parent, r.subba): r.forecast_gwh for r in reconciled(frame, ["parent"], "subba").collect()}
    assert got["P", None] == pytest.approx(got["P", "a"] + got["P", "b"] + got["P", "c"]) and got["P", "c"] == 1
    # At the minimum, every row's change is the same multiple of its squared half width.
    assert [(100 - got["P", None]) / 16, got["P", "a"] - 30, (got["P", "b"] - 60) / 4] == pytest.approx([9 / 21] * 3)
    assert {k: v for k, v in got.items() if k[0] != "P"} == {("fits", None): 3, ("fits", "a"): 1, ("fits", "b"): 2, ("none", None): 1, ("none", "a"): 1, ("fixed", None): 1, ("fixed", "a"): 1}


def test_operators_and_members_of_the_tables_add_up(spark, odd_dir):
    rows = model_upkeep.forecast_reconcile(spark, odd_dir).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.parent, r.timezone, r.ts), {})[r.subba] = r.forecast_gwh
    assert groups and all(g[None] == pytest.approx(sum(v for k, v in g.items() if k)) for g in groups.values())
    errors = model_upkeep.forecast_reconcile_error(spark, odd_dir).collect()
    assert {r.level for r in errors} == {"operator", "sub-region"} and all(r.pairs and r.mae_after < 3 * r.mae_before for r in errors)


def test_later_pages_change_no_forecast_that_is_compared(spark, scratch):
    run, past = datetime.date(2024, 11, 26), datetime.date(2024, 11, 20)
    days = [past - datetime.timedelta(days=n) for n in range(40, 0, -1)]
    coming = [past + datetime.timedelta(days=n) for n in range(4)]

    def landed(folder: str, later: float):
        own = [record(period=str(d), subba="A", value=100000) for d in days]
        after = [record(period=str(d), subba="A", value=later) for d in days + coming]
        demand = [demand_page(1, demand_body(own), run_date=past), demand_page(2, demand_body(after), run_date=run)]
        flat = lambda d: weather_body([str(x) for x in d], [20.0] * len(d), [10.0] * len(d))
        weather = [weather_page(1, flat(days), run_date=past), weather_page(2, flat(coming), endpoint="forecast", run_date=past)]
        service = [forecast_row('"A"', d, 110.0, 90.0, None if d == coming[0] else 120.0, run_date=past) for d in coming]
        return write_landed(spark, f"{scratch}/{folder}", demand, weather, service)

    (same,) = model_upkeep.forecast_service_compare(spark, landed("same", 100000)).collect()
    (more,) = model_upkeep.forecast_service_compare(spark, landed("more", 130000)).collect()
    assert (same.pairs, same.service_coverage, same.better) == (4, 1.0, "own") and same.own_mae == pytest.approx(0, abs=1e-6)
    assert (more.own_mae, more.service_mae, more.service_coverage, more.better) == (pytest.approx(30), pytest.approx(20), 0.0, "service")
