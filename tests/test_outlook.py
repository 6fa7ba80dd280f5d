"""Scenarios and recalibrated intervals follow their laws, on the landed tables and on made-up scores."""

from __future__ import annotations

import datetime

import pytest
from landing import demand_body, demand_page, forecast_row, record, write_landed

from gridcast.plans import forecasting, outlook


def test_scenarios_at_no_shift_are_the_forecasts(spark, odd_dir):
    rows = outlook.forecast_weather_scenarios(spark, odd_dir).collect()
    plain = {(r.subba, r.timezone, r.ts): r.forecast for r in forecasting.forecast_all_operators(spark, odd_dir).collect()}
    at = {s: {(r.subba, r.timezone, r.ts): r for r in rows if r["shift"] == s} for s in (-5.0, 0.0, 5.0)}
    assert at[0.0].keys() == at[5.0].keys() == at[-5.0].keys() == plain.keys() and plain
    assert all(at[0.0][k].forecast == pytest.approx(f, rel=1e-9) and at[0.0][k].change_gwh == 0 for k, f in plain.items())
    assert all(r.lower_bound <= r.forecast <= r.upper_bound for r in rows)
    assert any(r.change_gwh for r in rows)


@pytest.mark.parametrize("past_days, factor", [(18, None), (19, 19.0), (39, 38.0)])
def test_intervals_are_scaled_by_the_quantile_of_past_errors(spark, scratch, past_days, factor):
    # Made up: the n-th past forecast missed by n half widths, so the k-th smallest score is k.
    run = datetime.date(2024, 11, 26)
    days = [run - datetime.timedelta(days=n) for n in range(1, past_days + 1)]
    records = [record(period=str(d), subba="A", value=1000 * (100 + n)) for n, d in enumerate(days, 1)]
    forecasts = [forecast_row("A", d, 100.0, 99.0, 101.0, run_date=d) for d in days]
    forecasts += [forecast_row('"A"', run, 50.0, 48.0, 52.0), forecast_row("B", run, 50.0), forecast_row("B", run, 50.0)]
    folder = write_landed(spark, f"{scratch}/landed", demand=[demand_page(1, demand_body(records))], forecasts=forecasts)
    found = {r.series: r for r in outlook.forecast_recalibrate(spark, folder).collect()}
    a, b = found['"A"'], found["B"]
    assert (a.scores, a.factor) == (b.scores, b.factor) == (past_days, factor)
    assert (a.lower_bound, a.upper_bound) == ((48.0, 52.0) if factor is None else (50 - 2 * factor, 50 + 2 * factor))
    assert (b.lower_bound, b.upper_bound) == (None, None)
