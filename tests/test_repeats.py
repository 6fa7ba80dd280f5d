"""Repeats of failed runs: retries mend a run, and each run has one row or two."""

from __future__ import annotations

import datetime

from landing import LANDED_AT, demand_body, demand_page, record, weather_body, weather_page, write_landed

from gridcast.plans import repeats


def test_retries_mend_a_run(spark, scratch):
    # Made-up runs: the first is fine, the second gets its weather by a retry, the third never.
    days = [datetime.date(2024, 11, d) for d in (24, 25, 26)]
    later = LANDED_AT + datetime.timedelta(hours=1)
    body = demand_body([record(period="2024-11-20", subba="A")])
    past, coming = weather_body(["2024-11-20"], [9.0], [1.0]), weather_body(["2024-11-27"], [9.0], [1.0])
    demand = [demand_page(i, body, run_date=d) for i, d in enumerate(days)]
    weather = [weather_page(10 + i, coming, endpoint="forecast", run_date=d) for i, d in enumerate(days)]
    weather += [weather_page(20, past, run_date=days[0])]
    weather += [weather_page(21, None, status=502, run_date=days[1]), weather_page(22, past, run_date=days[1], fetched_at=later)]
    weather += [weather_page(23, None, status=502, run_date=days[2]), weather_page(24, "{", run_date=days[2], fetched_at=later)]
    found = repeats.failed_run_repeat(spark, write_landed(spark, f"{scratch}/landed", demand=demand, weather=weather))
    rows = [tuple(r)[:5] for r in found.orderBy("run_date", "attempt").collect()]
    failed = ("failed", "fetch", 0)
    assert rows == [(days[0], 1, "ok", None, 1), (days[1], 1, *failed), (days[1], 2, "ok", None, 1), (days[2], 1, *failed), (days[2], 2, *failed)]


def test_every_run_has_an_attempt(spark, odd_dir):
    rows = repeats.failed_run_repeat(spark, odd_dir).collect()
    tries = {}
    for r in rows:
        tries.setdefault(r.run_date, []).append((r.attempt, r.status))
    assert len(tries) == 8
    for own in tries.values():
        assert [a for a, _ in own] == ([1] if own[0][1] == "ok" else [1, 2])
