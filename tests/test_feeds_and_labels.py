"""Decoding, validation and labelling on hand-written cases (all inputs made up for the tests)."""

from __future__ import annotations

import datetime

from landing import (
    MISSING,
    demand_body,
    demand_page,
    forecast_row,
    record,
    weather_body,
    weather_page,
    write_landed,
)
from pyspark.sql import functions as F

from gridcast.functions import labels
from gridcast.plans import feeds, reports, tables
from gridcast.sources import feeds as feed_sources
from gridcast.sources import landed


def test_labels_at_their_thresholds(spark):
    rows = [
        (-0.1, 9.9, 0.0, 0.0, "Cold", "Low Wind", 0),
        (0.0, 10.0, 50.0, 10.0, "Cool", "Moderate Wind", 0),
        (15.0, 20.0, 50.1, 0.0, "Cool", "Moderate Wind", 1),
        (15.1, 20.1, 0.0, 10.1, "Warm", "High Wind", 1),
        (20.0, 25.0, 0.0, 0.0, "Warm", "High Wind", 0),
        (20.0, 25.1, None, None, "Warm", "High Wind", 1),
        (None, None, None, None, "Unknown", "Low Wind", 0),
    ]
    df = spark.createDataFrame(
        rows, "t double, w double, p double, s double, tc string, wc string, x int"
    )
    got = df.select(
        labels.temperature_category("t").alias("tc2"),
        labels.wind_category("w").alias("wc2"),
        labels.extreme_weather_flag("p", "s", "w").alias("x2"),
        "tc",
        "wc",
        "x",
    ).collect()
    for r in got:
        assert (r.tc2, r.wc2, r.x2) == (r.tc, r.wc, r.x)


def test_actual_predicted_flag_follows_the_upper_bound(spark):
    df = spark.createDataFrame([(None,), (1.0,)], "u double")
    got = [r[0] for r in df.select(labels.actual_predicted_flag("u")).collect()]
    assert got == ["Actual", "Predicted"]


def test_demand_values_and_fields(spark, scratch):
    recs = [
        record(period="2024-01-01", subba="A", value="250000"),
        record(period="2024-01-02", subba="A", value=250000),
        record(period="2024-01-03", subba="A", value=None),
        record(period="2024-01-04", subba="A", value="NaN"),
        record(period="2024-01-05", subba="A", value=""),
        record(period="2024-01-06", subba="A", value=-5),
        record(period="2024-01-07", subba="A", value="+1.50"),
        record(period="2024-01-08", subba="A", value="12abc"),
        record(period="2024-01", subba="B", value=1),
        record(period="2024-02-30", subba="B", value=1),
        record(period="2024-01-09", subba=" B ", value=1, **{"subba-name": MISSING}),
    ]
    folder = write_landed(spark, scratch, demand=[demand_page(1, demand_body(recs))])
    got = {
        (str(r.period), r.subba): r for r in feeds.demand_feed_decode(spark, folder).collect()
    }
    assert got[("2024-01-01", "A")].value == 250000.0
    assert got[("2024-01-02", "A")].value == 250000.0
    assert got[("2024-01-03", "A")].value is None
    assert got[("2024-01-04", "A")].value is None
    assert got[("2024-01-05", "A")].value is None
    assert got[("2024-01-06", "A")].value == -5.0
    assert got[("2024-01-07", "A")].value == 1.5
    assert got[("2024-01-08", "A")].value is None
    assert got[("2024-01-09", " B ")].subba_name is None
    assert sum(1 for k in got if k[0] == "None") == 1
    quarantined = feeds.quarantined_records(spark, folder).collect()
    assert sorted(r.period_text for r in quarantined) == ["2024-01", "2024-02-30"]
    gwh = {r.period: r.electricity_value_gwh for r in feeds.demand_to_gwh(spark, folder).collect()}
    assert gwh[datetime.date(2024, 1, 1)] == 250.0


def test_value_profile_and_field_check(spark, scratch):
    recs = [
        record(value="1"),
        record(value=2),
        record(value=None),
        record(value=MISSING),
        record(value="nan"),
        record(value=""),
        record(value="x"),
        record(value=-3, extra_field=1),
    ]
    folder = write_landed(spark, scratch, demand=[demand_page(1, demand_body(recs))])
    kinds = {r.kind: (r.records, r.negative) for r in feeds.demand_value_profile(spark, folder).collect()}
    assert kinds == {
        "numeric text": (1, 0),
        "number": (2, 1),
        "null": (1, 0),
        "missing": (1, 0),
        "nan": (1, 0),
        "empty": (1, 0),
        "other text": (1, 0),
    }
    fields = {r.field: (r.records, r.missing, r.unknown) for r in feeds.record_field_check(spark, folder).collect()}
    assert fields["value"] == (8, 1, 1)
    assert fields["period"] == (8, 0, 1)


def test_page_reasons(spark, scratch):
    good = demand_body([record()])
    demand = [
        demand_page(1, good),
        demand_page(2, '{"error": "slow down"}', status=429),
        demand_page(3, None, status=504),
        demand_page(4, None, status=200),
        demand_page(5, '{"response": {"data": [', status=200),
        demand_page(6, '{"response": {"warnings": []}}', status=200),
        demand_page(7, good, fetched_at=datetime.datetime(2024, 11, 27, 5, 0), offset=0),
    ]
    weather = [
        weather_page(11, weather_body(["2024-01-01"], [1.0], [0.0])),
        weather_page(12, weather_body(["2024-01-01", "2024-01-02"], [1.0], [0.0, 1.0])),
        weather_page(13, '{"hourly": {"time": []}}'),
    ]
    folder = write_landed(spark, scratch, demand=demand, weather=weather)
    reasons = {(r.source, r.page_id): r.reason for r in feeds.feed_validate(spark, folder).collect()}
    assert reasons == {
        ("demand_pages", 2): "status",
        ("demand_pages", 3): "status",
        ("demand_pages", 4): "empty",
        ("demand_pages", 5): "parse",
        ("demand_pages", 6): "envelope",
        ("weather_pages", 12): "length",
        ("weather_pages", 13): "envelope",
    }
    report = {(r.source, r.reason): (r.pages, r.recovered) for r in feeds.page_quarantine_report(spark, folder).collect()}
    # Pages 2 to 6 share one request with page 7, a valid page that landed later.
    assert report[("demand_pages", "status")] == (2, 2)
    assert report[("weather_pages", "length")] == (1, 0)


def test_weather_transposition(spark, scratch):
    body = weather_body(["2024-01-01", "2024-01-02"], [12.0, None], [4.0, 3.0], precip=[0.0, 51.0], wind=[10.0, None])
    folder = write_landed(spark, scratch, weather=[weather_page(1, body)])
    rows = feeds.weather_history_decode(spark, folder).orderBy("period").collect()
    assert [r.avg_temperature for r in rows] == [8.0, None]
    assert rows[1].precipitation_sum == 51.0 and rows[1].windspeed_10m_max is None
    flags = feeds.extreme_weather_flag(spark, folder).orderBy("period").collect()
    assert [r.is_extreme_weather_day for r in flags] == [0, 1]


def test_history_join_keeps_demand_and_multiplies_repeated_weather_days(spark, scratch):
    recs = [record(period="2024-01-01", subba="A"), record(period="2024-01-03", subba="A")]
    archive = weather_body(
        ["2024-01-01", "2024-01-01", "2024-01-02"], [10.0, 11.0, 9.0], [0.0, 0.0, 0.0]
    )
    folder = write_landed(
        spark,
        scratch,
        demand=[demand_page(1, demand_body(recs))],
        weather=[weather_page(2, archive)],
    )
    hist = tables.history_build(spark, folder).collect()
    by_day = {}
    for r in hist:
        by_day.setdefault(str(r.period), []).append(r)
    assert len(by_day["2024-01-01"]) == 2
    assert by_day["2024-01-03"][0].avg_temperature is None
    assert "2024-01-02" not in by_day
    assert {r.unique_id for r in hist} == {"2024-01-01A", "2024-01-03A"}
    dups = feeds.weather_duplicate_days(spark, folder).collect()
    assert [(str(r.period), r.rows, r.distinct_values) for r in dups] == [("2024-01-01", 2, 2)]


def test_future_grid_and_quoted_series(spark, scratch):
    recs = [record(period="2024-11-20", subba="A"), record(period="2024-11-20", subba="B")]
    days = ["2024-11-26", "2024-11-27", "2024-11-28"]
    fc_body = weather_body(days, [10.0, 11.0, 12.0], [0.0, 1.0, 2.0])
    folder = write_landed(
        spark,
        scratch,
        demand=[demand_page(1, demand_body(recs))],
        weather=[weather_page(2, fc_body, endpoint="forecast")],
        forecasts=[
            forecast_row('"A"', datetime.date(2024, 11, 26), 5.0, 4.0, 6.0),
            forecast_row("B", datetime.date(2024, 11, 27), 5.0, 4.0, 6.0),
            forecast_row('"Z"', datetime.date(2024, 11, 27), 5.0, 4.0, 6.0),
        ],
    )
    assert tables.future_build(spark, folder).count() == 6
    joined = tables.forecast_weather_join(spark, folder).collect()
    matched = sorted(r.subba for r in joined if r.subba is not None)
    assert matched == ["A", "B"]
    assert sum(1 for r in joined if r.period is None and r.unique_id is None) == 1
    orphans = tables.forecast_orphans(spark, folder).collect()
    assert [(r.subba, r.reason) for r in orphans] == [("Z", "unknown series")]


def test_union_removes_identical_rows_but_keeps_actual_and_prediction(spark, scratch):
    recs = [record(period="2024-11-26", subba="A"), record(period="2024-11-26", subba="A")]
    fc_body = weather_body(["2024-11-26"], [10.0], [0.0])
    folder = write_landed(
        spark,
        scratch,
        demand=[demand_page(1, demand_body(recs))],
        weather=[weather_page(2, fc_body, endpoint="forecast")],
        forecasts=[forecast_row("A", datetime.date(2024, 11, 26), 5.0, 4.0, 6.0)],
    )
    timeline = tables.actual_forecast_union(spark, folder).collect()
    assert len(timeline) == 2
    assert {r.unique_id for r in timeline} == {"2024-11-26A"}
    resolved = tables.final_key_resolve(spark, folder).collect()
    assert len(resolved) == 1 and resolved[0].actual_predicted_flag == "Actual"
    conflicts = tables.timeline_key_conflicts(spark, folder).collect()
    assert [(r.actual_rows, r.predicted_rows) for r in conflicts] == [(1, 1)]


def test_variant_decoding_keeps_the_scan_pushdown(spark, medium_dir):
    plan = tables.demand_ingest(spark, medium_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date" in plan
    assert "BatchEvalPython" not in plan


def test_history_join_broadcasts_the_weather_side_at_run_time(spark, medium_dir):
    df = tables.history_build(spark, medium_dir)
    df.collect()
    assert "BroadcastHashJoin" in df._jdf.queryExecution().executedPlan().toString()


def test_text_after_the_json_rejects_a_page(spark, scratch):
    # Made-up bodies: one value is valid JSON, anything after it is not.
    good = demand_body([record()])
    bodies = [good, f" {good} \n", f"{good} <html>error</html>", good + good, good + "]", good + ", 1", good[:-1], "", "1"]
    folder = write_landed(spark, f"{scratch}/l", demand=[demand_page(i, b) for i, b in enumerate(bodies)])
    found = {r.page_id: r.reason for r in feed_sources.demand_page_reasons(spark.read.parquet(f"{folder}/demand_pages.parquet")).collect()}
    assert found == {0: None, 1: None, **dict.fromkeys(range(2, 8), "parse"), 8: "envelope"}


def test_nan_text_in_weather_is_null(spark, scratch):
    body = weather_body(["2024-11-20"], ["NaN"], [1.0])
    folder = write_landed(spark, f"{scratch}/l", weather=[weather_page(1, body)])
    (row,) = feed_sources.weather_days(spark.read.parquet(f"{folder}/weather_pages.parquet")).collect()
    assert (row.max_temperature, row.min_temperature, row.avg_temperature) == (None, 1.0, None)


def test_a_non_object_element_is_kept_and_quarantined(spark, scratch):
    # Made-up page whose data array holds a bare number next to a record.
    body = '{"response": {"data": [' + demand_body([record()])[len('{"response": {"total": 1, "data": ['):-3] + ', 42]}}'
    folder = write_landed(spark, scratch, demand=[demand_page(1, body)])
    decoded = feeds.demand_feed_decode(spark, folder).collect()
    assert len(decoded) == 2
    assert sum(1 for r in decoded if r.period is None and r.subba is None and r.value is None) == 1
    assert len(feeds.quarantined_records(spark, folder).collect()) == 1
    fields = {r.field: (r.records, r.missing) for r in feeds.record_field_check(spark, folder).collect()}
    assert fields["subba"] == (2, 1)


def test_results_do_not_depend_on_the_session_time_zone(spark, odd_dir):
    jobs = [feeds.run_landing_summary, feeds.period_to_timestamp, feeds.timestamp_to_day, tables.training_set]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        outs = []
        for tz in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            outs.append([sorted(str(tuple(r)) for r in job(spark, odd_dir).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert outs[0] == outs[1] == outs[2]


def test_forecasts_that_differ_in_any_measure_are_separate_pairs(spark, scratch):
    # Made-up weather: two forecasts of one day differ only in rain, a third repeats the first.
    day = ["2024-11-27"]
    bodies = [weather_body(day, [10.0], [0.0], precip=[p]) for p in (0.0, 1.0, 0.0)]
    pages = [weather_page(i, b, endpoint="forecast") for i, b in enumerate(bodies)]
    pages.append(weather_page(9, weather_body(day, [14.0], [0.0], wind=[8.0]), run_date=datetime.date(2024, 11, 28)))
    folder = write_landed(spark, f"{scratch}/l", weather=pages)
    (row,) = reports.weather_forecast_error(spark, folder).collect()
    assert (row.lead_days, row.temp_pairs, row.temp_mae, row.wind_pairs, row.wind_mae) == (1, 2, 2.0, 2, 3.0)


def test_small_series_counts_are_exact(spark, scratch):
    records = [record(subba=s) for s in ("", "A", "B", "A")] + [record(subba="A", parent="X"), record(subba=None, parent="Y")]
    folder = write_landed(spark, f"{scratch}/l", demand=[demand_page(1, demand_body(records))])
    assert {r.parent: r.series_estimate for r in reports.approx_series_count(spark, folder).collect()} == {"CISO": 3.0, "X": 1.0}


def test_completeness_and_lifecycle_of_a_series_with_gaps(spark, scratch):
    records = [record(period=f"2024-11-{d:02}", subba="A", value=v) for d, v in ((20, 5), (21, None), (24, 7))]
    folder = write_landed(spark, f"{scratch}/l", demand=[demand_page(1, demand_body(records))])
    (row,) = reports.demand_completeness(spark, folder).collect()
    assert (str(row.first_day), str(row.last_day), row.days, row.null_days) == ("2024-11-20", "2024-11-24", 3, 1)


def test_key_and_null_checks_count_failures(spark, scratch):
    records = [record(period="2024-11-20", subba="A", value=v) for v in (1, 2)] + [record(period="2024-11-20", subba="B")]
    folder = write_landed(spark, f"{scratch}/l", demand=[demand_page(1, demand_body(records))])
    assert all(r.passed and r.failures == 0 for r in reports.not_null_check(spark, folder).collect())
    assert sorted((r.table_name, r.rows) for r in reports.primary_key_check(spark, folder).collect()) == [("history", 2), ("raw_demand", 2)]


def test_pages_of_one_file_are_parsed_by_many_tasks(spark, scratch):
    pages = [demand_page(i, demand_body([record(subba=f"S{i}")])) for i in range(3 * feed_sources.PAGES_PER_TASK)]
    read = landed.demand_pages(spark, write_landed(spark, scratch, pages))
    assert read.rdd.getNumPartitions() == 1
    task = F.spark_partition_id().alias("task")
    sizes = [row["count"] for row in feed_sources.demand_records(read).select(task).groupBy("task").count().collect()]
    assert sum(sizes) == len(pages) and max(sizes) < 2 * feed_sources.PAGES_PER_TASK


def test_a_records_fields_are_taken_out_together(spark):
    # A page made up for the test, with elements that aren't records and fields of other types.
    body = '{"response": {"data": [null, 5, [1], {"period": "2024-11-19", "subba": 7, "value": "1.5", "more": {}}, {"value": 2e3, "parent": {"a": 1}}]}}'
    pages = spark.createDataFrame([(1, 200, body)], "page_id long, status int, body string")
    pages = pages.withColumns({"run_date": F.lit(None).cast("date"), "fetched_at": F.lit(None).cast("timestamp")})
    records = feed_sources.demand_records(pages)
    found = [(r.pos, str(r.period), r.subba, r.value, r.parent) for r in records.orderBy("pos").collect()]
    assert found == [(n, "None", None, None, None) for n in range(3)] + [(3, "2024-11-19", "7", 1.5, None), (4, "None", None, 2000.0, '{"a":1}')]
    # Only the value, whose type counts, is looked at again: no field is searched for in a record.
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    assert '$["' not in plan and "$[0].response.data" in plan


def test_readings_are_those_of_the_full_records_without_their_other_fields(spark):
    # Made-up pages, with elements that aren't records, odd values and a page that isn't JSON.
    values = ["1.5", 1.5, "1e5", 1e5, 12345678901234567890, "NaN", "", None, True, "-3.", [1]]
    elements = [None, 5, {"subba": 7}, *[record(period=day, value=v) for v in values for day in ("2024-02-29", "2023-02-29", "2024-2-9")]]
    pages = spark.createDataFrame([(1, 200, demand_body(elements)), (2, 200, "{"), (3, 500, demand_body([record()]))], "page_id long, status int, body string")
    pages = pages.withColumns({"run_date": F.lit(None).cast("date"), "fetched_at": F.lit(None).cast("timestamp")})
    readings = feed_sources.demand_readings(pages)
    full = feed_sources.demand_records(pages).select(readings.columns)
    assert readings.count() == len(elements) and readings.exceptAll(full).isEmpty() and full.exceptAll(readings).isEmpty()
    assert {r.value for r in readings.where("period is not null").collect()} == {1.5, 1e5, 12345678901234567890.0, -3.0, None}
