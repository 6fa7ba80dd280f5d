"""The daily refresh, the backfill, stored tables, whole-table numbering and the streaming jobs."""

from __future__ import annotations

import datetime
import os

from landing import demand_body, demand_page, forecast_row, record, weather_body, weather_page, write_landed
from pyspark.sql import functions as F

from gridcast.operators import revisions
from gridcast.operators import tables as table_ops
from gridcast.operators.ordering import number_rows
from gridcast.plans import feeds, history, refresh, reports, streams, tables
from gridcast.sources.storage import TableStore
from gridcast.streaming import landing


def test_backfill_outcomes_and_resume(spark, odd_dir, scratch):
    wh = refresh.Warehouse(spark, f"{scratch}/warehouse")
    first = refresh.backfill(spark, odd_dir, wh)
    assert [o.run_date for o in first] == sorted(o.run_date for o in first)
    for o in first:
        assert o.status in ("ok", "failed")
        if o.failed_check in refresh.CHECK_ORDER[:3]:
            assert (o.history_rows, o.future_rows, o.final_rows) == (0, 0, 0)
        if o.failed_check == "history not null":
            assert o.final_rows == 0
    history_before = sorted(
        tuple(r) for r in wh.history_snapshot.versions().select("unique_id", "valid_from").collect()
    )
    again = refresh.backfill(spark, odd_dir, wh)
    assert [vars(o) for o in again] == [vars(o) for o in first]
    history_after = sorted(
        tuple(r) for r in wh.history_snapshot.versions().select("unique_id", "valid_from").collect()
    )
    assert history_after == history_before


def test_a_failed_run_keeps_the_previous_raw_tables(spark, scratch):
    # Made-up runs: the second lists one archive day twice with different values (a key failure).
    day1, day2 = datetime.date(2024, 11, 25), datetime.date(2024, 11, 26)
    recs = [record(period="2024-11-20", subba="A", value=1000)]
    good = weather_body(["2024-11-20"], [10.0], [0.0])
    bad = weather_body(["2024-11-20", "2024-11-20"], [10.0, 11.0], [0.0, 0.0])
    fc = weather_body([str(day1), str(day2)], [10.0, 11.0], [0.0, 1.0])
    folder = write_landed(
        spark,
        f"{scratch}/landed",
        demand=[demand_page(1, demand_body(recs), run_date=day1), demand_page(2, demand_body(recs), run_date=day2)],
        weather=[
            weather_page(3, good, run_date=day1),
            weather_page(4, fc, endpoint="forecast", run_date=day1),
            weather_page(5, bad, run_date=day2),
            weather_page(6, fc, endpoint="forecast", run_date=day2),
        ],
        forecasts=[forecast_row("A", day1, 1.0, 0.5, 1.5, run_date=day1)],
    )
    wh = refresh.Warehouse(spark, f"{scratch}/warehouse")
    outcomes = refresh.backfill(spark, folder, wh)
    assert [(o.status, o.failed_check) for o in outcomes] == [("ok", None), ("failed", "weather history key")]
    assert len(wh.tables.versions("weather_history")) == 1
    assert wh.tables.latest_version("weather_history").startswith("20241125")
    assert wh.tables.read("final").count() == 2

    # The feed is repaired. Only a caller who asks for it gets the failed run repeated.
    repaired = write_landed(
        spark,
        f"{scratch}/repaired",
        demand=[demand_page(1, demand_body(recs), run_date=day1), demand_page(2, demand_body(recs), run_date=day2)],
        weather=[weather_page(7, good, run_date=day2), weather_page(8, fc, endpoint="forecast", run_date=day2)],
    )
    assert refresh.refresh_run(spark, repaired, str(day2), wh).status == "failed"
    assert refresh.refresh_run(spark, repaired, str(day2), wh, repeat_failed=True).status == "ok"
    assert wh.outcome(str(day2)).history_rows == 1
    assert wh.tables.latest_version("weather_history").startswith("20241126")
    before = wh.tables.versions("final")
    assert refresh.refresh_run(spark, repaired, str(day2), wh, repeat_failed=True).status == "ok"
    assert wh.tables.versions("final") == before


def test_daily_refresh_returns_the_final_rows(spark, odd_dir):
    got = refresh.daily_refresh(spark, odd_dir)
    assert got.columns == table_ops.FINAL_COLUMNS
    assert got.count() == tables.final_build(spark, odd_dir).count()


def test_table_store_reads_only_committed_versions(spark, scratch):
    store = TableStore(spark, scratch)
    store.write("t", spark.range(3), "001")
    # An interrupted write leaves a folder without its commit marker; readers ignore it.
    spark.range(10).write.parquet(f"{scratch}/t/002-partial")
    os.remove(f"{scratch}/t/002-partial/_SUCCESS")
    assert store.read("t").count() == 3


def test_number_rows_matches_a_global_sort(spark):
    df = spark.createDataFrame([(i % 7, (i * 37) % 11, i) for i in range(500)], "a int, b int, c int")
    order = [F.col("a").desc(), F.col("b").asc(), F.col("c").asc()]
    got = [tuple(r) for r in number_rows(df, order, "position", partitions=5).orderBy("position").collect()]
    want = sorted([(i % 7, (i * 37) % 11, i) for i in range(500)], key=lambda t: (-t[0], t[1], t[2]))
    assert [g[3] for g in got] == list(range(1, 501))
    assert [g[:3] for g in got] == want


def test_stream_restart_repeats_nothing(spark, medium_dir, scratch):
    from gridcast.sources import feeds as decode

    sink = landing.demand_stream_ingest(spark, medium_dir, scratch)
    first = decode.landed_records(spark.read.parquet(sink)).count()
    landing.demand_stream_ingest(spark, medium_dir, scratch)
    assert decode.landed_records(spark.read.parquet(sink)).count() == first
    assert first == feeds.demand_feed_decode(spark, medium_dir).count()
    rejected = {r.page_id for r in decode.landed_rejections(spark.read.parquet(sink)).collect()}
    assert rejected == {
        r.page_id for r in feeds.feed_validate(spark, medium_dir).where("source = 'demand_pages'").collect()
    }


def test_latest_forecast_stream_keeps_the_last_landed_forecast(spark, medium_dir):
    got = streams.weather_forecast_stream_latest(spark, medium_dir)
    days = feeds.weather_forecast_decode(spark, medium_dir).where("period IS NOT NULL")
    keys = days.select("latitude", "longitude", "period").distinct().count()
    assert got.count() == keys
    newest = got.agg(F.max("issued_at")).first()[0]
    assert newest is not None


def test_run_by_run_upsert_equals_the_one_pass_table(spark, medium_dir):
    a = history.demand_current_upsert(spark, medium_dir)
    b = reports.current_demand_table(spark, medium_dir)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merged_table_is_order_free_idempotent_and_compacts(spark, scratch):
    from gridcast.sources.storage import MergedTable

    schema = "k string, _rank struct<r:int,v:string>"
    batches = [
        [("a", (1, "a1")), ("b", (1, "b1"))],
        [("a", (3, "a3"))],
        [("b", (2, "b2")), ("c", (1, "c1"))],
    ]
    want = {"a": (3, "a3"), "b": (2, "b2"), "c": (1, "c1")}
    for order, folder in [((0, 1, 2), "fwd"), ((2, 1, 0), "rev")]:
        table = MergedTable(spark, f"{scratch}/{folder}", ["k"], compact_every=2)
        for version, i in enumerate(order):
            table.append(spark.createDataFrame(batches[i], schema), f"{version:03d}")
        table.append(spark.createDataFrame([("a", (0, "stale"))], schema), "000")
        got = {r.k: tuple(r._rank) for r in table.read().collect()}
        assert got == want
        assert table._store.versions("base")


def test_late_batches_enter_the_merged_table_after_a_compaction(spark, scratch):
    from gridcast.sources.storage import MergedTable

    table = MergedTable(spark, f"{scratch}/late", ["k"], compact_every=2)
    for name, key in [("002", "a"), ("003", "b"), ("001", "c"), ("002", "d"), ("000", "e")]:
        table.append(spark.createDataFrame([(key, (1, key))], "k string, _rank struct<r:int,v:string>"), name)
    assert sorted(r.k for r in table.read().collect()) == ["a", "b", "c", "d", "e"]
    assert len(table._store.versions("base")) == 2


def test_runs_and_pages_that_land_later_enter_the_current_demand(spark, scratch):
    day1, day2 = datetime.date(2024, 11, 25), datetime.date(2024, 11, 26)
    pages = [
        demand_page(1, demand_body([record(period="2024-11-20", subba="A", value=1)]), run_date=day1),
        demand_page(2, demand_body([record(period="2024-11-20", subba="A", value=2)]), run_date=day2),
        demand_page(3, demand_body([record(period="2024-11-20", subba="B", value=3)]), run_date=day1),
    ]
    seen = []
    for n in (1, 2, 3, 3):
        folder = write_landed(spark, f"{scratch}/landed{len(seen)}", demand=pages[:n])
        current = revisions.current_view(history.upsert_runs(spark, folder, f"{scratch}/current"))
        seen.append(sorted((r.subba, r.value) for r in current.collect()))
    assert seen == [[("A", 1.0)], [("A", 2.0)], [("A", 2.0), ("B", 3.0)], [("A", 2.0), ("B", 3.0)]]


def test_replays_follow_what_has_landed(spark, scratch):
    day = datetime.date(2024, 11, 25)
    one = demand_page(1, demand_body([record(period="2024-11-20", subba="A")]), run_date=day)
    two = demand_page(2, demand_body([record(period="2024-11-20", subba="B")]), run_date=day)
    folder = write_landed(spark, f"{scratch}/landed", demand=[one])
    first = refresh.session_warehouse(spark, folder).root
    assert refresh.session_warehouse(spark, folder).root == first
    spark.createDataFrame([two], spark.read.parquet(f"{folder}/demand_pages.parquet").schema).write.mode("append").parquet(f"{folder}/demand_pages.parquet")
    assert refresh.session_warehouse(spark, folder).root != first


def test_a_run_landed_after_the_backfill_decodes_its_own_pages(spark, scratch):
    # Made-up landing: the backfill sees one run; a second run lands afterwards.
    day1, day2 = datetime.date(2024, 11, 25), datetime.date(2024, 11, 26)
    recs = [record(period="2024-11-20", subba="A", value=1000)]
    archive = weather_body(["2024-11-20"], [10.0], [0.0])
    fc = weather_body([str(day1)], [10.0], [0.0])
    first = write_landed(
        spark,
        f"{scratch}/first",
        demand=[demand_page(1, demand_body(recs), run_date=day1)],
        weather=[weather_page(3, archive, run_date=day1), weather_page(4, fc, endpoint="forecast", run_date=day1)],
    )
    both = write_landed(
        spark,
        f"{scratch}/both",
        demand=[demand_page(1, demand_body(recs), run_date=day1), demand_page(2, demand_body(recs), run_date=day2)],
        weather=[
            weather_page(3, archive, run_date=day1),
            weather_page(4, fc, endpoint="forecast", run_date=day1),
            weather_page(5, archive, run_date=day2),
            weather_page(6, fc, endpoint="forecast", run_date=day2),
        ],
    )
    wh = refresh.Warehouse(spark, f"{scratch}/warehouse")
    refresh.backfill(spark, first, wh)
    outcome = refresh.refresh_run(spark, both, str(day2), wh)
    assert outcome.history_rows == 1


def test_streamed_tables_survive_a_restart(spark, medium_dir, scratch):
    first = landing.demand_stream_upsert(spark, medium_dir, f"{scratch}/upsert").read()
    rows = sorted(tuple(r) for r in first.select("subba", "timezone", "period", "_rank").collect())
    again = landing.demand_stream_upsert(spark, medium_dir, f"{scratch}/upsert").read()
    assert sorted(tuple(r) for r in again.select("subba", "timezone", "period", "_rank").collect()) == rows
    latest = landing.weather_forecast_stream_latest(spark, medium_dir, f"{scratch}/latest").read()
    before = sorted(tuple(r) for r in latest.collect())
    latest_again = landing.weather_forecast_stream_latest(spark, medium_dir, f"{scratch}/latest").read()
    assert sorted(tuple(r) for r in latest_again.collect()) == before


def test_refresh_with_the_own_model_publishes_every_grid_day(spark, medium_dir, scratch):
    wh = refresh.Warehouse(spark, f"{scratch}/warehouse")
    outcome = refresh.refresh_run(spark, medium_dir, "2024-11-26", wh, forecaster="ridge")
    assert outcome.status == "ok"
    final = wh.tables.read("final")
    predicted = final.where("actual_predicted_flag = 'Predicted'").collect()
    grid = {(r.subba, r.period) for r in tables.future_build(spark, medium_dir).collect()}
    assert {(r.subba, r.period) for r in predicted} == grid
    assert all(r.lower_bound <= r.electricity_value_gwh <= r.upper_bound for r in predicted)
    assert wh.tables.read("models").where("status = 'trained'").count() == len({s for s, _ in grid})


def test_final_history_is_empty_if_every_timeline_fails(spark, scratch):
    demand = [demand_page(1, demand_body([record("2024-11-25", "A")]))]
    weather = [
        weather_page(1, weather_body(["2024-11-25"], [20.0], [10.0])),
        weather_page(2, weather_body(["2024-11-27"], [20.0], [10.0]), endpoint="forecast"),
    ]
    unknown = forecast_row("NOWHERE", datetime.date(2024, 11, 27), 250.0)
    folder = write_landed(spark, scratch, demand, weather, [unknown])
    assert [r.failed_check for r in refresh.run_backfill(spark, folder).collect()] == ["timeline not null"]
    assert history.history_snapshot(spark, folder).count() == 1
    found = history.final_snapshot(spark, folder)
    assert found.collect() == []
    assert dict(found.dtypes) == dict(history.final_snapshot_replay(spark, folder).dtypes)
