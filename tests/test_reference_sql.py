"""Every job that has reference SQL returns exactly what the SQL states, on clean and on odd tables."""

from __future__ import annotations

import pytest
from compare import differences, duckdb_over, spark_rows, sql_rows

from gridcast.plans import feeds, forecasting, history, loading, model_upkeep, outlook, publishing, refresh, reports, streams, tables, weather_effects

PAIRS = {
    "demand_feed_decode": (feeds.demand_feed_decode, feeds.DEMAND_FEED_DECODE_SQL),
    "weather_history_decode": (feeds.weather_history_decode, feeds.WEATHER_HISTORY_DECODE_SQL),
    "weather_forecast_decode": (feeds.weather_forecast_decode, feeds.WEATHER_FORECAST_DECODE_SQL),
    "feed_validate": (feeds.feed_validate, feeds.FEED_VALIDATE_SQL),
    "page_quarantine_report": (feeds.page_quarantine_report, feeds.PAGE_QUARANTINE_REPORT_SQL),
    "demand_facet_filter": (feeds.demand_facet_filter, feeds.DEMAND_FACET_FILTER_SQL),
    "date_range_filter": (feeds.date_range_filter, feeds.DATE_RANGE_FILTER_SQL),
    "weather_location_select": (feeds.weather_location_select, feeds.WEATHER_LOCATION_SELECT_SQL),
    "quarantined_records": (feeds.quarantined_records, feeds.QUARANTINED_RECORDS_SQL),
    "record_field_check": (feeds.record_field_check, feeds.RECORD_FIELD_CHECK_SQL),
    "demand_value_profile": (feeds.demand_value_profile, feeds.DEMAND_VALUE_PROFILE_SQL),
    "run_landing_summary": (feeds.run_landing_summary, feeds.RUN_LANDING_SUMMARY_SQL),
    "weather_duplicate_days": (feeds.weather_duplicate_days, feeds.WEATHER_DUPLICATE_DAYS_SQL),
    "avg_temperature": (feeds.avg_temperature, feeds.AVG_TEMPERATURE_SQL),
    "temperature_category": (feeds.temperature_category, feeds.TEMPERATURE_CATEGORY_SQL),
    "wind_category": (feeds.wind_category, feeds.WIND_CATEGORY_SQL),
    "extreme_weather_flag": (feeds.extreme_weather_flag, feeds.EXTREME_WEATHER_FLAG_SQL),
    "demand_to_gwh": (feeds.demand_to_gwh, feeds.DEMAND_TO_GWH_SQL),
    "surrogate_key": (feeds.surrogate_key, feeds.SURROGATE_KEY_SQL),
    "period_to_timestamp": (feeds.period_to_timestamp, feeds.PERIOD_TO_TIMESTAMP_SQL),
    "series_unquote": (feeds.series_unquote, feeds.SERIES_UNQUOTE_SQL),
    "timestamp_to_day": (feeds.timestamp_to_day, feeds.TIMESTAMP_TO_DAY_SQL),
    "actual_predicted_flag": (feeds.actual_predicted_flag, feeds.ACTUAL_PREDICTED_FLAG_SQL),
    "demand_ingest": (tables.demand_ingest, tables.DEMAND_INGEST_SQL),
    "weather_history_ingest": (tables.weather_history_ingest, tables.WEATHER_HISTORY_INGEST_SQL),
    "weather_forecast_ingest": (tables.weather_forecast_ingest, tables.WEATHER_FORECAST_INGEST_SQL),
    "staging_project": (tables.staging_project, tables.STAGING_PROJECT_SQL),
    "history_build": (tables.history_build, tables.HISTORY_BUILD_SQL),
    "future_build": (tables.future_build, tables.FUTURE_BUILD_SQL),
    "demand_weather_join": (tables.demand_weather_join, tables.DEMAND_WEATHER_JOIN_SQL),
    "future_grid": (tables.future_grid, tables.FUTURE_GRID_SQL),
    "training_set": (tables.training_set, tables.TRAINING_SET_SQL),
    "demand_weather_labels": (tables.demand_weather_labels, tables.DEMAND_WEATHER_LABELS_SQL),
    "latest_n_demand": (tables.latest_n_demand, tables.LATEST_N_DEMAND_SQL),
    "future_sorted": (tables.future_sorted, tables.FUTURE_SORTED_SQL),
    "forecast_weather_join": (tables.forecast_weather_join, tables.FORECAST_WEATHER_JOIN_SQL),
    "timeline_align": (tables.timeline_align, tables.TIMELINE_ALIGN_SQL),
    "actual_forecast_union": (tables.actual_forecast_union, tables.ACTUAL_FORECAST_UNION_SQL),
    "timeline_build": (tables.timeline_build, tables.TIMELINE_BUILD_SQL),
    "final_build": (tables.final_build, tables.FINAL_BUILD_SQL),
    "timeline_sorted": (tables.timeline_sorted, tables.TIMELINE_SORTED_SQL),
    "final_key_resolve": (tables.final_key_resolve, tables.FINAL_KEY_RESOLVE_SQL),
    "forecast_orphans": (tables.forecast_orphans, tables.FORECAST_ORPHANS_SQL),
    "timeline_key_conflicts": (tables.timeline_key_conflicts, tables.TIMELINE_KEY_CONFLICTS_SQL),
    "distinct_series": (reports.distinct_series, reports.DISTINCT_SERIES_SQL),
    "approx_series_count": (reports.approx_series_count, reports.APPROX_SERIES_COUNT_SQL),
    "operator_daily_totals": (reports.operator_daily_totals, reports.OPERATOR_DAILY_TOTALS_SQL),
    "demand_by_weather_category": (reports.demand_by_weather_category, reports.DEMAND_BY_WEATHER_CATEGORY_SQL),
    "extreme_day_demand": (reports.extreme_day_demand, reports.EXTREME_DAY_DEMAND_SQL),
    "weather_forecast_error": (reports.weather_forecast_error, reports.WEATHER_FORECAST_ERROR_SQL),
    "demand_completeness": (reports.demand_completeness, reports.DEMAND_COMPLETENESS_SQL),
    "series_lifecycle": (reports.series_lifecycle, reports.SERIES_LIFECYCLE_SQL),
    "history_weather_coverage": (reports.history_weather_coverage, reports.HISTORY_WEATHER_COVERAGE_SQL),
    "late_arrivals": (reports.late_arrivals, reports.LATE_ARRIVALS_SQL),
    "demand_revisions": (reports.demand_revisions, reports.DEMAND_REVISIONS_SQL),
    "weather_revisions": (reports.weather_revisions, reports.WEATHER_REVISIONS_SQL),
    "forecast_accuracy_backtest": (reports.forecast_accuracy_backtest, reports.FORECAST_ACCURACY_BACKTEST_SQL),
    "interval_coverage": (reports.interval_coverage, reports.INTERVAL_COVERAGE_SQL),
    "not_null_check": (reports.not_null_check, reports.NOT_NULL_CHECK_SQL),
    "primary_key_check": (reports.primary_key_check, reports.PRIMARY_KEY_CHECK_SQL),
    "current_demand_table": (reports.current_demand_table, reports.DEMAND_CURRENT_UPSERT_SQL),
    "demand_stream_ingest": (streams.demand_stream_ingest, feeds.DEMAND_FEED_DECODE_SQL),
    "demand_stream_upsert": (streams.demand_stream_upsert, reports.DEMAND_CURRENT_UPSERT_SQL),
    "forecast_skip_bad_series": (forecasting.forecast_skip_bad_series, forecasting.FORECAST_SKIP_BAD_SERIES_SQL),
    "baseline_forecast": (forecasting.baseline_forecast, forecasting.BASELINE_FORECAST_SQL),
    "temperature_sensitivity": (forecasting.temperature_sensitivity, forecasting.TEMPERATURE_SENSITIVITY_SQL),
    "forecast_model_update": (model_upkeep.forecast_model_update, model_upkeep.FORECAST_MODEL_UPDATE_SQL),
    "history_snapshot": (history.history_snapshot, history.HISTORY_SNAPSHOT_SQL),
    "history_snapshot_replay": (history.history_snapshot_replay, history.HISTORY_SNAPSHOT_SQL),
    "future_snapshot_replay": (history.future_snapshot_replay, history.FUTURE_SNAPSHOT_SQL),
    "final_snapshot_replay": (history.final_snapshot_replay, history.FINAL_SNAPSHOT_SQL),
    "future_snapshot": (history.future_snapshot, history.FUTURE_SNAPSHOT_SQL),
    "final_snapshot": (history.final_snapshot, history.FINAL_SNAPSHOT_SQL),
    "snapshot_hard_delete": (history.snapshot_hard_delete, history.SNAPSHOT_HARD_DELETE_SQL),
    "snapshot_as_of": (history.snapshot_as_of, history.SNAPSHOT_AS_OF_SQL),
    "snapshot_changes": (history.snapshot_changes, history.SNAPSHOT_CHANGES_SQL),
    "run_backfill": (refresh.run_backfill, history.RUN_BACKFILL_SQL),
    "weather_forecast_stream_latest": (streams.weather_forecast_stream_latest, streams.WEATHER_FORECAST_STREAM_LATEST_SQL),
    "daily_refresh": (refresh.daily_refresh, tables.FINAL_BUILD_SQL),
    "source_scan": (tables.source_scan, tables.SOURCE_SCAN_SQL),
    "demand_normalize": (tables.demand_normalize, tables.DEMAND_NORMALIZE_SQL),
    "weather_normalize": (tables.weather_normalize, tables.WEATHER_NORMALIZE_SQL),
    "demand_load": (tables.demand_load, tables.DEMAND_INGEST_SQL),
    "weather_load": (tables.weather_load, tables.WEATHER_HISTORY_INGEST_SQL),
    "raw_load_report": (loading.raw_load_report, loading.RAW_LOAD_REPORT_SQL),
    "demand_paging_check": (loading.demand_paging_check, loading.DEMAND_PAGING_CHECK_SQL),
    "demand_series_repair": (outlook.demand_series_repair, outlook.DEMAND_SERIES_REPAIR_SQL),
    "weather_normalized_demand": (outlook.weather_normalized_demand, outlook.WEATHER_NORMALIZED_DEMAND_SQL),
    "operator_peak_outlook": (outlook.operator_peak_outlook, outlook.OPERATOR_PEAK_OUTLOOK_SQL),
    "published_tables": (publishing.published_tables, publishing.PUBLISHED_TABLES_SQL),
    "weather_location_match": (weather_effects.weather_location_match, weather_effects.WEATHER_LOCATION_MATCH_SQL),
    "similar_past_days": (weather_effects.similar_past_days, weather_effects.SIMILAR_PAST_DAYS_SQL),
    "forecast_error_causes": (weather_effects.forecast_error_causes, weather_effects.FORECAST_ERROR_CAUSES_SQL),
    "materialize_table": (tables.materialize_table, tables.FINAL_BUILD_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    job, sql = PAIRS[name]
    found = job(spark, odd_dir)
    diff = differences(spark_rows(found), sql_rows(duckdb_over(odd_dir), sql))
    assert not diff, "\n".join(diff)
    assert "BatchEvalPython" not in found._jdf.queryExecution().executedPlan().toString()  # no Python row by row


@pytest.mark.parametrize(
    "name",
    ["demand_feed_decode", "history_build", "final_build", "timeline_sorted", "demand_revisions", "baseline_forecast"],
)
def test_matches_reference_on_small_scale(spark, small_dir, name):
    job, sql = PAIRS[name]
    diff = differences(spark_rows(job(spark, small_dir)), sql_rows(duckdb_over(small_dir), sql))
    assert not diff, "\n".join(diff)
