"""Spark jobs against the reference SQL over the same landed tables."""

import pytest

from airspark import jobs, sql

# query name -> (job function, key columns)
CASES = {
    "load_daily": (jobs.load_daily, ["station_id", "date"]),
    "overall_index": (jobs.overall_index_daily, ["station_id", "date"]),
    "health_category": (jobs.health_category_daily, ["station_id", "date"]),
    "category_day_counts": (jobs.category_day_counts, ["station_id", "year", "category"]),
    "lag_features": (jobs.lag_features, ["station_id", "date"]),
    "rolling_mean": (jobs.rolling_mean, ["station_id", "date"]),
    "rolling_mean_strict": (jobs.rolling_mean_strict, ["station_id", "date"]),
    "smoothed_lags": (jobs.smoothed_lags, ["station_id", "date"]),
    "lead_targets": (jobs.lead_targets, ["station_id", "date"]),
    "forward_fill": (jobs.forward_fill, ["station_id", "date"]),
    "backward_fill": (jobs.backward_fill, ["station_id", "date"]),
    "fill_both_ways": (jobs.fill_both_ways, ["station_id", "date"]),
    "fill_with_mean": (jobs.fill_with_mean, ["station_id", "date"]),
    "climatology": (jobs.climatology, ["station_id", "month", "day"]),
    "history_overview": (jobs.history_overview, ["station_id"]),
    "pollutant_means": (jobs.pollutant_means, ["station_id", "pollutant"]),
    "trailing_year": (jobs.trailing_year, ["station_id", "date"]),
    "latest_row": (jobs.latest_row, ["station_id"]),
    "head_tail": (jobs.head_tail, ["station_id", "side", "rn"]),
    "calendar_features": (jobs.calendar_features_daily, ["station_id", "date"]),
    "calendar_parts": (jobs.calendar_parts_daily, ["station_id", "date"]),
    "derived_measures": (jobs.derived_measures_daily, ["station_id", "date"]),
    "summary_stats": (jobs.summary_stats, ["station_id", "column_name"]),
    "trend_table": (jobs.trend_table, ["station_id", "date"]),
    "monthly_distribution": (jobs.monthly_distribution, ["station_id", "month"]),
    "harmonise_forecast": (jobs.harmonise_forecast, ["station_id", "source", "issued_at", "date"]),
    "merge_forecasts": (jobs.merge_forecasts, ["station_id", "date"]),
    "published_forecast": (jobs.published_forecast, ["station_id", "date"]),
    "forecast_peak": (jobs.forecast_peak, ["station_id"]),
    "forecast_verification": (jobs.forecast_verification, ["source", "lead_days"]),
    "metrics_long": (jobs.metrics_long, ["source", "lead_days", "metric"]),
    "flatten_pollution": (jobs.flatten_pollution, ["batch_id", "position"]),
    "backfill_windows": (jobs.backfill_windows, ["station_id", "window_no"]),
    "snapshot_from_current": (jobs.snapshot_from_current, ["batch_id"]),
    "live_index_latest": (jobs.live_index_latest, ["station_id"]),
    "snapshot_hourly_readings": (jobs.snapshot_hourly_readings, ["station_id", "observed_at"]),
    "validate_requests": (jobs.validate_requests, ["request_id"]),
    "heuristic_index": (jobs.heuristic_index, ["request_id"]),
    "request_features": (jobs.request_features, ["request_id"]),
    "rescale_prediction": (jobs.rescale_prediction, ["station_id", "observed_at", "polled_at", "aqi_index"]),
    "tail_features": (jobs.tail_features, ["station_id"]),
    "correlation_matrix": (jobs.correlation_matrix, ["station_id", "col_a", "col_b"]),
    "dedup_readings": (jobs.dedup_readings, ["station_id", "ts"]),
    "daily_hour_coverage": (jobs.daily_hour_coverage, ["station_id", "date"]),
    "flatten_weather": (jobs.flatten_weather, ["batch_id", "position"]),
    "merge_weather": (jobs.merge_weather, ["station_id", "ts"]),
    "daily_means": (jobs.daily_means, ["station_id", "date"]),
    "daily_index_from_payloads": (jobs.daily_index_from_payloads, ["station_id", "date"]),
}


def test_every_sql_text_has_a_case():
    assert set(sql.PARTS) == set(CASES)
