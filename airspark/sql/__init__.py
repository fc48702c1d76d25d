"""Reference SQL (DuckDB dialect) stating what some queries return.

Each query's text is assembled from shared prefixes (the daily series, the
harmonised forecasts) and its own file.  The texts read the landed tables
as views under their own names; they are used by the tests to check the
Spark jobs, never by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources

_DAILY = ["daily_series"]
_FORECAST = ["harmonised_forecasts"]
_HOURLY = ["pollution_records"]
_MERGED = ["pollution_records", ",", "weather_records", "merged_history"]
# query name -> the files that make its text, in order
PARTS: dict[str, list[str]] = {
    "load_daily": _DAILY + ["load_daily"],
    "overall_index": _DAILY + ["index_sub", "overall_index"],
    "health_category": _DAILY + ["health_category"],
    "category_day_counts": _DAILY + ["category_day_counts"],
    "lag_features": _DAILY + ["lag_features"],
    "rolling_mean": _DAILY + ["rolling_mean"],
    "rolling_mean_strict": _DAILY + ["rolling_mean_strict"],
    "smoothed_lags": _DAILY + ["smoothed_lags"],
    "lead_targets": _DAILY + ["lead_targets"],
    "forward_fill": _DAILY + ["forward_fill"],
    "backward_fill": _DAILY + ["backward_fill"],
    "fill_both_ways": _DAILY + ["fill_both_ways"],
    "fill_with_mean": _DAILY + ["fill_with_mean"],
    "climatology": _DAILY + ["climatology"],
    "history_overview": _DAILY + ["history_overview"],
    "pollutant_means": _DAILY + ["pollutant_means"],
    "trailing_year": _DAILY + ["trailing_year"],
    "latest_row": _DAILY + ["latest_row"],
    "head_tail": _DAILY + ["head_tail"],
    "calendar_features": _DAILY + ["calendar_features"],
    "calendar_parts": _DAILY + ["calendar_parts"],
    "derived_measures": _DAILY + ["derived_measures"],
    "summary_stats": _DAILY + ["summary_stats"],
    "trend_table": _DAILY + ["trend_table"],
    "monthly_distribution": _DAILY + ["monthly_distribution"],
    "harmonise_forecast": _FORECAST + ["harmonise_forecast"],
    "merge_forecasts": _FORECAST + ["merge_forecasts"],
    "published_forecast": _FORECAST + ["published_forecast"],
    "forecast_peak": _FORECAST + ["forecast_peak"],
    "forecast_verification": _DAILY + [",", "harmonised_forecasts", "forecast_verification",
                                       "forecast_verification_result"],
    "flatten_pollution": _HOURLY + ["flatten_pollution"],
    "dedup_readings": _HOURLY + ["dedup_readings"],
    "daily_hour_coverage": _HOURLY + ["daily_hour_coverage"],
    "flatten_weather": ["weather_records", "flatten_weather"],
    "merge_weather": _MERGED + ["merge_weather"],
    "daily_means": _MERGED + ["payload_daily", "daily_means"],
    "daily_index_from_payloads": _MERGED + ["payload_daily", "index_sub", "daily_index_from_payloads"],
    "backfill_windows": ["backfill_windows"],
    "snapshot_from_current": _HOURLY + ["snapshot_from_current"],
    "live_index_latest": ["live_index_latest"],
    "snapshot_hourly_readings": ["snapshot_hourly_readings"],
    "validate_requests": ["request_checks", "validate_requests"],
    "heuristic_index": ["request_checks", "heuristic_index"],
    "request_features": ["request_checks", "request_features"],
    "rescale_prediction": ["rescale_prediction"],
    "tail_features": _DAILY + ["tail_features"],
    "correlation_matrix": _DAILY + ["correlation_matrix"],
    "metrics_long": _DAILY + [",", "harmonised_forecasts", "forecast_verification", "metrics_long"],
}


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def text(query: str) -> str:
    out = []
    for part in PARTS[query]:
        if part == ",":
            out.append(",")
            continue
        body = _read(part)
        if out and out[-1] == "," and body.lstrip().startswith("--"):
            body = "\n".join(line for line in body.splitlines() if not line.startswith("--"))
        if out and out[-1] == ",":
            body = body.lstrip()
            body = body[len("WITH"):] if body.startswith("WITH") else body
        out.append(body)
    return "\n".join(out)


def all_texts() -> dict[str, str]:
    return {q: text(q) for q in PARTS}
