"""Batch jobs that write their tables: the feature-table build."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airspark.operators.statistics import correlation_matrix, summary_stats
from airspark.plans.features import enhanced_features
from airspark.sources.archive import load_daily


def build_feature_table(archive: DataFrame, out_dir: str, prefill: bool = True) -> dict[str, str]:
    """load_daily, reports on the unfilled series, then the 28-column feature table.

    A missing date column fails in ``load_daily`` before anything is written.
    The daily series is persisted once and reused by the three outputs.
    """
    daily = load_daily(archive).persist()
    paths = {"summary": f"{out_dir}/reports/summary_stats",
             "correlations": f"{out_dir}/reports/correlations",
             "features": f"{out_dir}/features"}
    summary_stats(daily).write.mode("overwrite").parquet(paths["summary"])
    correlation_matrix(daily).write.mode("overwrite").parquet(paths["correlations"])
    enhanced_features(daily, prefill).write.mode("overwrite").parquet(paths["features"])
    daily.unpersist()
    return paths
