"""Episodes of unhealthy air: unbroken runs of days with a high index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY
from airspark.functions.aqi import health_category
from airspark.operators.series import by_date, whole


def pollution_episodes(daily: DataFrame, threshold: float = 150.0) -> DataFrame:
    """One row per longest run of consecutive days of a station with an index above ``threshold``.

    A missing date or a NULL index ends a run.  ``ongoing``: the run reaches the station's latest date.
    """
    days = daily.select(KEY, "date", "aqi_index", F.max("date").over(whole()).alias("latest")).filter(F.col("aqi_index") > threshold)
    # within a run, the date and the row number grow together
    days = days.withColumn("run", F.date_sub("date", F.row_number().over(by_date())))
    runs = days.groupBy(KEY, "run").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.max(F.struct("aqi_index", -F.unix_date("date"))).alias("peak"), F.avg("aqi_index").alias("mean_index"),
        F.max("latest").alias("latest"))
    return runs.select(KEY, "start_date", "end_date", "days", F.col("peak.aqi_index").alias("peak_index"),
                       F.date_from_unix_date(-F.col("peak.col2")).alias("peak_date"), "mean_index",
                       health_category(F.col("peak.aqi_index")).alias("category"), (F.col("end_date") == F.col("latest")).alias("ongoing"))
