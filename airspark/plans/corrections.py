"""Published forecasts, corrected by the errors their source has made so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.columns import KEY
from airspark.functions.parsing import nan_to_null
from airspark.plans.daily_index import DEFAULT_AS_OF
from airspark.plans.forecasts import merge_forecasts, published_forecast

FORECAST_KEY = [KEY, "source", "issued_at", "date"]


def corrected_forecast(harmonised: DataFrame, daily: DataFrame) -> DataFrame:
    """Each forecast less the mean error of its source at that station and lead time, limited to 0 to 500.

    Only errors known on the day of issue count: those of forecasts for earlier
    days.  Each forecast enters one running sum twice: on its day of issue, where
    it reads the sum, and on the day it was made for, where its error is added.
    """
    issue_day = F.to_date("issued_at")
    rows = harmonised.withColumn("predicted_aqi", nan_to_null("predicted_aqi")).filter("predicted_aqi is not null")
    rows = rows.withColumn("lead_days", F.datediff("date", issue_day)).filter("lead_days >= 0")
    rows = rows.join(daily.select(KEY, "date", F.col("aqi_index").alias("actual")), [KEY, "date"], "left")
    error = F.col("predicted_aqi") - F.col("actual")
    events = F.array(F.struct(issue_day.alias("day"), F.lit(0).alias("late"), F.lit(None).cast("double").alias("error")),
                     F.struct(F.col("date").alias("day"), F.lit(1).alias("late"), error.alias("error")))
    # a forecast is read before the errors of its day are added
    known = Window.partitionBy(KEY, "source", "lead_days").orderBy("day", "late").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.inline(events)).withColumns({"n_past": F.count("error").over(known), "bias": F.avg("error").over(known)}).filter("late = 0")
    corrected = F.greatest(F.lit(0.0), F.least(F.lit(500.0), F.col("predicted_aqi") - F.coalesce("bias", F.lit(0.0))))
    return rows.select(*FORECAST_KEY, "lead_days", "predicted_aqi", "n_past", corrected.alias("corrected_aqi"), "actual")


def correction_accuracy(corrected: DataFrame) -> DataFrame:
    """Mean absolute error and bias per source and lead time, before and after the correction."""
    rows = corrected.filter("actual is not null")
    measures = []
    for column, name in (("predicted_aqi", "before"), ("corrected_aqi", "after")):
        error = F.col(column) - F.col("actual")
        measures += [F.avg(F.abs(error)).alias(f"mae_{name}"), F.avg(error).alias(f"bias_{name}")]
    return rows.groupBy("source", "lead_days").agg(F.count(F.lit(1)).alias("n"), *measures)


def corrected_next_days(harmonised: DataFrame, corrected: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The published next three days with corrected values."""
    merged = merge_forecasts(harmonised, as_of).join(corrected.select(*FORECAST_KEY, "corrected_aqi"), FORECAST_KEY, "left")
    return published_forecast(merged.withColumn("predicted_aqi", F.col("corrected_aqi")), as_of, fail_when_empty=False)
