"""Published forecast files of the provider and of our model, in one layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.parsing import FORECAST_DATE_PATTERN, date_from_text


def harmonise_forecast(forecasts: DataFrame) -> DataFrame:
    """(station_id, source, issued_at, date, predicted_aqi) from both layouts.

    Provider rows carry ``aqi_index`` and lose NULL values; model rows carry an
    integer ``predicted_aqi`` and are kept even when NULL.  Rows whose date is
    not a valid day are dropped; exact repeats collapse.
    """
    value = (F.when(F.col("source") == "provider", F.col("aqi_index"))
             .otherwise(F.col("predicted_aqi").cast("double")))
    out = (forecasts
           .select("station_id", "source", "issued_at",
                   date_from_text(F.col("forecast_date"), FORECAST_DATE_PATTERN).alias("date"),
                   value.alias("predicted_aqi"))
           .filter(F.col("date").isNotNull())
           .filter((F.col("source") != "provider") | F.col("predicted_aqi").isNotNull()))
    return out.dropDuplicates(["station_id", "source", "issued_at", "date"])
