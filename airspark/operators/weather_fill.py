"""Gap filling of forecast weather from the station's own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY, WEATHER
from airspark.operators.reports import climatology
from airspark.operators.series import forward_fill, interpolate


def _history_lookups(forecast_days: DataFrame, daily: DataFrame) -> DataFrame:
    """Attach each forecast day's calendar-day climatology and the station's overall means.

    Both lookups are keyed joins (station, month, day) and (station); their
    sizes grow with stations, not with history length.
    """
    clim = climatology(daily).select(
        KEY, "month", "day", F.lit(True).alias("__clim_hit"), *[F.col(c).alias(f"__clim_{c}") for c in WEATHER])
    overall = daily.groupBy(KEY).agg(*[F.avg(c).alias(f"__mean_{c}") for c in WEATHER])
    df = forecast_days.withColumn("month", F.month("date").cast("int")).withColumn(
        "day", F.dayofmonth("date").cast("int"))
    return df.join(clim, [KEY, "month", "day"], "left").join(overall, [KEY], "left")


def _clim_or_mean(c: str):
    # month-day present: its mean, even when NULL; absent: the overall mean
    return F.when(F.col("__clim_hit").isNotNull(), F.col(f"__clim_{c}")).otherwise(F.col(f"__mean_{c}"))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__")], "month", "day")


def fill_from_climatology(forecast_days: DataFrame, daily: DataFrame) -> DataFrame:
    """NULL weather takes the month-day climatology, else the station's overall mean."""
    df = _history_lookups(forecast_days, daily)
    df = df.withColumns({c: F.coalesce(F.col(c), _clim_or_mean(c)) for c in WEATHER})
    return _drop_helpers(df)


def fill_weather(forecast_days: DataFrame, daily: DataFrame) -> DataFrame:
    """Cascade: forward fill, month-day climatology, overall mean, then interpolation."""
    df = forward_fill(forecast_days, WEATHER)
    df = _history_lookups(df, daily)
    df = df.withColumns({c: F.coalesce(F.col(c), _clim_or_mean(c)) for c in WEATHER})
    df = _drop_helpers(df)
    return interpolate(df, WEATHER)
