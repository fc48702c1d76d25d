"""Landed payloads to the daily table: mean measures and the 0-500 index per station-day.

The last-arrival dedup aggregates on (station_id, date, ts), with a partial
step before the shuffle, so even a station that lands a third of all
payloads is spread over its hours.  The daily means then shuffle only the
deduplicated records (one per station-hour) on (station_id, date), and the
join with the daily weather reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY, POLLUTANTS, WEATHER
from airspark.functions.aqi import overall_index
from airspark.operators.readings import daily_means, dedup_readings, merge_weather
from airspark.operators.weather_fill import fill_weather
from airspark.sources.payloads import (flatten_weather, latest_weather_days, parse_pollution,
                                       pollution_records, rejects)

DAILY_COLUMNS = (["station_id", "date", "aqi_index", "provider_index", "n_hours"] + POLLUTANTS + WEATHER)
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def hourly_readings(pollution: DataFrame, kinds: Iterable[str] = ("history",)) -> tuple[DataFrame, DataFrame]:
    """Deduplicated hourly records and the pollution rejects."""
    parsed = parse_pollution(pollution, kinds)
    records = pollution_records(parsed).withColumn("date", F.to_date("ts"))
    return dedup_readings(records), rejects(parsed)


def weather_days(weather: DataFrame, kinds: Iterable[str] = ("history",)) -> tuple[DataFrame, DataFrame]:
    rows, rej = flatten_weather(weather, kinds)
    return latest_weather_days(rows), rej


def daily_from_hourly(hourly: DataFrame, days: DataFrame) -> DataFrame:
    """Daily means of the hourly records joined with that date's weather.

    The weather mean of a day equals the weather placed on its midnight row,
    so the join is done at day grain: both sides are already partitioned on
    (station_id, date) and the full outer join adds no exchange.
    """
    means = daily_means(hourly, "n_hours").drop(*[c for c in WEATHER if c in hourly.columns])
    df = means.join(days, [KEY, "date"], "full")
    return df.select(
        KEY, "date", overall_index().alias("aqi_index"), "provider_index",
        F.coalesce(F.col("n_hours"), F.lit(0)).cast("int").alias("n_hours"),
        *POLLUTANTS, *WEATHER)


def daily_index_from_payloads(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    hourly, _ = hourly_readings(pollution)
    days, _ = weather_days(weather)
    return daily_from_hourly(hourly, days)


def merged_history(pollution: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly history: deduplicated readings full-outer-joined with weather on UTC midnight."""
    hourly, _ = hourly_readings(pollution)
    days, _ = weather_days(weather)
    return merge_weather(hourly, days)


def run_daily_index_job(pollution: DataFrame, weather: DataFrame, out_dir: str) -> dict[str, str]:
    """Write rejects, the hourly merged history and (overwrite) the daily table.

    Returns the paths written.  The daily table is partitioned by nothing:
    it is read by station-date keys downstream and stays small.
    """
    parsed = parse_pollution(pollution, ["history"])
    records = pollution_records(parsed).withColumn("date", F.to_date("ts"))
    hourly = dedup_readings(records)
    wrows, wrej = flatten_weather(weather, ["history"])
    days = latest_weather_days(wrows)
    paths = {
        "pollution_rejects": f"{out_dir}/rejects/pollution",
        "weather_rejects": f"{out_dir}/rejects/weather",
        "hourly": f"{out_dir}/hourly_history",
        "daily": f"{out_dir}/daily",
    }
    rejects(parsed).write.mode("overwrite").parquet(paths["pollution_rejects"])
    wrej.write.mode("overwrite").parquet(paths["weather_rejects"])
    merge_weather(hourly, days).write.mode("overwrite").partitionBy("date").parquet(paths["hourly"])
    daily_from_hourly(hourly, days).write.mode("overwrite").parquet(paths["daily"])
    return paths


def next_days(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    """Each station's first n dates strictly after the UTC date of ``as_of``, with their rank."""
    from airspark.operators.series import by_date
    today = F.to_date(F.lit(as_of).cast("timestamp"))
    rank = F.row_number().over(by_date())
    return (df.filter(F.col("date") > today).withColumn("rank", rank)
            .filter(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int")))


def provider_forecast_next3(pollution: DataFrame, weather: DataFrame, daily: DataFrame,
                            as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The provider's forecast for the next three days, weather gaps filled from history."""
    hourly, _ = hourly_readings(pollution, ["forecast"])
    days, _ = weather_days(weather, ["forecast"])
    days = fill_weather(days, daily)
    df = daily_from_hourly(hourly, days)
    cols = ["station_id", "date", "aqi_index", "n_hours"] + POLLUTANTS + WEATHER
    return next_days(df, as_of).select(*cols)
