"""Incremental refresh of the daily table from newly landed payloads.

State lives in date-partitioned tables under one folder: the deduplicated
hourly records, the winning weather day per station-date, the daily table
and the log of processed payload batches.  A refresh reads only new
payloads, merges their records into the state (last arrival wins, as in a
full rebuild) and recomputes just the station-dates they touch.  The first
build is a refresh from empty state, so both paths share one code path and
the result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY, POLLUTANTS, WEATHER
from airspark.plans.daily_index import daily_from_hourly
from airspark.sources.payloads import (flatten_weather, parse_pollution, pollution_records)
from airspark.streaming.tables import mark_table, table_exists, upsert


def _unprocessed(payloads: DataFrame, processed_path: str) -> DataFrame:
    spark = payloads.sparkSession
    if not table_exists(spark, processed_path):
        return payloads
    done = spark.read.parquet(processed_path).select("batch_id", "source")
    return payloads.join(done.filter(F.col("source") == F.lit(_source_of(payloads))).select("batch_id"),
                         "batch_id", "left_anti")


def _source_of(payloads: DataFrame) -> str:
    return "weather" if "requested_from" not in payloads.columns else "pollution"


def refresh(pollution: DataFrame, weather: DataFrame, state_dir: str) -> dict[str, int]:
    """Merge new history payloads into the state and recompute the touched station-days."""
    spark = pollution.sparkSession
    hourly_path, weather_path = f"{state_dir}/hourly", f"{state_dir}/weather_days"
    daily_path, processed_path = f"{state_dir}/daily", f"{state_dir}/processed"

    pol = _unprocessed(pollution.filter(F.col("kind") == "history"), processed_path).persist()
    wea = _unprocessed(weather.filter(F.col("kind") == "history"), processed_path).persist()

    records = (pollution_records(parse_pollution(pol))
               .withColumn("date", F.to_date("ts"))
               .select(KEY, "date", "ts", "fetched_at", "batch_id", "position", "provider_index", *POLLUTANTS))
    upsert(records, hourly_path, [KEY, "ts"], "date", order=["fetched_at", "batch_id", "position"])
    wrows, _ = flatten_weather(wea)
    wrows = wrows.filter(F.col("date").isNotNull()).select(KEY, "date", "fetched_at", "batch_id", *WEATHER)
    upsert(wrows, weather_path, [KEY, "date"], "date", order=["fetched_at", "batch_id"])

    touched = records.select(KEY, "date").unionByName(wrows.select(KEY, "date")).distinct()
    dates = [r[0] for r in touched.select("date").distinct().collect()]
    if dates:
        hourly = (spark.read.parquet(hourly_path).filter(F.col("date").isin(dates))
                  .join(touched, [KEY, "date"], "left_semi")
                  if table_exists(spark, hourly_path) else
                  spark.createDataFrame([], f"{KEY} bigint, date date, ts timestamp, provider_index int, "
                                        + ", ".join(f"{c} double" for c in POLLUTANTS)))
        days = (spark.read.parquet(weather_path).filter(F.col("date").isin(dates))
                .join(touched, [KEY, "date"], "left_semi").select(KEY, "date", *WEATHER)
                if table_exists(spark, weather_path) else
                spark.createDataFrame([], f"{KEY} bigint, date date, "
                                      + ", ".join(f"{c} double" for c in WEATHER)))
        upsert(daily_from_hourly(hourly, days), daily_path, [KEY, "date"], "date")

    done = (pol.select("batch_id", F.lit("pollution").alias("source"))
            .unionByName(wea.select("batch_id", F.lit("weather").alias("source"))).distinct()
            .withColumn("logged_on", F.current_date()))
    n_new = done.count()
    if n_new:
        done.write.mode("append").parquet(processed_path)
        mark_table(spark, processed_path)
    pol.unpersist()
    wea.unpersist()
    return {"payloads": n_new, "dates": len(dates)}


def read_daily(spark, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/daily").select(
        KEY, "date", "aqi_index", "provider_index", "n_hours", *POLLUTANTS, *WEATHER)
