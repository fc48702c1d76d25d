"""Every version of each hourly reading, with the time span in which it was current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.columns import KEY, POLLUTANTS
from airspark.functions.aqi import overall_index
from airspark.operators.readings import daily_means
from airspark.plans.feature_store import upsert_group
from airspark.sources.payloads import parse_pollution, pollution_records

READING = ["provider_index", *POLLUTANTS]
RECEIVED_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("ts", T.TimestampType()), T.StructField("fetched_at", T.TimestampType()),
     T.StructField("batch_id", T.LongType()), T.StructField("position", T.IntegerType()), T.StructField("provider_index", T.IntegerType())]
    + [T.StructField(p, T.DoubleType()) for p in POLLUTANTS])


def add_payloads(spark: SparkSession, payloads: DataFrame, root: str, name: str = "received_readings") -> DataFrame:
    """Merge newly landed history payloads into the stored readings, and return these.

    One reading is kept for each station, hour and fetch time, the last to arrive.
    Readings that repeat older values are kept too: a payload that lands late can
    still come between them.  So payloads can be added in any order and again.
    """
    records = pollution_records(parse_pollution(payloads, ["history"]))
    last = F.struct(-F.col("batch_id"), -F.col("position"))
    return upsert_group(spark, records, root, name, keys=(KEY, "ts", "fetched_at"), schema=RECEIVED_SCHEMA, priority=last)


def reading_versions(received: DataFrame) -> DataFrame:
    """Versions of each station's hourly reading; a repeat of the values before it continues a version."""
    fetches = Window.partitionBy(KEY, "ts").orderBy("fetched_at")
    values = F.struct(*READING)
    begins = F.lag(values).over(fetches).isNull() | ~F.lag(values).over(fetches).eqNullSafe(values)
    rows = received.withColumn("begins", begins).filter("begins")
    return rows.select(KEY, "ts", F.row_number().over(fetches).alias("version"), F.col("fetched_at").alias("valid_from"),
                       F.lead("fetched_at").over(fetches).alias("valid_to"), *READING)


def readings_at(versions: DataFrame, when: dt.datetime) -> DataFrame:
    """The hourly readings as they were known at a time, one per station and hour."""
    at = F.lit(when).cast("timestamp")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(KEY, "ts", *READING)


def daily_index_at(versions: DataFrame, when: dt.datetime) -> DataFrame:
    """Each station's daily means and index as they were known at a time."""
    days = daily_means(readings_at(versions, when), "n_hours")
    return days.select(KEY, "date", overall_index().alias("aqi_index"), "n_hours", *POLLUTANTS)
