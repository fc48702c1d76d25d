"""The live index feed: latest reading and status per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.functions.parsing import decimal_or_null
from airspark.operators.readings import exact_mean


def parse_live(feed: DataFrame) -> DataFrame:
    """Each poll with its index and status.

    A read is ``ok`` only with HTTP 200, a JSON object whose status is "ok" and
    a numeric ``data.aqi`` (a number or a decimal string).  Anything else,
    timeouts, HTML error pages, "-" and unknown stations alike, is ``error``
    with a NULL index; nothing is invented for a failed read.
    """
    aqi = decimal_or_null(F.get_json_object("body", "$.data.aqi"))
    ok = ((F.col("http_status") == 200)
          & (F.get_json_object("body", "$.status") == F.lit("ok"))
          & aqi.isNotNull())
    ok = F.coalesce(ok, F.lit(False))
    return feed.select(
        "station_id", "fetched_at",
        F.when(ok, aqi).alias("aqi"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("error")).alias("status"))


def live_index_latest(feed: DataFrame) -> DataFrame:
    """The latest poll per station; a failed latest read stays failed.

    Differing polls at the same instant resolve by the greatest
    (fetched_at, status, aqi), the same rule the streaming job applies.
    """
    latest = F.max(F.struct("fetched_at", "status", "aqi"))
    return (parse_live(feed).groupBy("station_id").agg(latest.alias("r"))
            .select("station_id", "r.fetched_at", "r.aqi", "r.status"))


def live_daily_index(feed: DataFrame) -> DataFrame:
    """Mean index of each station's successful polls per UTC date; exact repeats count once."""
    polls = parse_live(feed.filter("http_status = 200").dropDuplicates()).filter("status = 'ok'")
    return polls.groupBy("station_id", F.to_date("fetched_at").alias("date")).agg(exact_mean("aqi").alias("aqi_index"))
