"""Station backfill planning: request windows per station."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.sources.payloads import parse_pollution

DEFAULT_AS_OF = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def backfill_windows(stations: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                     lookback_days: int = 365, chunk_days: int = 5) -> DataFrame:
    """Cut [as_of - lookback_days, as_of) into chunk_days windows sharing endpoints.

    Window k starts at start + k*chunk_days for every such instant strictly
    before the end and ends at the earlier of start + (k+1)*chunk_days and
    the end.  A non-positive range is an error for the whole job.
    """
    if lookback_days <= 0 or chunk_days <= 0:
        raise ValueError("lookback_days and chunk_days must be positive: the range would be empty")
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(F.lit(lookback_days))
    n_windows = -(-lookback_days // chunk_days)
    step = F.make_dt_interval(F.lit(chunk_days))
    ks = F.sequence(F.lit(0), F.lit(n_windows - 1))
    df = stations.select("station_id", F.explode(ks).alias("window_no"))
    w_start = start + F.make_dt_interval(F.col("window_no") * F.lit(chunk_days))
    return (df.select("station_id", F.col("window_no").cast("int"), w_start.alias("window_start"))
            .filter(F.col("window_start") < end)
            .select("station_id", "window_no", "window_start",
                    F.least(F.col("window_start") + step, end).alias("window_end")))


def refetch_plan(stations: DataFrame, payloads: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 lookback_days: int = 365, chunk_days: int = 5) -> DataFrame:
    """The backfill windows that no valid history payload covers, with the failed attempts.

    Windows lie at equal distances, so the numbers of those that a payload covers follow from its bounds, and
    payloads meet windows by station and number.  A NULL bound covers nothing.
    """
    windows = backfill_windows(stations, as_of, lookback_days, chunk_days)
    day = 86_400_000_000
    end = int(as_of.timestamp()) * 1_000_000
    start, step, n = end - lookback_days * day, chunk_days * day, -(-lookback_days // chunk_days)
    first = F.greatest(F.unix_micros("requested_from") - start, F.lit(0)) + (step - 1)
    last = F.unix_micros("requested_to") - start
    landed = parse_pollution(payloads, ["history"]).select(
        "batch_id", "station_id", "requested_from", "fetched_at", "http_status", F.col("reject_reason").isNull().alias("valid"),
        F.floor(first / step).cast("int").alias("first"),
        F.when(F.unix_micros("requested_to") >= end, F.lit(n - 1)).otherwise(F.floor(last / step).cast("int") - 1).alias("last"))
    landed = landed.filter("requested_from is not null and first <= last").dropDuplicates(["batch_id"])
    tries = landed.withColumn("window_no", F.explode(F.sequence("first", "last"))).groupBy("station_id", "window_no").agg(
        F.max("valid").alias("covered"), F.count(F.lit(1)).alias("attempts"), F.max(F.struct("fetched_at", "batch_id", "http_status")).alias("latest"))
    return (windows.join(tries, ["station_id", "window_no"], "left").filter(~F.coalesce("covered", F.lit(False)))
            .select("station_id", "window_start", "window_end", F.coalesce("attempts", F.lit(0)).alias("attempts"),
                    F.col("latest.fetched_at").alias("last_fetched_at"), F.col("latest.http_status").alias("last_status")))
