"""Hourly readings: last-arrival dedup, merge with daily weather, daily means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY, POLLUTANTS, WEATHER

ARRIVAL = ["fetched_at", "batch_id", "position"]
# Order deciding the winning poll of one observed hour: poll time, then the values.
READING_ORDER = ["polled_at"] + POLLUTANTS + ["aqi_index"]


def dedup_readings(records: DataFrame) -> DataFrame:
    """One record per (station_id, ts): the last to arrive wins whole.

    Arrival order is (fetched_at, batch_id, position); values are never
    combined across records, so a refetched window replaces older values.
    The grouping carries the UTC date so daily aggregates downstream can
    use it without recomputing.
    """
    keep = ["batch_id", "fetched_at", "provider_index"] + POLLUTANTS
    df = records if "date" in records.columns else records.withColumn("date", F.to_date("ts"))
    win = F.max_by(F.struct(*keep), F.struct(*ARRIVAL))
    return (df.groupBy(KEY, "date", "ts").agg(win.alias("r"))
            .select(KEY, "date", "ts", *[F.col(f"r.{c}").alias(c) for c in keep]))


def merge_weather(hourly: DataFrame, weather_days: DataFrame) -> DataFrame:
    """Full outer join of hourly readings with daily weather on its UTC midnight.

    Weather lands on the midnight row only; a weather-only date yields a
    midnight row with NULL pollution and no key from either side is lost.
    """
    h = hourly.select(KEY, "date", "ts", "provider_index", *POLLUTANTS)
    w = weather_days.select(KEY, "date", F.col("date").cast("timestamp").alias("ts"), *WEATHER)
    return h.join(w, [KEY, "date", "ts"], "full")


def exact_mean(c) -> Column:
    """Mean of a double column that does not depend on the order rows are summed in.

    Values are summed as DECIMAL(38, 18), which is exact for measured
    concentrations, so the mean is the same on every run and partitioning.
    That matters because the index is discontinuous: a mean of
    11.999999999999998 and one of 12.000000000000002 fall on opposite sides
    of a band gap (50 against 500).  A single value comes back unchanged.
    A value of 1e20 or more is no concentration and is left out.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.try_cast("decimal(38,18)")).cast("double")


def daily_means(hourly: DataFrame, count_name: str = "n_rows") -> DataFrame:
    """Mean of each measure per station and UTC date, skipping NULLs, no minimum hours."""
    df = hourly if "date" in hourly.columns else hourly.withColumn("date", F.to_date("ts"))
    measures = [c for c in POLLUTANTS + WEATHER if c in df.columns]
    return df.groupBy(KEY, "date").agg(
        F.avg(F.col("provider_index").cast("double")).alias("provider_index"),
        F.count(F.lit(1)).alias(count_name),
        *[exact_mean(c).alias(c) for c in measures])


def daily_hour_coverage(hourly: DataFrame) -> DataFrame:
    """Hours kept per station-day, hours with all 8 pollutants, and the day's first and last hour.

    The input holds one record per (station_id, ts) after dedup, so plain
    counts are distinct-hour counts; this avoids the two-stage plan of a
    distinct aggregate.
    """
    complete = F.lit(True)
    for p in POLLUTANTS:
        complete = complete & F.col(p).isNotNull()
    return hourly.groupBy(KEY, "date").agg(
        F.count("ts").alias("n_hours"),
        F.count(F.when(complete, F.col("ts"))).alias("n_complete"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"))


def snapshot_hourly_readings(log: DataFrame) -> DataFrame:
    """One reading per (station_id, observed_at), the latest poll winning.

    The winner is the greatest (polled_at, values...) struct, so differing
    rows polled at the same instant resolve the same way in batch and in
    streams.  ``n_polls`` counts distinct poll times.  Partial aggregation
    collapses stale repeats before the shuffle.
    """
    keep = READING_ORDER
    win = F.max(F.struct(*keep))
    return (log.groupBy(KEY, "observed_at")
            .agg(win.alias("r"), F.count_distinct("polled_at").alias("n_polls"))
            .select(KEY, "observed_at", *[F.col(f"r.{c}").alias(c) for c in keep], "n_polls"))
