"""Per-station reports over the daily series: counts, climatology, overviews, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.columns import KEY, POLLUTANTS, WEATHER
from airspark.functions.aqi import health_category


def category_day_counts(daily: DataFrame) -> DataFrame:
    """Days per health category, station and calendar year, with their share of the year."""
    df = daily.select(KEY, F.year("date").cast("int").alias("year"),
                      health_category(F.col("aqi_index")).alias("category"))
    counts = df.groupBy(KEY, "year", "category").agg(F.count(F.lit(1)).alias("days"))
    total = F.sum("days").over(Window.partitionBy(KEY, "year"))
    return counts.withColumn("share", F.col("days") / total)


def climatology(daily: DataFrame) -> DataFrame:
    """Mean weather per station and calendar day (month, day), pooled over years."""
    return (daily.groupBy(KEY, F.month("date").cast("int").alias("month"),
                          F.dayofmonth("date").cast("int").alias("day"))
            .agg(*[F.avg(c).alias(c) for c in WEATHER], F.count(F.lit(1)).alias("n_days")))


def history_overview(daily: DataFrame) -> DataFrame:
    return daily.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg("aqi_index").alias("mean_index"),
        F.min("aqi_index").alias("min_index"), F.max("aqi_index").alias("max_index"))


def pollutant_means(daily: DataFrame) -> DataFrame:
    """Mean of each pollutant per station, ranked highest first (NULL means last, ties by name)."""
    means = daily.groupBy(KEY).agg(*[F.avg(p).alias(p) for p in POLLUTANTS])
    long = means.unpivot(KEY, POLLUTANTS, "pollutant", "mean_value")
    rank = F.row_number().over(Window.partitionBy(KEY).orderBy(
        F.col("mean_value").desc_nulls_last(), F.col("pollutant")))
    return long.withColumn("rank", rank.cast("int"))


def fleet_index_quantiles_approx(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p10/p50/p90 of the index across stations per date, exact min and max.

    ``percentile_approx`` keeps a bounded sketch per date, so a date with a
    very large network never holds all its values in one task.
    """
    x = F.col("aqi_index")
    q = F.percentile_approx(x, [0.1, 0.5, 0.9], accuracy)
    return (daily.filter(x.isNotNull()).groupBy("date")
            .agg(F.count(x).alias("n_stations"), F.min(x).alias("min"), q.alias("q"), F.max(x).alias("max"))
            .select("date", "n_stations", "min", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90"), "max"))


def forecast_peak(published: DataFrame) -> DataFrame:
    return published.groupBy(KEY).agg(F.max("predicted_aqi").alias("peak_aqi"),
                                      F.count(F.lit(1)).alias("n_days"))
