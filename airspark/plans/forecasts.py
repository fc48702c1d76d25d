"""Published forecasts: merge provider and model files, publish three days, verify."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.columns import KEY
from airspark.plans.daily_index import DEFAULT_AS_OF, next_days

# Priority of a source on a shared date: the provider wins.
SOURCE_PRIORITY = {"provider": 0, "model": 1}


class NoForecastError(RuntimeError):
    """There is no forecast record to publish."""


def merge_forecasts(harmonised: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Latest issue of each source per station, one row per date, the provider first."""
    cutoff = F.lit(as_of).cast("timestamp")
    df = harmonised.filter(F.col("issued_at") <= cutoff)
    # latest issue per (station, source) by a partial aggregate and a join back: unlike a
    # window, the join's skewed partitions can be split at run time if one station dominates
    latest = df.groupBy(KEY, "source").agg(F.max("issued_at").alias("issued_at"))
    df = df.join(latest, [KEY, "source", "issued_at"], "left_semi")
    prio = F.coalesce(*[F.when(F.col("source") == s, F.lit(p)) for s, p in SOURCE_PRIORITY.items()],
                      F.lit(len(SOURCE_PRIORITY)))
    best = F.min_by(F.struct("predicted_aqi", "source", "issued_at"), F.struct(prio, F.col("source")))
    return (df.groupBy(KEY, "date").agg(best.alias("r"))
            .select(KEY, "date", "r.predicted_aqi", "r.source", "r.issued_at"))


def published_forecast(merged: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       fail_when_empty: bool = True) -> DataFrame:
    """The first three merged dates strictly after today per station.

    With ``fail_when_empty`` the job fails when there is no record at all,
    checked with a one-row probe rather than a count.
    """
    if fail_when_empty and not merged.limit(1).collect():
        raise NoForecastError("no forecast records at all: nothing to publish")
    return next_days(merged, as_of).select(KEY, "date", "rank", "predicted_aqi", "source")


def forecast_verification(harmonised: DataFrame, daily: DataFrame) -> DataFrame:
    """Accuracy per source and lead time against the archived daily index."""
    actual = daily.select(KEY, "date", F.col("aqi_index").alias("actual")).filter(F.col("actual").isNotNull())
    df = (harmonised.filter(F.col("predicted_aqi").isNotNull())
          .join(actual, [KEY, "date"])
          .withColumn("lead_days", F.datediff("date", F.to_date("issued_at")).cast("int"))
          .withColumn("err", F.col("predicted_aqi") - F.col("actual")))
    agg = df.groupBy("source", "lead_days").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs("err")).alias("mae"),
        F.avg(F.col("err") * F.col("err")).alias("mse"), F.avg("err").alias("bias"),
        F.var_pop("actual").alias("var"))
    return agg.select("source", "lead_days", "n", "mae", F.sqrt("mse").alias("rmse"), "bias",
                      F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"))


# Spelled-out names of the reported accuracy metrics.
METRIC_NAMES = {"mae": "Mean Absolute Error", "rmse": "Root Mean Squared Error", "r2": "R² Score"}


def metrics_long(metrics: DataFrame, keys=("source", "lead_days")) -> DataFrame:
    """Melt metrics to (keys..., metric, value) rows, values rounded half to even to 3 places."""
    keys = list(keys)
    long = metrics.select(*keys, *METRIC_NAMES).unpivot(keys, list(METRIC_NAMES), "metric_code", "value")
    names = F.create_map(*[x for k, v in METRIC_NAMES.items() for x in (F.lit(k), F.lit(v))])
    return long.select(*keys, names[F.col("metric_code")].alias("metric"),
                       F.bround(F.col("value").cast("double"), 3).alias("value"))
