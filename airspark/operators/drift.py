"""How far the values that clients send lie from those a model was trained on."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.columns import MEASURES
from airspark.session import run_dir


def distribution_drift(training: DataFrame, requests: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """One row per measure: counts, shares of request values outside the training range, and the largest distance.

    ``distance`` is the largest difference between the two shares of values up to and including v, over every distinct
    value v.  Equal values are counted first, then the counts are sorted over the cluster and summed within
    partitions, so no task holds all values of a measure.  NULL values are left out; an empty side gives NULLs.
    """
    def values(df: DataFrame, side: int) -> DataFrame:
        long = df.select(*[F.col(m).cast("double").alias(m) for m in measures]).unpivot([], list(measures), "feature", "value")
        return long.filter(F.col("value").isNotNull()).select("feature", "value", F.lit(side).alias("a"), F.lit(1 - side).alias("b"))

    spark = training.sparkSession
    counts = values(training, 1).unionByName(values(requests, 0)).groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    path = f"{run_dir(spark, 'drift')}/counts"
    counts.repartitionByRange("feature", "value").withColumn("pid", F.spark_partition_id()).write.parquet(path)
    counts = spark.read.parquet(path)

    # a row for each measure and partition
    parts = counts.groupBy("feature", "pid").agg(F.sum("a").alias("pa"), F.sum("b").alias("pb"), F.min(F.when(F.col("a") > 0, F.col("value"))).alias("low"),
                                                 F.max(F.when(F.col("a") > 0, F.col("value"))).alias("high"))
    earlier = Window.partitionBy("feature").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy("feature")
    parts = parts.select("feature", "pid", F.coalesce(F.sum("pa").over(earlier), F.lit(0)).alias("before_a"),
                         F.coalesce(F.sum("pb").over(earlier), F.lit(0)).alias("before_b"), F.sum("pa").over(every).alias("n_training"),
                         F.sum("pb").over(every).alias("n_requests"), F.min("low").over(every).alias("low"), F.max("high").over(every).alias("high"))
    upto = Window.partitionBy("feature", "pid").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    rows = counts.withColumns({"upto_a": F.sum("a").over(upto), "upto_b": F.sum("b").over(upto)}).join(parts, ["feature", "pid"])
    n_a, n_b = F.col("n_training"), F.col("n_requests")
    gap = F.abs(F.try_divide(F.col("before_a") + F.col("upto_a"), n_a) - F.try_divide(F.col("before_b") + F.col("upto_b"), n_b))
    found = rows.groupBy("feature").agg(
        F.first("n_training").alias("n_training"), F.first("n_requests").alias("n_requests"),
        F.sum(F.when(F.col("value") < F.col("low"), F.col("b")).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("value") > F.col("high"), F.col("b")).otherwise(0)).alias("above"), F.max(gap).alias("distance"))
    known = F.when((F.col("n_training") > 0) & (F.col("n_requests") > 0), F.lit(1.0))
    names = spark.createDataFrame([(m,) for m in measures], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("n_training", F.lit(0)).alias("n_training"), F.coalesce("n_requests", F.lit(0)).alias("n_requests"),
        F.try_divide(known * F.col("below"), F.col("n_requests")).alias("share_below"),
        F.try_divide(known * F.col("above"), F.col("n_requests")).alias("share_above"), (known * F.col("distance")).alias("distance"))
