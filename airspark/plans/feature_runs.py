"""Feature-store training: register features, train on the view, record the run."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.columns import FEATURE_TABLE, KEY
from airspark.functions.calendar import calendar_parts
from airspark.models import boosting, store
from airspark.models.training import DEFAULT_BOOST, holdout_split, regression_metrics
from airspark.plans import feature_store as FS

RUNS_SCHEMA = "model_name string, version int, n_features int, mae double"


def train_from_feature_store(spark: SparkSession, features: DataFrame, registry: str,
                             model_name: str = "aqi_same_day", group: str = "aqi_features",
                             group_version: int = 1) -> DataFrame:
    """Same-day boosted model (library defaults) from a keyed feature group.

    The 28-column table plus year, day and dayofweek is upserted into the
    group, read back through a labelled view, split 80/20 at random and fed
    to the trainer.  The run is appended to ``<registry>/model_runs`` with
    the next version for the name; the returned row describes this run.
    """
    parts = calendar_parts(F.col("date"))
    table = features.withColumns({k: parts[k].cast("double") for k in ("year", "day", "dayofweek")})
    names = [c for c in FEATURE_TABLE if c not in ("date", "aqi_index")] + ["year", "day", "dayofweek"]
    schema = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("date", T.DateType()),
                           T.StructField("aqi_index", T.DoubleType())]
                          + [T.StructField(c, T.DoubleType()) for c in names]
                          + [T.StructField("version", T.IntegerType())])
    table = table.select(KEY, "date", "aqi_index", *[F.col(c).cast("double") for c in names])
    stored = FS.upsert_group(spark, table, f"{registry}/feature_groups", group, group_version, schema=schema)
    view = stored.select(KEY, "date", F.col("aqi_index").alias("label"), *names)
    view.createOrReplaceTempView(f"{group}_v{group_version}_view")
    # a fresh seed per run, but a hash split: a recomputed partition after a lost
    # executor assigns every row to the same side again
    seed = random.SystemRandom().randrange(1, 2 ** 31)
    split = holdout_split(view, 0.2, seed)
    train, test = split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")
    runs_path = f"{registry}/model_runs"
    previous = 0
    if store.exists(spark, f"{runs_path}/_SUCCESS") or store.exists(spark, runs_path):
        prev = spark.read.parquet(runs_path).filter(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        previous = prev or 0
    version = previous + 1
    place = f"{registry}/models/{model_name}/v{version}-{seed}"  # a run that was stopped leaves no parts for this one
    model = boosting.fit(train.filter(F.col("label").isNotNull()), names, "label", DEFAULT_BOOST, place)
    mae = regression_metrics(model.transform(test.filter(F.col("label").isNotNull())), "label").first()["mae"]
    run = spark.createDataFrame([(model_name, version, len(names), mae)], RUNS_SCHEMA)
    run.write.mode("append").parquet(runs_path)
    return run
