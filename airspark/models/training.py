"""Training of pooled per-network models and their hold-out metrics.

Models are trained on all stations together.  Inputs are repartitioned by
key hash into a fixed number of partitions and sorted within them, so that
row placement (and with it tree sampling) is the same on every rerun.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airspark.columns import HORIZON_LABELS, KEY, TARGETS
from airspark.models import boosting
from airspark.models.boosting import BoostedTrees, BoostSettings
from airspark.models.forest import Forest


def holdout_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, chronological: bool = False,
                  keys: Sequence[str] = (KEY, "date")) -> DataFrame:
    """Add ``split`` ("train"/"test").

    The shuffled split is a hash of (keys, seed) mapped to [0, 1): the same
    for any row order, partitioning or cluster.  ``chronological`` instead puts
    each station's last ``test_fraction`` of rows in test.
    """
    if chronological:
        rn = F.row_number().over(Window.partitionBy(KEY).orderBy("date"))
        n = F.count(F.lit(1)).over(Window.partitionBy(KEY))
        is_test = rn > F.ceil(n * F.lit(1.0 - test_fraction))
    else:
        u = F.pmod(F.xxhash64(*[F.col(k) for k in keys], F.lit(int(seed))), F.lit(1 << 30)) / F.lit(float(1 << 30))
        is_test = u < F.lit(float(test_fraction))
    return df.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train")))


ROWS_PER_PARTITION = 200_000


def stable_layout(df: DataFrame, partitions: int | None = None, keys: Sequence[str] = (KEY, "date"),
                  rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Deterministic placement and order of rows, for repeatable seeded training.

    The partition count follows the data (about ``rows_per_partition`` rows
    each) unless given, so the same data always gets the same layout and a
    large training set is still spread over the cluster.
    """
    if partitions is None:
        partitions = max(1, -(-df.count() // rows_per_partition))
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


# Compact horizon models: 500 trees, rate 0.05, depth 6, 0.8 row and feature sampling.
COMPACT_BOOST = BoostSettings(trees=500, learning_rate=0.05, depth=6, row_sampling=0.8, feature_sampling=0.8)
# Last-year horizon models: 700 trees, rate 0.03, depth 7, 0.9 sampling, penalties on leaf values.
LAST_YEAR_BOOST = BoostSettings(trees=700, learning_rate=0.03, depth=7, row_sampling=0.9, feature_sampling=0.9,
                                l1=0.6, l2=1.2)
# Library defaults of the feature-store trainer: 100 trees, rate 0.3, depth 6.
DEFAULT_BOOST = BoostSettings()
# Same-day forest: 100 trees of up to 30 levels.
SAME_DAY_FOREST = {"trees": 100, "depth": 30, "seed": 42}


def model_inputs(model: PipelineModel | BoostedTrees | Forest) -> list[str]:
    """The feature names a fitted model takes, in order."""
    if isinstance(model, BoostedTrees | Forest):
        return model.inputs
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            return list(stage.getInputCols())
    return []


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction",
                       group: Sequence[str] = ()) -> DataFrame:
    """n, MAE, RMSE and R² = 1 - MSE / population variance of the labels, in one aggregate."""
    err = F.col(prediction) - F.col(label)
    agg = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.var_pop(label).alias("var"))
    return agg.select(*group, "n", "mae", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("var") > 0, F.lit(1.0) - F.col("mse") / F.col("var")).alias("r2"))


def train_horizon_models(training: DataFrame, features: Sequence[str], settings: BoostSettings,
                         model_dir: str | None = None, targets: dict[str, int] = TARGETS,
                         test_fraction: float = 0.2, seed: int = 42) -> tuple[DataFrame, dict[str, BoostedTrees]]:
    """One boosted model per lead target on the train rows; metrics on the test rows.

    Returns (metrics DataFrame with horizon, n_train, n_test, mae, rmse, r2;
    fitted models by horizon label).  Models grow under ``model_dir``; one that
    an earlier run has begun there is continued.
    """
    spark = training.sparkSession
    data = stable_layout(holdout_split(training, test_fraction, seed)).persist()
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    n_train = train.count()

    def fit_one(target: str):
        label = HORIZON_LABELS.get(target, target)
        model = boosting.fit(train, features, target, settings, f"{model_dir}/{label}" if model_dir else None)
        m = regression_metrics(model.transform(test), target).first()
        return label, model, (label, n_train, m["n"], m["mae"], m["rmse"], m["r2"])

    # one task grows one model, so threads let the models grow side by side
    with ThreadPoolExecutor(max_workers=max(1, len(targets))) as pool:
        results = list(pool.map(fit_one, list(targets)))
    rows = [r for _, _, r in results]
    models = {label: model for label, model, _ in results}
    data.unpersist()
    schema = "horizon string, n_train long, n_test long, mae double, rmse double, r2 double"
    return spark.createDataFrame(rows, schema), models


def load_model(path: str) -> PipelineModel | None:
    """The saved model, or None if nothing is saved there; a damaged one raises."""
    spark = SparkSession.active()
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place):
        return None
    return PipelineModel.load(path)
