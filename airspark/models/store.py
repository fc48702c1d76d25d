"""Where fitted models and their metrics live, and train-once-per-input logic.

Models of one input folder are kept under
``<shared>/airspark/models/<fingerprint>/<family>/<horizon>``, the
fingerprint being a hash of the input path and its modification time, so a
changed input never reuses stale models.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from airspark import session as sess
from airspark.models import boosting
from airspark.models.training import load_model
from airspark.session import exists


def _mtime(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getFileStatus(p).getModificationTime()) if fs.exists(p) else 0


def digest(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def model_root(spark: SparkSession, input_path: str) -> str:
    return f"{sess.shared_dir(spark)}/airspark/models/{digest(f'{input_path}|{_mtime(spark, input_path)}')}"


def family_dir(spark: SparkSession, input_path: str, family: str) -> str:
    return f"{model_root(spark, input_path)}/{family}"


# Loaded models per (Spark application, path), for the jobs of one session share them.
_LOADED: dict[tuple[str, str], object] = {}


def load_cached(spark: SparkSession, path: str, load=lambda spark, path: load_model(path)):
    key = (spark.sparkContext.applicationId, path)
    if key not in _LOADED:
        model = load(spark, path)
        if model is None:
            return None
        _LOADED[key] = model
    return _LOADED[key]


def load_family(spark: SparkSession, directory: str, labels) -> dict:
    """The boosted models of a family by label; None for those that aren't complete."""
    return {label: load_cached(spark, f"{directory}/{label}", boosting.load) for label in labels}


def cached_metrics(spark: SparkSession, directory: str) -> DataFrame | None:
    path = f"{directory}/_metrics"
    return spark.read.parquet(path) if exists(spark, f"{path}/_SUCCESS") else None


def save_metrics(metrics: DataFrame, directory: str) -> DataFrame:
    path = f"{directory}/_metrics"
    metrics.coalesce(1).write.mode("overwrite").parquet(path)
    return metrics.sparkSession.read.parquet(path)
