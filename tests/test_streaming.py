"""Streams fed file by file (several micro-batches, out of order) equal their batch twins,
and a restart from the checkpoint neither loses nor repeats output."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from airspark import jobs
from airspark.columns import FEATURE_TABLE, KEY, POLLUTANTS
from airspark.operators.readings import exact_mean, snapshot_hourly_readings
from airspark.plans.features import enhanced_features
from airspark.sources.archive import load_daily
from airspark.sources.live import live_index_latest
from airspark.sources.tables import SCHEMAS, read_table
from airspark.streaming import jobs as S
from tests.compare import assert_same


@pytest.fixture()
def scratch():
    path = tempfile.mkdtemp(prefix="airspark-stream-")
    yield path
    shutil.rmtree(path, ignore_errors=True)


def _land_in_pieces(spark, df, folder, pieces=4, order_col=None):
    """Write ``df`` as ``pieces`` files in reverse order of ``order_col`` to mimic late arrivals."""
    os.makedirs(folder, exist_ok=True)
    parts = df.randomSplit([1.0] * pieces, seed=7)
    for i, part in enumerate(reversed(parts)):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_tmp{i}")
        for f in os.listdir(f"{folder}/_tmp{i}"):
            if f.endswith(".parquet"):
                shutil.move(f"{folder}/_tmp{i}/{f}", f"{folder}/part-{i:03d}.parquet")
        shutil.rmtree(f"{folder}/_tmp{i}")


def _stream(spark, folder, name):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def test_snapshot_ingest_keeps_every_row_across_restart(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "snapshot_log")
    src = f"{scratch}/in"
    _land_in_pieces(spark, log, src)
    S.run(S.snapshot_ingest(_stream(spark, src, "snapshot_log"), f"{scratch}/out", f"{scratch}/ckpt"))
    # restart: no new input, nothing repeated
    S.run(S.snapshot_ingest(_stream(spark, src, "snapshot_log"), f"{scratch}/out", f"{scratch}/ckpt"))
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == log.count()
    assert out.exceptAll(log.select(*out.columns)).count() == 0


def test_stream_daily_index_equals_batch(spark, sf0001, scratch):
    log = read_table(spark, sf0001, "snapshot_log")
    src = f"{scratch}/in"
    _land_in_pieces(spark, log, src)
    S.run(S.daily_index(_stream(spark, src, "snapshot_log"), f"{scratch}/t", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/t/daily")
    hourly = snapshot_hourly_readings(log).withColumn("date", F.to_date("observed_at"))
    from airspark.functions.aqi import overall_index
    expected = (hourly.groupBy(KEY, "date").agg(F.avg(F.col("aqi_index").cast("double")).alias("provider_index"),
                                                  F.count(F.lit(1)).alias("n_hours"),
                                                  *[exact_mean(p).alias(p) for p in POLLUTANTS])
                .withColumn("aqi_index", overall_index()))
    assert_same(got.select(*expected.columns), expected.toPandas(), [KEY, "date"], rel=1e-9)


def test_stream_feature_refresh_equals_batch(spark, sf0001, scratch):
    archive = read_table(spark, sf0001, "daily_archive")
    src = f"{scratch}/in"
    _land_in_pieces(spark, archive, src, pieces=3)
    S.run(S.feature_refresh(_stream(spark, src, "daily_archive"), f"{scratch}/t", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/t/features").select(KEY, *FEATURE_TABLE)
    expected = enhanced_features(load_daily(archive))
    assert_same(got, expected.toPandas(), [KEY, "date"], rel=1e-9)


def test_stream_live_index_equals_batch(spark, sf0001, scratch):
    feed = read_table(spark, sf0001, "live_feed")
    src = f"{scratch}/in"
    _land_in_pieces(spark, feed, src)
    S.run(S.live_index(_stream(spark, src, "live_feed"), f"{scratch}/t", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/t/latest").select(KEY, "fetched_at", "aqi", "status")
    assert_same(got, live_index_latest(feed).toPandas(), [KEY])


def test_incremental_refresh_equals_full_build(spark, sf001):
    full = jobs.daily_index_from_payloads(spark, sf001)
    inc = jobs.incremental_daily_refresh(spark, sf001)
    assert_same(inc.select(*full.columns), full.toPandas(), [KEY, "date"], rel=1e-9)
