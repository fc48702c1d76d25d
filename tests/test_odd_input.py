"""Inputs that are easily misread: made-up bodies, dates and values."""

import pytest
from pyspark.sql import functions as F

from airspark import jobs
from airspark.functions.parsing import date_from_text
from airspark.models.training import load_model
from airspark.operators.readings import exact_mean
from airspark.plans.incremental import refresh
from airspark.sources.tables import MissingColumnError, read_table, stream_table
from airspark.streaming import jobs as streams


def test_dates_with_white_space(spark):
    rows = spark.createDataFrame([("2026-01-05\t",), ("\n2026-01-05",), ("2026-02-30",)], "t string")
    assert [r[0] is not None for r in rows.select(date_from_text(F.col("t"))).collect()] == [True, True, False]


def test_huge_value_is_left_out(spark):
    rows = spark.createDataFrame([(1e21,), (2.0,), (4.0,)], "x double")
    assert rows.select(exact_mean("x")).first()[0] == 3.0


def test_archive_without_dates(spark, tmp_path):
    spark.range(3).selectExpr("id station_id", "1.0 aqi_index").write.parquet(str(tmp_path / "daily_archive.parquet"))
    with pytest.raises(MissingColumnError):
        jobs.load_daily(spark, str(tmp_path))


def test_unknown_feature_group_is_empty(spark, sf0001):
    assert jobs.feature_group_read(spark, sf0001, "no_such_group").isEmpty()
    assert jobs.feature_group_read(spark, sf0001, version=2).isEmpty()


def test_refresh_with_weather_only(spark, sf0001, tmp_path):
    pollution, weather = (read_table(spark, sf0001, f"{x}_payloads") for x in ("pollution", "weather"))
    assert refresh(pollution.where("false"), weather, str(tmp_path))["dates"] > 0


def test_first_batch_without_usable_dates(spark, sf0001, tmp_path):
    rows = read_table(spark, sf0001, "daily_archive").limit(5)
    rows.withColumn("date", F.lit("no date")).write.parquet(str(tmp_path / "daily_archive.parquet"))
    streams.run(streams.feature_refresh(stream_table(spark, str(tmp_path), "daily_archive"), str(tmp_path / "out"), str(tmp_path / "progress")))
    assert not (tmp_path / "out").exists()


def test_absent_and_damaged_models(spark, tmp_path):
    assert load_model(str(tmp_path / "none")) is None
    (tmp_path / "damaged").mkdir()
    with pytest.raises(Exception):
        load_model(str(tmp_path / "damaged"))
