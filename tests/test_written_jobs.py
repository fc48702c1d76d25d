"""Jobs that write tables: outputs present and equal to the pure plans; early failure on bad input."""

import os
import shutil
import tempfile

import pytest

from airspark import jobs
from airspark.columns import KEY
from airspark.plans.daily_index import daily_index_from_payloads, run_daily_index_job
from airspark.plans.jobs import build_feature_table
from airspark.sources.archive import MissingColumnError
from airspark.sources.tables import read_table
from tests.compare import assert_same


def test_daily_index_job_writes_all_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="airspark-daily-")
    try:
        pol = read_table(spark, sf0001, "pollution_payloads")
        wea = read_table(spark, sf0001, "weather_payloads")
        paths = run_daily_index_job(pol, wea, out)
        for key in ("pollution_rejects", "weather_rejects", "hourly", "daily"):
            assert os.path.exists(os.path.join(paths[key], "_SUCCESS")), key
        written = spark.read.parquet(paths["daily"])
        expected = daily_index_from_payloads(pol, wea)
        assert_same(written.select(*expected.columns), expected.toPandas(), [KEY, "date"])
        assert spark.read.parquet(paths["hourly"]).count() == jobs.merge_weather(spark, sf0001).count()
    finally:
        shutil.rmtree(out, ignore_errors=True)


def test_feature_table_build_fails_without_date_and_writes_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="airspark-features-")
    try:
        archive = read_table(spark, sf0001, "daily_archive").drop("date")
        with pytest.raises(MissingColumnError):
            build_feature_table(archive, f"{out}/run")
        assert not os.path.exists(f"{out}/run")
        paths = build_feature_table(read_table(spark, sf0001, "daily_archive"), f"{out}/ok")
        assert spark.read.parquet(paths["summary"]).count() == jobs.summary_stats(spark, sf0001).count()
        assert spark.read.parquet(paths["correlations"]).count() > 0
        assert spark.read.parquet(paths["features"]).count() == jobs.load_daily(spark, sf0001).count()
    finally:
        shutil.rmtree(out, ignore_errors=True)
