"""Approximate fleet quantiles within their error bound; refresh and ingest options."""

import math
import shutil
import tempfile

import numpy as np

from airspark import jobs
from airspark.columns import KEY
from airspark.plans import incremental as INC
from airspark.sources.tables import read_table, stream_table
from airspark.streaming import jobs as S


def test_fleet_quantiles_within_rank_error(spark, sf001):
    got = jobs.fleet_index_quantiles_approx(spark, sf001).toPandas().set_index("date")
    d = jobs.daily_series(spark, sf001).toPandas()
    d = d[d.aqi_index.notna()]
    for date, g in d.groupby("date"):
        values = np.sort(g.aqi_index.to_numpy(float))
        n = len(values)
        row = got.loc[date]
        assert row.n_stations == n and row["min"] == values[0] and row["max"] == values[-1]
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - exact) for r in ranks) <= slack, (date, col)
    assert len(got) == d.date.nunique()


def test_incremental_refresh_twice_changes_nothing(spark, sf0001):
    state = tempfile.mkdtemp(prefix="airspark-inc-")
    try:
        pol = read_table(spark, sf0001, "pollution_payloads")
        wea = read_table(spark, sf0001, "weather_payloads")
        first = INC.refresh(pol, wea, state)
        before = sorted(INC.read_daily(spark, state).collect())
        again = INC.refresh(pol, wea, state)
        assert again["payloads"] == 0 and first["payloads"] > 0
        assert sorted(INC.read_daily(spark, state).collect()) == before
    finally:
        shutil.rmtree(state, ignore_errors=True)


def test_ingest_drop_repeats_keeps_first_poll(spark, sf0001):
    scratch = tempfile.mkdtemp(prefix="airspark-ingest-")
    try:
        log = read_table(spark, sf0001, "snapshot_log")
        stream = stream_table(spark, sf0001, "snapshot_log")
        S.run(S.snapshot_ingest(stream, f"{scratch}/out", f"{scratch}/ckpt", drop_repeats=True))
        out = spark.read.parquet(f"{scratch}/out")
        distinct_readings = log.select(KEY, "observed_at").distinct().count()
        assert out.count() == distinct_readings
        assert out.groupBy(KEY, "observed_at").count().filter("count > 1").count() == 0
    finally:
        shutil.rmtree(scratch, ignore_errors=True)
