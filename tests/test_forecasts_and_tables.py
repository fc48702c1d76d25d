"""Forecast merging and publishing, feature groups, splits and backfill windows on made-up rows."""

import datetime as dt
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from airspark.models.training import holdout_split
from airspark.plans import feature_store as FS
from airspark.plans.forecasts import NoForecastError, merge_forecasts, published_forecast
from airspark.sources.forecasts import harmonise_forecast
from airspark.sources.stations import backfill_windows

SCHEMA = ("station_id bigint, source string, issued_at timestamp, forecast_date string, aqi_index double, "
          "predicted_aqi int")
ISSUE = dt.datetime(2026, 12, 31, 10)


def _forecasts(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_provider_wins_unless_null_and_gaps_pull_later_days(spark):
    rows = [
        (1, "provider", ISSUE, "2027-01-02", 80.0, None),
        (1, "provider", ISSUE, "2027-01-03", None, None),      # NULL provider value: dropped
        (1, "provider", ISSUE, "2027-01-05T00:00:00", 90.0, None),
        (1, "model", ISSUE, "2027-01-02", None, 70),
        (1, "model", ISSUE, "2027-01-03", None, 71),
        (1, "model", ISSUE, "tomorrow", None, 72),              # junk date: dropped
        (1, "provider", ISSUE - dt.timedelta(days=1), "2027-01-04", 60.0, None),  # older issue: unused
        (1, "provider", ISSUE, "2027-01-02", 80.0, None),      # exact repeat
    ]
    merged = merge_forecasts(harmonise_forecast(_forecasts(spark, rows)))
    got = {r.date: (r.predicted_aqi, r.source) for r in merged.collect()}
    assert got == {dt.date(2027, 1, 2): (80.0, "provider"), dt.date(2027, 1, 3): (71.0, "model"),
                   dt.date(2027, 1, 5): (90.0, "provider")}
    pub = published_forecast(merged).orderBy("rank").collect()
    assert [(r.date.day, r.rank) for r in pub] == [(2, 1), (3, 2), (5, 3)]


def test_publishing_nothing_fails(spark):
    empty = merge_forecasts(harmonise_forecast(_forecasts(spark, [])))
    with pytest.raises(NoForecastError):
        published_forecast(empty)


def _group_rows(spark, rows):
    cols = "station_id bigint, date date, " + ", ".join(f"{c} double" for c in
                                                         ["aqi_index", "co", "no", "no2", "o3", "so2", "pm2_5", "pm10",
                                                          "nh3", "temperature", "humidity", "pressure", "wind_speed"])
    return spark.createDataFrame([r + (None,) * 12 for r in rows], cols)


def test_feature_group_upsert_read_and_view(spark):
    root = tempfile.mkdtemp(prefix="airspark-fs-")
    try:
        d1, d2, d3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)
        assert FS.read_group(spark, root, "g", 1).count() == 0
        FS.upsert_group(spark, _group_rows(spark, [(1, d1, 10.0), (1, d2, 20.0)]), root, "g", 1)
        batch = _group_rows(spark, [(1, d2, 25.0), (2, d3, 5.0)])
        once = FS.upsert_group(spark, batch, root, "g", 1).collect()
        twice = FS.upsert_group(spark, batch, root, "g", 1).collect()
        assert sorted(once) == sorted(twice)
        got = {(r.station_id, r.date): r.aqi_index for r in once}
        assert got == {(1, d1): 10.0, (1, d2): 25.0, (2, d3): 5.0}
        assert {r.version for r in once} == {1}
        empty = FS.upsert_group(spark, batch.limit(0), root, "g", 1)
        assert empty.count() == 3
        assert FS.read_group(spark, root, "g", 2).count() == 0
        view = FS.feature_view(FS.read_group(spark, root, "g", 1)).filter("station_id = 2").first()
        assert view.label == 5.0 and len(view.features) == 12
    finally:
        shutil.rmtree(root, ignore_errors=True)


def test_holdout_split_is_a_function_of_key_and_seed(spark):
    rows = [(i % 50, dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(20000)]
    df = spark.createDataFrame(rows, "station_id bigint, date date")
    a = holdout_split(df).collect()
    b = holdout_split(df.repartition(7).orderBy(F.rand(3))).collect()
    assert dict(((r.station_id, r.date), r.split) for r in a) == dict(((r.station_id, r.date), r.split) for r in b)
    share = sum(r.split == "test" for r in a) / len(a)
    assert abs(share - 0.2) < 0.02
    other = holdout_split(df, seed=7).collect()
    assert [r.split for r in other] != [r.split for r in a]
    chrono = holdout_split(df, chronological=True).filter("station_id = 0").orderBy("date").collect()
    assert chrono[-1].split == "test" and chrono[0].split == "train"


def test_backfill_windows(spark):
    stations = spark.createDataFrame([(1,), (2,)], "station_id bigint")
    w = backfill_windows(stations).filter("station_id = 1").orderBy("window_no").collect()
    assert len(w) == 73
    assert w[0].window_start == dt.datetime(2026, 1, 1) and w[0].window_end == dt.datetime(2026, 1, 6)
    assert w[-1].window_end == dt.datetime(2027, 1, 1) and w[-1].window_start == dt.datetime(2026, 12, 27)
    assert all(a.window_end == b.window_start for a, b in zip(w, w[1:]))
    with pytest.raises(ValueError):
        backfill_windows(stations, lookback_days=0)
