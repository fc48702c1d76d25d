"""Windows and fills on the documented example series, and stations kept apart."""

import datetime as dt

from airspark.operators import series as S
from airspark.plans import features as FE

SERIES = [None, 10.0, None, None, 40.0, 50.0, None]


def _frame(spark, values, station=1):
    rows = [(station, dt.date(2024, 1, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "station_id bigint, date date, aqi_index double")


def _col(df, name):
    return [r[name] for r in df.orderBy("station_id", "date").collect()]


def test_fills(spark):
    df = _frame(spark, SERIES)
    assert _col(S.forward_fill(df, ["aqi_index"]), "aqi_index") == [None, 10, 10, 10, 40, 50, 50]
    assert _col(S.backward_fill(df, ["aqi_index"]), "aqi_index") == [10, 10, 40, 40, 40, 50, None]
    assert _col(S.fill_both_ways(df, ["aqi_index"]), "aqi_index") == [10, 10, 10, 10, 40, 50, 50]
    assert _col(S.fill_both_ways(df, ["aqi_index"], "backward_first"), "aqi_index") == [10, 10, 40, 40, 40, 50, 50]
    assert _col(S.interpolate(df, ["aqi_index"]), "aqi_index") == [None, 10, 20, 30, 40, 50, 50]


def test_rolling(spark):
    df = _frame(spark, SERIES)
    partial = df.withColumn("m", S.rolling_mean("aqi_index", 3))
    assert _col(partial, "m") == [None, 10, 10, 10, 40, 45, 45]
    strict = df.withColumn("m", S.rolling_mean_strict("aqi_index", 2))
    assert _col(strict, "m") == [None, None, None, None, None, 45, None]


def test_stations_never_mix(spark):
    a = _frame(spark, [1.0, None, 3.0], station=1)
    b = _frame(spark, [None, 20.0, None], station=2)
    df = a.unionByName(b)
    ff = S.forward_fill(df, ["aqi_index"]).orderBy("station_id", "date").collect()
    assert [r.aqi_index for r in ff] == [1, 1, 3, None, 20, 20]
    lags = FE.lag_features(df).orderBy("station_id", "date").collect()
    assert [r.aqi_lag_1 for r in lags] == [None, 1, None, None, None, 20]


def test_lead_targets_need_73_rows(spark):
    assert FE.lead_targets(_frame(spark, [float(i) for i in range(72)])).count() == 0
    one = FE.lead_targets(_frame(spark, [float(i) for i in range(73)])).collect()
    assert len(one) == 1 and one[0].aqi_72h == 72.0


def test_tail_features_skip_short_series(spark):
    assert S.tail_features(_frame(spark, [1.0] * 6)).count() == 0
    row = S.tail_features(_frame(spark, [float(i) for i in range(10)])).first()
    assert (row.aqi_lag_1, row.aqi_lag_2, row.aqi_lag_7) == (9.0, 8.0, 3.0)
    assert row.aqi_3day_avg == 8.0 and row.aqi_30day_avg == 4.5


def test_head_tail_short_station_in_both(spark):
    df = S.head_tail(_frame(spark, [1.0, 2.0, 3.0]), 5)
    assert df.filter("side = 'head'").count() == 3 and df.filter("side = 'tail'").count() == 3
