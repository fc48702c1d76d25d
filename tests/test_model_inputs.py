"""Model-named features and horizon expansion against pandas."""

import numpy as np
import pandas as pd

from airspark import jobs
from airspark.columns import FEATURE_TABLE
from airspark.plans.features import DEFAULT_MODEL_NAMES


def test_features_for_model(spark, sf001):
    d = jobs.daily_series(spark, sf001).toPandas()
    d["date"] = pd.to_datetime(d["date"])
    parts = []
    for _, g in d.sort_values(["station_id", "date"]).groupby("station_id"):
        g = g.copy()
        out = pd.DataFrame({"station_id": g.station_id, "date": g.date})
        out["aqi_index_lag_1"] = g.aqi_index.shift(1)
        out["aqi_index_lag_14"] = g.aqi_index.shift(14)
        out["aqi_index_rolling_std_7"] = g.aqi_index.rolling(7, min_periods=1).std().fillna(0.0)
        out["aqi_index_rolling_max_30"] = g.aqi_index.rolling(30, min_periods=1).max()
        out["wind_cleaning_effect"] = g.wind_speed * (100 - g.humidity)
        out["temp_pressure_interaction"] = g.temperature * g.pressure
        out["day_of_year"] = g.date.dt.dayofyear.astype(float)
        out["year"] = g.date.dt.year.astype(float)
        out["pm25_pm10_ratio"] = g.pm2_5 / (g.pm10 + 0.000001)
        out["unknown_feature"] = 0.0
        names = DEFAULT_MODEL_NAMES
        out[names] = out[names].fillna(out[names].mean())
        parts.append(out)
    expected = pd.concat(parts).reset_index(drop=True)
    got = jobs.features_for_model(spark, sf001).toPandas()
    assert list(got.columns) == ["station_id", "date"] + DEFAULT_MODEL_NAMES
    got["date"] = pd.to_datetime(got["date"])
    got = got.sort_values(["station_id", "date"]).reset_index(drop=True)
    for c in DEFAULT_MODEL_NAMES:
        np.testing.assert_allclose(got[c].to_numpy(float), expected[c].to_numpy(float), rtol=1e-9, atol=1e-9,
                                   equal_nan=True, err_msg=c)


def test_expand_horizons(spark, sf001):
    feats = jobs.enhanced_features(spark, sf001).toPandas()
    got = jobs.expand_horizons(spark, sf001).toPandas()
    latest = feats.sort_values("date").groupby("station_id").tail(1).set_index("station_id")
    assert len(got) == 3 * len(latest)
    for r in got.itertuples():
        base = latest.loc[r.station_id]
        date = pd.Timestamp(base.date) + pd.Timedelta(days=r.horizon)
        assert pd.Timestamp(r.date) == date
        assert r.day_of_week == date.weekday() and r.month == date.month
        assert r.season == (date.month % 12 + 3) // 3 and r.is_weekend == int(date.weekday() >= 5)
        for c in ("aqi_index", "pm2_5", "aqi_lag_7", "aqi_30day_avg", "co_no2_ratio"):
            assert r._asdict()[c] == base[c]
    assert set(FEATURE_TABLE) <= set(got.columns)
