"""Forecast weather gap filling against a pandas computation over the same inputs."""

import numpy as np
import pandas as pd

from airspark import jobs
from airspark.columns import WEATHER


def _inputs(spark, root):
    days = jobs.forecast_weather_days(spark, root).toPandas()
    days["date"] = pd.to_datetime(days["date"])
    daily = jobs.daily_series(spark, root).toPandas()
    daily["date"] = pd.to_datetime(daily["date"])
    return days.sort_values(["station_id", "date"]).reset_index(drop=True), daily


def _lookup(daily):
    daily = daily.assign(month=daily.date.dt.month, day=daily.date.dt.day)
    clim = daily.groupby(["station_id", "month", "day"])[WEATHER].mean()
    overall = daily.groupby("station_id")[WEATHER].mean()
    return clim, overall


def _clim_or_mean(row, col, clim, overall):
    key = (row.station_id, row.date.month, row.date.day)
    if key in clim.index:
        return clim.loc[key, col]
    if row.station_id in overall.index:
        return overall.loc[row.station_id, col]
    return np.nan


def _check(got, expected):
    got["date"] = pd.to_datetime(got["date"])
    got = got.sort_values(["station_id", "date"]).reset_index(drop=True)
    assert len(got) == len(expected)
    for c in WEATHER:
        np.testing.assert_allclose(got[c].to_numpy(float), expected[c].to_numpy(float), rtol=1e-9, equal_nan=True,
                                   err_msg=c)


def test_fill_from_climatology(spark, sf001):
    days, daily = _inputs(spark, sf001)
    clim, overall = _lookup(daily)
    expected = days.copy()
    for c in WEATHER:
        expected[c] = [v if not pd.isna(v) else _clim_or_mean(r, c, clim, overall)
                       for v, r in zip(days[c], days.itertuples())]
    _check(jobs.fill_from_climatology(spark, sf001).toPandas(), expected)


def test_fill_weather_cascade(spark, sf001):
    days, daily = _inputs(spark, sf001)
    clim, overall = _lookup(daily)
    parts = []
    for _, g in days.groupby("station_id"):
        g = g.copy().reset_index(drop=True)
        for c in WEATHER:
            g[c] = g[c].ffill()
            g[c] = [v if not pd.isna(v) else _clim_or_mean(r, c, clim, overall) for v, r in zip(g[c], g.itertuples())]
            g[c] = g[c].astype(float).interpolate(method="linear", limit_direction="forward")
        parts.append(g)
    _check(jobs.fill_weather(spark, sf001).toPandas(), pd.concat(parts).reset_index(drop=True))
