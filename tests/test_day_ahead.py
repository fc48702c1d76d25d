"""Day-ahead forecasts on a made-up series."""

import datetime as dt
import math
import threading

from airspark.columns import MEASURES
from airspark.models import boosting
from airspark.models.boosting import BoostSettings
from airspark.models.day_ahead import backtest, day_ahead_forecast

SMALL = BoostSettings(trees=30, learning_rate=0.2, depth=3)
SCHEMA = "station_id long, date date, aqi_index double, " + ", ".join(f"`{m}` double" for m in MEASURES)


def _series(changed_from=None):
    rows = []
    for station in (1, 2):
        for k in range(300):
            date = dt.date(2026, 3, 1) + dt.timedelta(days=k)
            if k % 37 == 5:
                continue  # a missing date
            index = 100 + 60 * math.sin(k / 9 + station) if k % 41 else None
            if changed_from and date > changed_from:
                index = 7.0
            rows.append((station, date, index, *[float((k * j) % 13) for j in range(1, 13)]))
    return rows


def test_forecasts_use_nothing_later(spark, tmp_path):
    cut, test_from = dt.date(2026, 12, 10), dt.date(2026, 12, 1)
    runs = []
    for name, changed in (("a", None), ("b", cut)):
        df = spark.createDataFrame(_series(changed), SCHEMA)
        runs.append({(r["station_id"], r["date"], r["horizon"]): r for r in day_ahead_forecast(df, str(tmp_path / name), test_from=test_from, settings=SMALL).collect()})
    first, second = runs
    known = {(s, d): v for s, d, v, *_ in _series()}
    assert {k[:2] for k in first} == {k for k in known if k[1] >= test_from} and len(first) == 3 * len({k[:2] for k in first})
    for (station, date, h), r in first.items():
        assert r["forecast_date"] == date + dt.timedelta(days=h) and r["actual"] == known.get((station, r["forecast_date"]))
        earlier = [v for (s, d), v in sorted(known.items()) if s == station and d <= date and v is not None]
        assert r["persistence"] == earlier[-1]
        if date <= cut:
            assert r["predicted_aqi"] == second[station, date, h]["predicted_aqi"]
    errors = {(r["horizon"], r["forecaster"]): r for r in backtest(spark.createDataFrame(list(first.values()))).collect()}
    assert len(errors) == 6 and all(errors[h, "model"]["r2"] > 0 for h in (1, 2, 3))


def test_no_known_outcome(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.date(2026, 12, 5), 50.0, *[1.0] * 12)], SCHEMA)
    assert {r["predicted_aqi"] for r in day_ahead_forecast(df, str(tmp_path / "m"), settings=SMALL).collect()} == {None}


def test_horizons_are_learned_side_by_side(spark, tmp_path, monkeypatch):
    together, fit = threading.Barrier(3, timeout=60), boosting.fit

    def wait_and_fit(*args):
        together.wait()  # passes once all three are here
        return fit(*args)

    monkeypatch.setattr(boosting, "fit", wait_and_fit)
    df = spark.createDataFrame(_series(), SCHEMA)
    assert day_ahead_forecast(df, str(tmp_path / "m"), settings=BoostSettings(trees=2, depth=2)).filter("predicted_aqi is null").count() == 0
