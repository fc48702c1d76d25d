"""The provider's three-day forecast: days, means and index."""

import datetime as dt

import pandas as pd

from airspark import jobs
from airspark.columns import POLLUTANTS, WEATHER
from airspark.functions.aqi import overall_index
from airspark.plans.daily_index import hourly_readings
from airspark.sources.tables import read_table

def test_provider_forecast_next3(spark, sf001):
    hourly, _ = hourly_readings(read_table(spark, sf001, "pollution_payloads"), ["forecast"])
    h = hourly.toPandas()
    means = h.groupby(["station_id", "date"]).agg(
        n_hours=("ts", "size"), **{p: (p, "mean") for p in POLLUTANTS}).reset_index()
    weather = jobs.fill_weather(spark, sf001).toPandas()
    days = means.merge(weather, on=["station_id", "date"], how="outer")
    days["n_hours"] = days["n_hours"].fillna(0).astype(int)
    days = days[days["date"] > dt.date(2027, 1, 1)].sort_values(["station_id", "date"])
    expected = days.groupby("station_id").head(3).reset_index(drop=True)

    got = jobs.provider_forecast_next3(spark, sf001).toPandas().sort_values(["station_id", "date"])
    got = got.reset_index(drop=True)
    assert len(got) == len(expected) and (got["date"].values == expected["date"].values).all()
    assert (got["n_hours"].values == expected["n_hours"].values).all()
    for c in POLLUTANTS + WEATHER:
        pd.testing.assert_series_equal(got[c].astype(float), expected[c].astype(float), check_names=False,
                                       rtol=1e-9, atol=1e-12)
    measured = got[["pm2_5", "pm10", "o3", "no2", "so2"]].notna().any(axis=1)
    assert (got["aqi_index"].notna() == measured).all()


def test_index_of_made_up_means(spark):
    # 6 of 12.0 is half of the band 0-50; a pm10 of 104.5 lies halfway between 51 and 100
    rows = spark.createDataFrame([(6.0, None), (6.0, 104.5), (None, None)], "pm2_5 double, pm10 double")
    rows = rows.selectExpr("*", "cast(null as double) o3", "cast(null as double) no2", "cast(null as double) so2")
    got = [r[0] for r in rows.select(overall_index()).collect()]
    assert got[0] == 25.0 and got[1] == 75.5 and got[2] is None
