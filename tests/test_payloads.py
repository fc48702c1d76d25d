"""Payload parsing on made-up bodies: odd records, errors, repeats and late refetches."""

import datetime as dt
import json
from airspark.plans.daily_index import daily_index_from_payloads, hourly_readings
from airspark.sources import payloads as P
from airspark.sources.live import live_index_latest

POL = ("batch_id bigint, station_id bigint, kind string, requested_from timestamp, requested_to timestamp, "
       "fetched_at timestamp, http_status int, body string")
WEA = "batch_id bigint, station_id bigint, kind string, fetched_at timestamp, http_status int, body string"
T0 = dt.datetime(2026, 10, 3)
EPOCH = int(dt.datetime(2026, 10, 3, tzinfo=dt.timezone.utc).timestamp())


def rec(hour, pm25=None, comps=None, aqi=1, with_dt=True):
    c = {"co": 200.0, "no": 1.0, "no2": 10.0, "o3": 20.0, "so2": 2.0, "pm2_5": pm25, "pm10": 30.0, "nh3": 1.0}
    c.update(comps or {})
    r = {"main": {"aqi": aqi}, "components": c}
    if with_dt:
        r["dt"] = EPOCH + 3600 * hour
    return r


def body(records):
    return json.dumps({"coord": {"lon": 1.0, "lat": 2.0}, "list": records})


def pollution_rows():
    fetched = T0 + dt.timedelta(days=5)
    later = T0 + dt.timedelta(days=9)
    return [
        (1, 7, "history", None, None, fetched, 200, body([rec(0, 10.0), rec(1, 20.0), rec(1, 22.0),
                                                          rec(2, 5.0, with_dt=False),
                                                          rec(3, 8.0, {"pm1": 3.0, "co": None, "so2": -1})])),
        (1, 7, "history", None, None, fetched, 200, body([rec(0, 10.0), rec(1, 20.0), rec(1, 22.0),
                                                          rec(2, 5.0, with_dt=False),
                                                          rec(3, 8.0, {"pm1": 3.0, "co": None, "so2": -1})])),
        (2, 7, "history", None, None, later, 200, body([rec(0, 12.0, aqi=2)])),
        (3, 7, "history", None, None, later, 429, json.dumps({"cod": 429, "message": "slow down"})),
        (4, 7, "history", None, None, later, 200, '{"list": [{"dt": 17'),
        (5, 7, "history", None, None, later, 504, None),
        (6, 7, "current", None, None, later, 200, json.dumps({"list": "unavailable"})),
    ]


def test_flatten_and_rejects(spark):
    df = spark.createDataFrame(pollution_rows(), POL)
    rows, rejects = P.flatten_pollution(df)
    got = rows.filter("batch_id = 1").orderBy("position").collect()
    assert [r.position for r in got] == [0, 1, 2, 4]
    odd = got[-1]
    assert odd.co is None and odd.so2 == -1.0 and odd.pm2_5 == 8.0
    reasons = {r.batch_id: r.reason for r in rejects.collect()}
    assert set(reasons) == {3, 4, 5, 6}


def test_last_arrival_wins_whole(spark):
    df = spark.createDataFrame(pollution_rows(), POL)
    hourly, _ = hourly_readings(df)
    by_ts = {r.ts.hour: r for r in hourly.collect()}
    assert by_ts[0].pm2_5 == 12.0 and by_ts[0].provider_index == 2 and by_ts[0].batch_id == 2
    assert by_ts[1].pm2_5 == 22.0  # repeated dt in one body: the later element wins
    assert len(by_ts) == 3


def test_daily_index_weather_only_day(spark):
    pol = spark.createDataFrame(pollution_rows(), POL)
    weather_body = json.dumps({"daily": {"time": ["2026-10-03", "2026-10-04"], "temperature_2m_mean": [10.0],
                                         "relative_humidity_2m_mean": [50.0, None],
                                         "pressure_msl_mean": [1000.0, 1001.0]}})
    wea = spark.createDataFrame([(9, 7, "history", T0, 200, weather_body)], WEA)
    daily = {r.date: r for r in daily_index_from_payloads(pol, wea).collect()}
    first, second = daily[dt.date(2026, 10, 3)], daily[dt.date(2026, 10, 4)]
    assert first.n_hours == 3 and first.temperature == 10.0 and first.wind_speed is None
    assert first.pm2_5 == (12.0 + 22.0 + 8.0) / 3
    assert second.n_hours == 0 and second.aqi_index is None and second.pressure == 1001.0


def test_weather_short_arrays_do_not_null_others(spark):
    weather_body = json.dumps({"daily": {"time": ["2026-10-03", "2026-13-01"], "temperature_2m_mean": [1.5],
                                         "wind_speed_10m_mean": [3.0, 4.0]}})
    bad = json.dumps({"error": True, "reason": "out of range"})
    wea = spark.createDataFrame([(1, 7, "forecast", T0, 200, weather_body), (2, 7, "forecast", T0, 200, bad)], WEA)
    rows, rejects = P.flatten_weather(wea)
    got = rows.orderBy("position").collect()
    assert got[0].temperature == 1.5 and got[1].temperature is None and got[1].wind_speed == 4.0
    assert got[1].date is None
    assert [r.batch_id for r in rejects.collect()] == [2]


def test_live_failures_stay_failures(spark):
    schema = "station_id bigint, fetched_at timestamp, http_status int, body string"
    rows = [(1, T0, 200, '{"status":"ok","data":{"aqi":63}}'),
            (1, T0 + dt.timedelta(hours=1), 200, '{"status":"ok","data":{"aqi":"-"}}'),
            (2, T0, 200, '{"status":"ok","data":{"aqi":"41.5"}}'),
            (3, T0, 0, None), (4, T0, 502, "<html>bad gateway</html>")]
    got = {r.station_id: (r.aqi, r.status) for r in live_index_latest(spark.createDataFrame(rows, schema)).collect()}
    assert got == {1: (None, "error"), 2: (41.5, "ok"), 3: (None, "error"), 4: (None, "error")}


def test_snapshot_from_current_uses_first_element(spark):
    rows = [(10, 7, "current", None, None, T0, 200, body([rec(5, 9.0), rec(6, 1.0)])),
            (11, 7, "current", None, None, T0, 200, body([]))]
    snap, _ = P.snapshot_from_current(spark.createDataFrame(rows, POL))
    got = snap.collect()
    assert len(got) == 1 and got[0].pm2_5 == 9.0 and got[0].observed_at == T0 + dt.timedelta(hours=5)
    assert got[0].polled_at == T0
