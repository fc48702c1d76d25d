"""Episodes, category changes, refetch plans, request drift and parsing, on small rows made up for the tests."""

import datetime as dt
import json
import random

import pytest
from airspark.operators.drift import distribution_drift
from airspark.operators.episodes import pollution_episodes
from airspark.sources.payloads import flatten_pollution, flatten_weather
from airspark.sources.stations import refetch_plan
from airspark.streaming import jobs as STR

UTC = dt.timezone.utc


def test_episodes(spark):
    d = dt.date
    rows = [(1, d(2025, 12, 30), 151.0), (1, d(2025, 12, 31), 200.0), (1, d(2026, 1, 1), 200.0), (1, d(2026, 1, 2), 150.0),
            (1, d(2026, 1, 3), 160.0), (1, d(2026, 1, 4), None), (1, d(2026, 1, 5), 301.0), (1, d(2026, 1, 7), 152.0),
            (2, d(2026, 1, 1), 400.0), (2, d(2026, 1, 2), 20.0), (3, d(2026, 1, 1), 10.0)]
    got = sorted(tuple(r) for r in pollution_episodes(spark.createDataFrame(rows, "station_id long, date date, aqi_index double")).collect())
    assert got == [
        (1, d(2025, 12, 30), d(2026, 1, 1), 3, 200.0, d(2025, 12, 31), pytest.approx(551 / 3), "Unhealthy", False),
        (1, d(2026, 1, 3), d(2026, 1, 3), 1, 160.0, d(2026, 1, 3), 160.0, "Unhealthy", False),
        (1, d(2026, 1, 5), d(2026, 1, 5), 1, 301.0, d(2026, 1, 5), 301.0, "Hazardous", False),
        (1, d(2026, 1, 7), d(2026, 1, 7), 1, 152.0, d(2026, 1, 7), 152.0, "Unhealthy", True),
        (2, d(2026, 1, 1), d(2026, 1, 1), 1, 400.0, d(2026, 1, 1), 400.0, "Hazardous", False)]


def test_refetch_plan(spark):
    end = dt.datetime(2026, 2, 1, tzinfo=UTC)
    day = lambda k: end - dt.timedelta(days=12 - k)  # windows: days 0-5, 5-10 and 10-12
    good, bad = '{"list": []}', '{"cod": 429}'
    rows = [(1, 1, "history", day(0), day(5), day(20), 500, good), (2, 1, "history", day(5), day(10), day(21), 429, bad),
            (2, 1, "history", day(5), day(10), day(21), 429, bad), (3, 1, "history", day(5), day(12), day(21), 504, None),
            (4, 1, "history", day(0), day(5), day(30), 500, bad), (5, 2, "history", day(-1), day(13), day(20), 200, good),
            (6, 3, "history", day(1), day(10), day(20), 200, good), (7, 3, "history", None, day(10), day(20), 200, good),
            (8, 3, "forecast", day(0), day(12), day(20), 200, good), (9, 99, "history", day(0), day(12), day(20), 200, good)]
    payloads = spark.createDataFrame(rows, "batch_id long, station_id long, kind string, requested_from timestamp, requested_to timestamp, "
                                           "fetched_at timestamp, http_status int, body string")
    stations = spark.createDataFrame([(1,), (2,), (3,)], "station_id long")
    got = refetch_plan(stations, payloads, end, 12, 5).selectExpr("station_id", "datediff(window_start, timestamp'2026-01-20')", "attempts", "last_status").collect()
    assert sorted(map(tuple, got)) == [(1, 5, 2, 504), (1, 10, 1, 504), (3, 0, 0, None), (3, 10, 0, None)]


def test_drift_equals_plain_comparison(spark):
    draw = random.Random(6)
    train = [(draw.choice([None, draw.randrange(9), draw.random() * 9]), None, 1.0) for _ in range(300)]
    asked = [(draw.choice([None, draw.randrange(-2, 14), draw.random() * 9]), 5.0, 1.0) for _ in range(200)]
    frame = lambda rows: spark.createDataFrame([tuple(None if v is None else float(v) for v in r) for r in rows], "co double, no double, o3 double")
    got = {r["feature"]: tuple(r)[1:] for r in distribution_drift(frame(train), frame(asked), ["co", "no", "o3"]).collect()}
    a, b = sorted(r[0] for r in train if r[0] is not None), sorted(r[0] for r in asked if r[0] is not None)
    share = lambda side, v: sum(x <= v for x in side) / len(side)
    want = (len(a), len(b), sum(x < a[0] for x in b) / len(b), sum(x > a[-1] for x in b) / len(b), max(abs(share(a, v) - share(b, v)) for v in a + b))
    assert got["co"] == pytest.approx(want) and got["no"] == (0, 200, None, None, None) and got["o3"] == (300, 200, 0, 0, 0)


def test_category_changes_in_any_order_and_after_a_restart(spark, tmp_path):
    draw = random.Random(9)
    begin = dt.datetime(2026, 3, 1, tzinfo=UTC)
    rows = []
    for k in range(240):
        body = draw.choice([json.dumps({"status": "ok", "data": {"aqi": draw.choice([40, 49, 80, 160, 320])}})] * 5 + ['{"status": "error"}', None])
        rows.append((draw.randrange(3), begin + dt.timedelta(hours=k // 2, minutes=k % 2), 200, body))
    rows += rows[:20]
    schema = "station_id long, fetched_at timestamp, http_status int, body string"

    plain, last = [], {}
    good = [(s, t, float(json.loads(b)["data"]["aqi"])) for s, t, _, b in sorted(set(rows), key=lambda r: r[1]) if b and "aqi" in b]
    names = {40.0: "Good", 49.0: "Good", 80.0: "Moderate", 160.0: "Unhealthy", 320.0: "Hazardous"}
    for s, t, v in good:
        before = last.get(s)
        if before is None or names[before] != names[v]:
            plain.append((s, t.replace(tzinfo=None), v, names[v], before and names[before], None if before is None else v > before))
        last[s] = v

    draw.shuffle(rows)
    landing, table, progress = (str(tmp_path / x) for x in ("landing", "table", "progress"))
    for k in range(0, len(rows), 90):  # each run is a restart with newly landed rows, late ones among them
        spark.createDataFrame(rows[k:k + 90], schema).repartition(2).write.mode("append").parquet(landing)
        STR.run(STR.category_changes(spark.readStream.schema(schema).parquet(landing), table, progress))
    got = STR.read_category_changes(spark, table).selectExpr("station_id", "cast(fetched_at as timestamp_ntz)", "aqi", "category", "previous_category", "worse")
    assert sorted(map(tuple, got.collect())) == sorted(plain)


def test_texts_that_are_no_numbers(spark):
    payload = lambda body: spark.createDataFrame([(1, 1, "history", dt.datetime(2026, 1, 1), 200, json.dumps(body))],
                                                 "batch_id long, station_id long, kind string, fetched_at timestamp, http_status int, body string")
    rows, _ = flatten_pollution(payload({"list": [{"dt": 0, "components": {"co": "Infinity", "no": "-Infinity", "o3": "NaN", "so2": -1}}]}))
    assert rows.select("co", "no", "o3", "so2").first() == (None, None, None, -1.0)
    rows, _ = flatten_weather(payload({"daily": {"time": ["2026-01-01"], "temperature_2m_mean": ["Infinity"], "pressure_msl_mean": ["NaN"], "wind_speed_10m_mean": [3]}}))
    assert rows.select("temperature", "pressure", "wind_speed").first() == (None, None, 3.0)
