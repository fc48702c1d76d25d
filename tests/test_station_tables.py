"""Timeline, coverage, reconciliation, corrected forecasts, reading versions and CSV, on small rows made up for the tests."""

import datetime as dt
import itertools
import json
import random
import struct

import pytest

from airspark.columns import KEY, POLLUTANTS, VALUES
from airspark.operators.coverage import reconcile, station_coverage
from airspark.operators.readings import dedup_readings
from airspark.plans import reading_versions as RV
from airspark.plans import timeline as TL
from airspark.plans.corrections import corrected_forecast, corrected_next_days, correction_accuracy
from airspark.sources.csv_exchange import EXCHANGE_SCHEMA, export_csv, import_csv
from airspark.sources.live import live_daily_index
from airspark.sources.payloads import parse_pollution, pollution_records
from airspark.sources.tables import MissingColumnError

UTC = dt.timezone.utc
DAY = dt.date(2026, 3, 1)


def _days(spark, rows, names=VALUES, more=""):
    """Daily rows from (station, day number, {column: value}); other columns are NULL."""
    filled = [(s, DAY + dt.timedelta(days=k), *(v.get(c) for c in names), *([v.get("n_hours")] if more else [])) for s, k, v in rows]
    return spark.createDataFrame(filled, f"station_id long, date date, {', '.join(f'{c} double' for c in names)}{more}")


def test_timeline_in_any_order(spark, tmp_path):
    sources = {
        "archive": _days(spark, [(1, 0, {"aqi_index": 10.0, "co": 1.0}), (1, 1, {"co": 5.0}), (1, 2, {"aqi_index": float("nan")})]),
        "payloads": _days(spark, [(1, 0, {"aqi_index": 11.0, "o3": 3.0}), (1, 1, {"aqi_index": 21.0, "o3": 4.0})]),
        "live": _days(spark, [(1, 1, {"aqi_index": 22.0}), (1, 2, {"aqi_index": 32.0}), (2, 0, {"aqi_index": 7.0})], ["aqi_index"]),
        "forecast": _days(spark, [(1, 2, {"aqi_index": 33.0}), (1, 3, {"aqi_index": 43.0})], ["aqi_index"]),
    }
    want = [(1, 0, "archive", 10.0, 1.0, None), (1, 1, "payloads", 21.0, None, 4.0), (1, 2, "live", 32.0, None, None),
            (1, 3, "forecast", 43.0, None, None), (2, 0, "live", 7.0, None, None)]
    for k, order in enumerate([list(sources), list(sources)[::-1], ["live", "archive", "live", "forecast", "payloads", "archive"]]):
        for name in order:
            table = TL.add_source(spark, sources[name], name, str(tmp_path / str(k)))
        got = table.selectExpr("station_id", f"datediff(date, date'{DAY}')", "source", "aqi_index", "co", "o3").collect()
        assert sorted(map(tuple, got)) == want
    with pytest.raises(ValueError):
        TL.add_source(spark, sources["live"], "rumour", str(tmp_path / "0"))
    with pytest.raises(MissingColumnError):
        TL.add_source(spark, sources["live"].drop("date"), "live", str(tmp_path / "0"))


def test_live_days(spark):
    at = lambda hour: dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
    body = lambda aqi: json.dumps({"status": "ok", "data": {"aqi": aqi}})
    rows = [(1, at(1), 200, body(10)), (1, at(1), 200, body(10)), (1, at(23), 200, body("40")), (1, at(5), 200, body("-")), (1, at(6), 0, None),
            (1, at(7), 500, body(900)), (1, at(24), 200, body(5)), (2, at(0), 200, "<html>")]
    got = live_daily_index(spark.createDataFrame(rows, "station_id long, fetched_at timestamp, http_status int, body string")).collect()
    assert sorted(map(tuple, got)) == [(1, DAY, 25.0), (1, DAY + dt.timedelta(days=1), 5.0)]


def test_coverage_of_a_short_series(spark):
    full = {c: 1.0 for c in VALUES} | {"n_hours": 24}
    without = lambda *names: {c: v for c, v in full.items() if c not in names}
    daily = _days(spark, [(1, 28, without("aqi_index", "co")), (1, 29, full), (1, 30, without("co", "n_hours")), (1, 31, without("o3")), (1, 33, full),
                          (2, 0, without("nh3")), (2, 1, without("nh3", "aqi_index"))], more=", n_hours int")
    hour = lambda station, k, **v: (station, DAY + dt.timedelta(days=k), *(v.get(p) for p in POLLUTANTS))
    hourly = spark.createDataFrame([hour(1, 28, co=1.0), hour(1, 28, o3=1.0), hour(1, 29, co=2.0), hour(1, 31, co=0.0)],
                                   f"station_id long, date date, {', '.join(f'{p} double' for p in POLLUTANTS)}")
    names = ["days", "days_with_index", "days_forward_filled", "days_backward_filled", "days_unfilled", "min_hours", "co_hours", "o3_hours", "no_hours"]
    got = station_coverage(daily, hourly).select(KEY, "month", *names).collect()
    assert sorted(map(tuple, got)) == [(1, DAY, 3, 2, 1, 1, 0, 0, 2, 1, 0), (1, dt.date(2026, 4, 1), 2, 2, 1, 0, 0, 24, 1, 0, 0),
                                       (2, DAY, 2, 1, 1, 0, 2, 24, 0, 0, 0)]


def test_reconciliation_and_its_mirror(spark):
    archive = _days(spark, [(1, 0, {"co": 99.0}), (1, 1, {"co": 1.0}), (1, 2, {"co": 2.0, "o3": 1.0}), (1, 3, {"co": None}), (2, 2, {"co": 4.0})])
    rebuilt = _days(spark, [(1, 1, {"co": 4.0}), (1, 2, {"co": 1.0}), (1, 3, {"co": 7.0}), (3, 1, {"no": 1.0}), (3, 9, {"no": 1.0})])
    report, lone = reconcile(archive, rebuilt)
    got = {(r[KEY], r["measure"]): tuple(r)[2:] for r in report.collect()}
    assert len(got) == 3 * len(VALUES)
    assert got[1, "co"] == (2, 0, 1, 1.5, 2.5, 2.0) and got[1, "o3"] == (0, 1, 0, None, None, None)
    assert got[2, "co"] == (0, 1, 0, None, None, None) and got[3, "no"] == (0, 0, 1, None, None, None)
    assert sorted((r[KEY], r["date"].day, r["only_in"]) for r in lone.collect()) == [(2, 3, "archive"), (3, 2, "rebuilt")]
    mirror = {(r[KEY], r["measure"]): tuple(r)[2:] for r in reconcile(rebuilt, archive)[0].collect()}
    assert mirror == {k: (n, b, a, y, x, d) for k, (n, a, b, x, y, d) in got.items()}
    assert reconcile(archive.limit(0), rebuilt)[0].count() == 0


def test_corrections_equal_plain_search(spark):
    draw = random.Random(3)
    keys = {(s, source, draw.randrange(25), draw.randrange(-1, 4)) for s in (1, 2) for source in ("provider", "model") for _ in range(90)}
    rows = [(s, source, dt.datetime(2026, 3, 1, draw.randrange(24), tzinfo=UTC) + dt.timedelta(days=k), DAY + dt.timedelta(days=k + lead),
             draw.choice([None, float("nan"), *(draw.random() * 520 for _ in range(8))])) for s, source, k, lead in keys]
    actual = {(s, DAY + dt.timedelta(days=k)): draw.choice([None, draw.random() * 500, draw.random() * 500]) for s in (1, 2) for k in range(24)}
    forecasts = spark.createDataFrame(rows, "station_id long, source string, issued_at timestamp, date date, predicted_aqi double")
    daily = spark.createDataFrame([(*k, v) for k, v in actual.items()], "station_id long, date date, aqi_index double")
    result = corrected_forecast(forecasts, daily)
    got = {(r[KEY], r["source"], r["date"], r["lead_days"]): (r["n_past"], r["corrected_aqi"], r["actual"]) for r in result.collect()}

    good = [(s, x, t.date(), d, (d - t.date()).days, v) for s, x, t, d, v in rows if v is not None and v == v and d >= t.date()]
    want = {}
    for s, x, issued, d, lead, v in good:
        errors = [w - actual[s2, d2] for s2, x2, _, d2, lead2, w in good
                  if (s2, x2, lead2) == (s, x, lead) and d2 < issued and actual.get((s2, d2)) is not None]
        value = v - (sum(errors) / len(errors) if errors else 0)
        want[s, x, d, lead] = (len(errors), pytest.approx(min(500, max(0, value))), actual.get((s, d)))
    assert got == want and max(n for n, *_ in got.values()) > 5
    assert correction_accuracy(result).count() == 8
    late = corrected_next_days(forecasts, result, dt.datetime(2026, 3, 20, tzinfo=UTC))
    assert late.columns == [KEY, "date", "rank", "predicted_aqi", "source"]
    for r in late.collect():
        lead = [k for k in got if k[:3] == (r[KEY], r["source"], r["date"]) and got[k][1] == r["predicted_aqi"]]
        assert r["date"] > dt.date(2026, 3, 20) and (lead or r["predicted_aqi"] is None)


def test_versions_give_back_every_past_state(spark, tmp_path):
    draw = random.Random(5)
    at = lambda hour: dt.datetime(2026, 3, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
    record = lambda: {"dt": int(at(draw.randrange(3)).timestamp()), "main": {"aqi": draw.choice([1, None])}, "components": {"co": draw.choice([1.0, None])}}
    rows = [(k, draw.randrange(2), "history", at(100 + draw.randrange(12)), 200, json.dumps({"list": [record() for _ in range(4)]})) for k in range(40)]
    rows += [(90, 1, "forecast", at(101), 200, rows[0][-1]), (91, 1, "history", at(101), 429, "{}"), rows[3]]
    payloads = spark.createDataFrame(rows, "batch_id long, station_id long, kind string, fetched_at timestamp, http_status int, body string").persist()
    whole = RV.reading_versions(RV.add_payloads(spark, payloads, str(tmp_path / "whole")))
    for part in ("batch_id % 3 = 2", "batch_id % 3 = 0", "batch_id % 3 = 1", "batch_id % 3 = 0"):
        received = RV.add_payloads(spark, payloads.where(part), str(tmp_path / "parts"))
    versions = sorted(whole.collect(), key=lambda r: (r[KEY], r["ts"], r["version"]))
    assert versions == sorted(RV.reading_versions(received).collect(), key=lambda r: (r[KEY], r["ts"], r["version"]))
    for _, group in itertools.groupby(versions, key=lambda r: (r[KEY], r["ts"])):
        group = list(group)
        assert [r["version"] for r in group] == list(range(1, len(group) + 1)) and group[-1]["valid_to"] is None
        assert all(a["valid_to"] == b["valid_from"] and tuple(a)[5:] != tuple(b)[5:] for a, b in itertools.pairwise(group))
    assert len(versions) > 12
    for hour in (99, 103, 111):
        then = dedup_readings(pollution_records(parse_pollution(payloads.where(f"fetched_at <= timestamp'{at(hour):%Y-%m-%d %H:%M:%S}'"), ["history"])))
        assert sorted(map(str, RV.readings_at(whole, at(hour)).collect())) == sorted(map(str, then.select(KEY, "ts", *RV.READING).collect()))
    assert RV.daily_index_at(whole, at(111)).count() == 2


# deliberately awkward names and numbers
NAMES = [None, "", " ", " both ends ", 'say "hi"', '"', '""', "a,b", "back\\slash", '\\"', "two\nlines", "old\r\nbreak", "\r", "\n", "\tTab", "Žižkov 東京 🌍", "#1", "null", "NULL", "'"]
NUMBERS = [None, 0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1 / 3, 1e22, float("inf"), -1.0]


def test_csv_gives_back_every_value(spark, tmp_path):
    bits = lambda v: struct.pack("<d", v) if isinstance(v, float) else v
    rows = [(k, name, NAMES[-1 - k], DAY, *(NUMBERS[(k + j) % len(NUMBERS)] for j in range(len(VALUES)))) for k, name in enumerate(NAMES)]
    place = str(tmp_path / "csv")
    export_csv(spark.createDataFrame(rows[:3], EXCHANGE_SCHEMA), place)
    path = export_csv(spark.createDataFrame(rows, EXCHANGE_SCHEMA).repartition(3), place)
    got = import_csv(spark, place)
    assert got.schema == EXCHANGE_SCHEMA and got.count() == len(rows)
    assert [tuple(map(bits, r)) for r in sorted(got.collect())] == [tuple(map(bits, r)) for r in rows]
    lines = [line for part in (tmp_path / "csv").glob("export-*/part-*") for line in part.read_text("utf-8").split("\n") if line.startswith("station_id,")]
    assert set(lines) == {",".join(EXCHANGE_SCHEMA.names)} and path.startswith(place)


def test_csv_of_other_tools(spark, tmp_path):
    (tmp_path / "good.csv").write_text('date,note,station_id,co\n2026-03-01,"a, b",7,1.5\n2026-03-02,,8,\n')
    got = import_csv(spark, str(tmp_path / "good.csv")).select(KEY, "date", "co", "name").collect()
    assert sorted(map(tuple, got)) == [(7, DAY, 1.5, None), (8, dt.date(2026, 3, 2), None, None)]
    (tmp_path / "bad.csv").write_text("station_id,co\n7,1.5\n")
    with pytest.raises(MissingColumnError):
        import_csv(spark, str(tmp_path / "bad.csv"))
    (tmp_path / "worse.csv").write_text("station_id,date\n7,yesterday\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        import_csv(spark, str(tmp_path / "worse.csv")).collect()
