"""The 0-500 index, health categories and rescaling on hand-made rows."""

import math

from pyspark.sql import functions as F

from airspark.functions.aqi import health_category, overall_index, rescale, sub_index

# Concentrations saved alongside their 0-500 index by the original application.
GOLDEN = [
    (24.375416666666666, 79.78791666666666, 105.65499999999999, 0.07916666666666668, 0.33249999999999996,
     201.5789778714436),
    (21.239166666666666, 63.19875, 100.70166666666667, 0.05291666666666667, 0.23625, 189.41616415410385),
    (18.159583333333334, 45.44958333333333, 98.55125, 0.04, 0.20291666666666666, 184.12116834170854),
]


def test_golden_rows(spark):
    df = spark.createDataFrame([g[:5] for g in GOLDEN], "pm2_5 double, pm10 double, o3 double, no2 double, so2 double")
    got = [r[0] for r in df.select(overall_index()).collect()]
    for value, golden in zip(got, GOLDEN):
        assert math.isclose(value, golden[5], rel_tol=1e-12)


def test_band_edges(spark):
    cases = [("pm2_5", 0.0, 0.0, 0.0), ("pm2_5", 12.0, 50.0, 50.0), ("pm2_5", 12.05, 500.0, 50.0),
             ("pm2_5", 12.1, 51.0, 51.0), ("pm2_5", 600.0, 500.0, 500.0), ("pm2_5", -1.0, 500.0, None),
             ("pm2_5", None, None, None), ("pm10", 54.5, 500.0, 50.0), ("no2", 53.5, 300.0, 50.0),
             ("so2", 75.5, 300.0, 100.0), ("o3", 250.0, 300.0, 300.0)]
    df = spark.createDataFrame([(c[1],) for c in cases], "v double")
    exprs = []
    for i, (p, _v, _top, _floor) in enumerate(cases):
        exprs += [sub_index(F.col("v"), p, "top").alias(f"t{i}"), sub_index(F.col("v"), p, "floor").alias(f"f{i}")]
    rows = df.select(*exprs).collect()
    for i, (p, v, top, floor) in enumerate(cases):
        assert rows[i][f"t{i}"] == top, (p, v)
        assert rows[i][f"f{i}"] == floor, (p, v)


def test_all_null_index_is_null_and_gases_alone(spark):
    df = spark.createDataFrame([(None, None, None, None, None, 5.0), (None, None, 54.0, None, None, 1.0)],
                               "pm2_5 double, pm10 double, o3 double, no2 double, so2 double, co double")
    assert [r[0] for r in df.select(overall_index()).collect()] == [None, 50.0]


def test_categories(spark):
    values = [0.0, 50.0, 50.5, 100.0, 150.0, 200.0, 300.0, 300.1, -3.0, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(health_category(F.col("v"))).collect()]
    assert got == ["Good", "Good", "Moderate", "Moderate", "Unhealthy (Sensitive)", "Unhealthy",
                   "Very Unhealthy", "Hazardous", "Good", None]


def test_rescale_keeps_missing_missing(spark):
    df = spark.createDataFrame([(None,), (3,), (11,), (-1,)], "c int")
    got = [r[0] for r in df.select(rescale(F.col("c"), 50.0)).collect()]
    assert got == [None, 150.0, 500.0, 0.0]
    batch = [r[0] for r in df.select(rescale(F.col("c") * 1.01, 50.0, clamp=False, digits=0)).collect()]
    assert batch == [None, 152.0, 556.0, -50.0]
