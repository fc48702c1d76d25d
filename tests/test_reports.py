"""Reports against brute-force numpy/pandas computations on the sf0.01 daily series."""

import datetime as dt

import math

import numpy as np
import pandas as pd

from airspark import jobs
from airspark.columns import MEASURES, VALUES


def _daily(spark, root):
    return jobs.daily_series(spark, root).toPandas().sort_values(["station_id", "date"])


def test_correlation_matrix_bruteforce(spark, sf001):
    got = jobs.correlation_matrix(spark, sf001).toPandas().set_index(["station_id", "col_a", "col_b"])
    d = _daily(spark, sf001)
    assert len(got) == d.station_id.nunique() * len(VALUES) ** 2
    for st, g in d.groupby("station_id"):
        for a in VALUES:
            for b in VALUES:
                sub = g[[a, b]].dropna() if a != b else g[[a]].dropna()
                x = sub[a].to_numpy(float)
                y = sub[b].to_numpy(float) if a != b else x
                row = got.loc[(st, a, b)]
                assert row.n_pairs == len(x)
                if len(x) >= 2 and x.std() > 0 and y.std() > 0:
                    expected = 1.0 if a == b else float(np.corrcoef(x, y)[0, 1])
                    assert math.isclose(row["corr"], expected, rel_tol=1e-9, abs_tol=1e-12)
                else:
                    assert pd.isna(row["corr"])


def _filled_index(g):
    return g["aqi_index"].ffill().bfill().to_numpy(float)


def test_acf_and_pacf_bruteforce(spark, sf001):
    acf = jobs.acf(spark, sf001).toPandas().set_index(["station_id", "lag"])
    pacf = jobs.pacf(spark, sf001).toPandas().set_index(["station_id", "lag"])
    d = _daily(spark, sf001)
    seen = 0
    for st, g in d.groupby("station_id"):
        x = _filled_index(g)
        if len(x) < 80:
            assert st not in acf.index.get_level_values(0)
            continue
        seen += 1
        dev = x - x.mean()
        denom = float(dev @ dev)
        r = np.array([float(dev[k:] @ dev[:len(dev) - k]) / denom for k in range(41)])
        for k in range(41):
            assert math.isclose(acf.loc[(st, k), "acf"], r[k], rel_tol=1e-9, abs_tol=1e-12)
        band3 = 1.96 * math.sqrt((1 + 2 * (r[1] ** 2 + r[2] ** 2)) / len(x))
        assert math.isclose(acf.loc[(st, 3), "band"], band3, rel_tol=1e-9)
        for k in (1, 2, 5, 40):
            toeplitz = np.array([[r[abs(i - j)] for j in range(k)] for i in range(k)])
            phi = np.linalg.solve(toeplitz, r[1:k + 1])
            assert math.isclose(pacf.loc[(st, k), "pacf"], phi[-1], rel_tol=1e-7, abs_tol=1e-9)
        assert pacf.loc[(st, 0), "pacf"] == 1.0
    assert seen > 0


def test_quartile_rules_edges(spark, sf001):
    rules = jobs.quartile_rules(spark, sf001)
    d = _daily(spark, sf001)
    got = rules.filter("feature = 'co' AND value IS NOT NULL").limit(200).toPandas()
    q1, q2, q3 = np.percentile(d["co"].dropna().to_numpy(float), [25, 50, 75])
    for v, rule in zip(got.value, got.rule):
        if v <= q1:
            assert rule == f"co <= {q1:.2f}"
        elif v <= q2:
            assert rule == f"{q1:.2f} < co <= {q2:.2f}"
        elif v <= q3:
            assert rule == f"{q2:.2f} < co <= {q3:.2f}"
        else:
            assert rule == f"co > {q3:.2f}"
    assert rules.filter("value IS NULL AND rule IS NOT NULL").count() == 0
    assert rules.count() == len(d) * len(MEASURES)


def test_interpolation_matches_pandas(spark, sf001):
    got = jobs.interpolate_gaps(spark, sf001).toPandas().sort_values(["station_id", "date"])
    d = _daily(spark, sf001)
    for st, g in d.groupby("station_id"):
        mine = got[got.station_id == st]
        for c in ["aqi_index", "pm10", "humidity"]:
            expected = g[c].reset_index(drop=True).interpolate(method="linear", limit_direction="forward")
            np.testing.assert_allclose(mine[c].to_numpy(float), expected.to_numpy(float), rtol=1e-9, equal_nan=True)
