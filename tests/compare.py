"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["stations", "pollution_payloads", "weather_payloads", "live_feed", "snapshot_log", "daily_archive",
          "published_forecasts", "score_requests"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    return v


def rows(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def spark_rows(sdf, cols) -> list[tuple]:
    out = []
    for r in sdf.select(*cols).collect():
        out.append(tuple(_norm(v) for v in r))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in t)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, duck_df: pd.DataFrame, keys, cols=None, rel=1e-9):
    cols = list(cols or spark_df.columns)
    left = sorted(spark_rows(spark_df, cols), key=lambda t: _key(tuple(t[cols.index(k)] for k in keys)))
    right = sorted(rows(duck_df, cols), key=lambda t: _key(tuple(t[cols.index(k)] for k in keys)))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for lrow, rrow in zip(left, right):
        for c, a, b in zip(cols, lrow, rrow):
            assert close(a, b, rel), f"column {c}: spark {a!r} vs sql {b!r}\n  spark row {lrow}\n  sql row   {rrow}"
