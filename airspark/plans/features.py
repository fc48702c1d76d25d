"""Daily feature tables and model inputs, per station.

Everything here is a chain of per-station windows ordered by date.  The
daily series arrives clustered by station (``load_daily``), so the whole
chain runs without another exchange; Spark only re-sorts within tasks.
"""

from __future__ import annotations

import re
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.columns import (CALENDAR, COMPACT_FEATURES, FEATURE_TABLE, FULL_FEATURES, KEY, MEASURES, TARGETS,
                              VALUES)
from airspark.functions.aqi import health_category
from airspark.functions.calendar import calendar_features, calendar_parts
from airspark.functions.derived import derived_measures, interactions, ratios
from airspark.operators import series as S


def lag_features(daily: DataFrame, lags: Sequence[int] = (1, 2, 7), src: str = "aqi_index",
                 prefix: str = "aqi_lag_") -> DataFrame:
    return daily.withColumns({f"{prefix}{k}": S.lag_col(src, k) for k in lags})


def rolling_means(daily: DataFrame, sizes: Sequence[int] = (3, 7, 30), strict: bool = False) -> DataFrame:
    fn = S.rolling_mean_strict if strict else S.rolling_mean
    return daily.withColumns({f"aqi_{n}day_avg": fn("aqi_index", n) for n in sizes})


def smoothed_lags(daily: DataFrame) -> DataFrame:
    """Lags 1-3 of the partial-frame 7-row mean, named apart from raw lags."""
    df = daily.withColumn("aqi_7day_avg", S.rolling_mean("aqi_index", 7))
    return df.withColumns({f"aqi_7day_avg_lag_{k}": S.lag_col("aqi_7day_avg", k) for k in (1, 2, 3)})


def rolling_stats(daily: DataFrame, sizes: Sequence[int] = (3, 7, 14, 30), src: str = "aqi_index") -> DataFrame:
    out = {}
    for n in sizes:
        out.update(S.rolling_stats(src, n))
    return daily.withColumns(out)


def lead_targets(daily: DataFrame, targets: dict[str, int] = TARGETS, src: str = "aqi_index") -> DataFrame:
    """Index values h rows ahead; rows lacking any target are dropped."""
    df = daily.withColumns({name: S.lead_col(src, h) for name, h in targets.items()})
    return df.na.drop(subset=list(targets))


def with_calendar(df: DataFrame, names: Iterable[str] = CALENDAR) -> DataFrame:
    cal = calendar_features(F.col("date"))
    return df.withColumns({n: cal[n] for n in names})


def trend_table(daily: DataFrame) -> DataFrame:
    df = daily.select(KEY, "date", "aqi_index").withColumns({
        "aqi_7day_avg": S.rolling_mean("aqi_index", 7),
        "aqi_30day_avg": S.rolling_mean("aqi_index", 30),
        "category": health_category(F.col("aqi_index")),
    })
    return df


def enhanced_features(daily: DataFrame, prefill: bool = True) -> DataFrame:
    """The 28-column feature table per station (plus station_id).

    (1) with ``prefill`` the 12 measures are filled forward then backward;
    (2) calendar, index lags and partial-frame means on the unfilled index,
    interactions and ratios on the measures; (3) every column is filled
    forward then backward.
    """
    df = daily.select(KEY, "date", *VALUES)
    if prefill:
        df = S.fill_both_ways(df, MEASURES)
    df = with_calendar(df)
    df = df.withColumns({f"aqi_lag_{k}": S.lag_col("aqi_index", k) for k in (1, 2, 7)})
    df = df.withColumns({f"aqi_{n}day_avg": S.rolling_mean("aqi_index", n) for n in (3, 7, 30)})
    df = df.withColumns({**interactions(), **ratios()})
    value_cols = [c for c in FEATURE_TABLE if c != "date"]
    df = S.fill_both_ways(df, value_cols)
    df = df.withColumns({c: F.col(c).cast("int") for c in CALENDAR})
    return df.select(KEY, *FEATURE_TABLE)


def training_set_compact(features: DataFrame, targets: dict[str, int] = TARGETS) -> DataFrame:
    """16 features (measures, weekday, smoothed lags) and lead targets, from the feature table."""
    df = features.withColumns({f"aqi_7day_avg_lag_{k}": S.lag_col("aqi_7day_avg", k) for k in (1, 2, 3)})
    cols = ["aqi_index"] + COMPACT_FEATURES
    df = S.backward_fill(df, cols)
    df = S.fill_with_mean(df, cols)
    df = lead_targets(df, targets)
    return df.select(KEY, "date", *COMPACT_FEATURES, *targets).withColumn(
        "day_of_week", F.col("day_of_week").cast("int"))


def training_set_full(daily: DataFrame, days: int = 365, targets: dict[str, int] = TARGETS) -> DataFrame:
    """25 features over each station's last year, plus lead targets.

    Lags and strict means are computed after the cut, so the first rows of
    the year do not see older history.
    """
    df = S.trailing_days(daily.select(KEY, "date", *VALUES), days)
    df = with_calendar(df, ["day_of_week", "month", "is_weekend"])
    df = df.withColumns({**interactions(), **ratios()})
    df = df.withColumns({f"aqi_lag_{k}": S.lag_col("aqi_index", k) for k in (1, 2, 7)})
    df = df.withColumns({f"aqi_{n}day_avg": S.rolling_mean_strict("aqi_index", n) for n in (3, 7, 30)})
    cols = ["aqi_index"] + FULL_FEATURES
    df = S.fill_both_ways(df, cols, order="backward_first")
    df = S.fill_with_mean(df, cols)
    df = lead_targets(df, targets)
    df = df.withColumns({c: F.col(c).cast("int") for c in ("day_of_week", "month", "is_weekend")})
    return df.select(KEY, "date", *FULL_FEATURES, *targets)


DEFAULT_MODEL_NAMES = ["aqi_index_lag_1", "aqi_index_lag_14", "aqi_index_rolling_std_7",
                       "aqi_index_rolling_max_30", "wind_cleaning_effect", "temp_pressure_interaction",
                       "day_of_year", "year", "pm25_pm10_ratio", "unknown_feature"]

_LAG = re.compile(r"^aqi_index_lag_(\d+)$")
_ROLL = re.compile(r"^aqi_index_rolling_(mean|std|max|min)_(\d+)$")


def feature_column(name: str, columns: Sequence[str]) -> Column:
    """The expression deriving one named feature from the unfilled daily series."""
    if name in columns:
        return F.col(name)
    m = _LAG.match(name)
    if m:
        return S.lag_col("aqi_index", int(m.group(1)))
    m = _ROLL.match(name)
    if m:
        return S.rolling_stats("aqi_index", int(m.group(2)))[name]
    derived = derived_measures()
    if name in derived:
        return derived[name]
    parts = calendar_parts(F.col("date"))
    parts.update(calendar_features(F.col("date")))
    if name in parts and name != "month_name":
        return parts[name]
    return F.lit(0.0)


def features_for_model(daily: DataFrame, names: Sequence[str] = DEFAULT_MODEL_NAMES) -> DataFrame:
    """Only the features a model names, in its order, as DOUBLE; gaps take the station mean.

    Unknown names become the constant 0.  Only the windows the names need
    are planned.
    """
    names = list(names)
    df = daily.select(KEY, "date", *[feature_column(n, daily.columns).cast("double").alias(n) for n in names])
    return S.fill_with_mean(df, names).select(KEY, "date", *names)


def expand_horizons(features: DataFrame, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Each station's latest feature row repeated per horizon, date and calendar advanced.

    Measures, lags and means are copied unchanged: predictions are not fed
    back.  The cross product is with a fixed three-element array, per row.
    """
    latest = S.latest_row(features)
    df = latest.select("*", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    df = df.withColumn("date", F.date_add("date", F.col("horizon")))
    df = with_calendar(df)
    cols = [c for c in FEATURE_TABLE]
    return df.select(F.col("horizon").cast("int"), KEY, *cols)


# Fixed history features of a request without history: lags 1, 2, 7 and means 3, 7, 30.
REQUEST_HISTORY = {"aqi_lag_1": 80.0, "aqi_lag_2": 78.0, "aqi_lag_7": 75.0,
                   "aqi_3day_avg": 77.0, "aqi_7day_avg": 74.0, "aqi_30day_avg": 72.0}


def request_features(valid: DataFrame, history: dict[str, float] | None = None) -> DataFrame:
    """The 25 model features of each valid request; calendar from the UTC receipt date."""
    history = {**REQUEST_HISTORY, **(history or {})}
    cal = calendar_features(F.to_date("received_at"))
    df = valid.withColumns({n: cal[n] for n in ("day_of_week", "month", "is_weekend")})
    df = df.withColumns({**interactions(), **ratios()})
    df = df.withColumns({k: F.lit(float(v)) for k, v in history.items()})
    return df.select("request_id", *FULL_FEATURES)


def heuristic_index(valid: DataFrame) -> DataFrame:
    """Mean of four concentrations, rounded half to even to 1 place; not scaled or clamped."""
    h = (F.col("pm2_5") + F.col("pm10") + F.col("no2") + F.col("so2")) / F.lit(4.0)
    return valid.select("request_id", F.bround(h, 1).alias("heuristic_aqi"))

