"""Forecasts one to three days ahead, by models that learned exactly those days."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airspark.columns import FULL_FEATURES, KEY, VALUES
from airspark.functions.derived import interactions, ratios
from airspark.models import boosting
from airspark.models.training import LAST_YEAR_BOOST, regression_metrics
from airspark.operators import series as S
from airspark.plans.features import with_calendar

TEST_FROM = dt.date(2026, 12, 1)


def past_features(daily: DataFrame, days: int = 365) -> DataFrame:
    """The 25 model features of each row of the last year, from its own and earlier rows only; gaps carry forward."""
    df = S.trailing_days(daily.select(KEY, "date", *VALUES), days)
    df = with_calendar(df, ["day_of_week", "month", "is_weekend"]).withColumns({**interactions(), **ratios()})
    df = df.withColumns({f"aqi_lag_{k}": S.lag_col("aqi_index", k) for k in (1, 2, 7)})
    df = df.withColumns({f"aqi_{n}day_avg": S.rolling_mean_strict("aqi_index", n) for n in (3, 7, 30)})
    known = F.last("aqi_index", ignorenulls=True).over(S.by_date().rowsBetween(Window.unboundedPreceding, 0))
    return S.forward_fill(df.withColumn("persistence", known), FULL_FEATURES)


def day_ahead_forecast(daily: DataFrame, place: str, horizons: Sequence[int] = (1, 2, 3), test_from: dt.date = TEST_FROM,
                       settings: boosting.BoostSettings = LAST_YEAR_BOOST) -> DataFrame:
    """Forecast every row dated ``test_from`` or later for each horizon in days, beside what came true.

    A model learns from the rows of all stations whose forecast date lies before ``test_from`` and whose outcome is
    known, so nothing later than a row's date takes part in its forecast.  Remaining gaps take the mean of the
    training rows.  Without a known outcome there is no model, and forecasts are NULL.  Models grow under
    ``place``, which belongs to one table, ``test_from`` and settings.
    """
    by_day = Window.partitionBy(KEY).orderBy(F.unix_date("date"))
    rows = past_features(daily).withColumns({f"actual_{h}": F.max("aqi_index").over(by_day.rangeBetween(h, h)) for h in horizons})
    rows = rows.select(KEY, "date", "persistence", *[F.col(c).cast("double").alias(c) for c in FULL_FEATURES], *[f"actual_{h}" for h in horizons]).persist()

    def one(h: int) -> DataFrame:
        train = rows.filter((F.date_add("date", h) < F.lit(test_from)) & F.col(f"actual_{h}").isNotNull())
        means = train.agg(*[F.avg(c).alias(c) for c in FULL_FEATURES]).first().asDict()
        means = {c: float(f"{m:.12g}") for c, m in means.items() if m is not None}  # sums merge in any order
        test = rows.filter(F.col("date") >= F.lit(test_from)).fillna(means)
        if means:
            model = boosting.fit(train.fillna(means), FULL_FEATURES, f"actual_{h}", settings, f"{place}/{h}d")
            test = model.transform(test)
        else:
            test = test.withColumn("prediction", F.lit(None).cast("double"))
        return test.select(KEY, "date", F.lit(h).alias("horizon"), F.date_add("date", h).alias("forecast_date"),
                           F.col(f"actual_{h}").alias("actual"), "persistence", F.bround("prediction").cast("int").alias("predicted_aqi"))

    # one task grows one model, so threads let the models grow side by side
    with ThreadPoolExecutor(max_workers=len(horizons)) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(one, horizons)))


def backtest(forecasts: DataFrame) -> DataFrame:
    """Errors of the models and of simply repeating the last known index, by horizon."""
    known = forecasts.filter("actual is not null")
    return regression_metrics(known.select("horizon", "actual", F.posexplode(F.array("predicted_aqi", "persistence")).alias("k", "prediction"))
                              .filter("prediction is not null").withColumn("forecaster", F.element_at(F.array(F.lit("model"), F.lit("persistence")), F.col("k") + 1)),
                              "actual", group=("horizon", "forecaster"))
