"""Runnable jobs: each takes a SparkSession and the folder holding the landed
tables (``<root>/<table>.parquet``) and returns the job's result DataFrame.

These are the entry points a scheduler or notebook calls; they only wire
tables to the operators and plans of the package.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark import session as sess
from airspark.columns import (COMPACT_FEATURES, FEATURE_TABLE, FULL_FEATURES, INDEX_POLLUTANTS, KEY, MEASURES,
                              POLLUTANTS, SAME_DAY_FEATURES)
from airspark.functions.aqi import health_category, overall_index, rescale, sub_index
from airspark.functions.calendar import calendar_features, calendar_parts
from airspark.functions.derived import derived_measures
from airspark.operators import coverage as COV
from airspark.operators import readings as R
from airspark.operators.drift import distribution_drift
from airspark.operators.episodes import pollution_episodes as _pollution_episodes
from airspark.operators import reports as REP
from airspark.operators import series as S
from airspark.operators import statistics as ST
from airspark.operators.weather_fill import fill_from_climatology as _fill_from_climatology
from airspark.operators.weather_fill import fill_weather as _fill_weather
from airspark.plans import corrections as CO
from airspark.plans import daily_index as DI
from airspark.plans import features as FE
from airspark.plans import forecasts as FC
from airspark.plans import reading_versions as RV
from airspark.plans import timeline as TL
from airspark.sources import archive, live, payloads, requests
from airspark.sources.csv_exchange import export_csv, import_csv, named_days
from airspark.sources.forecasts import harmonise_forecast as _harmonise
from airspark.sources.stations import backfill_windows as _backfill_windows
from airspark.sources.stations import refetch_plan as _refetch_plan
from airspark.models import day_ahead as DA
from airspark.models import explain as EX
from airspark.models import forest
from airspark.models import scoring as SC
from airspark.models import store
from airspark.models import training as TR
from airspark.models.surrogates import local_surrogates as _local_surrogates
from airspark.plans import feature_store as FS
from airspark.plans import incremental as INC
from airspark.plans.feature_runs import train_from_feature_store
from airspark.plans.jobs import build_feature_table
from airspark.sources.tables import read_table, stream_table, table_path
from airspark.streaming import jobs as STR


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    sess.prepare(spark)
    return read_table(spark, root, name)


def daily_series(spark: SparkSession, root: str) -> DataFrame:
    """The typed, deduplicated daily series of the archive."""
    return archive.load_daily(_t(spark, root, "daily_archive"))


# --- ingest -------------------------------------------------------------------

def daily_index_from_payloads(spark, root):
    return DI.daily_index_from_payloads(_t(spark, root, "pollution_payloads"), _t(spark, root, "weather_payloads"))


def flatten_pollution(spark, root):
    """Hourly records of all pollution payloads; the invalid payloads are written as a rejects table."""
    rows, rejects = payloads.flatten_pollution(_t(spark, root, "pollution_payloads"))
    rejects.write.parquet(f"{sess.run_dir(spark, 'flatten_pollution')}/rejects")
    return rows


def pollution_rejects(spark, root):
    _, rej = payloads.flatten_pollution(_t(spark, root, "pollution_payloads"))
    return rej


def weather_rejects(spark, root):
    """Quarantined weather payloads (both kinds) with the reason."""
    _, rej = payloads.flatten_weather(_t(spark, root, "weather_payloads"))
    return rej


def dedup_readings(spark, root):
    hourly, _ = DI.hourly_readings(_t(spark, root, "pollution_payloads"))
    return hourly.drop("date")


def flatten_weather(spark, root):
    """Days of all weather payloads; the invalid payloads are written as a rejects table."""
    rows, rejects = payloads.flatten_weather(_t(spark, root, "weather_payloads"))
    rejects.write.parquet(f"{sess.run_dir(spark, 'flatten_weather')}/rejects")
    return rows


def merge_weather(spark, root):
    return DI.merged_history(_t(spark, root, "pollution_payloads"), _t(spark, root, "weather_payloads")).drop("date")


def daily_means(spark, root):
    hist = DI.merged_history(_t(spark, root, "pollution_payloads"), _t(spark, root, "weather_payloads"))
    return R.daily_means(hist)


def backfill_windows(spark, root):
    return _backfill_windows(_t(spark, root, "stations"))


def refetch_plan(spark, root):
    """History windows still to be fetched: never requested, or answered only by errors and broken bodies."""
    return _refetch_plan(_t(spark, root, "stations"), _t(spark, root, "pollution_payloads"))


def snapshot_from_current(spark, root):
    rows, _ = payloads.snapshot_from_current(_t(spark, root, "pollution_payloads"))
    return rows


def live_index_latest(spark, root):
    return live.live_index_latest(_t(spark, root, "live_feed"))


def load_daily(spark, root):
    return daily_series(spark, root)


def daily_hour_coverage(spark, root):
    hourly, _ = DI.hourly_readings(_t(spark, root, "pollution_payloads"))
    return R.daily_hour_coverage(hourly)


def snapshot_hourly_readings(spark, root):
    return R.snapshot_hourly_readings(_t(spark, root, "snapshot_log"))


# --- index --------------------------------------------------------------------

def sub_index_long(spark, root):
    d = daily_series(spark, root).select(KEY, "date", *INDEX_POLLUTANTS)
    long = d.unpivot([KEY, "date"], INDEX_POLLUTANTS, "pollutant", "value")
    expr = None
    for p in INDEX_POLLUTANTS:
        e = sub_index(F.col("value"), p)
        expr = F.when(F.col("pollutant") == p, e) if expr is None else expr.when(F.col("pollutant") == p, e)
    return long.withColumn("sub_index", expr)


def overall_index_daily(spark, root):
    return daily_series(spark, root).select(KEY, "date", overall_index().alias("aqi_index"))


def health_category_daily(spark, root):
    return daily_series(spark, root).select(KEY, "date", "aqi_index",
                                            health_category(F.col("aqi_index")).alias("category"))


def category_day_counts(spark, root):
    return REP.category_day_counts(daily_series(spark, root))


def rescale_prediction(spark, root):
    log = _t(spark, root, "snapshot_log")
    return log.select(KEY, "observed_at", "polled_at", "aqi_index",
                      rescale(F.col("aqi_index"), 50.0).alias("scaled"))


# --- series -------------------------------------------------------------------

def lag_features(spark, root):
    return FE.lag_features(daily_series(spark, root).select(KEY, "date", "aqi_index"))


def rolling_mean(spark, root):
    return FE.rolling_means(daily_series(spark, root).select(KEY, "date", "aqi_index"))


def rolling_mean_strict(spark, root):
    return FE.rolling_means(daily_series(spark, root).select(KEY, "date", "aqi_index"), strict=True)


def smoothed_lags(spark, root):
    return FE.smoothed_lags(daily_series(spark, root).select(KEY, "date", "aqi_index")).drop("aqi_index")


def rolling_stats(spark, root):
    return FE.rolling_stats(daily_series(spark, root).select(KEY, "date", "aqi_index")).drop("aqi_index")


def lead_targets(spark, root):
    return FE.lead_targets(daily_series(spark, root).select(KEY, "date", "aqi_index"))


def forward_fill(spark, root):
    return S.forward_fill(daily_series(spark, root))


def backward_fill(spark, root):
    return S.backward_fill(daily_series(spark, root))


def fill_both_ways(spark, root):
    return S.fill_both_ways(daily_series(spark, root))


def interpolate_gaps(spark, root):
    return S.interpolate(daily_series(spark, root))


def fill_with_mean(spark, root):
    return S.fill_with_mean(daily_series(spark, root))


def trailing_year(spark, root):
    return S.trailing_days(daily_series(spark, root), 365)


def tail_features(spark, root):
    return S.tail_features(daily_series(spark, root))


def latest_row(spark, root):
    return S.latest_row(daily_series(spark, root))


def head_tail(spark, root):
    return S.head_tail(daily_series(spark, root), 5)


def trend_table(spark, root):
    return FE.trend_table(daily_series(spark, root))


# --- weather fill -------------------------------------------------------------

def forecast_weather_days(spark, root) -> DataFrame:
    days, _ = DI.weather_days(_t(spark, root, "weather_payloads"), ["forecast"])
    return days


def climatology(spark, root):
    return REP.climatology(daily_series(spark, root))


def fill_from_climatology(spark, root):
    return _fill_from_climatology(forecast_weather_days(spark, root), daily_series(spark, root))


def fill_weather(spark, root):
    return _fill_weather(forecast_weather_days(spark, root), daily_series(spark, root))


# --- reports ------------------------------------------------------------------

def summary_stats(spark, root):
    return ST.summary_stats(daily_series(spark, root))


def correlation_matrix(spark, root):
    return ST.correlation_matrix(daily_series(spark, root))


def pollutant_means(spark, root):
    return REP.pollutant_means(daily_series(spark, root))


def pollution_episodes(spark, root):
    """Unbroken runs of days with an index above 150, with their length and peak."""
    return _pollution_episodes(daily_series(spark, root))


def request_drift(spark, root):
    """How far the measures in valid scoring requests lie from those of the last year's training rows."""
    return distribution_drift(trailing_year(spark, root), requests.valid_requests(validate_requests(spark, root)))


def monthly_distribution(spark, root):
    return ST.monthly_distribution(daily_series(spark, root))


def history_overview(spark, root):
    return REP.history_overview(daily_series(spark, root))


def acf(spark, root):
    return ST.acf(daily_series(spark, root))


def pacf(spark, root):
    return ST.pacf(daily_series(spark, root))


def fleet_index_quantiles_approx(spark, root):
    return REP.fleet_index_quantiles_approx(daily_series(spark, root))


def quartile_rules(spark, root):
    return ST.quartile_rules(daily_series(spark, root), MEASURES)


# --- features -----------------------------------------------------------------

def calendar_features_daily(spark, root):
    cal = calendar_features(F.col("date"))
    return daily_series(spark, root).select(KEY, "date", *[v.alias(k) for k, v in cal.items()])


def calendar_parts_daily(spark, root):
    parts = calendar_parts(F.col("date"))
    return daily_series(spark, root).select(KEY, "date", *[v.alias(k) for k, v in parts.items()])


def derived_measures_daily(spark, root):
    d = derived_measures()
    order = ["temp_humidity_interaction", "pressure_wind_interaction", "temp_pressure_interaction",
             "wind_temp_interaction", "humidity_pressure_interaction", "wind_cleaning_effect",
             "pm25_pm10_ratio", "co_no2_ratio"]
    return daily_series(spark, root).select(KEY, "date", *[d[k].alias(k) for k in order])


def enhanced_features(spark, root):
    return FE.enhanced_features(daily_series(spark, root))


def training_set_compact(spark, root):
    return FE.training_set_compact(enhanced_features(spark, root))


def training_set_full(spark, root):
    return FE.training_set_full(daily_series(spark, root))


def features_for_model(spark, root):
    return FE.features_for_model(daily_series(spark, root))


def expand_horizons(spark, root):
    return FE.expand_horizons(enhanced_features(spark, root))


# --- forecasts ----------------------------------------------------------------

def harmonise_forecast(spark, root):
    return _harmonise(_t(spark, root, "published_forecasts"))


def merge_forecasts(spark, root):
    return FC.merge_forecasts(harmonise_forecast(spark, root))


def published_forecast(spark, root):
    return FC.published_forecast(merge_forecasts(spark, root))


def forecast_peak(spark, root):
    return REP.forecast_peak(published_forecast(spark, root))


def forecast_verification(spark, root):
    return FC.forecast_verification(harmonise_forecast(spark, root), daily_series(spark, root))


def metrics_long(spark, root):
    return FC.metrics_long(forecast_verification(spark, root))


def provider_forecast_next3(spark, root):
    return DI.provider_forecast_next3(_t(spark, root, "pollution_payloads"), _t(spark, root, "weather_payloads"),
                                      daily_series(spark, root))


# --- requests -----------------------------------------------------------------

def validate_requests(spark, root):
    return requests.validate_requests(_t(spark, root, "score_requests"))


def request_rejects(spark, root):
    """Rejected scoring requests with the names of their failing measures."""
    return requests.rejected_requests(validate_requests(spark, root))


def request_features(spark, root):
    return FE.request_features(requests.valid_requests(validate_requests(spark, root)))


def heuristic_index(spark, root):
    return FE.heuristic_index(requests.valid_requests(validate_requests(spark, root)))


# --- feature store ------------------------------------------------------------


def _export_split(spark, root):
    """The archive split by export: the earliest export run, and all later ones."""
    rows = archive.clean_archive(_t(spark, root, "daily_archive"))
    first = rows.agg(F.min("exported_at")).first()[0]
    old = archive.latest_export(rows.filter(F.col("exported_at") == F.lit(first)))
    new = archive.latest_export(rows.filter(F.col("exported_at") > F.lit(first)))
    return old, new


def feature_group_upsert(spark, root, name: str = "daily_measures", version: int = 1):
    """Build a group from the first export, then merge every later export into it."""
    store = sess.run_dir(spark, "feature_store")
    old, new = _export_split(spark, root)
    FS.upsert_group(spark, old, store, name, version)
    return FS.upsert_group(spark, new, store, name, version)


def feature_group_read(spark, root, name: str = "daily_measures", version: int = 1):
    """Store the archive as version 1 of daily_measures, and read the group asked for; an unknown one has no rows."""
    store = sess.run_dir(spark, "feature_store")
    FS.upsert_group(spark, daily_series(spark, root), store, "daily_measures", 1)
    return FS.read_group(spark, store, name, version)


def feature_view(spark, root):
    return FS.feature_view(feature_group_read(spark, root))


def station_timeline(spark, root):
    """Daily index and pollutants per station from archive, payloads, live feed and forecast, the first that knows a day."""
    store = sess.run_dir(spark, "station_timeline")
    sources = {
        "archive": daily_series(spark, root),
        "payloads": daily_index_from_payloads(spark, root),
        "live": live.live_daily_index(_t(spark, root, "live_feed")),
        "forecast": FC.published_forecast(merge_forecasts(spark, root), fail_when_empty=False).select(KEY, "date", F.col("predicted_aqi").alias("aqi_index")),
    }
    for source, rows in sources.items():
        timeline = TL.add_source(spark, rows, source, store)
    return timeline


def reading_versions(spark, root, as_of: _dt.datetime = DI.DEFAULT_AS_OF):
    """Every version of each hourly reading; the daily index as known at ``as_of`` is written beside them."""
    base = sess.run_dir(spark, "reading_versions")
    versions = RV.reading_versions(RV.add_payloads(spark, _t(spark, root, "pollution_payloads"), base))
    RV.daily_index_at(versions, as_of).write.parquet(f"{base}/daily_index")
    return versions


# --- jobs that write ----------------------------------------------------------

def feature_table_build(spark, root, out_dir: str | None = None):
    """Load the archive, write summary and correlation reports and the feature table."""
    out_dir = out_dir or sess.run_dir(spark, "feature_table")
    paths = build_feature_table(_t(spark, root, "daily_archive"), out_dir)
    return spark.read.parquet(paths["features"])


def daily_index_job(spark, root, out_dir: str | None = None):
    out_dir = out_dir or sess.run_dir(spark, "daily_index")
    paths = DI.run_daily_index_job(_t(spark, root, "pollution_payloads"), _t(spark, root, "weather_payloads"),
                                   out_dir)
    return spark.read.parquet(paths["daily"])


# --- models -------------------------------------------------------------------


HORIZONS = ["24h", "48h", "72h"]


_SETTINGS = {"compact": lambda: repr(TR.COMPACT_BOOST), "last_year": lambda: repr(TR.LAST_YEAR_BOOST),
             "same_day": lambda: f"grown in parts {TR.SAME_DAY_FOREST!r}"}


def _family(spark, root, family):
    """Model folder for this input and these settings; other settings never share it."""
    settings = _SETTINGS[family]()
    return store.family_dir(spark, table_path(root, "daily_archive"), f"{family}-{store.digest(settings)}")


def _horizon_models(spark, directory, training, features, settings, labels=HORIZONS):
    """Metrics of the horizon models; each horizon is trained, saved and resumed by itself."""
    def one(label):
        place = f"{directory}/metrics/{label}"
        known = store.cached_metrics(spark, place)
        if known is not None:
            return known
        target = f"aqi_{label}"
        metrics, _ = TR.train_horizon_models(training, features, settings, directory, {target: TR.TARGETS[target]})
        return store.save_metrics(metrics, place)

    with ThreadPoolExecutor(max_workers=len(labels)) as pool:
        return reduce(DataFrame.unionByName, list(pool.map(one, labels)))


def horizon_models_compact(spark, root):
    """Boosted models per lead target on the 16-feature set; hold-out metrics."""
    return _horizon_models(spark, _family(spark, root, "compact"), training_set_compact(spark, root), COMPACT_FEATURES, TR.COMPACT_BOOST)


def horizon_models_last_year(spark, root, labels=tuple(HORIZONS)):
    """Boosted models per lead target on the last year's 25-feature set; hold-out metrics."""
    return _horizon_models(spark, _family(spark, root, "last_year"), training_set_full(spark, root), FULL_FEATURES, TR.LAST_YEAR_BOOST, labels)


def last_year_models(spark, root, labels=tuple(HORIZONS)) -> dict:
    """The stored last-year horizon models named by ``labels``; only those absent are trained first."""
    horizon_models_last_year(spark, root, tuple(labels))
    return store.load_family(spark, _family(spark, root, "last_year"), labels)


def same_day_forest(spark, root):
    """Random forest (100 trees, all features per split) for the same-day index; hold-out metrics."""
    directory = _family(spark, root, "same_day")
    cached = store.cached_metrics(spark, directory)
    if cached is not None:
        return cached
    data = TR.holdout_split(enhanced_features(spark, root)).persist()
    train, test = data.filter("split = 'train'"), data.filter("split = 'test'")
    model = forest.fit(train, SAME_DAY_FEATURES, "aqi_index", f"{directory}/forest", **TR.SAME_DAY_FOREST)
    m = TR.regression_metrics(model.transform(test), "aqi_index").first()
    n_train = train.count()
    data.unpersist()
    metrics = spark.createDataFrame(
        [("same_day_forest", n_train, m["n"], m["mae"], m["rmse"], m["r2"])],
        "model string, n_train long, n_test long, mae double, rmse double, r2 double")
    return store.save_metrics(metrics, directory)


def same_day_model(spark, root):
    directory = _family(spark, root, "same_day")
    if store.cached_metrics(spark, directory) is None:
        same_day_forest(spark, root)
    return store.load_cached(spark, f"{directory}/forest", forest.load)


def model_evaluation(spark, root):
    """Score the saved compact horizon models on the rebuilt test rows; absent models are skipped."""
    directory = _family(spark, root, "compact")
    models = store.load_family(spark, directory, HORIZONS)
    test = TR.holdout_split(training_set_compact(spark, root)).filter("split = 'test'").persist()
    parts = []
    for target, label in zip(["aqi_24h", "aqi_48h", "aqi_72h"], HORIZONS):
        model = models.get(label)
        if model is None:
            continue
        parts.append(TR.regression_metrics(model.transform(test), target).select(
            F.lit(label).alias("horizon"), F.col("n").alias("n_test"), "mae", "rmse", "r2"))
    if not parts:
        return spark.createDataFrame([], "horizon string, n_test long, mae double, rmse double, r2 double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feature_store_training(spark, root, model_name: str = "aqi_same_day"):
    """Upsert features into a group, train a default boosted model on its view, record the run."""
    registry = f"{store.model_root(spark, table_path(root, 'daily_archive'))}/registry"
    return train_from_feature_store(spark, enhanced_features(spark, root), registry, model_name)


def direct_forecast_next3(spark, root):
    models = last_year_models(spark, root)
    by_h = {1: models.get("24h"), 2: models.get("48h"), 3: models.get("72h")}
    return SC.direct_forecast(daily_series(spark, root), by_h)


def day_ahead_forecast(spark, root, test_from: _dt.date = DA.TEST_FROM):
    """Forecasts one, two and three days ahead, with a back-test and the next three days written beside them."""
    directory = store.family_dir(spark, table_path(root, "daily_archive"), f"day_ahead-{store.digest(f'{TR.LAST_YEAR_BOOST!r} {test_from}')}")
    forecasts = DA.day_ahead_forecast(daily_series(spark, root), directory, test_from=test_from)
    base = sess.run_dir(spark, "day_ahead")
    forecasts.write.parquet(f"{base}/forecasts")
    forecasts = spark.read.schema(forecasts.schema).parquet(f"{base}/forecasts")
    DA.backtest(forecasts).write.parquet(f"{base}/metrics")
    latest = F.max("date").over(S.whole())
    forecasts.withColumn("latest", latest).filter("date = latest").drop("latest", "actual").write.parquet(f"{base}/next_days")
    return forecasts


def carry_forward_forecast(spark, root):
    model = last_year_models(spark, root, ["72h"]).get("72h")
    return SC.carry_forward(expand_horizons(spark, root), model)


def latest_backcheck(spark, root):
    return SC.latest_backcheck(enhanced_features(spark, root), same_day_model(spark, root))


def request_scoring(spark, root):
    """Score valid requests with the 72h last-year model; the rejected ones are written apart."""
    model = last_year_models(spark, root, ["72h"]).get("72h")
    checked = validate_requests(spark, root)
    requests.rejected_requests(checked).write.mode("overwrite").parquet(
        f"{sess.run_dir(spark, 'request_scoring')}/rejects")
    return SC.score_requests(requests.valid_requests(checked), model)


def request_scoring_fallback(spark, root):
    """Score valid requests with the first stored model there is, else by formula; nothing is trained."""
    stored = store.load_family(spark, _family(spark, root, "last_year"), HORIZONS)
    first = next((model for model in stored.values() if model is not None), None)
    return SC.score_or_formula(requests.valid_requests(validate_requests(spark, root)), first)


def shapley_values(spark, root):
    """Attributions of the 24h last-year model on its training rows.

    They are written once beside the model (they depend only on it and the
    input), so importance and dependence reports read them back.
    """
    path = f"{_family(spark, root, 'last_year')}/_shapley_24h"
    if not store.exists(spark, f"{path}/_SUCCESS"):
        model = last_year_models(spark, root, ["24h"]).get("24h")
        rows = training_set_full(spark, root)
        EX.shapley_values(rows, FULL_FEATURES, model).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def local_surrogates(spark, root):
    """Top quartile-bin rules and their local weights for every row of the last-year feature set."""
    model = last_year_models(spark, root, ["24h"]).get("24h")
    return _local_surrogates(training_set_full(spark, root), FULL_FEATURES, EX.pipeline_scorer(model))


def feature_importance(spark, root):
    return EX.feature_importance(shapley_values(spark, root))


def attribution_dependence(spark, root):
    rows = training_set_full(spark, root)
    return EX.attribution_dependence(shapley_values(spark, root), rows, "pm2_5")


# --- incremental and streaming --------------------------------------------------


DEFAULT_CUTOFF = _dt.datetime(2027, 1, 1, 12, tzinfo=_dt.timezone.utc)


def incremental_daily_refresh(spark, root, cutoff: _dt.datetime = DEFAULT_CUTOFF, state_dir: str | None = None):
    """Build the daily table from payloads before ``cutoff``, then refresh it from the rest."""
    state_dir = state_dir or sess.run_dir(spark, "incremental_daily")
    pol, wea = _t(spark, root, "pollution_payloads"), _t(spark, root, "weather_payloads")
    cut = F.lit(cutoff).cast("timestamp")
    INC.refresh(pol.filter(F.col("fetched_at") < cut), wea.filter(F.col("fetched_at") < cut), state_dir)
    INC.refresh(pol.filter(F.col("fetched_at") >= cut), wea.filter(F.col("fetched_at") >= cut), state_dir)
    return INC.read_daily(spark, state_dir)


def _stream_dirs(spark, job):
    base = sess.run_dir(spark, job)
    return base, f"{base}/_checkpoint"


def snapshot_stream_ingest(spark, root, drop_repeats: bool = False):
    sess.prepare(spark)
    base, ckpt = _stream_dirs(spark, "snapshot_ingest")
    STR.run(STR.snapshot_ingest(stream_table(spark, root, "snapshot_log"), f"{base}/readings", ckpt, drop_repeats))
    return spark.read.parquet(f"{base}/readings")


def stream_daily_index(spark, root):
    sess.prepare(spark)
    base, ckpt = _stream_dirs(spark, "stream_daily_index")
    STR.run(STR.daily_index(stream_table(spark, root, "snapshot_log"), base, ckpt))
    return spark.read.parquet(f"{base}/daily").select(
        KEY, "date", "aqi_index", "provider_index", "n_hours", *POLLUTANTS)


def stream_feature_refresh(spark, root):
    sess.prepare(spark)
    base, ckpt = _stream_dirs(spark, "stream_feature_refresh")
    STR.run(STR.feature_refresh(stream_table(spark, root, "daily_archive"), base, ckpt))
    return spark.read.parquet(f"{base}/features").select(KEY, *FEATURE_TABLE)


def stream_live_index(spark, root):
    sess.prepare(spark)
    base, ckpt = _stream_dirs(spark, "stream_live_index")
    STR.run(STR.live_index(stream_table(spark, root, "live_feed"), base, ckpt))
    return spark.read.parquet(f"{base}/latest").select(KEY, "fetched_at", "aqi", "status")


def stream_category_changes(spark, root):
    """Each change of a station's live health category, from the streamed live feed."""
    sess.prepare(spark)
    base, ckpt = _stream_dirs(spark, "stream_category_changes")
    STR.run(STR.category_changes(stream_table(spark, root, "live_feed"), base, ckpt))
    return STR.read_category_changes(spark, base)


def stream_request_scoring(spark, root):
    sess.prepare(spark)
    model = last_year_models(spark, root, ["72h"]).get("72h")
    base, ckpt = _stream_dirs(spark, "stream_request_scoring")
    STR.run(STR.request_scoring(stream_table(spark, root, "score_requests"), base, ckpt,
                                lambda valid: SC.score_requests(valid, model)))
    return spark.read.parquet(f"{base}/scored").select(
        "request_id", KEY, "received_at", "predicted_aqi", "category", "method")


# --- jobs that write their result -------------------------------------------------

def _landed_days(spark, root, base: str) -> tuple[DataFrame, DataFrame]:
    """Hourly readings, written once, and the daily rows made from them."""
    hourly, _ = DI.hourly_readings(_t(spark, root, "pollution_payloads"))
    hourly.write.parquet(f"{base}/hourly")
    hourly = spark.read.schema(hourly.schema).parquet(f"{base}/hourly")
    days, _ = DI.weather_days(_t(spark, root, "weather_payloads"))
    return hourly, DI.daily_from_hourly(hourly, days)


def station_coverage_report(spark, root):
    """Per station and month: days with an index, days filled by each step, and hours behind the daily means."""
    hourly, daily = _landed_days(spark, root, sess.run_dir(spark, "station_coverage"))
    return COV.station_coverage(daily, hourly)


def archive_reconciliation(spark, root):
    """The archive against rows rebuilt from payloads; station-dates that only one side has are written apart."""
    base = sess.run_dir(spark, "archive_reconciliation")
    sides = []
    for name, rows in (("archive", daily_series(spark, root)), ("rebuilt", daily_index_from_payloads(spark, root))):
        rows.write.parquet(f"{base}/{name}")
        sides.append(spark.read.schema(rows.schema).parquet(f"{base}/{name}"))
    report, lone = COV.reconcile(*sides)
    lone.write.parquet(f"{base}/one_side_only")
    return report


def corrected_forecast(spark, root):
    """Forecasts less their source's known mean error; accuracy and the corrected next three days are written beside them."""
    base = sess.run_dir(spark, "corrected_forecast")
    forecasts = harmonise_forecast(spark, root)
    forecasts.write.parquet(f"{base}/published")
    forecasts = spark.read.schema(forecasts.schema).parquet(f"{base}/published")
    corrected = _write_and_read(spark, CO.corrected_forecast(forecasts, daily_series(spark, root)), "corrected_forecast", "forecasts")
    CO.correction_accuracy(corrected).write.parquet(f"{base}/accuracy")
    CO.corrected_next_days(forecasts, corrected).write.parquet(f"{base}/next_days")
    return corrected


def daily_csv_exchange(spark, root, folder: str | None = None):
    """Export the daily series with station names as CSV, and import it again."""
    folder = folder or sess.run_dir(spark, "daily_csv")
    export_csv(named_days(daily_series(spark, root), _t(spark, root, "stations")), folder)
    return import_csv(spark, folder)


def _write_and_read(spark, df: DataFrame, job: str, name: str, partition_by: str | None = None) -> DataFrame:
    path = f"{sess.run_dir(spark, job)}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def holdout_split(spark, root):
    return TR.holdout_split(training_set_compact(spark, root)).select(KEY, "date", "split")


def enhanced_features_job(spark, root):
    """The 28-column feature table, written (overwrite) and read back."""
    return _write_and_read(spark, enhanced_features(spark, root), "enhanced_features", "features")


def provider_forecast_next3_job(spark, root):
    """The provider's three-day forecast, written with the quarantined payloads."""
    base = sess.run_dir(spark, "provider_forecast")
    pol = _t(spark, root, "pollution_payloads")
    wea = _t(spark, root, "weather_payloads")
    payloads.rejects(payloads.parse_pollution(pol, ["forecast"])).write.mode("overwrite").parquet(
        f"{base}/rejects/pollution")
    payloads.rejects(payloads.parse_weather(wea, ["forecast"])).write.mode("overwrite").parquet(
        f"{base}/rejects/weather")
    df = provider_forecast_next3(spark, root)
    df.write.mode("overwrite").parquet(f"{base}/forecast")
    return spark.read.parquet(f"{base}/forecast").select(*df.columns)


def validate_requests_job(spark, root):
    """All requests with their verdict; the rejected ones are also written as a rejects table."""
    checked = validate_requests(spark, root)
    base = sess.run_dir(spark, "validate_requests")
    requests.rejected_requests(checked).write.mode("overwrite").parquet(f"{base}/rejects")
    return checked


def direct_forecast_next3_job(spark, root):
    return _write_and_read(spark, direct_forecast_next3(spark, root), "direct_forecast", "forecast")


def feature_importance_job(spark, root):
    return _write_and_read(spark, feature_importance(spark, root), "feature_importance", "importance")
