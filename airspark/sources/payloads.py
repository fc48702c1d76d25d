"""Landed HTTP payloads (pollution and weather JSON) to rows.

Bodies are parsed once with ``from_json`` against a declared schema, in
permissive mode, so a malformed body gives NULL instead of failing the job.
Values are read as text and converted with checked casts, so one odd field
never nulls its neighbours.  Invalid payloads are returned as a rejects
DataFrame with a reason rather than silently dropped.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.columns import POLLUTANTS, WEATHER
from airspark.functions.parsing import finite_or_null

# Typed body schemas.  Spark's JSON reader keeps partial results, so a value of
# the wrong type (a string where a number belongs, a fractional dt) becomes
# NULL on its own without nulling its neighbours, and numbers are parsed
# straight to doubles.  Unknown component names are simply not read.
POLLUTION_BODY = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("dt", T.LongType()),
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField("components", T.StructType([T.StructField(p, T.DoubleType()) for p in POLLUTANTS])),
    ]))),
])

# Provider names of the daily weather arrays, mapped to our column names.
WEATHER_ARRAYS = {
    "temperature": "temperature_2m_mean",
    "humidity": "relative_humidity_2m_mean",
    "pressure": "pressure_msl_mean",
    "wind_speed": "wind_speed_10m_mean",
}

WEATHER_BODY = T.StructType([
    T.StructField("daily", T.StructType(
        [T.StructField("time", T.ArrayType(T.StringType()))]
        + [T.StructField(a, T.ArrayType(T.DoubleType())) for a in WEATHER_ARRAYS.values()])),
])

PAYLOAD_COLUMNS = ["batch_id", "station_id", "kind", "fetched_at"]


def _kinds(df: DataFrame, kinds: Iterable[str] | None) -> DataFrame:
    return df if kinds is None else df.filter(F.col("kind").isin(list(kinds)))


def _is_object(body: Column) -> Column:
    return F.ltrim(body).startswith("{")


def _reason(body, checks) -> Column:
    """Why a payload is rejected; the JSON validity probe runs only on rejected rows."""
    expr = F.when(body.isNull(), F.lit("null body")).when(
        ~_is_object(body) | F.get_json_object(body, "$").isNull(), F.lit("malformed json"))
    for cond, text in checks:
        expr = expr.when(cond, F.lit(text))
    return expr


def parse_pollution(payloads: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    """Payload rows with the parsed body and a rejection reason (NULL when valid)."""
    df = _kinds(payloads, kinds).withColumn("parsed", F.from_json("body", POLLUTION_BODY))
    valid = F.col("parsed.list").isNotNull()
    reason = F.when(~valid | F.col("body").isNull(), _reason(F.col("body"), [
        (F.lit(True), "list is not an array")]))
    return df.withColumn("reject_reason", reason)


def rejects(parsed: DataFrame) -> DataFrame:
    """One row per invalid landed payload with the reason (repeated landings once)."""
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select("batch_id", "station_id", "kind", "fetched_at", "http_status",
                    F.col("reject_reason").alias("reason"))
            .dropDuplicates(["batch_id"]))


def pollution_records(parsed: DataFrame, keep_undated: bool = False) -> DataFrame:
    """One row per list element of each valid pollution payload.

    ``position`` is the element's 0-based index in the list.  Elements without
    an integer ``dt`` are skipped unless ``keep_undated``.  Repeated landings of
    one batch are not collapsed here; callers that need distinct rows collapse
    on (batch_id, position), and last-arrival dedup is indifferent to them.
    """
    # An invalid body parses to a NULL list.  The outer explode keeps the parse in a
    # single projection: a plain explode (or a filter on the reject reason) makes the
    # optimizer add a size(list) > 0 filter below it, and every body is parsed twice.
    df = (parsed.select(*PAYLOAD_COLUMNS, F.posexplode_outer("parsed.list").alias("position", "rec"))
          .filter(F.col("position").isNotNull()))
    df = df.select(
        *PAYLOAD_COLUMNS,
        F.col("position").cast("int").alias("position"),
        F.timestamp_seconds(F.col("rec.dt")).alias("ts"),
        F.col("rec.main.aqi").alias("provider_index"),
        *[finite_or_null(F.col(f"rec.components.{p}")).alias(p) for p in POLLUTANTS],
    )
    return df if keep_undated else df.filter(F.col("ts").isNotNull())


def flatten_pollution(payloads: DataFrame, kinds: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Distinct hourly records (key batch_id, position) and the rejects table."""
    parsed = parse_pollution(payloads, kinds)
    records = pollution_records(parsed).dropDuplicates(["batch_id", "position"])
    return records, rejects(parsed)


def snapshot_from_current(payloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One snapshot row per valid ``current`` payload, from its first list element.

    ``polled_at`` is the fetch time and ``observed_at`` the time the reading
    describes; a poll can return an older reading, so both are kept.
    """
    parsed = parse_pollution(payloads, ["current"])
    first = F.get(F.col("parsed.list"), 0)
    rows = (parsed.filter(F.col("reject_reason").isNull() & (F.size("parsed.list") > 0))
            .select(
                "batch_id", "station_id",
                F.col("fetched_at").alias("polled_at"),
                F.timestamp_seconds(first.getField("dt")).alias("observed_at"),
                first.getField("main").getField("aqi").alias("aqi_index"),
                *[finite_or_null(first.getField("components").getField(p)).alias(p) for p in POLLUTANTS])
            .dropDuplicates(["batch_id"]))
    return rows, rejects(parsed)


def parse_weather(payloads: DataFrame, kinds: Iterable[str] | None = None) -> DataFrame:
    df = _kinds(payloads, kinds).withColumn("parsed", F.from_json("body", WEATHER_BODY))
    valid = F.col("parsed.daily.time").isNotNull()
    reason = F.when(~valid | F.col("body").isNull(), _reason(F.col("body"), [
        (F.col("parsed.daily").isNull(), "no daily object"),
        (F.lit(True), "daily.time is not an array")]))
    return df.withColumn("reject_reason", reason)


def flatten_weather(payloads: DataFrame, kinds: Iterable[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """One row per element of ``daily.time``, the parallel arrays zipped by position.

    ``get`` is bounds-safe, so a short or absent array yields NULL for that
    measure only (``arrays_zip`` would null the whole row).
    """
    parsed = parse_weather(payloads, kinds)
    df = (parsed.select(*PAYLOAD_COLUMNS, "parsed.daily",
                        F.posexplode_outer("parsed.daily.time").alias("position", "day_text"))
          .filter(F.col("position").isNotNull()))
    rows = df.select(
        *PAYLOAD_COLUMNS,
        F.col("position").cast("int").alias("position"),
        F.try_to_date(F.col("day_text"), "yyyy-MM-dd").alias("date"),
        *[finite_or_null(F.get(F.col("daily").getField(arr), F.col("position"))).alias(col)
          for col, arr in WEATHER_ARRAYS.items()],
    )
    return rows, rejects(parsed)


def latest_weather_days(weather_rows: DataFrame) -> DataFrame:
    """One weather row per (station_id, date): latest fetched_at, then greatest batch_id, wins."""
    order = F.struct("fetched_at", "batch_id")
    win = F.max_by(F.struct(*WEATHER), order)
    return (weather_rows.filter(F.col("date").isNotNull())
            .groupBy("station_id", "date")
            .agg(win.alias("w"))
            .select("station_id", "date", *[F.col(f"w.{c}").alias(c) for c in WEATHER]))
