"""One keyed table of daily rows per station, filled from several sources by priority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.columns import KEY
from airspark.functions.parsing import nan_to_null
from airspark.plans.feature_store import upsert_group

#: Sources of a station's day; the first that knows the day supplies the whole row.
SOURCES = ("archive", "payloads", "live", "forecast")
TIMELINE_VALUES = ["aqi_index", "pm2_5", "pm10", "co", "no2", "o3", "so2", "nh3"]
TIMELINE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("date", T.DateType()), T.StructField("source", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in TIMELINE_VALUES])


def add_source(spark: SparkSession, rows: DataFrame, source: str, root: str, name: str = "station_timeline", version: int = 1) -> DataFrame:
    """Merge the days that ``source`` knows into the stored timeline, and return the timeline.

    Rows without an index take no part.  Pollutants that the source lacks are
    NULL; values of two sources are never combined.  Sources can be written in
    any order and again.
    """
    if source not in SOURCES:
        raise ValueError(f"unknown source {source!r}; known are {', '.join(SOURCES)}")
    known = rows.filter(nan_to_null(F.col("aqi_index").cast("double")).isNotNull()).withColumn("source", F.lit(source))
    rank = F.array_position(F.array(*map(F.lit, SOURCES)), F.col("source"))
    return upsert_group(spark, known, root, name, version, schema=TIMELINE_SCHEMA, priority=rank)
