"""Declared schemas of the landed tables and a typed reader.

Reading with a declared schema keeps column types stable across files and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airspark.columns import MEASURES, POLLUTANTS

_D = T.DoubleType()
_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()
_I = T.IntegerType()


def _f(name, typ):
    return T.StructField(name, typ, True)


SCHEMAS: dict[str, T.StructType] = {
    "stations": T.StructType([
        _f("station_id", _L), _f("station_code", _S), _f("name", _S), _f("latitude", _D),
        _f("longitude", _D), _f("elevation_m", _D), _f("timezone", _S), _f("opened_on", T.DateType()),
        _f("provider", _S)]),
    "pollution_payloads": T.StructType([
        _f("batch_id", _L), _f("station_id", _L), _f("kind", _S), _f("requested_from", _TS),
        _f("requested_to", _TS), _f("fetched_at", _TS), _f("http_status", _I), _f("body", _S)]),
    "weather_payloads": T.StructType([
        _f("batch_id", _L), _f("station_id", _L), _f("kind", _S), _f("fetched_at", _TS),
        _f("http_status", _I), _f("body", _S)]),
    "live_feed": T.StructType([
        _f("station_id", _L), _f("fetched_at", _TS), _f("http_status", _I), _f("body", _S)]),
    "snapshot_log": T.StructType(
        [_f("station_id", _L), _f("observed_at", _TS), _f("polled_at", _TS)]
        + [_f(c, _D) for c in POLLUTANTS] + [_f("aqi_index", _I)]),
    "daily_archive": T.StructType(
        [_f("station_id", _L), _f("date", _S), _f("aqi_index", _D)]
        + [_f(c, _D) for c in MEASURES] + [_f("exported_at", _TS)]),
    "published_forecasts": T.StructType([
        _f("station_id", _L), _f("source", _S), _f("issued_at", _TS), _f("forecast_date", _S),
        _f("aqi_index", _D), _f("predicted_aqi", _I)]),
    "score_requests": T.StructType([
        _f("request_id", _L), _f("station_id", _L), _f("received_at", _TS), _f("body", _S)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class MissingColumnError(ValueError):
    """A required input column is absent."""


#: Columns that the files themselves must have; a declared schema would supply them as NULL.
REQUIRED = {"daily_archive": ("date",)}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    if name in REQUIRED:
        missing = set(REQUIRED[name]) - set(spark.read.parquet(table_path(root, name)).columns)
        if missing:
            raise MissingColumnError(f"{name} has no column {', '.join(sorted(missing))}")
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """The same table read as a file stream: each new file under its path is new rows.

    A table stored as a folder is streamed as is; a table stored as a single
    file is streamed from its folder with a file-name filter.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)
