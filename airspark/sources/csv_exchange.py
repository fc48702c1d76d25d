"""Daily rows as CSV files for other tools, and back, without loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from airspark.columns import KEY, VALUES
from airspark.plans.feature_store import read_pointer, write_pointer
from airspark.sources.tables import MissingColumnError

EXCHANGE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("station_code", T.StringType()), T.StructField("name", T.StringType()),
     T.StructField("date", T.DateType())] + [T.StructField(c, T.DoubleType()) for c in VALUES])

#: NULL is nothing between two commas and empty text is "".  A quote within a text is doubled.
_FORMAT = {"header": True, "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd", "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: A text may hold line breaks, so one task reads a whole file; this bounds it.
ROWS_PER_FILE = 1_000_000


def named_days(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """The daily series with code and name of each station, NULL for stations that aren't listed."""
    return daily.join(stations.select(KEY, "station_code", "name"), KEY, "left").select(*EXCHANGE_SCHEMA.names)


def export_csv(rows: DataFrame, folder: str) -> str:
    """Write ``rows`` as CSV files with a header line each; returns the folder of this export.

    Each export has a folder of its own under ``folder``, and the file ``_CURRENT``
    names the latest one.  So readers never see half an export.
    """
    name = f"export-{uuid.uuid4().hex}"
    rows.write.options(**_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=ROWS_PER_FILE).csv(f"{folder}/{name}")
    write_pointer(rows.sparkSession, folder, name)
    return f"{folder}/{name}"


def import_csv(spark: SparkSession, path: str, schema: T.StructType = EXCHANGE_SCHEMA, required: tuple[str, ...] = (KEY, "date")) -> DataFrame:
    """Rows of the CSV files in ``path``, or of the latest export under it.

    Columns go by the names in the header line, in any order; unknown ones are
    left out, absent ones are NULL.  The import fails if a required column is
    absent, a value doesn't fit its type, or headers differ between files.
    """
    latest = read_pointer(spark, path)
    path = f"{path}/{latest}" if latest else path
    header = spark.read.options(**_FORMAT, multiLine=True).csv(path).columns
    missing = [c for c in required if c not in header]
    if missing:
        raise MissingColumnError(f"the CSV files have no column {', '.join(missing)}")
    types = {f.name: f.dataType for f in schema.fields}
    found = T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in header])
    # the reader hands on this name for a field with nothing in it; no text can be equal to it by chance
    nothing = uuid.uuid4().hex
    rows = spark.read.schema(found).options(**_FORMAT, nullValue=nothing, emptyValue="", multiLine=True, enforceSchema=False, mode="FAILFAST").csv(path)
    return rows.selectExpr(*[f"`{f.name}`" if f.name in header else f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in schema.fields])
