"""Named, versioned feature groups keyed by (station_id, date) on shared storage.

A group version is a Parquet folder ``<root>/<name>/v<version>/<commit>``;
a small ``_CURRENT`` file names the live commit.  An upsert writes the
merged table to a fresh commit folder and then switches the pointer, so a
failed write never leaves a half-written group behind and readers always
see a whole version.  One writer per group is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airspark.columns import KEY, MEASURES, VALUES
from airspark.sources.tables import MissingColumnError

GROUP_SCHEMA = T.StructType(
    [T.StructField(KEY, T.LongType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in VALUES]
    + [T.StructField("version", T.IntegerType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def group_dir(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v{int(version)}"


def read_pointer(spark: SparkSession, folder: str) -> str | None:
    """Name of the live folder under ``folder``, if one was written."""
    name = _read_text(spark, f"{folder}/_CURRENT")
    return name.strip() if name else None


def write_pointer(spark: SparkSession, folder: str, name: str) -> None:
    """Make ``name`` the live folder under ``folder``."""
    _write_text(spark, f"{folder}/_CURRENT", name)


def current_commit(spark: SparkSession, root: str, name: str, version: int) -> str | None:
    commit = read_pointer(spark, group_dir(root, name, version))
    return f"{group_dir(root, name, version)}/{commit}" if commit else None


def read_group(spark: SparkSession, root: str, name: str, version: int = 1,
               schema: T.StructType = GROUP_SCHEMA) -> DataFrame:
    """The stored rows of a group version; an absent one gives an empty typed table."""
    path = current_commit(spark, root, name, version)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _conformed(batch: DataFrame, schema: T.StructType, keys: list[str]) -> DataFrame:
    """The schema's columns; a column that the batch lacks is NULL, but for keys."""
    missing = [k for k in keys if k not in batch.columns]
    if missing:
        raise MissingColumnError(f"the batch has no key column {', '.join(missing)}")
    return batch.select(*[F.col(f.name) if f.name in batch.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def upsert_group(spark: SparkSession, batch: DataFrame, root: str, name: str, version: int = 1,
                 keys=(KEY, "date"), schema: T.StructType = GROUP_SCHEMA, priority: Column | None = None) -> DataFrame:
    """Merge ``batch`` into the group: batch rows replace rows with the same key.

    Keys only in the batch are added and none are deleted.  Columns that the
    batch lacks are stored as NULL.  An empty batch writes nothing; re-applying
    a batch gives the same table.  With ``priority``, an expression over the
    group's columns, the row with the smallest value wins whichever was written
    first; a batch row still replaces its equal.  Returns the group as stored
    afterwards.
    """
    keys = list(keys)
    cols = [f.name for f in schema.fields]
    batch = _conformed(batch.withColumn("version", F.lit(int(version))), schema, keys)
    if not batch.limit(1).collect():
        return read_group(spark, root, name, version, schema)
    old = read_group(spark, root, name, version, schema)
    if priority is None:
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    else:
        def ranked(rows: DataFrame, stored: int) -> DataFrame:
            values = F.struct(*[c for c in cols if c not in keys])
            return rows.select(*keys, F.struct(priority.alias("priority"), F.lit(stored).alias("stored"), values.alias("row")).alias("best"))

        merged = ranked(old, 1).unionByName(ranked(batch, 0)).groupBy(*keys).agg(F.min("best").alias("best"))
        merged = merged.select(*[F.col(c) if c in keys else F.col(f"best.row.{c}").alias(c) for c in cols])
    commit = uuid.uuid4().hex
    path = f"{group_dir(root, name, version)}/{commit}"
    merged.write.mode("errorifexists").parquet(path)
    write_pointer(spark, group_dir(root, name, version), commit)
    return read_group(spark, root, name, version, schema)


def feature_view(group: DataFrame, label: str = "aqi_index", features=MEASURES) -> DataFrame:
    """Labelled projection: the index as label, the other measures as an ordered array."""
    return group.select(KEY, "date", F.col(label).alias("label"),
                        F.array(*[F.col(c).cast("double") for c in features]).alias("features"))
