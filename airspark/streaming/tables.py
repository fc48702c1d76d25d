"""Keyed Parquet tables updated in place, one touched partition at a time.

Plain Parquet has no MERGE, so an upsert reads only the partitions the
update touches (their values are few: dates or station buckets), resolves
each key, cuts the lineage by staging the merged rows beside the table and
overwrites just those partitions (dynamic partition overwrite).  A
replayed update gives the same table, which makes micro-batch replays and
job restarts safe.  One writer per table is assumed.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark import session as sess

BUCKETS = 64
# Written after the first successful write; names starting with "_" are ignored by readers.
MARKER = "_TABLE"


def station_bucket(key: Column, buckets: int = BUCKETS) -> Column:
    """A stable bucket of the station key, used to partition per-station tables."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")))


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same call."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def mark_table(spark: SparkSession, path: str) -> None:
    """Record that the table at ``path`` has been written at least once."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/{MARKER}")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(p, True).close()


def upsert(updates: DataFrame, path: str, keys: Sequence[str], partition_col: str,
           order: Sequence[str] | None = None, replace_partitions: bool = False) -> None:
    """Merge ``updates`` into the table at ``path``.

    Per key the row with the greatest ``order`` wins; without ``order`` the
    update wins over the stored row.  With ``replace_partitions`` the touched
    partitions are replaced by the updates alone (the caller recomputed them
    whole).
    """
    spark = updates.sparkSession
    sess.shared_dir(spark)
    keys = list(keys)
    cols = updates.columns
    # computed once: the touched partition values and the merge both read it
    updates = updates.persist()
    touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not touched:
        updates.unpersist()
        return
    if replace_partitions:
        merged = updates
    else:
        both = updates.withColumn("__new", F.lit(1))
        if table_exists(spark, path):
            stored = spark.read.parquet(path).filter(F.col(partition_col).isin(touched)).select(*cols)
            both = stored.withColumn("__new", F.lit(0)).unionByName(both)
        rank = F.struct(*[F.col(c) for c in (order or [])], F.col("__new"))
        rest = [c for c in cols if c not in keys]
        merged = (both.groupBy(*keys).agg(F.max_by(F.struct(*rest), rank).alias("__r"))
                  .select(*keys, *[F.col(f"__r.{c}").alias(c) for c in rest]))
    # Materialise the merged partitions before replacing them: they are computed from the
    # files being overwritten.  A staging Parquet folder beside the table cuts the lineage.
    staging = f"{path}/_staging/{uuid.uuid4().hex}"
    merged.select(*cols).write.parquet(staging)
    (spark.read.parquet(staging).hint("rebalance", partition_col)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    _remove(spark, staging)
    mark_table(spark, path)
    updates.unpersist()


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(path)
