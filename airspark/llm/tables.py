"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.session import run_dir


def small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers in batches of about 4 MB.

    By default a batch may hold 64 MB, once in the executor and once in the worker of each task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def written(rows: DataFrame, job: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``rows`` to a fresh shared folder and read them back.

    Cuts the lineage: a lost executor costs a read of the files, not the work before
    them, and values such as generated ids stay what they were.

    Spark holds a hundred rows or more in memory as it writes and reads files.  Where a row has megabytes,
    ``rows_per_file`` bounds that; 0 sets no bound.
    """
    path = f"{run_dir(rows.sparkSession, job)}/{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def narrow(rows: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others in one column ``others``, so that none can clash with a job's own."""
    return rows.select(*own, F.struct(F.lit(0).alias("_"), *(F.col(f"`{x}`") for x in rows.columns if x not in own)).alias("others"))


def wide(rows: DataFrame, columns: list[str], *own: str) -> DataFrame:
    """``columns`` as they were before ``narrow``, with the new values of those in ``own``."""
    return rows.select(*(F.col(f"`{x}`") if x in own else F.col("others")[x].alias(x) for x in columns))
