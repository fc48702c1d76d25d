"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and all but the last return
the same columns.  ``run`` writes every stage to the shared folder and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.llm.decontamination import benchmark_matches, is_contaminated, without_spans
from airspark.llm.line_quality import train_field, with_quality
from airspark.llm.line_runs import without_later_copies
from airspark.llm.near_copies import without_near_copies
from airspark.llm.packing import packed_sequences
from airspark.llm.queries import vocabulary
from airspark.llm.tables import narrow, small_batches, wide, written


def _narrow(docs: DataFrame) -> DataFrame:
    return narrow(docs, "doc_id", "text")


def _wide(rows: DataFrame, columns: list[str]) -> DataFrame:
    return wide(rows, columns, "doc_id", "text")


def _recounted(docs: DataFrame) -> DataFrame:
    """Set n_chars, if there is one, to the length of the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose lines are good for 0.3 of their length or more."""
    small_batches(spark)
    field = train_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _wide(with_quality(_narrow(docs), field).where("score >= 0.3"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete runs of lines that stand earlier; documents of which nothing is left go."""
    small_batches(spark)
    rows = without_later_copies(_narrow(docs)).where("n_removed = 0 or trim(text) <> ''")
    return _recounted(_wide(rows, docs.columns))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with 0.8 of their runs of five words in common."""
    small_batches(spark)
    return without_near_copies(docs, size=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with one word in twenty or more from passages of benchmark items, and cut such passages from the others."""
    small_batches(spark)
    found = benchmark_matches(_narrow(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _recounted(_wide(found.where(~is_contaminated()).withColumn("text", without_spans()), docs.columns))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, in as few as it can."""
    small_batches(spark)
    return packed_sequences(docs, vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", quality),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
