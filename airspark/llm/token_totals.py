"""Token totals by source, language and tokenizer version, kept current by signed deltas.

A store is a folder of append-only Parquet tables.  Each batch adds its signed entries to
``ledger`` and their sums to ``deltas``, both under a name of its own, and then one row to
``commits``.  Only committed work is read, and only once for each batch, so a batch can be
sent again after a failure or by mistake.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.llm.tables import written
from airspark.llm.tokens import encoded, ship_vocabulary

KEYS = ["source", "lang", "tokenizer"]
_ENTRY = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
_DELTA = "source string, lang string, tokenizer string, documents long, tokens long"


def token_counts(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """Changes that insert or revise documents: doc_id, source, lang, tokenizer, n_tokens, deleted.

    docs: doc_id, text, source and lang.  A null text has no tokens.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in encoded(name, batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["source"], batch["lang"], pa.array([len(x) for x in texts], pa.int64())],
                                             ["doc_id", "source", "lang", "n_tokens"])

    return docs.select("doc_id", "text", "source", "lang").mapInArrow(run, "doc_id long, source string, lang string, n_tokens long").select(
        "doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens", F.lit(False).alias("deleted"))


def _committed(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    """Rows of one attempt for each committed batch."""
    try:
        commits = spark.read.schema("batch string, attempt string").parquet(f"{store}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    valid = commits.groupBy("batch").agg(F.min("attempt").alias("attempt")).select("attempt")
    return spark.read.schema(f"{schema}, attempt string").parquet(f"{store}/{table}").join(valid, "attempt", "left_semi").drop("attempt")


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Apply a batch of changes; False if a batch of that name is committed already.

    changes: doc_id, source, lang, tokenizer, n_tokens, deleted.  A document has one current
    count for each tokenizer: a change replaces it, under its old source and language too,
    and a deletion takes it away.  Deleting an unknown document does nothing.  If a batch
    has several changes for one document, a deletion wins, then the largest count.  Rows
    without doc_id are ignored.
    """
    spark = changes.sparkSession
    try:
        if not spark.read.schema("batch string, attempt string").parquet(f"{store}/commits").where(F.col("batch") == batch).isEmpty():
            return False
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    attempt = uuid.uuid4().hex
    new = changes.where("doc_id is not null").groupBy("doc_id", "tokenizer").agg(
        F.max(F.struct(F.coalesce("deleted", F.lit(False)).alias("deleted"), F.coalesce("n_tokens", F.lit(0)).alias("tokens"), "source", "lang")).alias("x"))
    new = written(new.select("doc_id", "tokenizer", "x.*"), "token_totals")  # counted once, used twice
    old = _committed(spark, store, "ledger", _ENTRY).groupBy("doc_id", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
    # every new count, and minus the count that it replaces
    gone = old.join(new.select("doc_id", "tokenizer"), ["doc_id", "tokenizer"], "left_semi").select(
        "doc_id", *KEYS, (-F.col("documents")).alias("documents"), (-F.col("tokens")).alias("tokens"))
    entries = new.where("not deleted").select("doc_id", *KEYS, F.lit(1).cast("long").alias("documents"), "tokens").union(gone)
    entries.write.parquet(f"{store}/ledger/attempt={attempt}")
    entries = spark.read.schema(_ENTRY).parquet(f"{store}/ledger/attempt={attempt}")
    entries.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).write.parquet(f"{store}/deltas/attempt={attempt}")
    spark.createDataFrame([(batch, attempt)], "batch string, attempt string").coalesce(1).write.mode("append").parquet(f"{store}/commits")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Current documents and tokens by source, lang and tokenizer; groups without documents are left out."""
    return _committed(spark, store, "deltas", _DELTA).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents <> 0")
