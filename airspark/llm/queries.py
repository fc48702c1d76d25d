"""Jobs over the tables documents, embeddings, benchmark and labels of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.llm.decontamination import benchmark_matches, is_contaminated, n_hit
from airspark.llm.line_quality import held_out, train_field, with_quality
from airspark.llm.line_runs import without_later_copies
from airspark.llm.near_copies import near_copies
from airspark.llm.near_vectors import near_vectors
from airspark.llm.packing import pack, token_pieces
from airspark.llm.repeated_passages import without_repeats
from airspark.llm.spellings import spelling_groups, word_counts
from airspark.llm.tables import small_batches
from airspark.llm.token_store import find_places, read_store, write_store
from airspark.session import run_dir


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, sf_dir: str, name: str, *columns: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet").select(*columns or "*")


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_vectors(_table(spark, sf_dir, "embeddings", "vec_id", "embedding"), 0.9)


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in runs of 13 words from benchmark items, and in which items."""
    found = benchmark_matches(_table(spark, sf_dir, "documents", "doc_id", "text"), _table(spark, sf_dir, "benchmark"), 13)
    return found.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated(20).alias("contaminated"))


def token_id_output(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store, and read them back with their places in its index."""
    path = run_dir(spark, "token_store")
    write_store(_table(spark, sf_dir, "documents", "doc_id", "text"), vocabulary(), path, end_id=2)
    rows = read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return rows.join(find_places(_table(spark, sf_dir, "documents", "doc_id"), path).select("doc_id", "shard", "block", "offset"), "doc_id", "left")


def quality_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of each document from 0 to 1; documents of 0.3 or more are good."""
    docs = _table(spark, sf_dir, "documents", "doc_id", "text")
    scored = with_quality(docs, train_field(docs, _table(spark, sf_dir, "labels")))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def minhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs have a similarity of 0.8 or more."""
    return near_copies(_table(spark, sf_dir, "documents", "doc_id", "text"), size=2, percent=80)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines, of 50 words or more, that stand earlier in the table."""
    return without_later_copies(_table(spark, sf_dir, "documents", "doc_id", "text"), 50)


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 ids."""
    pieces = token_pieces(_table(spark, sf_dir, "documents", "doc_id", "text"), vocabulary(), 2048, end_id=0)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in earlier passages of 20 words, and a digest of the words left."""
    rows = without_repeats(_table(spark, sf_dir, "documents", "doc_id", "text"), 20)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The common form of each word, after one word in 97 has lost a letter."""
    return spelling_groups(word_counts(_table(spark, sf_dir, "documents", "doc_id", "text"), shortest=5, least=3, slip=97))
