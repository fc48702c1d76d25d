"""Secrets in texts: candidates by pattern, false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.tables import written

#: What is given as a password, and runs of at least 16 characters of keys and tokens, with a digit and a letter.
CANDIDATE = (r"(?<=(?i:password|passwd|pwd)[=:][\"']?)[^\s\"']{6,}"
             r"|(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
#: Labelled findings to learn from, trees and their depth, and words kept on either side of a candidate.
TRAINING_FINDINGS, TREES, DEPTH, BESIDE = 20_000, 60, 12, 3

_CHANGES = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
_NUMBERS = ["length", "changes", "digits", "distinct", "coverage"]


def candidates(docs: DataFrame, path: str) -> DataFrame:
    """Strings that may be secrets: doc_id, path, word (its number in the text), candidate, beside (words around it).

    docs: doc_id, text and the column named by ``path``, which says where a text is from.
    Null and empty texts have none.
    """
    found = docs.where(F.col("text").rlike(CANDIDATE)).select("doc_id", F.col(path).cast("string").alias("path"), F.split("text", r"\s+").alias("words"))
    held = F.filter(F.transform("words", lambda x, i: F.struct(i.alias("word"), F.regexp_extract_all(x, F.lit(CANDIDATE), F.lit(0)).alias("found"))), lambda x: F.size(x["found"]) > 0)
    found = found.withColumn("x", F.explode(held)).select("doc_id", "path", "x.word", F.explode("x.found").alias("candidate"), F.concat(
        F.slice("words", F.greatest(F.col("x.word") + 1 - BESIDE, F.lit(1)), F.least(F.col("x.word"), F.lit(BESIDE))),
        F.slice("words", F.col("x.word") + 2, F.lit(BESIDE))).alias("beside"))
    return found.withColumn("beside", F.transform("beside", lambda x: F.lower(x)))


def _described(found: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the features: numbers, and the words of the path and beside the candidate."""
    letters = lambda x: F.regexp_extract_all(F.lower(x), F.lit("[a-z]{3,}"), F.lit(0))
    texts = found.select("candidate").distinct().withColumn("part", F.explode(letters("candidate")))
    known = dictionary.select(F.lower("word").alias("part")).distinct()
    covered = texts.join(known, "part").groupBy("candidate").agg(F.sum(F.length("part")).alias("covered"))
    length = F.length("candidate")
    share: dict[str, Column] = {
        "length": length.cast("double"), "changes": F.regexp_count("candidate", F.lit(_CHANGES)) / length,
        "digits": F.regexp_count("candidate", F.lit("[0-9]")) / length, "distinct": F.size(F.array_distinct(F.split("candidate", ""))) / length,
        "coverage": F.coalesce(F.col("covered") / length, F.lit(0.0))}
    return found.join(covered, "candidate", "left").withColumns(share).drop("covered").withColumn(
        "places", F.filter(F.split(F.lower(F.coalesce("path", F.lit(""))), "[^a-z0-9]+"), lambda x: x != ""))


def train_filter(findings: DataFrame, dictionary: DataFrame) -> PipelineModel | None:
    """Learn to tell secrets from other candidates.

    findings: path, candidate, beside, and secret (1 or 0); rows with a null in candidate or
    secret are ignored, and at most TRAINING_FINDINGS are used, chosen by a hash.
    dictionary: a column word.  None if the findings aren't of both kinds.
    """
    chosen = findings.where("candidate is not null and secret is not null").orderBy(F.xxhash64("candidate", "path", "beside"), "secret").limit(TRAINING_FINDINGS)
    rows = written(_described(written(chosen, "secrets"), dictionary).withColumn("secret", F.col("secret").cast("double")), "secrets")
    if rows.select("secret").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        HashingTF(inputCol="beside", outputCol="beside_words", numFeatures=1024, binary=True),
        HashingTF(inputCol="places", outputCol="path_words", numFeatures=32, binary=True),
        VectorAssembler(inputCols=[*_NUMBERS, "beside_words", "path_words"], outputCol="features"),
        RandomForestClassifier(labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=7, featureSubsetStrategy="0.3"),
    ]).fit(rows)


def secrets(docs: DataFrame, model: PipelineModel | None, dictionary: DataFrame, path: str) -> DataFrame:
    """All candidates with their probability: doc_id, path, word, candidate, score, is_secret (score of 0.5 or more).

    Without a model no candidate is known to be false: the score is null and all count as secrets.
    """
    if model is None:
        return candidates(docs, path).select("doc_id", "path", "word", "candidate", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    rows = model.transform(_described(written(candidates(docs, path), "secrets"), dictionary))
    return rows.select("doc_id", "path", "word", "candidate", F.get(vector_to_array("probability"), F.lit(1)).alias("score")).withColumn(
        "is_secret", F.coalesce(F.col("score") >= 0.5, F.lit(False)))
