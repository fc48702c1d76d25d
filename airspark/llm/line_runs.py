"""Removal of repeated line runs, by a suffix array over the lines of a corpus.

Suffixes are ranked by prefix doubling: two positions have the same rank on level k if
their next 2^k lines are equal, and smaller ranks sort first.  A run of any length is named
by the ranks of two overlapping stretches of 2^k lines.  The positions that share a run are
an interval of the suffix array whose longest common prefix covers it, and all but the
first of them are later copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airspark.llm.tables import narrow, wide, written

_PLACE = ["doc_id", "row", "line"]


def _row() -> Column:
    """Key of a document: rows with the same doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once: place, hash, words (one at least), and the stretch of neighbours among them."""
    split = docs.select("doc_id", _row().alias("row"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
    lines = written(split.select(*_PLACE, F.xxhash64("content").alias("hash"), (
        F.length("content") - F.length(F.replace("content", F.lit(" "))) + 1).alias("words")), "line_runs")
    often = lines.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    found = lines.join(often, "hash").dropDuplicates(["row", "line"])
    order = Window.partitionBy("row").orderBy("line")
    return found.withColumn("stretch", F.col("line") - F.row_number().over(order)).withColumn("upto", F.sum("words").over(order))


def _ranked(rows: DataFrame, level: int) -> DataFrame:
    """Add the rank of the next 2^level lines, from the ranks of the two halves."""
    if level:
        order = Window.partitionBy("row", "stretch").orderBy("line")
        halves = {"a": F.element_at("ranks", -1), "b": F.coalesce(F.lead(F.element_at("ranks", -1), 1 << (level - 1)).over(order), F.lit(-1))}
    else:
        halves = {"a": F.col("hash"), "b": F.lit(0)}
    rows = rows.withColumns(halves)
    names = written(rows.select("a", "b").distinct().repartitionByRange("a", "b").sortWithinPartitions("a", "b").withColumn(
        "rank", F.monotonically_increasing_id()), "line_runs")
    return written(rows.join(names, ["a", "b"]).withColumn("ranks", F.concat("ranks", F.array("rank"))).drop("a", "b", "rank"), "line_runs")


def later_copies(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Lines inside a run of ``least_words`` words or more that also stands earlier: doc_id, row, line.

    Every such run is covered by shortest runs of that many words, counted on from a line
    or back from it, so only these are compared.  They have ``least_words`` lines at most.
    """
    rows = written(_repeated_lines(docs), "line_runs").withColumn("ranks", F.array().cast("array<long>"))
    most = rows.groupBy("row", "stretch").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0] or 0
    for level in range(min(most, least_words).bit_length()):
        rows = _ranked(rows, level)

    order = Window.partitionBy("row", "stretch").orderBy("line")
    seen = F.collect_list(F.struct("ranks", "upto", (F.col("upto") - F.col("words")).alias("before")))
    runs = rows.select(*_PLACE, F.col("upto").alias("end"), (F.col("upto") - F.col("words")).alias("begin"),
                       seen.over(order.rowsBetween(0, least_words - 1)).alias("on"), seen.over(order.rowsBetween(1 - least_words, 0)).alias("back"))
    runs = runs.withColumns({
        "n_on": F.size(F.filter("on", lambda x: x["upto"] < F.col("begin") + least_words)) + 1,
        "n_back": F.size(F.filter("back", lambda x: x["before"] > F.col("end") - least_words)) + 1})

    def named(side: str, count: str, first: Column, line: Column) -> Column:
        level = F.floor(F.log2(count)).cast("int")
        rank = lambda at: F.get(F.get(F.col(side), at.cast("int"))["ranks"], level)
        return F.when(F.col(count) <= F.size(side), F.struct(
            F.col(count).alias("n"), rank(first).alias("a"), rank(first + F.col(count) - F.pow(F.lit(2), level)).alias("b"), line.alias("start")))

    runs = runs.select("doc_id", "row", F.explode(F.array_distinct(F.array_compact(F.array(
        named("on", "n_on", F.lit(0), F.col("line")),
        named("back", "n_back", F.size("back") - F.col("n_back"), F.col("line") - F.col("n_back") + 1))))).alias("run")).select(
        "doc_id", "row", "run.*")
    runs = written(runs, "line_runs")
    first = runs.groupBy("n", "a", "b").agg(F.min(F.struct("doc_id", "row", "start")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = runs.join(first, ["n", "a", "b"]).where(F.struct("doc_id", "row", "start") > F.col("first"))
    return later.select("doc_id", "row", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)).alias("line")).distinct()


def without_later_copies(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Delete line runs that stand earlier in the corpus, and keep their first copy.

    docs: doc_id, text and any other columns; all are kept but for n_removed, which is the
    number of lines deleted from a text.  Earlier means a smaller doc_id, then an earlier
    line; a null doc_id comes first.  A run has ``least_words`` words at least, and may span
    lines or lie in one; blanks separate words, and an empty line counts as one.  Rows with
    the same doc_id and text count as one document.  A null text stays null.
    """
    gone = later_copies(docs, least_words).groupBy("row").agg(F.collect_list("line").alias("_gone"))  # within a document
    lines = F.split("text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    columns = [x for x in docs.columns if x != "n_removed"]
    rows = narrow(docs.select(*(F.col(f"`{x}`") for x in columns)), "doc_id", "text")
    rows = rows.withColumn("row_", _row()).join(gone.withColumnRenamed("row", "row_"), "row_", "left").withColumn(
        "text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))).withColumn(
        "n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
    return wide(rows, [*columns, "n_removed"], "doc_id", "text", "n_removed")
