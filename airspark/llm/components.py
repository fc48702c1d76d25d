"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.tables import written


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour, or to itself."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and all its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has a link.

    links: columns a and b (long).  Loops and rows with a null are ignored, repeated
    links count once, and no links give no rows.  Returns node and component, one row
    per node.  A hub's links are spread by the skew-join handling of Spark; no group is
    gathered in one task, and every round ends in a written table.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = written(links.distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = written(_small_star(_large_star(links).distinct()).distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
