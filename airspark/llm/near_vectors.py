"""Near-duplicate embeddings by an epsilon grid order join.

Two unit vectors have a cosine of c or more if they are no further apart than
sqrt(2 - 2c).  Vectors are sorted by the cells of a grid of that width on their leading
principal dimensions, and cut into blocks of neighbours in that order.  Blocks, and halves
of blocks, whose bounding boxes lie further apart than that hold no links and are skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.components import connected_components
from airspark.llm.tables import written

#: Principal dimensions of the grid, vectors in a block, and vectors below which an interval isn't halved.
GRID_DIMENSIONS, BLOCK, LEAF = 8, 4096, 512

_BLOCKS = "block long, low array<double>, high array<double>, ids array<long>, weights array<long>, payload binary"


def _usable(column: str) -> F.Column:
    """A vector with a direction: finite numbers only, and not all of them zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(column, bad) & F.exists(column, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(np.float64)


def _directions(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def _projected(axes: np.ndarray, width: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = np.floor(_directions(_matrix(batch["embedding"], len(axes))) @ axes / width).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells), pa.list_(pa.int32()))], [*batch.schema.names, "cells"])
    return run


def _blocked(axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut sorted vectors into blocks with their bounding boxes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = (batch.slice(at, BLOCK) for batch in batches for at in range(0, batch.num_rows, BLOCK))
        for part in table:
            x = _directions(_matrix(part["embedding"], len(axes)))
            seen = x @ axes
            yield pa.RecordBatch.from_arrays([
                pa.array([seen.min(axis=0)], pa.list_(pa.float64())), pa.array([seen.max(axis=0)], pa.list_(pa.float64())),
                pa.array([part["first_id"].to_numpy()], pa.list_(pa.int64())), pa.array([part["weight"].to_numpy()], pa.list_(pa.int64())),
                pa.array([x.tobytes()], pa.binary())], ["low", "high", "ids", "weights", "payload"])
    return run


class _Groups:
    """Components of the vectors of a block pair, merged by arrays of links."""

    def __init__(self, n: int) -> None:
        self.root = np.arange(n)

    def link(self, x: np.ndarray, y: np.ndarray) -> None:
        while len(x):
            x, y = self.root[x], self.root[y]
            apart = x != y
            x, y = np.minimum(x[apart], y[apart]), np.maximum(x[apart], y[apart])
            np.minimum.at(self.root, y, x)
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _linked(size: int, axes: np.ndarray, cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    reach = 2 - 2 * cosine + 1e-9

    def distant(x: np.ndarray, y: np.ndarray) -> bool:
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        return float(gap @ gap) > reach

    def pairs(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, at: int, to: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links between two intervals; both are halved until one is provably distant or small."""
        if distant(px, py) or same and at > to:
            return
        if len(x) > LEAF or len(y) > LEAF:
            mx, my = -(-len(x) // 2), -(-len(y) // 2)
            for i, (xs, ps) in enumerate(((x[:mx], px[:mx]), (x[mx:], px[mx:]))):
                for j, (ys, qs) in enumerate(((y[:my], py[:my]), (y[my:], py[my:]))):
                    if len(xs) and len(ys):
                        yield from pairs(xs, ys, ps, qs, at + i * mx, to + j * my, same)
            return
        i, j = np.nonzero(x.astype(np.float32) @ y.astype(np.float32).T >= cosine - 1e-4)
        close = np.einsum("ij,ij->i", x[i], y[j]) >= cosine
        if same:
            close &= i + at < j + to
        yield i[close] + at, j[close] + to

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, y = (np.frombuffer(row[k], dtype=np.float64).reshape(-1, size) for k in ("payload", "payload_b"))
                same = row["block"] == row["block_b"]
                ids = np.array(row["ids"] if same else row["ids"] + row["ids_b"])
                weights = np.array(row["weights"] if same else row["weights"] + row["weights_b"])
                groups, links, shift = _Groups(len(ids)), np.zeros(len(ids), dtype=np.int64), 0 if same else len(x)
                for i, j in pairs(x, y, x @ axes, y @ axes, 0, 0, same):
                    links += np.bincount(i, weights[j + shift], len(ids)).astype(np.int64) + np.bincount(j + shift, weights[i], len(ids)).astype(np.int64)
                    groups.link(i, j + shift)
                found = np.flatnonzero(links)
                least = np.full(len(ids), np.iinfo(np.int64).max)
                np.minimum.at(least, groups.root, ids)
                yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(least[groups.root[found]]), pa.array(links[found])], ["a", "b", "n"])
    return run


def _links(classes: DataFrame, size: int, cosine: float) -> DataFrame:
    """For each block pair, its linked vectors: a, b (smallest vector joined to a there), n (vectors linked to a there)."""
    width = math.sqrt(2 - 2 * cosine) or 1e-6
    vectors = classes.select(array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("x"))
    axes = PCA(k=min(GRID_DIMENSIONS, size), inputCol="x", outputCol="y").fit(vectors).pc.toArray()
    placed = classes.select("first_id", "weight", "embedding").mapInArrow(
        _projected(axes, width), "first_id long, weight long, embedding array<float>, cells array<int>".replace(
            "array<float>", dict(classes.dtypes)["embedding"]))
    blocks = written(written(placed, "near_vectors").repartitionByRange("cells").sortWithinPartitions("cells", "first_id").mapInArrow(
        _blocked(axes), _BLOCKS.removeprefix("block long, ")).select(F.monotonically_increasing_id().alias("block"), "*"), "near_vectors")

    cell = lambda x, k: F.floor(F.col(x)[0] / width) + k
    boxes = blocks.select("block", "low", "high")
    others = boxes.select(*(F.col(x).alias(f"{x}_b") for x in boxes.columns))
    gap = F.aggregate(F.zip_with(F.zip_with("low", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0))),
                      F.lit(0.0), lambda total, x: total + x * x)
    near = boxes.withColumn("cell", F.explode(F.sequence(cell("low", 0), cell("high", 0)))).join(
        others.withColumn("cell", F.explode(F.sequence(cell("low_b", -1), cell("high_b", 1)))), "cell").where(
        (F.col("block") <= F.col("block_b")) & (gap <= 2 - 2 * cosine + 1e-9)).select("block", "block_b").distinct()
    full = blocks.drop("low", "high")
    both = near.join(full, "block").join(full.select(*(F.col(x).alias(f"{x}_b") for x in full.columns)), "block_b")
    return written(both.mapInArrow(_linked(size, axes, cosine), "a long, b long, n long"), "near_vectors")


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``cosine`` or more.

    vectors: vec_id (long) and embedding (array of float or double); other columns are
    ignored.  Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable, itself included) and kept, one row for each row.

    A vector that is null, empty, all zero, or holds a null or a number that isn't finite
    has no links, nor have vectors of different sizes with each other.  Rows without vec_id
    have no links.  Repeated rows count as one vector.  Equal vectors are folded into one
    with their number, and a task returns sums and a spanning forest, never all its pairs.
    """
    vectors = vectors.select("vec_id", "embedding")
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable("embedding"))
    members = written(usable.distinct(), "near_vectors")
    classes = written(members.groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("weight")), "near_vectors")
    links = members.sparkSession.createDataFrame([], "a long, b long, n long")
    for size, n in classes.groupBy(F.size("embedding")).count().collect():  # one row for each size of vectors
        if n > 1:
            links = links.union(_links(classes.where(F.size("embedding") == size), size, cosine))

    first = members.join(classes, "embedding").select("vec_id", "first_id", "weight")
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("n"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "first_id")
    found = first.join(counts, "first_id", "left").join(groups, "first_id", "left").groupBy("vec_id").agg(
        F.sum(F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n"), F.min(F.coalesce("component", "first_id")).alias("component"))
    return vectors.join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
