"""Boosted regression trees that are grown in parts, saved as they grow, and continued after a stop.

Boosting is one long chain of small steps.  If every level of every tree is a
job of its own, scheduling takes most of the time, so a task grows many trees
at once from a bounded number of rows.  Models (one per horizon, say) grow
side by side in separate tasks.

Up to ``max_rows`` training rows, a model learns from all of them.  Beyond
that, each part of ``part_trees`` trees learns from a fresh sample of about
that many, drawn from the whole table by hash.  Samples, row order and random
choices follow from the keys and the seed: a model that was stopped and
continued equals one that was never stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airspark.columns import KEY
from airspark.session import exists, run_dir

BINS = 64
TREES = ("tree int, inputs array<string>, base double, feature array<int>, threshold array<double>, "
         "value array<double>, trees int")


@dataclass(frozen=True)
class BoostSettings:
    """``l1`` and ``l2`` are penalties on leaf values; samplings are shares of rows and features per tree."""

    trees: int = 100
    learning_rate: float = 0.3
    depth: int = 6
    row_sampling: float = 1.0
    feature_sampling: float = 1.0
    l1: float = 0.0
    l2: float = 1.0
    seed: int = 42
    max_rows: int = 200_000
    part_trees: int = 100


class BoostedTrees:
    """Complete binary trees: node k has the children 2k + 1 and 2k + 2, a row goes right if its value is greater.

    Missing values go left.
    """

    def __init__(self, inputs: Sequence[str], base: float, feature: np.ndarray, threshold: np.ndarray,
                 value: np.ndarray):
        self.inputs, self.base = list(inputs), float(base)
        self.feature, self.threshold, self.value = feature, threshold, value
        self._known = None

    def score(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of ``x``, which holds the inputs in order.

        Trees share most of their conditions, so each condition is tested once and kept as one bit for each row.
        A tree then picks among its bits for 64 rows at a time.
        """
        out = np.full(len(x), self.base)
        inner = self.feature.shape[1]
        for start in range(0, len(x), 16384):  # small enough for the processor's cache
            block = x[start:start + 16384]
            columns = np.zeros((x.shape[1], -(-len(block) // 64) * 64))
            columns[:, :len(block)] = block.T
            total = out[start:start + len(block)]
            for bounds, condition, values in self._conditions():
                bits = np.concatenate([np.packbits(column > own[:, None], axis=1, bitorder="little")
                                       for column, own in zip(columns, bounds)]).view(np.uint64)
                for first in range(0, len(values), 8):
                    some, path = condition[first:first + 8], []
                    for level in range(inner.bit_length()):
                        bit = bits[some[:, 2 ** level - 1:2 ** (level + 1) - 1]]
                        for turn in path:
                            left, right = np.split(bit, 2, axis=1)
                            bit = left ^ ((left ^ right) & turn)
                        path.append(bit)
                    leaf = np.zeros((len(some), columns.shape[1]), np.uint8 if inner < 256 else np.int64)
                    for turn in path:
                        leaf += leaf
                        leaf += np.unpackbits(turn[:, 0].view(np.uint8), axis=1, bitorder="little")
                    for value, at in zip(values[first:first + 8], leaf):
                        total += value.take(at[:len(block)], mode="clip")
        return out

    def steps(self, x: np.ndarray, other: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """What each input adds to the prediction as the rows of ``other`` turn into those of ``x``, one input at a time.

        ``rank[i, k, j]`` is the step (from 1) at which order k gives row i the input j of ``x``; the result has the same shape.
        """
        n, orders, d = rank.shape
        together = 63 // (d + 1)
        if not together:
            raise ValueError("at most 62 inputs")
        added = np.empty(rank.shape)
        for start in range(0, n, 2048):  # small enough for the processor's cache
            for k in range(0, orders, together):
                block = slice(start, start + 2048)
                added[block, k:k + together] = self._steps(x[block], other[block], rank[block, k:k + together].astype(np.int64))
        return added

    def _steps(self, x: np.ndarray, other: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """A tree is walked once for each pair of rows, not for each step.

        A walk forks only where the two rows part.  Its bits say at which steps of which order it holds: for each order, those
        from one step on and until another.
        """
        n, orders, d = rank.shape
        size = d + 1
        every = (1 << size) - 1
        own = sum(((every << rank[:, k]) & every) << (k * size) for k in range(orders)).T.ravel()
        change = np.zeros(orders * n * (d + 2))
        everyone, leaves = np.arange(n), self.value.shape[1]
        for group, (bounds, condition, values) in enumerate(self._conditions()):
            # 1: the row of x goes right; 2: the other goes another way
            sides = np.concatenate([(right := a > bound[:, None]) | ((right ^ (b > bound[:, None])).view(np.uint8) << 1)
                                    for a, b, bound in zip(x.T, other.T, bounds)]).ravel()
            # node k has the children 2k and 2k + 1 here
            number = np.pad(condition * n, ((0, 0), (1, 0)))
            feature = np.pad(self.feature[100 * group:100 * group + 100].astype(np.int64) * n, ((0, 0), (1, 0)))
            for tree, value in enumerate(values):
                row, node, holds = everyone, np.ones(n, np.int64), np.full(n, (1 << (orders * size)) - 1)
                while node[0] < leaves:
                    side = sides.take(number[tree].take(node) + row)
                    node = 2 * node + (side & 1)
                    parted = np.flatnonzero(side > 1)
                    way, at, both = node.take(parted), row.take(parted), holds.take(parted)
                    as_x = both & own.take(feature[tree].take(way >> 1) + at)
                    as_other = both ^ as_x
                    never = as_x == 0
                    node[parted], holds[parted] = way ^ never, np.where(never, both, as_x)
                    fork = np.flatnonzero((as_other != 0) & ~never)
                    row = np.concatenate([row, at.take(fork)])
                    node = np.concatenate([node, way.take(fork) ^ 1])
                    holds = np.concatenate([holds, as_other.take(fork)])
                worth, place, places = value.take(node - leaves), row * (d + 2), []
                for k in range(orders):
                    steps = (holds >> (k * size)) & every
                    since = steps & -steps
                    for at in (since, steps + since):
                        # the exponent of a power of two is the number of its bit; without steps both are the same place
                        bit = np.maximum((at.astype(float).view(np.int64) >> 52) - 1023, 0)
                        places.append(place + bit + k * n * (d + 2))
                change += np.bincount(np.concatenate(places), np.concatenate([worth, -worth] * orders), len(change))
        return np.take_along_axis(change.reshape(orders, n, d + 2).transpose(1, 0, 2), rank, axis=2)

    def _conditions(self) -> list[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """For every 100 trees: the distinct thresholds of each input, the number of each node's condition, and the values."""
        if self._known is None:
            self._known = []
            for first in range(0, len(self.value), 100):
                feature, threshold = self.feature[first:first + 100], self.threshold[first:first + 100]
                bounds, condition, n = [], np.zeros(feature.shape, np.int64), 0
                for j in range(int(self.feature.max(initial=0)) + 1):
                    own, number = np.unique(threshold[feature == j], return_inverse=True)
                    condition[feature == j] = n + number
                    bounds.append(own)
                    n += len(own)
                self._known.append((bounds, condition, self.value[first:first + 100]))
        return self._known

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with a column ``prediction``."""
        score = self.score

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            return pd.Series(score(np.column_stack([c.to_numpy(float) for c in columns])))

        return df.withColumn("prediction", predict(*[F.col(c).cast("double") for c in self.inputs]))


def _shrunk(total: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(total) * np.maximum(np.abs(total) - l1, 0.0)


def _grow_tree(codes: np.ndarray, cuts: np.ndarray, error: np.ndarray, drawn: np.ndarray, columns: np.ndarray, s: BoostSettings):
    """The tree that lowers the squared error of the drawn rows most, and what it adds to each row.

    It grows level by level from sums per node, feature and bin.  ``codes`` has the bins of each feature's values,
    ``cuts`` the upper bounds of the bins.
    """
    def score(total, rows):
        return _shrunk(total, s.l1) ** 2 / np.maximum(rows + s.l2, 1e-12)

    inner = 2 ** s.depth - 1
    feature, threshold = np.zeros(inner, np.int32), np.full(inner, np.inf)
    errors, some = error[drawn], [codes[j].take(drawn) for j in columns]
    node, key = np.zeros(len(error), np.int64), np.empty(len(drawn), np.int64)
    for level in range(s.depth):
        nodes = 2 ** level
        left, n_left = np.empty((nodes, len(columns), BINS)), np.empty((nodes, len(columns), BINS), np.int64)
        first = node.take(drawn) * BINS
        for k, code in enumerate(some):
            np.add(first, code, out=key)
            left[:, k] = np.bincount(key, errors, nodes * BINS).reshape(nodes, BINS)
            n_left[:, k] = np.bincount(key, minlength=nodes * BINS).reshape(nodes, BINS)
        left, n_left = left.cumsum(axis=2), n_left.cumsum(axis=2)
        total, n = left[:, :1, -1:], n_left[:, :1, -1:]
        gain = score(left, n_left) + score(total - left, n - n_left) - score(total, n)
        gain = np.where((n_left > 0) & (n_left < n), gain, 0.0).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        split = gain[np.arange(nodes), best] > 1e-9
        chosen, cut = np.where(split, columns[best // BINS], 0), np.where(split, best % BINS, BINS)
        own = slice(nodes - 1, 2 * nodes - 1)
        feature[own], threshold[own] = chosen, np.where(split, cuts[chosen, np.minimum(cut, BINS - 1)], np.inf)
        value = codes.ravel().take((chosen * len(error)).take(node) + np.arange(len(error)))
        node = 2 * node + (value > cut.take(node))
    leaf = node.take(drawn)
    value = s.learning_rate * (_shrunk(np.bincount(leaf, errors, inner + 1), s.l1) / np.maximum(
        np.bincount(leaf, minlength=inner + 1) + s.l2, 1e-12))
    return (feature, threshold, value), value.take(node)


def grow(x: np.ndarray, y: np.ndarray, first: int, last: int, s: BoostSettings, inputs: Sequence[str] = (),
         earlier: BoostedTrees | None = None) -> BoostedTrees:
    """Trees ``first`` to ``last - 1`` of a model whose earlier trees are given."""
    cuts = np.full((x.shape[1], BINS), np.inf)
    codes = np.zeros(x.shape[::-1], np.int64)
    for j, column in enumerate(x.T):
        known = column[~np.isnan(column)]
        if len(known):
            bounds = np.unique(np.quantile(known, np.arange(1, BINS) / BINS, method="lower"))
            cuts[j, :len(bounds)] = bounds
            codes[j] = np.where(np.isnan(column), 0, np.searchsorted(bounds, column))
    base = earlier.base if earlier else float(y.mean())
    now = earlier.score(x) if earlier else np.full(len(y), base)
    n_columns = max(1, round(s.feature_sampling * x.shape[1]))
    found = []
    for tree in range(first, last):
        random = np.random.default_rng([s.seed, tree])
        columns = np.sort(random.permutation(x.shape[1])[:n_columns])
        drawn = np.flatnonzero(random.random(len(y)) < s.row_sampling)
        one, more = _grow_tree(codes, cuts, y - now, drawn, columns, s)
        found.append(one)
        now = now + more
    return BoostedTrees(inputs, base, *(np.array(a) for a in zip(*found)))


def _joined(parts: Sequence[BoostedTrees]) -> BoostedTrees:
    return BoostedTrees(parts[0].inputs, parts[0].base,
                        *(np.concatenate([getattr(p, a) for p in parts]) for a in ("feature", "threshold", "value")))


def _read(spark: SparkSession, path: str) -> tuple[BoostedTrees, int]:
    """The saved trees under ``path`` and the number that the whole model has; their size follows the settings."""
    rows = sorted(spark.read.schema(TREES).parquet(path).collect())
    arrays = (np.array([r[a] for r in rows]) for a in ("feature", "threshold", "value"))
    return BoostedTrees(rows[0]["inputs"], rows[0]["base"], *arrays), rows[0]["trees"]


def _part(place: str, k: int) -> str:
    return f"{place}/part-{k:04d}"


def fit(train: DataFrame, inputs: Sequence[str], label: str, settings: BoostSettings, place: str | None = None,
        keys: Sequence[str] = (KEY, "date")) -> BoostedTrees:
    """Grow a model under ``place``; parts that a stopped run has saved there are kept and continued.

    ``place`` belongs to one training table and one set of settings.  Rows need a label; a table without
    rows raises ValueError.
    """
    spark, inputs = train.sparkSession, list(inputs)
    place = place or run_dir(spark, "boosted_trees")
    rows = train.select(F.xxhash64(*keys, F.lit(settings.seed)).alias("order"), F.col(label).cast("double").alias("y"),
                        F.array(*[F.col(c).cast("double") for c in inputs]).alias("x"))
    share, model = None, None
    for k, first in enumerate(range(0, settings.trees, settings.part_trees)):
        if not exists(spark, f"{_part(place, k)}/_SUCCESS"):
            if share is None:
                n = rows.count()
                if not n:
                    raise ValueError("no rows to learn from")
                share = settings.max_rows / n
            last, earlier = min(first + settings.part_trees, settings.trees), model

            def learn(drawn: pd.DataFrame) -> pd.DataFrame:
                drawn = drawn.sort_values(["order", "y"], kind="stable")
                x = np.array(drawn["x"].tolist(), float)
                new = grow(x, drawn["y"].to_numpy(float), first, last, settings, inputs, earlier)
                return pd.DataFrame({"tree": range(first, last), "inputs": [inputs] * (last - first), "base": new.base,
                                     "feature": list(new.feature), "threshold": list(new.threshold),
                                     "value": list(new.value), "trees": settings.trees})

            part = rows if share >= 1 else rows.filter(
                F.pmod(F.xxhash64("order", F.lit(k)), F.lit(1 << 30)) < F.lit(int(share * (1 << 30))))
            part.groupBy().applyInPandas(learn, TREES).write.mode("overwrite").parquet(_part(place, k))
        new, _ = _read(spark, _part(place, k))
        model = _joined([model, new]) if model else new
    return model


def load(spark: SparkSession, place: str) -> BoostedTrees | None:
    """The model saved under ``place``, or None if there is none or it isn't complete."""
    parts, k = [], 0
    while exists(spark, f"{_part(place, k)}/_SUCCESS"):
        part, trees = _read(spark, _part(place, k))
        parts.append(part)
        k += 1
    if not parts or sum(len(p.value) for p in parts) < trees:
        return None
    return _joined(parts)
