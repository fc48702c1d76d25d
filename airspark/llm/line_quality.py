"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad.  The field scores a line by its own features and those of the
lines beside it, and neighbouring lines by how well their labels go together.  Marginal
probabilities, weighted by line length, add up to the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airspark.llm.words import SPACED, slices, text_bytes, words

#: Labelled documents to learn from, and the most lines one of them may have.
TRAINING_DOCS, TRAINING_LINES = 3000, 1000
STEPS, RATE, PENALTY = 200, 0.1, 1e-3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?'\"()-", b"!#$%&*+/<=>@[\\]^_`{|}~"]


class Field(NamedTuple):
    """Weights of line features (means and scales first) and of label changes [from, to]."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray


class Lines(NamedTuple):
    """Features and bytes of lines; document i owns lines first[i] to first[i + 1], one at least."""

    features: np.ndarray
    size: np.ndarray
    first: np.ndarray


def line_features(texts: pa.Array) -> Lines:
    """Shares of capitals, digits, marks, symbols and non-ASCII bytes, word length, repeated words and lines, and size."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    first = np.arange(len(offsets)) + np.searchsorted(breaks, offsets)
    begin, end = np.empty(first[-1], dtype=np.int64), np.empty(first[-1], dtype=np.int64)
    inner = np.ones(first[-1], dtype=bool)
    inner[first[:-1]] = False
    begin[first[:-1]], begin[inner] = offsets[:-1], breaks + 1
    inner[:] = True
    inner[first[1:] - 1] = False
    end[first[1:] - 1], end[inner] = offsets[1:], breaks

    def within(flags: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[high] - total[low]

    size = end - begin
    shares = []
    for kind in _CLASSES:
        table = np.zeros(256, dtype=bool)
        table[list(kind)] = True
        shares.append(within(table[data], begin, end) / np.maximum(size, 1))
    shares.append(within(data > 127, begin, end) / np.maximum(size, 1))

    found = words(texts, SPACED)
    low, high = np.searchsorted(found.begin, begin), np.searchsorted(found.begin, end)
    count = high - low
    again = np.zeros(len(found.hashes), dtype=bool)
    again[1:] = found.hashes[1:] == found.hashes[:-1]
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(found.hashes)])
    line = total[high] - total[low]
    same = np.zeros(len(line), dtype=bool)
    same[1:] = (line[1:] == line[:-1]) & (count[1:] > 0)
    same[first[:-1]] = False
    features = np.stack([*shares, np.minimum(size / np.maximum(count, 1), 30), within(again, low, high) / np.maximum(count, 1), same, np.log1p(size), count == 0], axis=1)
    return Lines(features, size, first)


def _beside(lines: Lines) -> np.ndarray:
    """Features of each line, the one before and the one after; zeros where there is none."""
    before, after = np.zeros_like(lines.features), np.zeros_like(lines.features)
    before[1:], after[:-1] = lines.features[:-1], lines.features[1:]
    before[lines.first[:-1]] = 0
    after[lines.first[1:] - 1] = 0
    return np.concatenate([lines.features, before, after], axis=1)


def _pass(scores: np.ndarray, moves: np.ndarray, first: np.ndarray, step: int) -> np.ndarray:
    """Log odds of good for each line from the lines before it (step 1) or after it (-1), without its own score."""
    odds = np.zeros(len(scores))
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start = (first[:-1] if step == 1 else first[1:] - 1)[order]
    going = np.searchsorted(-size[order], -np.arange(1, size.max(initial=1)), side="left")  # documents with a further line
    for k, n in enumerate(going, 1):
        at = start[:n] + step * k
        seen = odds[at - step] + scores[at - step]
        odds[at] = np.logaddexp(seen + moves[1, 1], moves[0, 1]) - np.logaddexp(seen + moves[1, 0], moves[0, 0])
    return odds


def _sure(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


def marginals(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability of each line to be good, by the forward-backward algorithm."""
    return _sure(_pass(scores, moves, first, 1) + scores + _pass(scores, moves.T, first, -1))


def fit(lines: Lines, good: np.ndarray) -> Field:
    """Most likely weights when all lines of a document bear its label."""
    x = _beside(lines)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    x = np.concatenate([(x - mean) / scale, np.ones((len(x), 1))], axis=1)
    truth = np.repeat(good.astype(float), np.diff(lines.first))
    follows = np.ones(len(x), dtype=bool)
    follows[lines.first[:-1]] = False
    to = np.flatnonzero(follows)
    share = np.repeat(1 / np.diff(lines.first), np.diff(lines.first))  # each document counts alike
    seen = np.array([[np.sum(share[to] * (truth[to - 1] == i) * (truth[to] == j)) for j in (0, 1)] for i in (0, 1)])
    values = np.zeros(x.shape[1] + 4)
    slope, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, moves = values[:-4], values[-4:].reshape(2, 2)
        scores = x @ weights
        before, after = _pass(scores, moves, lines.first, 1), _pass(scores, moves.T, lines.first, -1)
        left, right = (before + scores)[to - 1], (after + scores)[to]
        pair = np.stack([i * left + moves[i, j] + j * right for i in (0, 1) for j in (0, 1)])
        pair = np.exp(pair - pair.max(axis=0))
        pair = (share[to] * pair / pair.sum(axis=0)).sum(axis=1)
        error = np.concatenate([x.T @ (share * (_sure(before + scores + after) - truth)), pair - seen.ravel()]) / len(good) + PENALTY * values
        slope, spread = 0.9 * slope + 0.1 * error, 0.99 * spread + 0.01 * error ** 2
        values = values - RATE * slope / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    return Field(mean, scale, values[:-4], values[-4:].reshape(2, 2))


def document_scores(texts: pa.Array, field: Field) -> np.ndarray:
    """Share of each text in good lines; an empty text is one empty line."""
    lines = line_features(texts)
    scores = (_beside(lines) - field.mean) / field.scale @ field.weights[:-1] + field.weights[-1]
    weight = lines.size + 1.0
    good = np.add.reduceat(weight * marginals(scores, field.moves, lines.first), lines.first[:-1])
    return np.clip(good / np.add.reduceat(weight, lines.first[:-1]), 0, 1)


def held_out() -> Column:
    """One document in five, never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_field(docs: DataFrame, labels: DataFrame) -> Field:
    """Learn from up to TRAINING_DOCS labelled documents that aren't held out.

    docs: doc_id and text.  labels: doc_id and quality, 1 for good and 0 for bad; rows with
    a null are ignored.  Without labels of both kinds every line is as good as bad.
    """
    chosen = labels.select("doc_id", F.col("quality").cast("int").alias("good")).dropna().where(~held_out()).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(  # TRAINING_DOCS rows
        F.length("text") - F.length(F.replace("text", F.lit("\n"))) < TRAINING_LINES).orderBy("doc_id", "text").select("text", "good").toArrow()
    good = rows["good"].to_numpy()
    lines = line_features(rows["text"].combine_chunks() if len(rows) else pa.array([""]))
    if not len(set(good)) == 2:
        n = 3 * lines.features.shape[1]
        return Field(np.zeros(n), np.ones(n), np.zeros(n + 1), np.zeros((2, 2)))
    return fit(lines, good)


def with_quality(docs: DataFrame, field: Field) -> DataFrame:
    """Add the column score, 0 to 1, to documents: text and any other columns but score, all kept.

    A null text is scored as the empty one.
    """
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(document_scores(batch["text"], field))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)
