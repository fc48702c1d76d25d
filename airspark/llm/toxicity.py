"""Toxicity categories by a chain of linear classifiers over the words of a text."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airspark.llm.words import LETTERS, slices, words

#: Labelled documents to learn from, words in the model of a category, and folds.
TRAINING_DOCS, WORDS, FOLDS = 6000, 400, 4
PENALTY = 0.3


class Link(NamedTuple):
    """Model of one category: sorted word hashes, their weights, weights of the earlier categories, and a constant."""

    words: np.ndarray
    weights: np.ndarray
    earlier: np.ndarray
    constant: float


class _Texts(NamedTuple):
    """Distinct words of some texts: text row[i] has word[i]."""

    row: np.ndarray
    word: np.ndarray
    n: int

    def part(self, chosen: np.ndarray) -> _Texts:
        place = np.cumsum(chosen) - 1
        inside = chosen[self.row]
        return _Texts(place[self.row[inside]], self.word[inside], int(chosen.sum()))


def _distinct_words(column: pa.Array) -> _Texts:
    found = words(column, LETTERS)
    own = [np.unique(found.hashes[a:b]) for a, b in zip(found.first, found.first[1:], strict=False)]
    return _Texts(np.repeat(np.arange(len(own)), [len(x) for x in own]), np.concatenate([found.hashes[:0], *own]), len(own))


def _presence(texts: _Texts, known: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, texts.word), len(known) - 1)
    hit = known[at] == texts.word if len(known) else np.zeros(len(texts.word), dtype=bool)
    x = np.zeros((texts.n, len(known)))
    x[texts.row[hit], at[hit]] = 1
    return x


def _telling_words(texts: _Texts, truth: np.ndarray) -> np.ndarray:
    """The words whose presence differs most between the two classes, by the chi-square statistic."""
    known, at = np.unique(texts.word, return_inverse=True)
    both, yes = np.bincount(at, minlength=len(known)), np.bincount(at, truth[texts.row], len(known))
    share = truth.mean()
    score = np.where(both >= 3, (yes - both * share) ** 2 / np.maximum(both * share * (1 - share) * (1 - both / (texts.n + 1)), 1e-9), 0)
    return np.sort(known[np.argsort(-score, kind="stable")[:WORDS]])


def _fit(texts: _Texts, earlier: np.ndarray, truth: np.ndarray) -> Link:
    """Logistic regression with a square penalty, by Newton's method."""
    known = _telling_words(texts, truth)
    x = np.concatenate([_presence(texts, known), earlier, np.ones((texts.n, 1))], axis=1)
    penalty = np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-3
    values = np.zeros(x.shape[1])
    for _ in range(15):
        sure = _sure(x @ values)
        slope = x.T @ (truth - sure) - penalty * values
        step = np.linalg.solve((x * (sure * (1 - sure))[:, None]).T @ x + np.diag(penalty), slope)
        values = values + step
        if np.abs(step).max() < 1e-4:
            break
    return Link(known, values[:len(known)], values[len(known):-1], float(values[-1]))


def _sure(odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(odds / 2))


def _apply(link: Link, texts: _Texts, earlier: np.ndarray) -> np.ndarray:
    return _sure(_presence(texts, link.words) @ link.weights + earlier @ link.earlier + link.constant)


def fit_chain(texts: _Texts, truth: np.ndarray) -> list[Link]:
    """One model for each column of truth; each sees out-of-fold predictions of those before it."""
    fold = np.arange(texts.n) % FOLDS
    earlier, chain = np.empty((texts.n, 0)), []
    for own in truth.T.astype(float):
        chain.append(_fit(texts, earlier, own))
        outside = np.zeros(texts.n)
        for k in range(FOLDS if texts.n >= 2 * FOLDS else 0):
            link = _fit(texts.part(fold != k), earlier[fold != k], own[fold != k])
            outside[fold == k] = _apply(link, texts.part(fold == k), earlier[fold == k])
        earlier = np.concatenate([earlier, outside[:, None]], axis=1)
    return chain


def train_chain(docs: DataFrame, labels: DataFrame, categories: list[str]) -> list[Link]:
    """Learn from up to TRAINING_DOCS labelled documents, chosen by a hash of their key.

    docs: doc_id and text.  labels: doc_id and one column of 0 and 1 for each category, the
    most general one last; rows with a null are ignored.  Without labels the chain finds
    every category as likely as not.
    """
    chosen = labels.select("doc_id", *categories).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text", *categories).toArrow()  # TRAINING_DOCS rows
    texts = _distinct_words(rows["text"].combine_chunks() if len(rows) else pa.array([], pa.string()))
    truth = np.stack([rows[x].to_numpy().astype(float) for x in categories], axis=1)
    if not texts.n:
        return [Link(texts.word, np.empty(0), np.zeros(k), 0.0) for k in range(len(categories))]
    return fit_chain(texts, truth)


def with_toxicity(docs: DataFrame, chain: list[Link], categories: list[str]) -> DataFrame:
    """Add the probability of each category, as columns p_<category>.

    docs: text and any other columns, which are kept unless they have such a name.  A null
    text is the empty one.
    """
    new = [f"p_{x}" for x in categories]
    docs = docs.drop(*new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, earlier = _distinct_words(batch["text"]), np.empty((batch.num_rows, 0))
            for link in chain:
                earlier = np.concatenate([earlier, _apply(link, texts, earlier)[:, None]], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, earlier.T.copy())], [*batch.schema.names, *new])

    return docs.mapInArrow(run, docs.withColumns({x: F.lit(0.0) for x in new}).schema)
