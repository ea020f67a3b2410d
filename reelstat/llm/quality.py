"""Text quality learnt from trusted good documents and unlabelled ones.

Positive-unlabelled learning needs no examples of bad text. The unlabelled
documents are a mixture of good and bad; with the share of good ones, the class
prior, the risk on bad documents is the risk on unlabelled ones less that share
of the risk on good ones. That difference can't be negative for real; once a
flexible model drives it below zero, it is fitting noise, and the step goes the
other way (the non-negative estimator).

A document is described by the shares of its byte values and by how much it
repeats itself, so any length and language will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.hashing import word_hashes
from reelstat.llm.tables import bounded_sample

# Documents of each kind that a model is fitted on, at most.
SAMPLE = 6000
HIDDEN, STEPS, BATCH, RATE, DECAY = 8, 3000, 256, 0.003, 1e-4
_SHAPE = 5


def features(text: str | None) -> np.ndarray:
    """256 byte shares, then: distinct words, the commonest word's share, immediate repeats, word
    length and text length. All are 0 for a text without words."""
    out = np.zeros(256 + _SHAPE, np.float32)
    data = (text or "").encode("utf-8", "replace")
    if words := data.split():
        hashes = word_hashes(words)
        counts = np.unique(hashes, return_counts=True)[1]
        out[:256] = np.sqrt(np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data))
        out[256:] = (len(counts) / len(words), counts.max() / len(words), (hashes[1:] == hashes[:-1]).sum() / len(words),
                     min(len(data) / len(words), 40) / 10, np.log1p(len(words)) / 10)
    return out


@dataclass(frozen=True)
class Model:
    """A network with one hidden layer over centred features."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    out: np.ndarray
    bias: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability that a document is good, for rows of features."""
        hidden = np.maximum((x - self.mean) / self.spread @ self.weights, 0)
        return _sigmoid(hidden @ self.out + self.bias)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(good: np.ndarray, unlabelled: np.ndarray, prior: float, scale: tuple[np.ndarray, np.ndarray] | None = None,
          seed: int = 0) -> Model:
    """Minimise the non-negative positive-unlabelled logistic risk with Adam.

    ``scale`` is the mean and spread of each feature, by default those of the unlabelled examples. Without examples of either kind, the model gives every document the prior.
    """
    rng = np.random.default_rng(seed)
    width = 256 + _SHAPE
    mean, spread = np.zeros(width), np.ones(width)
    steps = STEPS if len(good) and len(unlabelled) else 0
    if steps:
        mean, spread = scale or (unlabelled.mean(0), unlabelled.std(0))
        spread = spread + 1e-3
        good, unlabelled = (good - mean) / spread, (unlabelled - mean) / spread
    p = min(max(prior, 1e-3), 1 - 1e-3)
    params = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.array(np.log(p / (1 - p)))]
    first, second = ([np.zeros_like(x) for x in params] for _ in range(2))
    for step in range(1, steps + 1):
        x = np.vstack([good[rng.integers(0, len(good), BATCH)], unlabelled[rng.integers(0, len(unlabelled), BATCH)]])
        hidden = np.maximum(x @ params[0], 0)
        z = hidden @ params[1] + params[2]
        # Slopes of the risk on bad documents, then of that on good ones.
        slope = np.concatenate([-p * _sigmoid(z[:BATCH]), _sigmoid(z[BATCH:])]) / BATCH
        if np.logaddexp(0, z[BATCH:]).mean() < p * np.logaddexp(0, z[:BATCH]).mean():
            slope = -slope
        else:
            slope[:BATCH] -= p * _sigmoid(-z[:BATCH]) / BATCH
        slopes = (x.T @ (slope[:, None] * params[1] * (hidden > 0)) + DECAY * params[0], hidden.T @ slope, slope.sum())
        for k, g in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            params[k] = params[k] - RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return Model(mean, spread, params[0], params[1], float(params[2]))


def feature_scale(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of each feature over all documents (text)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, 256 + _SHAPE))
        for batch in batches:
            for text in batch.column(0):
                x = features(text.as_py())
                sums += (np.ones(len(x)), x, x.astype(float) ** 2)
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.shape[1])), *map(pa.array, sums)], ["at", "n", "x", "xx"])

    totals = docs.select("text").mapInArrow(add, "at long, n double, x double, xx double").groupBy("at").agg(
        F.sum("n"), F.sum("x"), F.sum("xx")).orderBy("at").collect()  # one row per feature
    n, x, xx = np.array(totals, float).reshape(-1, 4).T[1:]
    mean = x / np.maximum(n, 1)
    return mean, np.sqrt(np.maximum(xx / np.maximum(n, 1) - mean**2, 0))


def fit(docs: DataFrame, trusted: DataFrame, mixed: DataFrame, prior: float, sample: int = SAMPLE) -> Model:
    """A model from documents (doc_id, text), of which ``trusted`` (doc_id) are known to be good.

    ``mixed`` (doc_id) are as good and bad as documents at large; nothing else about them is used.
    At most ``sample`` of either are taken, picked by a hash of their id, and only their features reach
    the driver. The features' means and spreads come from all documents.
    """
    describe = F.pandas_udf(lambda texts: texts.map(lambda t: features(t).tolist()), T.ArrayType(T.FloatType()))

    def rows(ids: DataFrame) -> np.ndarray:
        picked = bounded_sample(docs, ids, sample).select(describe("text").alias("x")).toPandas()
        return np.array(picked["x"].tolist(), np.float64).reshape(-1, 256 + _SHAPE)

    good, others = rows(trusted), rows(mixed)
    return train(good, others, prior, feature_scale(docs) if len(good) and len(others) else None)


def score_column(model: Model, text: str = "text") -> Column:
    """Quality of each text from 0 to 1; a null text counts as empty."""

    @F.pandas_udf(T.DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, 256 + _SHAPE)))

    return score(text)
