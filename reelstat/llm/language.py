"""Which language a text is in, learnt from documents whose language is known.

A text is described by its runs of one to three characters, weighted by how few
documents have them. A sparse multinomial logistic regression turns these into one
probability per language. It is trained example by example with the
follow-the-regularised-leader rule, whose elastic-net penalty leaves most weights at
zero. Texts that took no part in the training then set a temperature, by which
all scores are divided, so that a score of 0.9 means right nine times in ten.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.hashing import mix

# Runs of characters are counted in this many slots, by a hash.
SLOTS, LONGEST_RUN = 1 << 16, 3
# Documents of each language that a model is fitted on, at most, and the parts that each gives.
SAMPLE, PARTS, LONGEST_PART = 1000, 2, 2000
EPOCHS, RATE, SMOOTHING, L1, L2 = 4, 0.5, 1.0, 0.02, 0.01
# One sampled document in this many sets the temperature instead.
CALIBRATION = 5
UNDETERMINED = "und"


def run_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(slots, counts) of a text's runs of one to three characters, in lower case, without digits."""
    # Anything but letters and marks parts words, so that figures and punctuation say nothing.
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    points = np.where((points < 128) & ((points < 97) | (points > 122)), np.uint64(32), points)
    points = points[np.concatenate(([True], (points[1:] != 32) | (points[:-1] != 32)))]
    run, found = np.zeros(len(points), np.uint64), []
    for length in range(1, LONGEST_RUN + 1):
        run = run[: len(points) - length + 1] * np.uint64(0x110000) + points[length - 1:]
        found.append((mix(run + np.uint64(length)) % np.uint64(SLOTS)).astype(np.int64))
    counts = np.bincount(np.concatenate(found))
    slots = np.flatnonzero(counts)
    return slots, counts[slots]


def described(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots, values) of a text: log counts times rarity, scaled to length 1."""
    slots, counts = run_counts(text)
    values = (1 + np.log(counts)) * rarity[slots]
    return slots, values / max(1e-9, np.sqrt(values @ values))


@dataclass(frozen=True)
class Model:
    """Weights of each slot and language; ``rarity`` is the slots' inverse document frequency."""

    languages: tuple[str, ...]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """(language, probability); undetermined, with 0, if the text has no letter or nothing was learnt."""
        if not self.languages or not _has_letter(text or ""):
            return UNDETERMINED, 0.0
        slots, values = described(text, self.rarity)
        found = _softmax((values @ self.weights[slots] + self.bias) / self.temperature)
        best = int(found.argmax())
        return self.languages[best], float(found[best])


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], langs: list[str], weight: list[float], rarity: np.ndarray, seed: int = 0) -> Model:
    """A model from example texts, each with a weight; without examples it determines nothing."""
    languages = tuple(sorted(set(langs)))
    if not languages:
        return Model((), rarity, np.zeros((SLOTS, 0)), np.zeros(0), 1.0)
    k = len(languages)
    examples = [(*described(t, rarity), languages.index(lang), w) for t, lang, w in zip(texts, langs, weight)]
    # The last slot holds the bias, which is always on and never shrunk.
    z, n, w = np.zeros((SLOTS + 1, k)), np.zeros((SLOTS + 1, k)), np.zeros((SLOTS + 1, k))
    learnt = [e for i, e in enumerate(examples) if i % CALIBRATION] or examples
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS if k > 1 else 0):
        for i in rng.permutation(len(learnt)):
            slots, values, right, size = learnt[i]
            at, x = np.append(slots, SLOTS), np.append(values, 1.0)
            w[at] = _leader(z[at], n[at], at < SLOTS)
            slope = _softmax(x @ w[at])
            slope[right] -= 1
            g = size * x[:, None] * slope
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE * w[at]
            n[at] += g * g
    every = np.arange(SLOTS + 1)
    w = _leader(z, n, every < SLOTS)
    kept_out = examples[::CALIBRATION]
    scores = np.array([v @ w[s] + w[SLOTS] for s, v, _, _ in kept_out]).reshape(-1, k)
    rights = np.array([r for _, _, r, _ in kept_out], int)
    return Model(languages, rarity, w[:SLOTS], w[SLOTS], _temperature(scores, rights))


def _leader(z: np.ndarray, n: np.ndarray, shrunk: np.ndarray) -> np.ndarray:
    """The weights that would have been best so far under the elastic-net penalty."""
    l1, l2 = (np.where(shrunk, x, 0.0)[:, None] for x in (L1, L2))
    return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((SMOOTHING + np.sqrt(n)) / RATE + l2)


def _temperature(scores: np.ndarray, rights: np.ndarray) -> float:
    """What to divide scores by so that the right answers are likeliest."""
    if not len(rights) or scores.shape[1] < 2:
        return 1.0
    steps = np.geomspace(0.25, 16, 200)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(rights)), rights] + 1e-12).mean() for t in steps]
    return float(steps[int(np.argmin(loss))])


def rarities(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every slot over all texts; the result has a fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(SLOTS + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[run_counts(text.as_py())[0]] += 1
            found[SLOTS] += batch.num_rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["slot", "documents"])

    texts = docs.where("text is not null").select("text").mapInArrow(count, "slot long, documents long")
    found = np.zeros(SLOTS + 1)
    for slot, documents in texts.groupBy("slot").agg(F.sum("documents")).collect():  # at most one row per slot
        found[slot] = documents
    return np.log((1 + found[SLOTS]) / (1 + found[:SLOTS])) + 1


def _parts(text: str, number: int) -> list[str]:
    """Parts of a text, from 20 to 2,000 characters long; where they begin depends on the text alone."""
    rng = np.random.default_rng(len(text) * 31 + number)
    sizes = np.geomspace(20, LONGEST_PART, 64)[rng.integers(0, 64, PARTS)].astype(int)
    starts = [int(rng.integers(0, max(1, len(text) - size + 1))) for size in sizes]
    return [text[at : at + int(size)] for at, size in zip(starts, sizes)]


def fit(docs: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from documents (doc_id, text, lang).

    How rare a run of characters is comes from all texts. The weights are fitted on parts of at most
    ``sample`` documents per language, picked by a hash of the id; each language counts as much as
    its share of all documents, whatever the sample's. Rows without a language or text are left out.
    """
    known = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def cut(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([_parts(t, p) for t, p in zip(texts, places)], dtype="object")

    picked = known.join(F.broadcast(ids.select("doc_id", "lang", "place")), ["doc_id", "lang"]).select(
        "lang", "place", F.explode(cut("text", "place")).alias("part")).toPandas()
    picked = picked[picked["part"].map(_has_letter).astype(bool)].sort_values(["place", "lang", "part"])
    sizes = dict(known.groupBy("lang").count().collect())
    share = picked["lang"].map(sizes) / picked["lang"].map(picked["lang"].value_counts())
    weight = share / share.mean() if len(share) else share
    return train(picked["part"].tolist(), picked["lang"].tolist(), np.clip(weight, 0.1, 10).tolist(), rarities(known))


def prediction_column(model: Model, text: str = "text") -> Column:
    """A struct of lang_pred and score (0 to 1) for each text.

    A text that is null or has no letter is ``und``, with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)
