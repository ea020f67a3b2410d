"""Toxicity by compression distance: which of two dictionaries makes a passage shorter?

Insults are short, and zstandard saves next to nothing on a short match. So words are
spelt out before they are compressed: each of a word's beginnings, from the fourth
letter on, becomes a few bytes of its own. A known word, or a new form of a known
stem, then saves many bytes.

One dictionary is trained on ordinary text. The other holds the same content and one
trained on toxic documents, reduced to what sets them apart, so a passage's two
compressed lengths differ only by what is toxic in it. Savings that ordinary passages
hardly ever reach are summed up per document and turned into a probability that is
calibrated on the labelled documents. All is learnt from the training texts: there are
no word lists.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_128_digest

from reelstat.llm.hashing import run_hashes, word_hashes
from reelstat.llm.tables import bounded_sample

# Documents of each class that a model is fitted on, at most, and how much of a text takes part.
SAMPLE, LONGEST = 4000, 20_000
PASSAGE_WORDS = 8
ORDINARY_BYTES, TOXIC_BYTES, TRAINING_BYTES, LEVEL = 16_384, 8_192, 8_000_000, 3
# Letters of a word beginning that several words of a text share.
SHORTEST_PART, LONGEST_PART = 4, 12
# Bytes that a word's shortest beginning becomes, and each longer one.
_FIRST_BYTES, _NEXT_BYTES = 14, 5
_WORD = re.compile(r"\w+")
# Runs of words, and hashes per text, by which near copies are found.
_RUN, _MARKS = 5, 4

# zstandard stores what it can't make shorter as it is, whatever the dictionary. With blanks in
# front, every passage gets shorter, so that the two lengths can always be compared.
_SLACK = b" " * 128


@dataclass(frozen=True)
class Model:
    """Content of both dictionaries, the saving that counts, and the calibration of all savings."""

    ordinary: bytes
    toxic: bytes
    least: int
    weights: tuple[float, ...]

    def scorer(self):
        """A function from text to probability, for use within one task."""
        savings = _savings(self.ordinary, self.toxic)
        return lambda text: float(1 / (1 + np.exp(-np.dot(self.weights, _summary(savings(text), self.least)))))


def _savings(ordinary: bytes, toxic: bytes):
    """A function from a text to the bytes that the toxic dictionary saves in each of its passages."""
    small, full = (
        zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
        # Both have the same size, as zstandard picks its search effort by that. Where two places of a
        # dictionary share a slot of its index, the later one is found, so the toxic part comes last;
        # the last 8 bytes are not indexed.
        for d in (ordinary + bytes(len(toxic) + 8), ordinary + toxic + bytes(8))
    )
    return lambda text: np.array(
        [len(small.compress(_SLACK + p)) - len(full.compress(_SLACK + p)) for p in passages(text)], int)


def _summary(savings: np.ndarray, least: int) -> tuple[float, float, float, float]:
    """1, whether any passage saves enough, and the savings of those that do: in all, and per passage."""
    total = float(savings[savings >= least].sum())
    return 1.0, float(total > 0), math.log1p(total), math.log1p(100 * total / max(1, len(savings))) / 3


@lru_cache(maxsize=200_000)
def spelt_out(word: str) -> bytes:
    """A word as some bytes for each of its beginnings, then for its end; words that begin alike share these."""
    cut = [xxh3_128_digest(word[:n].encode("utf-8", "replace"))[: _NEXT_BYTES if n > SHORTEST_PART else _FIRST_BYTES]
           for n in range(SHORTEST_PART, min(len(word), LONGEST_PART) + 1)]
    return b"".join([*cut, xxh3_128_digest(f"{word[:1000]} ".encode("utf-8", "replace"))[:_NEXT_BYTES]])


def passages(text: str | None) -> list[bytes]:
    """A text's words in lower case, spelt out, in passages of 8 words; a null text has none."""
    words = [spelt_out(w) for w in _WORD.findall((text or "").lower())]
    return [b"".join(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS)]


def without_near_copies(texts: list[str]) -> list[str]:
    """The texts that share none of their smallest hashes of word runs with an earlier one."""
    seen, kept = set(), []
    for text in texts:
        words = text.lower().encode("utf-8", "replace").split()
        hashes = run_hashes(word_hashes(words), min(_RUN, max(1, len(words))))
        marks = set(np.sort(hashes)[:_MARKS].tolist())
        if marks and not marks & seen:
            kept.append(text)
        seen |= marks
    return kept


def _parts(text: str) -> set[str]:
    """A text's words, as " word ", and the beginnings that several different words share, as " begin"."""
    words = set(re.findall(r"\w{3,}", text.lower()))
    begins = Counter(f" {w[:n]}" for w in words for n in range(SHORTEST_PART, min(len(w), LONGEST_PART + 1)))
    return {f" {w} " for w in words} | {b for b, n in begins.items() if n > 1}


def distinctive(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Words and word beginnings that set toxic documents apart, the most telling ones last.

    Each is judged on its own, so an insult of a rare language counts as much as a common one. Its
    evidence is the log-likelihood ratio of its toxic documents to those expected if it were as
    frequent there as elsewhere. It has to be so strong that chance would rarely bring a single one
    among all candidates. Of parts that contain each other, the most telling one is taken. The texts
    should be free of near copies, whose words would all seem to be related.
    """
    there = Counter(p for text in toxic for p in _parts(text))
    here = Counter(p for text in ordinary for p in _parts(text) if p in there)
    evidence = {}
    for part, n in there.items():
        expected = len(toxic) * (here[part] + 0.5) / max(1, len(ordinary))
        if n > expected and (e := n * math.log(n / expected) - n + expected) > math.log(100 * len(there)):
            evidence[part] = e
    found: list[str] = []
    for part in sorted(evidence, key=lambda p: (-evidence[p], -len(p), p)):
        if not any(part in f or f in part for f in found):
            found.append(part)
    return found[::-1]


def _trained(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; of too few samples for the trainer, their distinct text itself."""
    step = -(-sum(map(len, samples)) // TRAINING_BYTES) or 1
    try:
        return zstandard.train_dictionary(size, samples[::step], level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[-size:]


def train(toxic: list[str], ordinary: list[str], share: float) -> Model:
    """Dictionaries and calibration from example texts; ``share`` is that of toxic documents at large.

    Without toxic examples every document scores close to 0.
    """
    single, plain = without_near_copies(toxic), without_near_copies(ordinary)
    telling = tuple(distinctive(single, plain))
    # Toxic documents, reduced to the words that set them apart.
    marked = [[spelt_out(w) for w in _WORD.findall(t.lower()) if f" {w} ".startswith(telling)] for t in single]
    # The trainer may leave out what is rare among them, such as a language's only stem, so that follows.
    stems = b"".join(spelt_out(p.strip())[: None if p.endswith(" ") else -_NEXT_BYTES] for p in telling)
    dictionaries = (_trained([p for t in plain for p in passages(t)], ORDINARY_BYTES),
                    (_trained([w for words in marked for w in words], TOXIC_BYTES) if telling else b"") + stems)
    savings = _savings(*dictionaries)
    found = [savings(t) for t in [*toxic, *ordinary]]
    # Hardly one ordinary passage in a hundred saves as much as this.
    usual = np.concatenate([np.zeros(1, int), *found[len(toxic):]])
    least = max(4, 1 + int(np.quantile(usual, 0.99)))
    x = np.array([_summary(f, least) for f in found]).reshape(-1, 4)
    y = np.repeat([1.0, 0.0], [len(toxic), len(ordinary)])
    weight = np.repeat([share / max(1, len(toxic)), (1 - share) / max(1, len(ordinary))], [len(toxic), len(ordinary)])
    return Model(*dictionaries, least, tuple(_logistic(x, y, weight)) if len(toxic) else (-7.0, 0.0, 0.0, 0.0))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression by Newton's method, slightly regularised."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 1e-4 * w
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + 1e-4 * np.eye(len(w))
        w = w - np.clip(np.linalg.solve(curve, slope), -1, 1)
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """A model from documents (doc_id, text) and labels (doc_id, toxic: 0 or 1).

    At most ``sample`` documents of each class, picked by a hash of their id, are brought to the
    driver; of one with over 20,000 characters, as many from a place that depends on the id.
    """
    spare = F.greatest(F.length("text") - LONGEST, F.lit(0)) + 1
    part = F.substring(F.col("text"), (F.pmod(F.xxhash64("doc_id"), spare) + 1).cast("int"), F.lit(LONGEST))
    known = docs.select("doc_id", "text").where("text is not null")
    texts = [[r.part for r in bounded_sample(known, labels.where(F.col("toxic") == k), sample).select(
        part.alias("part")).collect()] for k in (1, 0)]
    share = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return train(*texts, share)


def score_column(model: Model, text: str = "text") -> Column:
    """Toxicity of each text from 0 to 1; a null text counts as empty."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        one = model.scorer()
        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, T.DoubleType())(text)
