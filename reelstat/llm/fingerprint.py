"""Context-triggered piecewise hashes: short fingerprints that stay alike when texts do.

A rolling hash of the last seven bytes decides where a text is cut, so an edit
only changes the chunks that it touches. Each chunk gives one symbol of a
signature; of equal chunks in a row, only the first does, so that repetitive
texts keep a signature too. The block size 2**k, the mean distance of two cuts,
is the smallest that needs at most 64 symbols; a fingerprint holds the
signatures for that size and for its double, so texts of up to about twice the
length can be compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstat.llm.hashing import byte_values, run_hashes, span_hashes

WINDOW = 7
MAX_SYMBOLS = 64
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_PAIRS = np.array([a + b for a in _ALPHABET for b in _ALPHABET])


def fingerprint(text: str | None) -> str:
    """``k:signature:signature`` for block sizes 2**k and 2**(k+1); a null counts as empty.

    A signature has two characters for each chunk. Equal texts have equal
    fingerprints; that of an empty text is ``0::``.
    """
    if not text:
        return "0::"
    values = byte_values(text.encode("utf-8", "replace"))
    rolling = run_hashes(values, WINDOW)
    # Level of a position: the largest k for which the hash is a multiple of 2**k.
    levels = np.bitwise_count((rolling & (~rolling + np.uint64(1))) - np.uint64(1))
    cuts_from = np.cumsum(np.bincount(levels, minlength=66)[::-1])[::-1]
    k = int(np.argmax(cuts_from < MAX_SYMBOLS))
    now, doubled = _signature(values, levels, k), _signature(values, levels, k + 1)
    while k and len(finer := _signature(values, levels, k - 1)) <= MAX_SYMBOLS:
        k, now, doubled = k - 1, finer, now
    return f"{k}:{''.join(_PAIRS[now])}:{''.join(_PAIRS[doubled])}"


def _signature(values: np.ndarray, levels: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the symbols of the chunks that end where the level is ``k`` or more."""
    cuts = np.flatnonzero(levels >= k) + WINDOW
    bounds = np.unique(np.concatenate(([0], cuts, [len(values)])))
    symbols = span_hashes(values, bounds[:-1], bounds[1:]) & np.uint64(4095)
    return symbols[np.concatenate(([True], symbols[1:] != symbols[:-1]))]


def likeness(a: str | None, b: str | None) -> float | None:
    """From 0 to 1: one minus the share of symbols that an edit from one signature to the other
    inserts or deletes, at the best block size that both fingerprints have; 0 if they share none.
    Null if a fingerprint is null.
    """
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (i, *first), (j, *second) = a.split(":"), b.split(":")
    pairs = [(first[x], second[y]) for x in (0, 1) for y in (0, 1) if int(i) + x == int(j) + y]
    return max((_common(x, y) for x, y in pairs), default=0.0)


def _common(a: str, b: str) -> float:
    """Share of two signatures' symbols in their longest common subsequence, found with one
    whole-number operation per symbol: bit i of ``rows`` stands for symbol i of ``a``."""
    x, y = ([s[i : i + 2] for i in range(0, len(s), 2)] for s in (a, b))
    if not x or not y:
        return 0.0
    where: dict[str, int] = {}
    for i, symbol in enumerate(x):
        where[symbol] = where.get(symbol, 0) | 1 << i
    full = (1 << len(x)) - 1
    rows = full
    for symbol in y:
        hit = rows & where.get(symbol, 0)
        rows = (rows + hit | rows - hit) & full
    return 2 * (len(x) - rows.bit_count()) / (len(x) + len(y))


@F.pandas_udf(T.StringType())
def fingerprint_column(texts: pd.Series) -> pd.Series:
    """Column form of ``fingerprint``."""
    return texts.map(fingerprint)


@F.pandas_udf(T.DoubleType())
def likeness_column(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column form of ``likeness``."""
    return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")
