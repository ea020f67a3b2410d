"""Vectorised hashes of words and of runs of consecutive words.

A run's hash is a polynomial in its parts modulo 2**64. With running sums of the
terms, the hash of every run of a text takes a few array operations, whatever
the run's length. Each result is mixed, so that any of its bits can be used.
"""

from __future__ import annotations

import numpy as np

_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def byte_values(data: bytes) -> np.ndarray:
    """One well-spread 64-bit value per byte."""
    return _BYTES[np.frombuffer(data, np.uint8)]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, computed as far as needed."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = [np.ones(1, np.uint64)] * 2

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << n.bit_length()
            for k, base in enumerate(self._bases):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                self._tables[k] = np.cumprod(table, dtype=np.uint64)
        return self._tables[0][:n], self._tables[1][:n]


_POWERS = [_Powers(m) for m in _MULTIPLIERS]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, family: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal spans have equal hashes wherever they lie."""
    up, down = _POWERS[family].upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word."""
    if not words:
        return np.zeros(0, np.uint64)
    joined = b" ".join(words)
    data = np.frombuffer(joined, np.uint8)
    gaps = np.flatnonzero(data == 0x20)
    starts = np.concatenate(([0], gaps + 1))
    ends = np.concatenate((gaps, [len(data)]))
    return span_hashes(byte_values(joined), starts, ends)


def run_hashes(hashes: np.ndarray, length: int, family: int = 0) -> np.ndarray:
    """Hash of each run of ``length`` consecutive values; none if there are fewer."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return span_hashes(hashes, starts, starts + length, family)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values; none if there are fewer."""
    if len(values) < width:
        return values[:0]
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out
