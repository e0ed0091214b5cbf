"""Hashing the words of many texts at once with numpy.

A word's hash is the sum of its bytes' table entries times a power of an odd
number by position, modulo 2**64: differences of running sums give the hashes
of all words of a text in a few vector operations.
"""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20)
#: a random odd number for each byte, with letters A-Z as a-z
BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTES[65:91] = BYTES[97:123]
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out) if n else out


def word_hashes(text: str) -> np.ndarray:
    """The hash of each word of ``text``: runs of bytes other than space, tab
    and line or page breaks, with A-Z as a-z."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    n = len(data)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTES[data] * _table(BASE, n), dtype=np.uint64)])
    words = (sums[ends] - sums[starts]) * _table(INVERSE, n + 1)[starts]
    return mixed(words ^ (ends - starts).astype(np.uint64))


_tables: dict[int, np.ndarray] = {}


def _table(base: int, n: int) -> np.ndarray:
    if base not in _tables or len(_tables[base]) < n:
        _tables[base] = powers(base, max(n, 1 << 17))
    return _tables[base][:n]


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct hashes of every ``words`` consecutive words; a text
    with fewer is one shingle, and one without any has none."""
    found = word_hashes(text) if text else np.zeros(0, np.uint64)
    width = min(words, len(found))
    if not width:
        return found
    joined = np.zeros(len(found) - width + 1, np.uint64)
    for k in range(width):
        joined = mixed(joined * np.uint64(BASE) + found[k : len(found) - width + 1 + k])
    return np.unique(joined)
