"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Hashing is vectorised over the bytes of a whole
group of texts: a word's hash is a polynomial in a fixed odd number over
random values of its bytes, so it comes from two prefix sums.
"""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    hashes: np.ndarray
    """One 64-bit hash a word, text after text."""
    bounds: np.ndarray
    """Text i has the words bounds[i] to bounds[i + 1]."""


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers modulo 2**64; usual sizes are kept."""
    usual = 1 << 21
    return _powers(base, usual)[:size] if size <= usual else _powers.__wrapped__(base, size)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


def hashed_words(texts: list[bytes]) -> Words:
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    edges = np.flatnonzero(np.diff(SPACE[data]))
    starts, ends = edges[::2] + 1, edges[1::2] + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Words(hashes, np.searchsorted(starts, text_starts))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = mixed(out + hashes[k : k + count])
    return out
