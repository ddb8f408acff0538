"""Words of a text: split on ASCII white space and otherwise unchanged, as DataFrame columns and as numpy arrays."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"

# Odd 64-bit multipliers for hashing; any odd values with well-mixed bits do.
_STEP = 0x9E3779B97F4A7C15
_MIX = 0xBF58476D1CE4E5B9
_MASK = (1 << 64) - 1


def words(text: Column) -> Column:
    """The words of a text, in order; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body) -> Column:
    """`body(value)` with `value` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of the frame has it (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers; each seed gives another order."""
    x = x ^ np.uint64(((seed + 1) * _STEP) & _MASK)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes every word of a text at once.

    A word's hash is a polynomial over its bytes modulo 2**64, read off running sums, so the
    work per text is a few passes over its bytes whatever the number of words.
    """

    def __init__(self) -> None:
        self._table = mix(np.arange(256, dtype=np.uint64), 7) | np.uint64(1)
        self._up = self._down = np.ones(1, np.uint64)
        self._space = np.zeros(256, bool)
        self._space[[9, 10, 11, 12, 13, 32]] = True

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            n = max(n, 2 * len(self._up), 1 << 14)
            self._up, self._down = _powers(_STEP, n), _powers(pow(_STEP, -1, 1 << 64), n)

    def bounds(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each word in the bytes."""
        space = np.ones(len(data) + 2, bool)
        np.take(self._space, np.frombuffer(data, np.uint8), out=space[1:-1])
        edge = np.flatnonzero(space[1:] != space[:-1])
        return edge[::2], edge[1::2]

    def __call__(self, data: bytes) -> np.ndarray:
        start, end = self.bounds(data)
        if not len(start):
            return np.zeros(0, np.uint64)
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._table[np.frombuffer(data, np.uint8)] * self._up[: len(data)], out=total[1:])
        return mix((total[end] - total[start]) * self._down[start])


def sequence_hashes(words_hashed: np.ndarray, k: int) -> np.ndarray:
    """A hash of every run of `k` consecutive words; empty if the text is shorter."""
    n = len(words_hashed) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out *= np.uint64(_MIX)
        out += words_hashed[j : j + n]
    return mix(out)
