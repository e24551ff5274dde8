"""Shared helpers of the text operators: table access, per-task lookup tables and vectorised word hashes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

_BASE = 0x9E3779B97F4A7C15
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MAX_KERNEL_BYTES = 1 << 20

# Byte classes: words are runs of anything but space and the controls tab to carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def as_uri(folder: str) -> str:
    """A folder of Spark's by the name that Arrow's file systems have for it."""
    folder = folder.replace("s3a://", "s3://", 1) if folder.startswith("s3a://") else folder  # Hadoop's name for the same store
    return folder if ":/" in folder else f"file://{os.path.abspath(folder)}"


class Lookup(dict):
    """Values worked out once per distinct key of a task, with bounded memory.

    ``make`` is called for a key that is not held yet.  ``trim()`` empties the
    table once it holds more than ``limit`` keys; call it between documents.
    """

    def __init__(self, make: Callable, limit: int = 250_000):
        super().__init__()
        self._make = make
        self._limit = limit

    def __missing__(self, key):
        value = self[key] = self._make(key)
        return value

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()


_HELD: dict[str, object] = {}


def held_in_worker(key: str, make: Callable):
    """What ``make`` builds, kept by a Python worker from task to task, so that lookup tables stay filled.

    ``key`` should be new for each job; a worker holds the object of the last one.
    """
    if key not in _HELD:
        _HELD.clear()
        _HELD[key] = make()
    return _HELD[key]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser), so that all their bits depend on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(_MIX[0])
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base % 2**64, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """64-bit hashes of the words of many texts at once, A-Z lower-cased.

    A word's hash is a polynomial of its bytes, read off prefix sums over the
    whole batch, so no word becomes a Python object.
    """

    def __init__(self):
        self._up = self._down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            n = max(n, _MAX_KERNEL_BYTES)
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 2**64), n)

    def _one_batch(self, texts: list[bytes]) -> list[np.ndarray]:
        raw = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
        self._grow(len(raw))
        space = _IS_SPACE[raw]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * self._up[: len(raw)], out=sums[1:])
        hashes = mix64((sums[ends] - sums[starts]) * self._down[starts])
        bounds = np.cumsum([1, *(len(t) + 1 for t in texts)])
        return np.split(hashes, np.searchsorted(starts, bounds[1:-1]))

    def __call__(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """One array of word hashes per text, in order; empty for None."""
        batch, held = [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            if batch and held + len(data) > _MAX_KERNEL_BYTES // 2:
                yield from self._one_batch(batch)
                batch, held = [], 0
            batch.append(data)
            held += len(data) + 1
        if batch:
            yield from self._one_batch(batch)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    count = len(words) - size + 1
    joined = np.full(count, size, np.uint64)
    for i in range(size):
        joined = joined * np.uint64(_BASE) + words[i:i + count]
    return np.unique(mix64(joined))
