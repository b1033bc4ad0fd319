"""SetSketch: mergeable, locality-sensitive sketches of shingle sets.

Register ``i`` of a set comes from the least of exponential values that its
elements draw for ``i``, kept as a whole power of ``BASE``.  The register of a
union is the greater of two registers, and two sets agree in a register about
as often as their elements agree, so bands of registers find similar sets.  How
often one set's registers are above, below or equal to another's gives a
maximum-likelihood estimate of their Jaccard similarity.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import xxhash

BASE = 1.001
RATE = 20.0
TOP = 65_535
CACHE_WORDS = 500_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Elements expanded to all registers at a time.
CHUNK = 4_096


class WordHashes(dict):
    """64-bit hashes of words, kept while they are few enough."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


word_hashes = WordHashes()


def mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words."""
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * MULTIPLIER + hashes[i:i + count]
    return mix(total)


def shingle_set(words: list[bytes], size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole
    sequence if it is shorter; empty without words."""
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(rolling(hash_words(words), min(size, len(words))))


@lru_cache
def _permutations(registers: int) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(20_210)
    return (random.integers(0, 2 ** 63, registers, np.uint64) * np.uint64(2) + np.uint64(1),
            random.integers(0, 2 ** 63, registers, np.uint64))


def sketch(elements: np.ndarray, registers: int) -> np.ndarray:
    """The registers of a set of hashes (all 0 for an empty set)."""
    if not len(elements):
        return np.zeros(registers, np.uint16)
    factor, shift = _permutations(registers)
    least = np.full(registers, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(elements), CHUNK):
        least = np.minimum(least, (elements[start:start + CHUNK, None] * factor + shift).min(axis=0))
    smallest = -np.log1p(-(least.astype(float) + 1) / 2.0 ** 64 * (1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, TOP).astype(np.uint16)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(one, other)


def similarity(above: np.ndarray, below: np.ndarray, equal: np.ndarray, size: np.ndarray,
               other_size: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets, from how many
    registers of the first are above, below and equal, and the sets' sizes."""
    u, v = size / (size + other_size), other_size / (size + other_size)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.maximum(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-12))

    low, high = np.zeros_like(u), np.minimum(u / v, v / u)
    for _ in range(24):
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2
