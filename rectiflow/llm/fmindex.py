"""An FM-index over word codes: which sequences stand in it, and where first.

The index sorts every place of its text by the words from there on, as far as any
pattern reaches, and keeps only what stands before each: the Burrows-Wheeler
transform, as the bit-planes of a wavelet tree with running counts of ones.  A
pattern is read from its end.  Each step narrows the range of sorted places whose
text goes on like the part read so far, at the cost of two ranks per bit-plane.
All patterns of a shard take their steps together.
"""

from __future__ import annotations

import numpy as np

WORD_BITS = 64


class WaveletTree:
    """Ranks in a sequence of codes: one plane of bits per level, highest first,
    codes with a 0 before those with a 1 on the next."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        self.depth = max(1, int(n_codes - 1).bit_length())
        self.zeros, self.planes, self.counts = [], [], []
        for level in range(self.depth):
            ones = (codes >> (self.depth - 1 - level) & 1).astype(bool)
            padded = np.zeros((len(codes) // WORD_BITS + 1) * WORD_BITS, bool)
            padded[:len(ones)] = ones
            plane = np.packbits(padded, bitorder="little").view(np.uint64)
            self.planes.append(plane)
            self.counts.append(np.cumsum(np.bitwise_count(plane), dtype=np.uint32) - np.bitwise_count(plane))
            self.zeros.append(int(len(ones) - ones.sum()))
            codes = np.concatenate([codes[~ones], codes[ones]])
        # Where each code begins below the last plane.
        every = np.arange(n_codes)
        self.begins = self._descend(every, np.zeros(n_codes, np.int64))

    def _descend(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        for level in range(self.depth):
            word, bit = places >> 6, (places & 63).astype(np.uint64)
            below = self.planes[level][word] & ((np.uint64(1) << bit) - np.uint64(1))
            ones = self.counts[level][word].astype(np.int64) + np.bitwise_count(below)
            places = np.where(codes >> (self.depth - 1 - level) & 1, self.zeros[level] + ones, places - ones)
        return places

    def rank(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each code stands before its place."""
        return self._descend(codes, places) - self.begins[codes]


def sorted_places(codes: np.ndarray, reach: int) -> np.ndarray:
    """The places of ``codes`` in the order of the ``reach`` (or more) codes from there on."""
    ranks, known = codes.astype(np.int64), 1
    while True:
        # As many ranks as fit into 63 bits are sorted at once.
        bits = int(ranks.max() + 1).bit_length()
        keys, fit = np.zeros_like(ranks), 63 // bits
        for i in range(fit):
            keys <<= bits
            keys[:max(0, len(keys) - i * known)] += ranks[i * known:] + 1
        order = np.argsort(keys)
        known *= fit
        if known >= reach:
            return order
        keys = keys[order]
        ranks = np.empty_like(order)
        ranks[order] = np.append(0, np.cumsum(keys[1:] != keys[:-1]))


class FMIndex:
    """An index over sequences of codes above 0, one after another in ``codes``
    with a 0 after each.  No pattern may be longer than ``reach``."""

    def __init__(self, codes: np.ndarray, reach: int):
        n_codes = int(codes.max()) + 1
        self.size = len(codes)
        self.places = sorted_places(codes, reach)
        counts = np.bincount(codes, minlength=n_codes)
        self.before = np.cumsum(counts) - counts
        self.tree = WaveletTree(codes[self.places - 1], n_codes)

    def step(self, codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The lower (or upper) bounds of ranges once each pattern has one more code
        at its front."""
        return self.before[codes] + self.tree.rank(codes, bounds)
