"""A wavelet matrix: a sequence of token ids as bit-planes with rank and select.

Plane 0 holds the highest bit of every id in sequence order.  For the next
plane the ids are stably reordered, zeros first, and so on down to the lowest
bit.  With a running count of ones every 512 bits, any id can be read, counted
up to a position, or located by its k-th occurrence in ``depth`` steps, without
unpacking the sequence.
"""

from __future__ import annotations

import struct
from bisect import bisect_right

import numpy as np

MAGIC = b"WVM1"
HEADER = struct.Struct("<4sBxxxQ")
BLOCK_BITS = 512
BLOCK_BYTES = BLOCK_BITS // 8


class WaveletMatrix:
    """Build with ``WaveletMatrix.build(ids, depth)``, store with ``to_bytes``."""

    def __init__(self, length: int, zeros: np.ndarray, planes: np.ndarray, ranks: np.ndarray):
        self.length = length
        self.depth = len(zeros)
        self.zeros = zeros
        self.planes = planes
        self.ranks = ranks

    @classmethod
    def build(cls, ids: np.ndarray, depth: int) -> WaveletMatrix:
        """``ids`` is an unsigned array whose values need at most ``depth`` bits."""
        length = len(ids)
        row_bytes = -(-length // BLOCK_BITS) * BLOCK_BYTES
        planes = np.zeros((depth, row_bytes), np.uint8)
        zeros = np.zeros(depth, np.uint32)
        for level in range(depth):
            ones = (ids >> ids.dtype.type(depth - 1 - level) & ids.dtype.type(1)).astype(bool)
            packed = np.packbits(ones)
            planes[level, :len(packed)] = packed
            low = ids[~ones]
            zeros[level] = len(low)
            ids = np.concatenate([low, ids[ones]])
        per_block = np.bitwise_count(planes).reshape(depth, -1, BLOCK_BYTES).sum(axis=2, dtype=np.uint32)
        ranks = np.zeros_like(per_block)
        np.cumsum(per_block[:, :-1], axis=1, out=ranks[:, 1:], dtype=np.uint32)
        return cls(length, zeros, planes, ranks)

    def to_bytes(self) -> bytes:
        return b"".join([HEADER.pack(MAGIC, self.depth, self.length), self.zeros.tobytes(),
                         self.ranks.tobytes(), self.planes.tobytes()])

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, depth, length = HEADER.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = -(-length // BLOCK_BITS)
        at = HEADER.size
        zeros = np.frombuffer(data, np.uint32, depth, at)
        at += zeros.nbytes
        ranks = np.frombuffer(data, np.uint32, depth * blocks, at).reshape(depth, blocks)
        at += ranks.nbytes
        planes = np.frombuffer(data, np.uint8, depth * blocks * BLOCK_BYTES, at).reshape(depth, -1)
        return cls(length, zeros, planes, ranks)

    def to_array(self) -> np.ndarray:
        """All ids in order, undone plane by plane from the lowest bit up."""
        dtype = np.uint16 if self.depth <= 16 else np.uint32
        ids = np.zeros(self.length, dtype)
        for level in range(self.depth - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length).view(bool)
            zeros = int(self.zeros[level])
            upper = np.empty_like(ids)
            upper[~ones] = ids[:zeros]
            upper[ones] = ids[zeros:] | dtype(1 << (self.depth - 1 - level))
            ids = upper
        return ids

    def _ones_before(self, level: int, position: int) -> int:
        if position >= self.length:
            return self.length - int(self.zeros[level])
        block, rest = divmod(position, BLOCK_BITS)
        start = block * BLOCK_BYTES
        whole, bits = divmod(rest, 8)
        row = self.planes[level]
        count = int(self.ranks[level, block]) + int(np.bitwise_count(row[start:start + whole]).sum())
        return count + (int(row[start + whole]) >> (8 - bits)).bit_count()

    def _step(self, level: int, position: int, one: int) -> int:
        ones = self._ones_before(level, position)
        return int(self.zeros[level]) + ones if one else position - ones

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.length:
            raise IndexError(position)
        value = 0
        for level in range(self.depth):
            one = int(self.planes[level, position >> 3]) >> (7 - (position & 7)) & 1
            value = value << 1 | one
            position = self._step(level, position, one)
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where occurrences of ``token`` before ``end`` lie below the last plane."""
        if token >> self.depth:
            return 0, 0
        low, high = 0, min(end, self.length)
        for level in range(self.depth):
            one = token >> (self.depth - 1 - level) & 1
            low, high = self._step(level, low, one), self._step(level, high, one)
        return low, high

    def rank(self, token: int, end: int | None = None) -> int:
        """Occurrences of ``token`` before position ``end`` (default: in all)."""
        low, high = self._range(token, self.length if end is None else end)
        return high - low

    def select(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``token``, from 0."""
        low, high = self._range(token, self.length)
        if not 0 <= k < high - low:
            raise IndexError(k)
        position = low + k
        for level in range(self.depth - 1, -1, -1):
            position = self._undo(level, position, token >> (self.depth - 1 - level) & 1)
        return position

    def _undo(self, level: int, position: int, one: int) -> int:
        """The place in plane ``level`` whose bit moved to ``position`` below it."""
        k = position - int(self.zeros[level]) if one else position
        ranks = self.ranks[level]

        def before(block: int) -> int:
            return int(ranks[block]) if one else block * BLOCK_BITS - int(ranks[block])

        block = bisect_right(range(len(ranks)), k, key=before) - 1
        start = block * BLOCK_BYTES
        bits = np.unpackbits(self.planes[level, start:start + BLOCK_BYTES])
        return block * BLOCK_BITS + int(np.flatnonzero(bits == one)[k - before(block)])
