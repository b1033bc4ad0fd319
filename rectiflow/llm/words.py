"""Words of many texts at a time, hashed without making an object for each.

Words are runs of bytes other than space and tab to carriage return.  A word's hash
is a polynomial over random numbers that stand for its bytes, so equal words have
equal hashes wherever they stand.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rectiflow.llm.sketch import MULTIPLIER, mix

CHUNK_BYTES = 1 << 17
BLANKS = [0x20, *range(0x09, 0x0E)]
# Blanks count for nothing.
BYTE_VALUES = np.random.default_rng(13).integers(1, 2 ** 63, 256, np.uint64)
BYTE_VALUES[BLANKS] = 0
IS_BLANK = BYTE_VALUES == 0
INVERSE = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base)), dtype=np.uint64)


POWERS, INVERSES = _powers(MULTIPLIER, 2 * CHUNK_BYTES), _powers(INVERSE, 2 * CHUNK_BYTES)


class Words(NamedTuple):
    """The words of texts in order: the hash of each, and the first word of every
    text, with the number of all words at the end."""

    hashes: np.ndarray
    texts: np.ndarray


def _hash(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashes of the words that begin at ``starts``, the first of which is 0."""
    powers = POWERS if len(data) <= len(POWERS) else _powers(MULTIPLIER, len(data))
    inverses = INVERSES if len(data) <= len(INVERSES) else _powers(INVERSE, len(data))
    # Powers count from the chunk's start; the inverse at a word's start takes that back.
    return mix(np.add.reduceat(BYTE_VALUES[data] * powers[:len(data)], starts) * inverses[starts])


def hashed_words(texts: pa.Array) -> Words:
    """The words of a binary column; null texts have none."""
    texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    ends -= ends[0]
    inside = ~IS_BLANK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # A text may begin with the byte after another's last word.
    heads = ends[:-1][ends[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    hashes, word = np.zeros(len(starts), np.uint64), 0
    while word < len(starts):
        after = max(word + 1, int(np.searchsorted(starts, starts[word] + CHUNK_BYTES)))
        end = starts[after] if after < len(starts) else len(data)
        hashes[word:after] = _hash(data[starts[word]:end], starts[word:after] - starts[word])
        word = after
    return Words(hashes, np.searchsorted(starts, ends))
