"""Documents rearranged so that a model learns to fill in their middle.

A document is held as a piece table: descriptors (buffer, start, end) over two
buffers that never change, the text's bytes and the sentinels.  Cutting splits a
descriptor in two, an arrangement puts the pieces into another order with a
sentinel before each, and only writing a result or hashing it visits the bytes.
``restore`` applies the inverse order to what was written.

Pieces end between units: a run of white space (space and tab to carriage
return) with the word after it, or white space at the end of the text.  Where
the cuts fall, and whether and how a document is rearranged, follows from the
seed and its id alone, so reruns and retries agree.

Null and empty texts, and texts that hold a sentinel, stay as they are.  A null
id counts as an empty one.  Repeated rows each give a row; columns other than id
and text are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from rectiflow.llm.text import map_arrow, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE
PLAIN = "plain"
# For each form, the order of prefix (0), middle (1) and suffix (2), and the sentinels before them.
FORMS = {"psm": ((0, 2, 1), (PREFIX, SUFFIX, MIDDLE)), "spm": ((2, 0, 1), (SUFFIX, PREFIX, MIDDLE))}

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Every UTF-8 byte that continues a character.
CONTINUING = bytes(range(0x80, 0xC0))

SCHEMA = ("doc_id BIGINT, output STRING, form STRING, n_units BIGINT, prefix_chars BIGINT, middle_chars BIGINT, "
          "output_sha256 STRING")


class Piece(NamedTuple):
    buffer: int
    start: int
    end: int


class PieceTable:
    """Descriptors over a text (buffer 0) and the sentinels (buffer 1)."""

    def __init__(self, text: bytes):
        self.buffers = (memoryview(text), memoryview(SENTINELS))
        self.pieces = [Piece(0, 0, len(text))]

    def cut(self, place: int) -> None:
        """Split the last piece at a byte of its buffer."""
        buffer, start, end = self.pieces.pop()
        self.pieces += [Piece(buffer, start, place), Piece(buffer, place, end)]

    def arrange(self, form: str) -> None:
        pieces = []
        for number, sentinel in zip(*FORMS[form], strict=True):
            at = SENTINELS.index(sentinel)
            pieces += [Piece(1, at, at + len(sentinel)), self.pieces[number]]
        self.pieces = pieces

    def spans(self) -> Iterator[memoryview]:
        """The bytes of each piece in order, not copied."""
        for buffer, start, end in self.pieces:
            yield self.buffers[buffer][start:end]

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for span in self.spans():
            digest.update(span)
        return digest.hexdigest()


def unit_ends(text: bytes) -> np.ndarray:
    """The byte after each unit."""
    space = SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def characters(text: bytes) -> int:
    return len(text.translate(None, CONTINUING))


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four 32-bit integers that belong to a document."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4))


def rearrange(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the documents (``doc_id``, ``text``), of which
    ``suffix_first_percent`` begin with the suffix (form ``spm``), the others
    with the prefix (``psm``).

    Returns ``SCHEMA``: ``output`` is the text to train on, ``n_units`` the units
    of the document, and the lengths of prefix and middle are null in plain ones.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text or b""
                ends = unit_ends(text)
                one, other, chosen, order = draws(seed, doc_id)
                table, form, lengths = PieceTable(text), PLAIN, (None, None)
                if text and chosen % 100 < percent and not any(s in text for s in (PREFIX, SUFFIX, MIDDLE)):
                    form = "spm" if order % 100 < suffix_first_percent else "psm"
                    for units in sorted((one % (len(ends) + 1), other % (len(ends) + 1))):
                        table.cut(int(ends[units - 1]) if units else 0)
                    lengths = tuple(characters(bytes(span)) for span in list(table.spans())[:2])
                    table.arrange(form)
                rows.append((b"".join(table.spans()), form, len(ends), *lengths, table.sha256()))
            output, *others = zip(*rows, strict=True)
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(output, pa.binary()).cast(pa.string()),
                 *[pa.array(values, kind) for values, kind in zip(others, types, strict=True)]],
                ["doc_id", "output", "form", "n_units", "prefix_chars", "middle_chars", "output_sha256"])

    # As binary, texts are read as they are stored, without decoding.
    stored = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return map_arrow(stored, convert, SCHEMA)


def restore(output: Column, form: Column) -> Column:
    """The document's text, from a rearranged one and its form."""
    # Before the first sentinel there is nothing.
    parts = F.split(output, "<[PSM]>", -1)
    text = F.when(form == PLAIN, output)
    for name, (order, _) in FORMS.items():
        text = text.when(form == name, F.concat(*[parts[1 + order.index(piece)] for piece in range(len(order))]))
    return text
