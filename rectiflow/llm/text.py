"""Text and Arrow helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rectiflow.session import ship_package

# Rows turned into Python objects at a time, whatever the Arrow batch holds.
SLICE_ROWS = 256


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Small zero-copy pieces of the given batches."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ascii_words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and tab to carriage return, as
    UTF-8, with A-Z (and no other letter) in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []
