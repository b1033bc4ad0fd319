"""A layer's units: vectors times a matrix of weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from rectiflow.operators.generate import random_normal
from rectiflow.session import ship_package

# Vectors multiplied at a time hold about this many elements.
BLOCK_ELEMENTS = 1 << 20


def random_weights(vectors: DataFrame, vector: str, units: int, seed: int) -> np.ndarray:
    """The standard-normal weights of a layer as wide as the longest vector.

    They are the matrix that ``random_normal`` draws, so any position keeps its
    weights however long the vectors grow.  They take ``units`` times the memory
    of one vector.
    """
    width = vectors.agg(F.max(F.array_size(vector))).first()[0] or 0
    rows = random_normal(vectors.sparkSession, width, units, seed).orderBy("row_id").select("values").collect()
    return np.array([row[0] for row in rows], np.float64).reshape(width, units)


def multiply(vectors: DataFrame, vector: str, weights: np.ndarray, output: str) -> DataFrame:
    """``vectors`` with ``output`` (ARRAY<DOUBLE>) in place of ``vector``: its product
    with ``weights``, a row for each position and a column for each unit.

    Vectors shorter than the weights end early; an empty one gives zeros.  A NULL
    element makes all units NULL, and a NULL vector gives NULL.
    """
    ship_package(vectors.sparkSession)
    units = weights.shape[1]
    others = [c for c in vectors.columns if c != vector]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(1, BLOCK_ELEMENTS // max(1, len(weights)))
        for whole in batches:
            for start in range(0, whole.num_rows, step):
                batch = whole.slice(start, step)
                column = batch.column(len(others))
                values = column.flatten()
                row = column.value_parent_indices().to_numpy()
                lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                dense = np.zeros((batch.num_rows, len(weights)))
                dense[row, place] = values.fill_null(0).to_numpy(zero_copy_only=False)
                with np.errstate(all="ignore"):
                    products = dense @ weights
                unknown = np.zeros(batch.num_rows, bool)
                unknown[row[values.is_null().to_numpy(zero_copy_only=False)]] = True
                flat = pa.array(products.ravel(), mask=np.repeat(unknown, units))
                offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * units)
                found = pa.ListArray.from_arrays(offsets, flat, mask=column.is_null())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*others, output])

    schema = T.StructType([*[vectors.schema[c] for c in others], T.StructField(output, T.ArrayType(T.DoubleType()))])
    return vectors.select(*others, vector).mapInArrow(convert, schema)
