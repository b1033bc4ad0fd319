"""Which units of a layer activate in the same rows.

The numbers of rows that activate both of two units make up a matrix product of the
rows' activity with itself.  These sums can be far larger than the rows, so rows are
brought together by layer, a byte per element, and partners are chosen where they are
added up.  Units of wide layers are dealt into ranges, each of which takes all rows.

Layers of very many rows are dealt by rows too.  Only their sums are shuffled, in pairs of
blocks of units; each part has so many rows that its sums are smaller than they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rectiflow.operators.joins import lookup_join
from rectiflow.session import run_dir, ship_package
from rectiflow.sources.outputs import read_written

BLOCK_UNITS = 256
# Sums that a task holds before it passes them on: 128 MB at most.
HELD_SUMS = 256
# Elements of rows multiplied at a time.
STEP_ELEMENTS = 1 << 22
# Rows of a layer that one task takes; more if the layer is wide.
PART_ROWS = 1 << 16
SUMS_SCHEMA = "layer BIGINT, own INT, other INT, n_own INT, counts BINARY"
PARTNERS_SCHEMA = "layer BIGINT, pos INT, other_pos INT, both_rows BIGINT, either_rows BIGINT, overlap DOUBLE"


def add_up(total: np.ndarray | None, part: np.ndarray) -> np.ndarray:
    """The sum of two matrices, the lesser one filled up with zeros."""
    if total is None:
        return part
    height, width = np.maximum(total.shape, part.shape)
    if total.shape != (height, width):
        total = np.pad(total, [(0, height - total.shape[0]), (0, width - total.shape[1])])
    total[:part.shape[0], :part.shape[1]] += part
    return total


def _record(key: tuple[int, int, int], counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(("layer", "own", "other"), key, strict=True), n_own=len(counts), counts=counts.tobytes())],
        pa.schema([("layer", pa.int64()), ("own", pa.int32()), ("other", pa.int32()), ("n_own", pa.int32()),
                   ("counts", pa.binary())]))


def _activity(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of a batch (layer, values) as matrices of 0 and 1, each of one layer."""
    layers, column = batch.column(0).to_numpy(), batch.column(1)
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(layers)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    active = column.flatten().fill_null(0).to_numpy(zero_copy_only=False) > 0
    row, place = row[active], place[active]
    for layer in np.unique(layers[row]):
        own = layers[row] == layer
        rows, at = np.unique(row[own], return_inverse=True)
        places = place[own]
        width = int(places.max()) + 1
        step = max(1, STEP_ELEMENTS // width)
        for start in range(0, len(rows), step):
            chosen = (at >= start) & (at < start + step)
            matrix = np.zeros((min(step, len(rows) - start), width), np.float32)
            matrix[at[chosen] - start, places[chosen]] = 1
            yield int(layer), matrix


def _count(batches: Iterator[pa.RecordBatch], own_blocks: slice = slice(None)) -> Iterator[pa.RecordBatch]:
    held: dict[tuple[int, int, int], np.ndarray] = {}
    for batch in batches:
        for layer, matrix in _activity(batch):
            blocks = [matrix[:, i:i + BLOCK_UNITS] for i in range(0, matrix.shape[1], BLOCK_UNITS)]
            for own, left in list(enumerate(blocks))[own_blocks]:
                for other, right in enumerate(blocks):
                    key = layer, own, other
                    held[key] = add_up(held.get(key), (left.T @ right).astype(np.int64))
                    if len(held) > HELD_SUMS:
                        yield from (_record(*item) for item in held.items())
                        held = {}
    yield from (_record(*item) for item in held.items())


def _counts(n_own: pa.Scalar, counts: pa.Scalar) -> np.ndarray:
    return np.frombuffer(counts.as_py(), np.int64).reshape(n_own.as_py(), -1)


def _merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for n_own, counts in zip(batch.column("n_own"), batch.column("counts"), strict=True):
            total = add_up(total, _counts(n_own, counts).copy())
    yield _record(tuple(k.as_py() for k in key), total)


def _diagonals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A unit meets itself in all rows that activate it."""
    for batch in batches:
        alone = [np.diag(_counts(*pair)).tobytes() for pair in zip(batch.column("n_own"), batch.column("counts"), strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("layer"), batch.column("own"), pa.array(alone, pa.binary())],
                                         ["layer", "own", "alone"])


def _nearest(layer: int, both: np.ndarray, one: np.ndarray, two: np.ndarray, starts: tuple[int, int],
             partners: int) -> pa.RecordBatch:
    """The partners of some units among others.  ``one`` and ``two`` have the rows that
    activate each of either side, ``starts`` the places of their first units."""
    either = one[:, None] + two - both
    overlap = both / np.maximum(either, 1)
    unit = np.arange(len(both))
    itself = unit + starts[0] - starts[1]
    within = (itself >= 0) & (itself < len(two))
    overlap[unit[within], itself[within]] = 0
    found = []
    for _ in range(partners):
        # Of equal overlaps, the first.
        best = overlap.argmax(axis=1)
        found.append((unit, best, overlap[unit, best]))
        overlap[unit, best] = 0
    unit, best, value = (np.concatenate(x) for x in zip(*found, strict=True))
    unit, best, value = (x[value > 0] for x in (unit, best, value))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(unit), layer, np.int64)), pa.array((unit + starts[0]).astype(np.int32)),
         pa.array((best + starts[1]).astype(np.int32)), pa.array(both[unit, best]), pa.array(either[unit, best]),
         pa.array(value)], ["layer", "pos", "other_pos", "both_rows", "either_rows", "overlap"])


def _partners_of_whole_layers(dealt: DataFrame, partners: int) -> DataFrame:
    """Partners of a range of a layer's units, from all its rows."""

    def choose(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layer, first, blocks = (k.as_py() for k in key)
        start, both, alone = first * BLOCK_UNITS, None, None
        for batch in batches:
            for _, matrix in _activity(batch.select(["layer", "active"])):
                own = matrix[:, start:start + blocks * BLOCK_UNITS]
                both = add_up(both, (own.T @ matrix).astype(np.int64))
                alone = add_up(alone, matrix.sum(axis=0).astype(np.int64)[None])
        for at in range(0, len(both), BLOCK_UNITS):
            part = both[at:at + BLOCK_UNITS]
            one = alone[0, start + at:start + at + len(part)]
            yield _nearest(layer, part, one, alone[0], (start + at, 0), partners)

    return (dealt.select("layer", "active", "first", "blocks").groupBy("layer", "first", "blocks")
            .applyInArrow(choose, PARTNERS_SCHEMA))


def _partners_of_parted_layers(dealt: DataFrame, partners: int) -> DataFrame:
    """Partners within each pair of blocks, from the sums of a layer's parts."""
    spark = dealt.sparkSession

    def count(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, first, blocks, _ = (k.as_py() for k in key)
        yield from _count((batch.select(["layer", "active"]) for batch in batches), slice(first, first + blocks))

    sums = (dealt.select("layer", "active", "first", "blocks", "part").groupBy("layer", "first", "blocks", "part")
            .applyInArrow(count, SUMS_SCHEMA).groupBy("layer", "own", "other").applyInArrow(_merge, SUMS_SCHEMA))
    sums = read_written(spark, sums, run_dir(spark, "closest_units"))
    alone = sums.where("own = other").mapInArrow(_diagonals, "layer BIGINT, own INT, alone BINARY")
    pairs = (sums.join(alone.withColumnRenamed("alone", "one"), ["layer", "own"])
             .join(alone.select("layer", F.col("own").alias("other"), F.col("alone").alias("two")), ["layer", "other"])
             .select("layer", "own", "other", "n_own", "counts", "one", "two"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layer, own, other, n_own, counts, *alone in zip(*batch.columns, strict=True):
                both = _counts(n_own, counts)
                # Blocks are as wide as the last unit that is active in them.
                one, two = (np.frombuffer(c.as_py(), np.int64)[:n] for c, n in zip(alone, both.shape, strict=True))
                yield _nearest(layer.as_py(), both, one, two, (own.as_py() * BLOCK_UNITS, other.as_py() * BLOCK_UNITS), partners)

    return pairs.mapInArrow(choose, PARTNERS_SCHEMA)


def closest_units(rows: DataFrame, layer: str, values: str, partners: int = 5, part_rows: int = PART_ROWS) -> DataFrame:
    """For each unit (``pos``) of a layer, the ``partners`` units with the greatest
    ``overlap``: rows that activate both, over rows that activate at least one.

    ``rows`` has a layer's id and an array of values in each row.  A unit is a place in
    the arrays, and values above 0 activate it; NULL, NaN and missing ones don't.  Units
    that share no row are no partners, and of equal overlaps the lesser place comes first.
    """
    spark = rows.sparkSession
    ship_package(spark)
    active = F.transform(values, lambda x: F.coalesce((x > 0) & ~F.isnan(x), F.lit(False)).cast("tinyint"))
    known = (rows.where(F.col(layer).isNotNull()).select(F.col(layer).cast("bigint").alias("layer"), active.alias("active"))
             .where(F.array_contains("active", F.lit(1).cast("tinyint"))))
    known = read_written(spark, known, run_dir(spark, "closest_units")).withColumn("row", F.monotonically_increasing_id())

    width, n_blocks = F.max(F.array_size("active")), F.ceil(F.col("width") / BLOCK_UNITS)
    layers = known.groupBy("layer").agg(F.count(F.lit(1)).alias("n_rows"), width.alias("width")).select(
        "layer", F.ceil(F.col("n_rows") / F.greatest(F.lit(part_rows), 8 * F.col("width"))).alias("parts"),
        n_blocks.cast("int").alias("n_blocks"), F.greatest(F.lit(1), F.floor(HELD_SUMS / n_blocks)).cast("int").alias("blocks"))
    dealt = (lookup_join(known, layers, ["layer"], "inner").withColumn("part", F.col("row") % F.col("parts"))
             .withColumn("first", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1, F.col("blocks")))))
    found = _partners_of_whole_layers(dealt.where("parts = 1"), partners)
    if not layers.where("parts > 1").isEmpty():
        found = found.unionByName(_partners_of_parted_layers(dealt.where("parts > 1"), partners))
    rank = F.row_number().over(Window.partitionBy("layer", "pos").orderBy(F.col("overlap").desc(), "other_pos"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= partners)
            .select(F.col("layer").alias(layer), "pos", "rank", "other_pos", "both_rows", "either_rows", "overlap"))
