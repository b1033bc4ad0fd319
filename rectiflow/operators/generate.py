"""Random standard-normal matrices, drawn in parallel.

Matrices are produced from a table of requests (``request_id``, ``seed``,
``n_rows``, ``n_cols``).  One request may be far larger than all others, so
the work is never grouped by request: each request is first cut into blocks
of about ``cells_per_block`` cells, the small block rows are hash-distributed
over a partition count sized from the total number of cells, and only then
are the blocks expanded into matrix rows (or cells).  A hot request is thus
spread over many tasks, and every value is computed where it is written.

The partition count is given explicitly (``repartition(n, ...)``), because
adaptive execution would otherwise coalesce the few, tiny block rows into a
single partition before they are expanded.
"""

from __future__ import annotations

import hashlib
import math
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rectiflow.functions.activation import relu_expr, relu_scalar
from rectiflow.functions.draws import normal_draw, normal_row
from rectiflow.schemas import FLOAT_ARRAY

CELLS_PER_BLOCK = 1 << 16
CELLS_PER_PARTITION = 1 << 24


def new_salt() -> int:
    """A fresh 63-bit value, picked once on the driver for a run."""
    return secrets.randbits(63)


def fixed_salt(place: str) -> int:
    """The salt that belongs to a folder: whoever serves its requests again
    chooses the same seeds for them."""
    return int(hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:15], 16)


def partitions_for(spark: SparkSession, total_cells: int,
                   cells_per_partition: int = CELLS_PER_PARTITION) -> int:
    by_size = math.ceil(max(total_cells, 0) / cells_per_partition)
    return max(1, spark.sparkContext.defaultParallelism, by_size)


def total_cells(requests: DataFrame) -> int:
    n = requests.agg(F.sum(F.col("n_rows") * F.col("n_cols"))).first()[0]
    return int(n or 0)


def _blocks(n_units: Column, per_block: Column) -> Column:
    """Block numbers 0..ceil(n_units / per_block) - 1 (none for 0 units)."""
    n_blocks = F.ceil(n_units / per_block).cast("long")
    return F.when(n_blocks > 0, F.sequence(F.lit(0).cast("long"), n_blocks - 1))


def _spread(blocks: DataFrame, n_partitions: int) -> DataFrame:
    return blocks.repartition(n_partitions, "request_id", "block")


def draw_rows(requests: DataFrame, n_partitions: int, rectify: bool = False,
              cells_per_block: int = CELLS_PER_BLOCK) -> DataFrame:
    """Row form ``request_id, row_id, values`` for valid, seeded requests."""
    rows_per_block = F.greatest(F.lit(1).cast("long"),
                                F.floor(F.lit(cells_per_block) / F.greatest(F.col("n_cols"), F.lit(1))))
    blocks = (requests
              .select("request_id", "seed", "n_rows", "n_cols",
                      rows_per_block.alias("rows_per_block"))
              .select("*", F.explode(_blocks(F.col("n_rows"), F.col("rows_per_block"))).alias("block")))
    first_row = F.col("block") * F.col("rows_per_block")
    last_row = F.least(F.col("n_rows"), first_row + F.col("rows_per_block")) - 1
    rows = (_spread(blocks, n_partitions)
            .select("request_id", "seed", "n_cols",
                    F.explode(F.sequence(first_row, last_row)).alias("row_id")))
    values = normal_row(F.col("seed"), F.col("row_id"), F.col("n_cols"))
    if rectify:
        values = relu_expr(values, FLOAT_ARRAY)
    return rows.select("request_id", "row_id", values.alias("values"))


def draw_cells(requests: DataFrame, n_partitions: int, rectify: bool = False,
               cells_per_block: int = CELLS_PER_BLOCK, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cell form ``request_id, row_id, pos, value`` for valid, seeded requests.

    Blocks run over the linear cell index, so even a single very wide row is
    split across tasks.
    """
    n_cells = F.col("n_rows") * F.col("n_cols")
    blocks = (requests
              .select("request_id", "seed", "n_cols", *keep, n_cells.alias("_total"))
              .select("*", F.explode(_blocks(F.col("_total"), F.lit(cells_per_block))).alias("block")))
    first = F.col("block") * F.lit(cells_per_block)
    last = F.least(F.col("_total"), first + F.lit(cells_per_block)) - 1
    cells = (_spread(blocks, n_partitions)
             .select("request_id", "seed", "n_cols", *keep,
                     F.explode(F.sequence(first, last)).alias("cell")))
    row_id = F.floor(F.col("cell") / F.col("n_cols")).cast("long")
    pos = F.pmod(F.col("cell"), F.col("n_cols")).cast("int")
    cells = cells.select("request_id", *keep, "seed", row_id.alias("row_id"), pos.alias("pos"))
    value = normal_draw(F.col("seed"), F.col("row_id"), F.col("pos"))
    if rectify:
        cells = cells.withColumn("value", value)
        value = relu_scalar(F.col("value"))
    return cells.select("request_id", *keep, "row_id", "pos", value.alias("value"))


def _check_shape(rows: int, cols: int) -> None:
    if rows < 0 or cols < 0:
        raise ValueError(f"matrix shape must not be negative, got {rows} x {cols}")


def random_normal(spark: SparkSession, rows: int, cols: int, seed: int | None = None,
                  n_partitions: int | None = None) -> DataFrame:
    """A ``rows`` x ``cols`` standard-normal matrix as ``row_id, values``.

    Each value depends only on ``(seed, row_id, pos)``; without a seed one is
    picked once here, on the driver, so task retries still agree.
    """
    _check_shape(rows, cols)
    seed = new_salt() if seed is None else seed
    n_partitions = n_partitions or partitions_for(spark, rows * cols)
    ids = spark.range(0, rows, numPartitions=max(1, min(n_partitions, max(rows, 1))))
    values = normal_row(F.lit(seed).cast("long"), F.col("id"), F.lit(cols))
    return ids.select(F.col("id").alias("row_id"), values.alias("values"))


def rectified_normal(spark: SparkSession, rows: int, cols: int, seed: int | None = None,
                     n_partitions: int | None = None) -> DataFrame:
    """``random_normal`` followed by ReLU: negative draws become +0.0."""
    matrix = random_normal(spark, rows, cols, seed, n_partitions)
    return matrix.withColumn("values", relu_expr(F.col("values"), FLOAT_ARRAY))
