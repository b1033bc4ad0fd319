"""Exact top-k inner-product search with multi-resolution segment statistics.

A vector is cut into equal segments.  Their means and deviations bound its
inner product with a query from above (and so its distance from below):
a segment adds at most ``width * (mean * mean' + deviation * deviation')``.
Few wide segments rule out most vectors, more and narrower ones most of the
rest, and the survivors get exact scores.

Components are turned into whole numbers first, ``floor(scale * x)``, so scores
are exact.  Queries and vectors travel in blocks, and every block of queries
meets every block of vectors once; a task returns the best ``k`` of its block.

Vectors that are null, or hold null or non-finite components, take no part.
Only vectors of equal length are compared.  Repeated ids are all candidates,
but a row is never a candidate for a query with its own id.  Scores beyond the
range of a long stop at its ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from rectiflow.llm.text import map_arrow
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

SCALE = 256
BLOCK_ROWS = 8_192
# Vectors scored at once; the bar that later ones must pass rises in between.
STEP_ROWS = 1_024
SEGMENTS = (4, 16)
BLOCK_SCHEMA = "width INT, ids BINARY, numbers BINARY"
HIT_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
LONG = 2 ** 63 - 1


def blocks(vectors: DataFrame, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Vectors (``vec_id``, ``embedding``) of equal length packed in blocks."""

    def block(width: int, rows: list[tuple[int, np.ndarray]]) -> pa.RecordBatch:
        rows.sort(key=lambda row: row[0])
        ids = np.array([i for i, _ in rows], np.int64)
        numbers = np.floor(np.array([v for _, v in rows], float).reshape(len(rows), width) * scale)
        return pa.RecordBatch.from_arrays(
            [pa.array([width], pa.int32()), pa.array([ids.tobytes()], pa.binary()),
             pa.array([numbers.tobytes()], pa.binary())], ["width", "ids", "numbers"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}
        for batch in batches:
            column = batch.column(1)
            for i, vec_id in enumerate(batch.column(0).to_pylist()):
                vector = column[i].values.to_numpy(zero_copy_only=False)
                rows = held.setdefault(len(vector), [])
                rows.append((vec_id, vector))
                if len(rows) == block_rows:
                    yield block(len(vector), held.pop(len(vector)))
        for width, rows in held.items():
            yield block(width, rows)

    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & value.isNotNull() & finite)
    return map_arrow(usable.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                                   value.cast("array<double>").alias("embedding")), pack, BLOCK_SCHEMA)


def query_blocks(queries: DataFrame, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``blocks`` of queries gathered from all tasks that read some.

    Every vector meets every block of queries, so their number must follow that of
    the queries and not that of the tasks.  Parts are filled to four fifths, as they
    come out uneven.
    """
    return blocks(queries.repartition(max(1, -(-5 * queries.count() // (4 * block_rows)))), scale, block_rows)


def statistics(numbers: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that the inner product of two
    rows is the greatest the vectors' own can be."""
    width = numbers.shape[1]
    edges = np.unique(np.linspace(0, width, min(segments, width) + 1).astype(int))
    size = np.diff(edges)
    means = np.add.reduceat(numbers, edges[:-1], axis=1) / size
    squares = np.add.reduceat((numbers - np.repeat(means, size, axis=1)) ** 2, edges[:-1], axis=1)
    return np.hstack([means * np.sqrt(size), np.sqrt(squares)])


def exact_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, as longs."""
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if largest < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(vectors).T, -LONG - 1, LONG).astype(np.int64)


def best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row of the query, vector id, score) of the best ``k`` for each query.

    ``ids`` are in ascending order, so a stable sort leaves ties right.
    """
    kept = [np.zeros(0, np.int64)] * 3
    if not queries.shape[1]:
        levels = []
    else:
        levels = [(statistics(queries, s), statistics(vectors, s)) for s in SEGMENTS]
    slack = 1e-9 * (1 + np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0))
    bar = np.full(len(queries), -np.inf)
    for start in range(0, len(vectors), STEP_ROWS):
        at = np.arange(start, min(start + STEP_ROWS, len(vectors)))
        asking = np.arange(len(queries))
        for own, other in levels:
            possible = own[asking] @ other[at].T + slack[asking, None] >= bar[asking, None]
            asking, at = asking[possible.any(axis=1)], at[possible.any(axis=0)]
        if not len(asking) or not len(at):
            continue
        scores = exact_scores(queries[asking], vectors[at])
        query, vector = np.nonzero((scores >= bar[asking, None]) & (query_ids[asking, None] != ids[at]))
        merged = [np.concatenate(pair) for pair in zip(
            kept, (asking[query], ids[at][vector], scores[query, vector]), strict=True)]
        order = np.lexsort((merged[1], -merged[2].astype(float), merged[0])) if np.abs(merged[2]).max(
            initial=0) < 2 ** 53 else np.array(sorted(range(len(merged[0])), key=lambda i: (
                merged[0][i], -int(merged[2][i]), merged[1][i])), np.int64)
        merged = [m[order] for m in merged]
        first = np.searchsorted(merged[0], merged[0])
        place = np.arange(len(order)) - first
        kept = [m[place < k] for m in merged]
        full = np.flatnonzero(place == k - 1)
        bar[merged[0][full]] = merged[2][full]
    return kept[0], kept[1], kept[2]


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = SCALE,
          block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row that ``is_query``:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    lesser id."""
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "top_k")
    asked = read_written(spark, query_blocks(vectors.where(is_query), scale, block_rows)
                         .withColumn("key", F.monotonically_increasing_id()), f"{folder}/queries")
    # Only the keys of the blocks are ordered as a whole.
    numbered = asked.select("key", F.row_number().over(Window.orderBy("key")).alias("number"))
    asked = asked.join(numbered, "key").select(
        "number", F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("numbers").alias("queries"))
    pairs = (blocks(vectors, scale, block_rows)
             .withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(asked.count()))))
             .join(asked, "number").where(F.col("width") == F.col("query_width"))
             .select("width", "query_ids", "queries", "ids", "numbers"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                width, query_ids, queries, ids, numbers = (c[i].as_py() for c in batch.columns)
                query_ids, ids = np.frombuffer(query_ids, np.int64), np.frombuffer(ids, np.int64)
                query, vec_id, scores = best(query_ids, np.frombuffer(queries).reshape(len(query_ids), width),
                                             ids, np.frombuffer(numbers).reshape(len(ids), width), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(vec_id), pa.array(scores)],
                                                 ["query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id"))
    return (map_arrow(pairs, score, HIT_SCHEMA).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
