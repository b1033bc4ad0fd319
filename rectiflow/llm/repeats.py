"""Passages that repeat across documents, by hashes of whole word windows.

A passage repeats where every window of ``MIN_WORDS`` words in it stands in
another document, so each window is looked up, in two steps:

1. Each window chooses a minimiser: of its first ``GAP`` words, the one that has
   the least hash together with the following three.  The choice depends on the
   window's words alone, so equal windows choose the same words.  Only windows
   whose minimiser's next ``LEAD`` words occur in another document go on.
2. The windows that share a minimiser form a span.  Equal spans are brought
   together first, then the equal windows of different spans.  The least and the
   greatest ``doc_id`` of a window show whether another document has it.
3. Windows of one document only are taken out of its spans, and what is left and
   overlaps makes up one passage.

Groups are summed up before they are dealt out, and windows are taken out by
document, so a passage that a large share of the documents has never gathers in
one task.

Words are runs of characters other than space and tab to carriage return, A-Z in
lower case.  Null and short texts have no passages.  Rows with equal ids count as
one document, and rows without an id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from rectiflow.llm.sketch import hash_words, rolling
from rectiflow.llm.text import ascii_words, map_arrow, slices
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

MIN_WORDS = 50
GAP = 24
# The words from a minimiser on that surely lie in the window that chose it.
LEAD = MIN_WORDS - GAP + 1
CHOICE_WORDS = 4
ANCHOR_SCHEMA = "doc_id BIGINT, positions ARRAY<INT>, leads ARRAY<BIGINT>"
SPAN_SCHEMA = "doc_id BIGINT, lead BIGINT, start INT, windows ARRAY<BIGINT>"


def anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the minimisers, and the first window that chose each; the
    windows up to the next one's first chose it too."""
    if len(hashes) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = rolling(hashes, CHOICE_WORDS)
    choices = np.lib.stride_tricks.sliding_window_view(order, GAP)[:len(hashes) - MIN_WORDS + 1].argmin(axis=1)
    return np.unique(choices + np.arange(len(choices)), return_index=True)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        positions, leads = [], []
        for text in batch.column(1).to_pylist():
            hashes = hash_words(ascii_words(text))
            at, _ = anchors(hashes)
            positions.append(at.astype(np.int32))
            leads.append(rolling(hashes, LEAD)[at].view(np.int64) if len(at) else at)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(positions, pa.list_(pa.int32())), pa.array(leads, pa.list_(pa.int64()))],
            ["doc_id", "positions", "leads"])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of the windows that chose each wanted minimiser."""
    for batch in slices(batches, 32):
        ids, leads, starts, sizes, windows = [], [], [], [], []
        for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            hashes = hash_words(ascii_words(text))
            at, first = anchors(hashes)
            # Of rows that share an id, another may be meant.
            chosen = np.isin(at, wanted)
            if not chosen.any():
                continue
            size = np.diff(first, append=len(hashes) - MIN_WORDS + 1)
            ids.append(np.full(chosen.sum(), doc_id, np.int64))
            leads.append(rolling(hashes, LEAD)[at[chosen]].view(np.int64))
            starts.append(first[chosen].astype(np.int32))
            sizes.append(size[chosen])
            windows.append(rolling(hashes, MIN_WORDS)[np.repeat(chosen, size)].view(np.int64))
        if ids:
            ends = np.cumsum(np.concatenate([[0], *sizes])).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(ids)), pa.array(np.concatenate(leads)), pa.array(np.concatenate(starts)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(windows)))],
                ["doc_id", "lead", "start", "windows"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text``) and passage that another document has
    too: ``doc_id``, ``start_word``, ``end_word`` (exclusive) and ``n_words``."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "repeated_passages")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    kept = read_written(spark, map_arrow(texts, _anchored, ANCHOR_SCHEMA), f"{folder}/anchors")
    repeated = (kept.select("doc_id", F.explode("leads").alias("lead")).groupBy("lead")
                .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                .where(F.col("first") != F.col("last")).select("lead"))
    wanted = (kept.select("doc_id", F.inline(F.arrays_zip("positions", "leads"))).withColumnRenamed("leads", "lead")
              .join(repeated, "lead", "left_semi").groupBy("doc_id").agg(F.collect_set("positions").alias("wanted")))
    spans = read_written(spark, map_arrow(texts.join(wanted, "doc_id"), _spans, SPAN_SCHEMA), f"{folder}/spans")

    holders = [F.min("first").alias("first"), F.max("last").alias("last")]
    alone = (spans.select("lead", "windows", F.col("doc_id").alias("first"), F.col("doc_id").alias("last"))
             .groupBy("lead", "windows").agg(*holders)
             .select("lead", F.explode("windows").alias("window"), "first", "last")
             .groupBy("lead", "window").agg(*holders).where(F.col("first") == F.col("last"))
             .groupBy(F.col("first").alias("doc_id"), "lead").agg(F.collect_set("window").alias("alone")))
    # A span has fewer windows than a window has words, so those left overlap.
    left = F.filter(F.sequence(F.lit(0), F.size("windows") - 1),
                    lambda i: ~F.coalesce(F.array_contains("alone", F.get("windows", i)), F.lit(False)))
    matches = (spans.join(alone, ["doc_id", "lead"], "left").select("doc_id", "start", left.alias("left"))
               .where(F.size("left") > 0)
               .select("doc_id", (F.col("start") + F.array_min("left")).alias("start"),
                       (F.col("start") + F.array_max("left") + MIN_WORDS).alias("end")).distinct())

    by_start = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
            .withColumn("passage", F.sum("new").over(by_start))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start_word"), F.max("end").alias("end_word"))
            .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words")))
