"""Near-duplicate documents: SetSketch bands, joint estimates, exact checks.

1. Each text becomes its set of word shingles and a sketch of it.  Documents
   with equal sets are one node from here on.
2. Nodes that agree in a band of registers fall in one group.  A group links
   its nodes to its least one, never to each other, and chains of such links
   make up clusters that no true link leaves.
3. Clusters are dealt by hash into blocks of about equal size, as many as their
   nodes and shingles need, and each pair of blocks is one unit of work: sketches
   pick the pairs that may be similar enough, and full shingle sets decide.  Only a
   spanning forest of the links leaves a task.
4. Components of these links are the groups of near-duplicates.

A link is missed if no band agrees, which has a chance below one in 10,000 at
the threshold and less above it (see ``bands_for``), or if a similar pair's
estimate is more than five standard errors too low.

Null and empty texts, and texts of blanks, have no shingles and link with
nothing.  Repeated document ids are allowed; rows without an id are linked with
nothing and kept.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rectiflow.llm.components import connected_components
from rectiflow.llm.sketch import shingle_set, similarity, sketch
from rectiflow.llm.text import ascii_words, map_arrow, slices
from rectiflow.operators.joins import lookup_join, possible_matches
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

REGISTERS = 120
MISS_CHANCE = 1e-4
BLOCK_DOCS = 1_024
BLOCK_SHINGLES = 1_000_000
# Columns of the shingle table held at a time when sets are compared.
COMPARED_SHINGLES = 4_096
SET_SCHEMA = "doc_id BIGINT, node BINARY, n_shingles BIGINT, bands ARRAY<BIGINT>"


def bands_for(threshold: float, registers: int = REGISTERS) -> int:
    """Registers per band: the most that keep the chance of missing a pair of
    just ``threshold`` similarity below ``MISS_CHANCE``."""
    for rows in range(8, 1, -1):
        if (1 - threshold ** rows) ** (registers // rows) < MISS_CHANCE:
            return rows
    return 1


def node_of(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def shingled(docs: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): its node, set size and bands."""
    rows = bands_for(threshold)
    n_bands = REGISTERS // rows

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            nodes, sizes, bands = [], [], []
            for text in batch.column(1).to_pylist():
                shingles = shingle_set(ascii_words(text), shingle_words)
                sizes.append(len(shingles))
                if not len(shingles):
                    nodes.append(None)
                    bands.append([])
                    continue
                nodes.append(node_of(shingles))
                registers = sketch(shingles, REGISTERS)[:n_bands * rows].reshape(n_bands, rows)
                bands.append([int.from_bytes(hashlib.blake2b(bytes([i]) + band.tobytes(), digest_size=8).digest(),
                                             "little", signed=True) for i, band in enumerate(registers)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "node", "n_shingles", "bands"])

    return map_arrow(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), work, SET_SCHEMA)


def shared_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COMPARED_SHINGLES):
        low, high = np.searchsorted(column, [start, start + COMPARED_SHINGLES])
        present = np.zeros((len(sets), min(COMPARED_SHINGLES, int(column[-1]) + 1 - start)), np.float32)
        present[owner[low:high], column[low:high] - start] = 1
        total += present @ present.T
    return total.astype(np.int64)


def register_counts(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many registers of each set are above, and equal to, each other's."""
    n = len(registers)
    above, equal = np.zeros((n, n), np.int16), np.zeros((n, n), np.int16)
    for column in registers.T:
        above += column[:, None] > column
        equal += column[:, None] == column
    return above, equal


def links_within(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs with ``100 * shared >= percent * union``."""
    sizes = np.array([len(s) for s in sets], float)
    above, equal = register_counts(np.array([sketch(s, REGISTERS) for s in sets]))
    one, other = np.triu_indices(len(sets), 1)
    threshold = percent / 100
    margin = 5 * math.sqrt(threshold * (1 - threshold) / REGISTERS)
    likely = (equal[one, other] >= (threshold - 2 * margin) * REGISTERS) & (
        np.minimum(sizes[one], sizes[other]) >= threshold * np.maximum(sizes[one], sizes[other]))
    one, other = one[likely], other[likely]
    if not len(one):
        return
    likely = similarity(above[one, other], above[other, one], equal[one, other],
                        sizes[one], sizes[other]) >= threshold - margin
    one, other = one[likely], other[likely]
    if not len(one):
        return
    used, place = np.unique(np.concatenate([one, other]), return_inverse=True)
    left, right = place[:len(one)], place[len(one):]
    shared = shared_sizes([sets[i] for i in used])[left, right]
    linked = 100 * shared >= percent * (sizes[one] + sizes[other] - shared)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for a, b in zip(one[linked].tolist(), other[linked].tolist(), strict=True):
        if find(a) != find(b):
            root[find(a)] = find(b)
            yield a, b


def verified_links(units: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the nodes of each unit of work.  ``units`` has ``cluster``,
    ``low``, ``high`` (its two blocks), ``node`` and ``text``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slices(batches):
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        u, v = [], []
        for _, members in groupby(rows(batches), key=itemgetter(0, 1, 2)):
            sets = {}
            for *_, node, text in members:
                if node not in sets:
                    shingles = shingle_set(ascii_words(text), shingle_words)
                    # A repeated document id can bring a text of another node.
                    if node_of(shingles) == node:
                        sets[node] = shingles
            nodes = list(sets)
            for a, b in links_within(list(sets.values()), percent):
                u.append(nodes[a])
                v.append(nodes[b])
            if len(u) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(u, pa.binary()), pa.array(v, pa.binary())], ["u", "v"])
                u, v = [], []
        yield pa.RecordBatch.from_arrays([pa.array(u, pa.binary()), pa.array(v, pa.binary())], ["u", "v"])

    units = (units.select("cluster", "low", "high", "node", "text").repartition("cluster", "low", "high")
             .sortWithinPartitions("cluster", "low", "high"))
    return map_arrow(units, work, "u BINARY, v BINARY")


def in_blocks(members: DataFrame) -> DataFrame:
    """``members`` (``cluster``, ``node``, ``n_shingles``) with their ``block`` and the
    ``last`` block of their cluster.  No task sees a whole cluster."""
    last = F.floor(F.count("node") / BLOCK_DOCS) + F.floor(F.sum("n_shingles") / BLOCK_SHINGLES)
    cut = members.groupBy("cluster").agg(last.cast("int").alias("last")).where(F.col("last") > 0)
    return (lookup_join(members, cut, ["cluster"]).withColumn("last", F.coalesce("last", F.lit(0)))
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("last") + 1).cast("int")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets share at least ``percent`` of their
    union, directly or through others.

    Returns per row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles``, ``component_id`` (the least id of its group) and ``kept``
    (whether it is that document).
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near_duplicates")
    sets = read_written(spark, shingled(docs, shingle_words, percent / 100), f"{folder}/sets")
    known = sets.where(F.col("doc_id").isNotNull() & F.col("node").isNotNull())

    banded = known.select("node", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
            .where(F.col("hub") != F.col("last")).drop("last"))
    chained = connected_components(banded.join(hubs, "band").select(F.col("node").alias("u"), F.col("hub").alias("v")))
    roots = chained.select(F.col("component").alias("node"), "component").distinct()

    nodes = known.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    members = nodes.join(chained.unionByName(roots).withColumnRenamed("component", "cluster"), "node")
    members = in_blocks(read_written(spark, members, f"{folder}/members"))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    units = (members.join(possible_matches(texts, members, "doc_id"), "doc_id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("last"))))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    linked = connected_components(verified_links(units, shingle_words, percent))

    groups = nodes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    labels = groups.join(least, "component").select("node", "component_id")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sets.join(labels, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
