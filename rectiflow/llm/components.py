"""Connected components of a graph by alternating large and small stars.

Each round links every node's larger neighbours to its smallest one, then its
smaller neighbours, until each component is one star around its least node.
A round is written out, so it starts from files and outlives lost executors,
and no node's neighbours are gathered in one place: only their minimum is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F

from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def _stored(edges: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """The edges written and read again, with a count and checksum of them."""
    state = Observation()
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    observed = edges.observe(state, F.count("*").alias("edges"), checksum.alias("checksum"))
    return read_written(edges.sparkSession, observed, path), state.get


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has columns ``u`` and ``v`` of an orderable type.  Returns
    ``node`` and ``component``, its least reachable node, for every node that
    isn't that node itself.  Loops and null ends are ignored."""
    folder = run_dir(edges.sparkSession, "components")
    edges = (edges.where(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    edges, state = _stored(edges, f"{folder}/0")
    round_ = 0
    while state["edges"]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (both.join(_least(both), "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct())
        least = _least(large)
        small = (large.join(least, "u").where(F.col("v") != F.col("least"))
                 .select(F.col("v").alias("u"), F.col("least").alias("v"))
                 .unionByName(least.withColumnRenamed("least", "v")).distinct())
        round_, before = round_ + 1, state
        edges, state = _stored(small, f"{folder}/{round_}")
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
