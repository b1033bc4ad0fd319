"""A Merkle manifest: digests that prove which rows a dataset holds.

Each group's rows, in order, are the leaves of a tree whose nodes have up to
``FANOUT`` children, and the groups' roots, in order, are the leaves of a tree on
top.  A node is the SHA-256 of its children's digests as text, so a row with the
digests beside its way up (its proof) is enough to compute the root again.

All trees grow together, a level at a time.  The first node of every run of
siblings computes the places of the others by their slot offsets, fetches them
with an equijoin on (tree, place), and emits the parent.  The way back down hands
each run the proof of its parent.  Keys hold the place, so a group with most of the
rows spreads like any other, and only a run of siblings ever meets in one task.
Levels are written to the session's shared folder, so lost executors cost no more
than a level.

Null groups come first, then groups by their UTF-8 bytes.  Rows with equal or null
order values are all kept, nulls first, equal ones by digest.  An empty table gives
an empty manifest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from rectiflow.operators.joins import lookup_join
from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written

FANOUT = 16


def digest(*fields: Column) -> Column:
    """SHA-256 of fields: ``-`` for a null, else the length in bytes, a colon
    and the value as text, so that no two lists of fields read alike."""
    texts = [field.cast("string") for field in fields]
    marked = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(text, F.lit("-")) for text in marked]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside its way up."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level["left"], below, level["right"]), 256))


def siblings(proof: Column) -> Column:
    """The digests of a proof as one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def in_order(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """``df`` with ``place``: its rows numbered from 0 in ascending order.

    Rows are dealt by ranges and numbered within each; the ranges' sizes, a row for
    each, give the first number of every range.
    """
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The id of a row holds its range above 33 bits, and below them its number there.
    numbered = read_written(df.sparkSession, ranges.withColumn("place", F.monotonically_increasing_id()), path)
    part = F.shiftright("place", 33)
    sizes = numbered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    place = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return numbered.withColumn("part", part).join(starts, "part").withColumn("place", place).drop("part", "start")


def runs_of_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``n`` (nodes at this level), ``run`` and its ``members`` in order,
    for all trees (``tree``, ``n``, ``place``, ``digest``, ``row``) with several nodes."""
    heads = nodes.where((F.col("n") > 1) & (F.col("place") % fanout == 0))
    last = F.least(F.col("place") + fanout, F.col("n")) - 1
    wanted = heads.select("tree", F.explode(F.sequence("place", last)).alias("place"))
    member = F.struct("place", "digest", "row")
    return (wanted.join(nodes, ["tree", "place"])
            .groupBy("tree", "n", F.floor(F.col("place") / fanout).alias("run"))
            .agg(F.sort_array(F.collect_list(member)).alias("members")))


def grow(leaves: DataFrame, fanout: int, path: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level, and the trees' roots (``tree``, ``level``, ``digest``,
    ``row``, the last one null unless the root is a lone leaf)."""
    spark = leaves.sparkSession
    levels, roots, nodes = [], [], leaves
    while True:
        roots.append(nodes.where("n = 1").select("tree", F.lit(len(levels)).alias("level"), "digest", "row"))
        runs = read_written(spark, runs_of_siblings(nodes, fanout), f"{path}/runs-{len(levels)}")
        if runs.isEmpty():
            return levels, reduce(DataFrame.unionByName, roots)
        levels.append(runs)
        parent = F.sha2(F.array_join("members.digest", ""), 256)
        nodes = runs.select("tree", F.ceil(F.col("n") / fanout).alias("n"), F.col("run").alias("place"),
                            parent.alias("digest"), F.lit(None).cast(leaves.schema["row"].dataType).alias("row"))


def prove(levels: list[DataFrame], roots: DataFrame, path: str) -> DataFrame:
    """The leaves' ``row`` and ``proof``, given the roots' ``proof`` and other columns,
    which each leaf gets too."""
    carried = [c for c in roots.columns if c not in ("tree", "level", "digest", "row", "proof")]

    def rooted(level: int) -> DataFrame:
        return roots.where(F.col("level") == level)

    above = rooted(len(levels)).select("tree", F.lit(0).cast("bigint").alias("run"), "proof", *carried)
    for level in range(len(levels) - 1, -1, -1):
        own = F.col("members.digest")
        slot = F.col("slot") + 1
        beside = F.struct(F.array_join(F.slice(own, F.lit(1), F.col("slot")), "").alias("left"),
                          F.array_join(F.slice(own, slot + 1, F.size(own)), "").alias("right"))
        nodes = (levels[level].join(above, ["tree", "run"])
                 .select("tree", "members", "proof", *carried, F.posexplode("members").alias("slot", "member"))
                 .select("tree", F.col("member.place").alias("run"), F.col("member.row").alias("row"),
                         F.concat(F.array(beside), "proof").alias("proof"), *carried))
        if not level:
            break
        lone = rooted(level).select("tree", F.lit(0).cast("bigint").alias("run"), "proof", *carried)
        above = read_written(levels[0].sparkSession, nodes.drop("row").unionByName(lone), f"{path}/proofs-{level}")
    lone = rooted(0).select("row", "proof", *carried)
    return nodes.select("row", "proof", *carried).unionByName(lone) if levels else lone


def manifest(rows: DataFrame, group: str, order: str, leaf: str, fanout: int = FANOUT) -> DataFrame:
    """Every row of ``rows`` with its place in the manifest.

    ``leaf`` names the column that holds the rows' digests.  Returns ``row`` (all
    columns of the row), ``subroot`` (its group's root), ``root`` and ``proof``, the
    digests ``left`` and ``right`` of its way at every level, up to the root.
    """
    spark, path = rows.sparkSession, run_dir(rows.sparkSession, "manifest")
    # A group's key is never null, and keys sort as groups do.
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keyed = rows.select(key.alias("key"), F.col(order).alias("order"), F.col(leaf).alias("digest"),
                        F.struct(*rows.columns).alias("row"))
    keyed = read_written(spark, keyed, f"{path}/rows")
    placed = in_order(keyed, ["key", "order", "digest"], f"{path}/places")
    groups = placed.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    groups = in_order(groups, ["key"], f"{path}/groups").withColumnRenamed("place", "tree")
    leaves = (lookup_join(placed, groups, ["key"], "inner")
              .select("tree", "n", (F.col("place") - F.col("first")).alias("place"), "digest", "row"))
    levels, roots = grow(leaves, fanout, f"{path}/groups")
    roots = read_written(spark, roots, f"{path}/roots")

    total = roots.count()
    tops = roots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(total).cast("bigint").alias("n"),
                        F.col("tree").alias("place"), "digest", F.struct("tree", "level", "digest", "row").alias("row"))
    top_levels, top = grow(tops, fanout, f"{path}/top")
    empty = F.array().cast("array<struct<left: string, right: string>>")
    top = top.select("*", F.col("digest").alias("root"), empty.alias("proof"))
    proven = prove(top_levels, top, f"{path}/top").select("row.*", "proof", "root")
    roots = read_written(spark, proven.withColumn("subroot", F.col("digest")), f"{path}/proven-roots")
    return prove(levels, roots, f"{path}/groups").select("row", "subroot", "root", "proof")
