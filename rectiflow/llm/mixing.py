"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target number of words from its weight.  A target stops at
``max_repeats`` times the source's size, and the excess is shared among the
other sources by weight.  Targets are dealt out in blocks of equal size by
highest quotients (target / 1, 3, 5, ...): first to the sources, then within a
source to its shards, which hold a bounded number of documents each.  In a
shard, the documents stand in a seeded random order and are cut into blocks;
its quota is a run of blocks from a seeded start, going round as often as the
quota asks for.

Everything is DataFrame expressions.  Only tables with one row per source, or
per source and shard, are ordered as a whole; documents are ordered within a
shard, so no source meets in one task.

Null texts and texts without words have size 0 and are taken 0 times.  Null
sources form one source, the last.  Equal or null document ids are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Blocks have so many words, or fewer if the smallest target takes them: it is met to a
# thirty-second.
BLOCK_WORDS = 128
BLOCKS_PER_TARGET = 32
SHARD_DOCS = 2_048
MAX_REPEATS = 2
MIX_SHARE = 1.5
SEED = 17


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (3, 1, 2)) -> DataFrame:
    """``sources`` with a ``weight``: the given ones, repeating over the sources
    in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (place % len(weights) + 1).cast("int")))


def capped_targets(sources: DataFrame, share: float = MIX_SHARE, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with a ``target``.

    Targets share ``share`` of all sizes by weight; those above
    ``max_repeats`` times their size stop there.  In order of size per weight,
    the sources that stop come first, and the rest share what these leave.
    """
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("wanted") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (sources.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("wanted", F.least(F.sum("source_size").over(everything) * F.lit(float(share)),
                                          F.sum("cap").over(everything)))
            .withColumn("level", level)
            .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level")))
            .withColumn("level", F.first("level", ignorenulls=True).over(everything))
            .withColumn("target", F.coalesce(F.least(F.col("cap"), F.col("level") * F.col("weight")), F.col("cap")))
            .drop("cap", "wanted", "level"))


def apportion(claims: DataFrame, seats: Column, claim: str, order: list[str],
              within: list[str] | None = None) -> DataFrame:
    """``claims`` with ``quota``: the seats given to each row by Sainte-Laguë.

    ``seats`` are shared within the groups of ``within`` (default: all rows).
    Rounding ``claim / (sum of claims / seats)`` misses the seats by at most
    half the number of rows, so all but a few seats of each row are certain;
    only the quotients of the others are listed and ranked.  ``order`` breaks
    ties.
    """
    group = Window.partitionBy(*[F.col(c) for c in within or []])
    share = F.when(F.sum(claim).over(group) > 0, F.col(claim) / F.sum(claim).over(group)).otherwise(F.lit(0.0))
    slack = F.col("_share") * F.count("*").over(group) / 2 + 1
    base = (claims.withColumn("_seats", seats).withColumn("_share", share)
            .withColumn("_low", F.greatest(F.lit(0), F.floor(F.col("_share") * F.col("_seats") - slack)).cast("bigint"))
            .withColumn("_high", F.ceil(F.col("_share") * F.col("_seats") + slack).cast("bigint"))
            .withColumn("_open", F.col("_seats") - F.sum("_low").over(group)))
    rank = F.row_number().over(group.orderBy((F.col(claim) / (2 * F.col("_seat") + 1)).desc(),
                                             *[F.col(c).asc_nulls_last() for c in order]))
    keys = list(dict.fromkeys([*(within or []), *order]))
    won = (base.where((F.col("_high") > F.col("_low")) & (F.col(claim) > 0))
           .withColumn("_seat", F.explode(F.sequence(F.col("_low"), F.col("_high") - 1)))
           .withColumn("_rank", rank).where(F.col("_rank") <= F.col("_open"))
           .groupBy(*[F.col(c).alias(f"_{c}") for c in keys]).agg(F.count("*").alias("_won")))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return (base.join(won, same, "left")
            .withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
            .select(*claims.columns, "quota"))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def circular_overlap(start: Column, end: Column, run_start: Column, run_length: Column, total: Column) -> Column:
    """Words of ``[start, end)`` in a run that may go round the end of ``total``."""
    def overlap(low: Column, high: Column) -> Column:
        return F.greatest(F.lit(0), F.least(end, high) - F.greatest(start, low))
    run_end = run_start + run_length
    return overlap(run_start, F.least(run_end, total)) + overlap(F.lit(0), run_end - total)


def mix(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = MIX_SHARE,
        max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, shard_docs: int = SHARD_DOCS,
        seed: int = SEED) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``source``, ``size``): ``source_size``,
    ``target`` of its source, and ``taken``, the words the mix takes of it.

    ``docs`` is read several times, so it should be a stored table.
    """
    shards = F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(shard_docs)).cast("int"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), shards.alias("n_shards"))
    sources = capped_targets(cycled_weights(sizes, weights), share, max_repeats)
    every = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(every)
    sources = sources.withColumn("_block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(smallest / BLOCKS_PER_TARGET))))
    blocks = F.round(F.sum("target").over(every) / F.col("_block")).cast("bigint")
    sources = (apportion(sources.withColumn("blocks", blocks), F.col("blocks"), "target", ["source"])
               .withColumnRenamed("quota", "source_quota"))

    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    facts = sources.select(F.col("source").alias("_source"), "source_size", "target", "source_quota", "n_shards", "_block")
    placed = (docs.join(facts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.col("n_shards")))
              .withColumn("place", place))
    cells = (placed.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"),
                                                   F.first("source_quota").alias("source_quota"),
                                                   F.first("_block").alias("_block"))
             .withColumn("cell_blocks", F.ceil(F.col("cell_size") / F.col("_block"))))
    quotas = (apportion(cells, F.col("source_quota"), "cell_size", ["shard"], within=["source"])
              .select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "cell_size", "cell_blocks",
                      F.least("quota", F.col("cell_blocks") * max_repeats).alias("quota")))

    ordered = Window.partitionBy("source", "shard").orderBy("place", "doc_id", "size")
    end = F.sum("size").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rounds = F.floor(F.col("quota") / F.greatest(F.col("cell_blocks"), F.lit(1)))
    run_start = F.pmod(F.xxhash64(F.lit(seed + 2), F.col("source"), F.col("shard")),
                       F.greatest(F.col("cell_blocks"), F.lit(1))) * F.col("_block")
    extra = circular_overlap(F.col("end") - F.col("size"), F.col("end"), run_start,
                             (F.col("quota") - rounds * F.col("cell_blocks")) * F.col("_block"),
                             F.col("cell_blocks") * F.col("_block"))
    return (placed.withColumn("end", end)
            .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
            .withColumn("taken", (rounds * F.col("size") + extra).cast("bigint"))
            .select(*docs.columns, "source_size", "target", "taken"))
