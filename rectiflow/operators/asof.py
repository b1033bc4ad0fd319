"""As-of join: each row gets the latest row of another table up to its own time.

Both tables are put in order of key and time and dealt out by ranges of it, so a
key that holds much of the data is split by time, and even its rows of one moment
are.  Within a range a window carries the latest match along.  What was in force
when a range begins comes from the ranges before it, at most one row for each range
and key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from rectiflow.session import run_dir
from rectiflow.sources.outputs import read_written


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str, tie: str,
              match: str = "match") -> DataFrame:
    """Every row of ``left`` with ``match``, a struct of the ``right`` row that has its
    ``keys`` and the latest time not after its own; null if there is none.

    Of rows with equal times, the one with the greatest ``tie`` counts.  Null keys
    and times match nothing.
    """
    keys, spark = list(keys), left.sparkSession
    named = [F.col(key).alias(f"_{i}") for i, key in enumerate(keys)]
    own = [f"_{i}" for i in range(len(keys))]
    usable = right.dropna(subset=[*keys, right_time])
    matches = usable.select(*named, F.col(right_time).alias("_at"), F.col(tie).alias("_tie"),
                            F.struct(*right.columns).alias("_right"))
    rows = left.select(*named, F.col(left_time).alias("_at"), F.struct(*left.columns).alias("_left"))
    # Nulls sort first, so a match stands before the rows of its moment.
    order = [*own, "_at", "_left", "_tie"]
    ranges = (matches.unionByName(rows, allowMissingColumns=True).repartitionByRange(*order)
              .withColumn("_range", F.spark_partition_id()))
    ranges = read_written(spark, ranges, run_dir(spark, "asof_join"))

    latest = ranges.groupBy(*own, "_range").agg(F.max_by("_right", F.when(F.col("_left").isNull(), F.struct("_at", "_tie")))
                                                .alias("_latest"))
    earlier = Window.partitionBy(*own).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select(*own, "_range", F.last("_latest", ignorenulls=True).over(earlier).alias("_before"))
    so_far = (Window.partitionBy(*own, "_range").orderBy(*order[len(keys):])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (ranges.withColumn("_match", F.last("_right", ignorenulls=True).over(so_far))
            .where(F.col("_left").isNotNull()).join(carried, [*own, "_range"], "left")
            .select("_left.*", F.coalesce("_match", "_before").alias(match)))
