"""Latest-version selection for tables where rows get rewritten.

Producers may store a row twice (identical in every column) and may rewrite a
key with other values and a later ``written_at``.  The clean view keeps, per
key, the rows with the greatest version, all of them when several different
rows share it, and each distinct row once.

Keys include the row id, so one hot matrix spreads over many partitions;
keys that are hot on their own (a row rewritten or copied very often) are
split off and handled without gathering them in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from rectiflow.operators.joins import broadcast_limit, lookup_join, measured_bytes, row_bytes


def latest_distinct_by(df: DataFrame, keys: Sequence[str], identity: Sequence[str],
                       version: str = "written_at") -> DataFrame:
    """Latest rows per key, rows with equal ``identity`` columns kept once.

    One window, ordered by version (newest first) and identity, does both
    steps over a single sort: a row is kept when its version equals the
    newest of its key and it differs from the row just before it.  Wide
    columns ride along untouched, with no aggregation over them.
    """
    order = [F.col(version).desc(), *[F.col(c) for c in identity]]
    window = Window.partitionBy(*keys).orderBy(*order)
    marker = F.struct(F.col(version), *[F.col(c) for c in identity])
    newest = F.first(version).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    previous = F.lag(marker).over(window)
    keep = (F.col(version) == F.col("_newest")) & (F.col("_previous").isNull()
                                                   | (F.col("_previous") != marker))
    return (df.withColumn("_newest", newest).withColumn("_previous", previous)
            .where(keep).drop("_newest", "_previous"))


HOT_ROWS = 100_000


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_ROWS) -> list:
    """Keys holding at least ``hot_rows`` rows: at most one in ``hot_rows``
    of the table's rows.

    Rows are counted by hash bucket first, with enough buckets that one holds a
    quarter of ``hot_rows`` on average.  Each task adds up its own rows, so few
    numbers are shuffled, and only keys in buckets that reach ``hot_rows`` are
    counted one by one.  Tables below ``hot_rows`` take no more than a row count.
    """
    total = df.count()
    if total < hot_rows:
        return []
    bucket = F.pmod(F.xxhash64(*keys), F.lit(4 * total // hot_rows))
    counts = df.groupBy(bucket.alias("bucket")).count().where(F.col("count") >= hot_rows)
    full = [row.bucket for row in counts.collect()]
    if not full:
        return []
    return (df.where(bucket.isin(full)).groupBy(*keys).count()
            .where(F.col("count") >= hot_rows).drop("count").collect())


def latest_distinct(df: DataFrame, keys: Sequence[str], identity: Sequence[str],
                    version: str = "written_at", hot_rows: int = HOT_ROWS,
                    tied: str | None = None) -> DataFrame:
    """Latest rows per key, rows with equal ``identity`` kept once, safe when
    one key (or one row copied many times) holds a large share of the data.

    Ordinary keys take ``latest_distinct_by``: one shuffle on the key and one
    ordered window.  Hot keys (see ``hot_keys``) never meet in one task:
    their copies collapse map-side in a de-duplication shuffled on the key,
    version and identity together, and the newest version per hot key - one
    row each - filters them.  The list of hot keys is broadcast if it is within
    the session's limit; beyond it, Spark's skew join splits the hot keys.

    ``tied`` names a column to add: false where a row is its key's only latest
    one, so that what is made from it needs no comparing with other rows.
    """
    keys, identity = list(keys), list(identity)

    def ordinary(rows: DataFrame) -> DataFrame:
        latest = latest_distinct_by(rows, keys, identity, version)
        return latest.withColumn(tied, F.count(F.lit(1)).over(Window.partitionBy(*keys)) > 1) if tied else latest

    hot = hot_keys(df, keys, hot_rows)
    if not hot:
        return ordinary(df)
    hot_table = df.sparkSession.createDataFrame(hot, schema=df.select(*keys).schema)
    # The newest versions take a row for each hot key too, one column wider.
    small = 2 * measured_bytes(hot_table) <= broadcast_limit(df)

    def sized(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    cold = ordinary(df.join(sized(hot_table), keys, "left_anti"))
    hot_rows_once = df.join(sized(hot_table), keys, "left_semi").dropDuplicates([*keys, version, *identity])
    newest = hot_rows_once.groupBy(*keys).agg(F.max(version).alias("_newest"))
    hot_latest = (hot_rows_once.join(sized(newest), keys)
                  .where(F.col(version) == F.col("_newest")).drop("_newest"))
    return cold.unionByName(hot_latest.select(*df.columns, *([F.lit(True).alias(tied)] if tied else [])))


def latest_of_few(df: DataFrame, keys: Sequence[str], identity: Callable[[], list[Column]],
                  version: str = "written_at") -> DataFrame:
    """``latest_distinct`` for wide rows of which few are stored more than once.

    Keys are counted alone first.  A row whose key occurs once stays where it is
    read, so only rows with repeated keys are shuffled whole.  ``identity`` gives
    the columns (a fingerprint) that tell rows apart.
    """
    counts = df.groupBy(*keys).count().where(F.col("count") > 1)
    size, most = counts.agg(F.coalesce(F.sum(row_bytes(counts)), F.lit(0)), F.max("count")).first()
    repeated = counts.drop("count")

    def split(how: str) -> DataFrame:
        if size <= broadcast_limit(df):
            return df.join(F.broadcast(repeated), list(keys), how)
        return lookup_join(df, repeated, keys, how, max_broadcast_bytes=-1)

    marked = split("left_semi").select("*", *identity())
    names = [c for c in marked.columns if c not in df.columns]
    latest = latest_distinct if (most or 0) >= HOT_ROWS else latest_distinct_by
    return split("left_anti").unionByName(latest(marked, keys, names, version).drop(*names))


def fingerprint(*cols: Column | str) -> list[Column]:
    """Two independent 64-bit hashes of the given columns.

    Used to tell rows apart without shuffling their (possibly wide) arrays: a
    pair of different rows agrees on both hashes with probability 2^-128, and
    rows are only ever compared with others of the same key and version.
    """
    return [F.xxhash64(F.lit(1), *cols).alias("_fp1"),
            F.xxhash64(F.lit(2), *cols).alias("_fp2")]


def vector_fingerprint(vector: str, *others: str) -> list[Column]:
    """Fingerprint of an array column and scalar columns.

    A hash of values alone passes over NULLs, so the array's size and the places
    of its NULLs, and whether a scalar is NULL, are hashed too.
    """
    return fingerprint(vector, F.array_size(vector), F.transform(vector, lambda x: x.isNull()),
                       *others, *[F.col(c).isNull() for c in others])


def nested_fingerprint(nested: str) -> list[Column]:
    """Fingerprint of an array of arrays: its values, its shape (-1 for a NULL
    inner array) and the places of its NULLs."""
    return fingerprint(nested, F.array_size(nested),
                       F.transform(nested, lambda row: F.coalesce(F.array_size(row), F.lit(-1))),
                       F.transform(nested, lambda row: F.transform(row, lambda x: x.isNull())))
