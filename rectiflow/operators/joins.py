"""Joins of a large, possibly skewed table to a lookup table.

A lookup side (such as the tensor catalog) is broadcast only after its size
has been measured and found under the session's broadcast threshold.  Beyond
that, the join is split by key heat: keys that hold at least ``hot_share`` of
the large side's rows (so at most ``1 / hot_share`` keys) are joined against a
broadcast of just their lookup rows, whose count is bounded by construction;
all other keys take a shuffle join in which no key can hold more than
``hot_share`` of the rows.  No task receives a hot key in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
DEFAULT_HOT_SHARE = 0.001
# Hashes of keys that are broadcast at most: some 50 MB.
KEY_HASHES = 1 << 21


def _field_bytes(field: T.StructField) -> Column:
    col = F.col(field.name)
    dtype = field.dataType
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(col), F.lit(0)).cast("long")
    if isinstance(dtype, T.ArrayType):
        return (F.coalesce(F.array_size(col), F.lit(0)) * F.lit(8)).cast("long")
    if isinstance(dtype, (T.ByteType, T.BooleanType)):
        return F.lit(1).cast("long")
    if isinstance(dtype, (T.ShortType,)):
        return F.lit(2).cast("long")
    if isinstance(dtype, (T.IntegerType, T.FloatType, T.DateType)):
        return F.lit(4).cast("long")
    return F.lit(8).cast("long")


def row_bytes(df: DataFrame) -> Column:
    """Bytes that a row of ``df`` holds."""
    return sum((_field_bytes(f) for f in df.schema.fields), F.lit(16).cast("long"))


def measured_bytes(df: DataFrame) -> int:
    """Bytes the rows of ``df`` hold (a cheap single aggregate)."""
    return int(df.agg(F.sum(row_bytes(df))).first()[0] or 0)


def broadcast_limit(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    if raw is None:
        return DEFAULT_BROADCAST_BYTES
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2, "g": 1024 ** 3, "gb": 1024 ** 3}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix):
            return int(float(raw[: -len(suffix)]) * units[suffix])
    return int(raw)


def lookup_join(big: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left",
                max_broadcast_bytes: int | None = None,
                hot_share: float = DEFAULT_HOT_SHARE) -> DataFrame:
    """Join ``big`` to ``lookup`` (at most one row per key) on ``keys``.

    ``how`` is any join type that keeps rows of ``big`` only (inner, left,
    left_semi, left_anti).  The lookup side is broadcast when its measured
    size is within ``max_broadcast_bytes`` (default: the session's
    ``spark.sql.autoBroadcastJoinThreshold``); otherwise hot keys are split
    off as described in the module docstring.
    """
    keys = list(keys)
    limit = broadcast_limit(big) if max_broadcast_bytes is None else max_broadcast_bytes
    if limit >= 0 and measured_bytes(lookup) <= limit:
        return big.join(F.broadcast(lookup), keys, how)
    return _split_by_heat(big, lookup, keys, how, hot_share)


def _split_by_heat(big: DataFrame, lookup: DataFrame, keys: list[str], how: str,
                   hot_share: float) -> DataFrame:
    total = big.count()
    threshold = max(1, int(total * hot_share))
    # At most 1 / hot_share keys can reach the threshold, so this list is small.
    hot = (big.groupBy(*keys).count().where(F.col("count") >= threshold)
           .drop("count").collect())
    if not hot:
        return big.join(lookup, keys, how)
    hot_keys = big.sparkSession.createDataFrame(hot, schema=big.select(*keys).schema)
    hot_big = big.join(F.broadcast(hot_keys), keys, "left_semi")
    # Rows with a NULL key match nothing and so stay on the cold side.
    cold_big = big.join(F.broadcast(hot_keys), keys, "left_anti")
    hot_lookup = lookup.join(F.broadcast(hot_keys), keys, "left_semi")
    return (hot_big.join(F.broadcast(hot_lookup), keys, how)
            .unionByName(cold_big.join(lookup, keys, how)))


def possible_matches(big: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """``big`` without most of the rows whose ``key`` isn't in ``few``, so that a join of
    the two needn't shuffle wide rows that match nothing.

    Only short hashes of the keys are broadcast, of which there are ``KEY_HASHES`` at most.
    The more of them ``few`` takes up, the more other rows stay; none that matches is lost.
    """
    short = F.pmod(F.xxhash64(key), F.lit(KEY_HASHES)).cast("int")
    hashes = few.select(short.alias("_hash")).distinct()
    return big.withColumn("_hash", short).join(F.broadcast(hashes), "_hash", "left_semi").drop("_hash")
