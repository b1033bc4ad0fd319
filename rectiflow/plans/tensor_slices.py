"""Jobs over 2-D slices of rank-4 activations (``tensor_slices``).

Each row holds one height x width slice of one (sample, channel) of a
tensor as ``ARRAY<ARRAY<FLOAT>>``.  Slices may be resent under a new
``slice_id``; statistics count such repeats once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rectiflow.operators.audit import FAILING, first_problem, read_outcome, write_split
from rectiflow.operators.joins import lookup_join
from rectiflow.operators.latest import nested_fingerprint
from rectiflow.operators.relu import relu
from rectiflow.operators.reshape import slices_to_cells
from rectiflow.operators.stats import count_where
from rectiflow.functions.activation import relu_scalar
from rectiflow.session import run_dir
from rectiflow.sources.tables import read_table

SLICE_IDENTITY = ["tensor_id", "sample", "channel", "_fp1", "_fp2"]


def relu_tensor_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Rectify every element of every slice, keeping nesting, lengths and
    NULLs at both levels; one output row per input row."""
    return relu(read_table(spark, folder, "tensor_slices"), "data")


RELU_TENSOR_SLICES_SQL = """
SELECT slice_id, tensor_id, sample, channel,
       list_transform(data, lambda r: list_transform(r, lambda x: CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END))
         AS data,
       written_at
FROM tensor_slices
"""


def relu_slice_cells(spark: SparkSession, folder: str) -> DataFrame:
    """One row per slice element with its height index ``i`` and width
    index ``j``, rectified; NULL and empty arrays give no rows."""
    slices = read_table(spark, folder, "tensor_slices")
    cells = slices_to_cells(slices, "data", ["slice_id", "tensor_id", "sample", "channel"])
    return cells.withColumn("value", relu_scalar(F.col("value")))


RELU_SLICE_CELLS_SQL = """
WITH rows AS (
  SELECT slice_id, tensor_id, sample, channel, (generate_subscripts(data, 1) - 1)::INT AS i,
         unnest(data) AS r
  FROM tensor_slices
)
SELECT slice_id, tensor_id, sample, channel, i, (generate_subscripts(r, 1) - 1)::INT AS j,
       unnest(list_transform(r, lambda x: CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END)) AS value
FROM rows
"""


def _flat(data) -> F.Column:
    """All elements of a 2-D array in one list (NULL inner arrays add none)."""
    return F.flatten(F.filter(data, lambda r: r.isNotNull()))


def distinct_slices(slices: DataFrame, parts: dict) -> DataFrame:
    """One row per distinct (tensor_id, sample, channel, data), carrying
    per-slice ``parts`` computed before the shuffle; identity of ``data`` is
    a 128-bit fingerprint, so the arrays themselves are not shuffled."""
    slim = slices.select("tensor_id", "sample", "channel", *nested_fingerprint("data"),
                         *[expr.alias(name) for name, expr in parts.items()])
    return slim.dropDuplicates(SLICE_IDENTITY)


def slice_sparsity(spark: SparkSession, folder: str) -> DataFrame:
    """Per (tensor_id, channel): distinct slices, non-NULL, NaN and
    rectified-to-zero elements, and the share of zeros."""
    slices = read_table(spark, folder, "tensor_slices")
    flat = _flat(F.col("data"))
    parts = {
        "n_cells": count_where(flat, lambda x: x.isNotNull()),
        "nan_cells": count_where(flat, lambda x: F.isnan(x)),
        "zero_cells": count_where(flat, lambda x: x <= F.lit(0).cast("float")),
    }
    sums = distinct_slices(slices, parts).groupBy("tensor_id", "channel").agg(
        F.count(F.lit(1)).alias("n_slices"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("nan_cells").alias("nan_cells"),
        F.sum("zero_cells").alias("zero_cells"))
    share = F.when(F.col("n_cells") > 0, F.col("zero_cells") / F.col("n_cells")).cast("double")
    return sums.select("tensor_id", "channel", "n_slices", "n_cells", "nan_cells", "zero_cells",
                       share.alias("zero_share"))


SLICE_SPARSITY_SQL = """
WITH d AS (SELECT DISTINCT tensor_id, sample, channel, data FROM tensor_slices),
f AS (SELECT tensor_id, channel, flatten(list_filter(data, lambda r: r IS NOT NULL)) AS v FROM d)
SELECT tensor_id, channel, count(*) AS n_slices,
       coalesce(sum(len(list_filter(v, lambda x: x IS NOT NULL))), 0) AS n_cells,
       coalesce(sum(len(list_filter(v, lambda x: isnan(x)))), 0) AS nan_cells,
       coalesce(sum(len(list_filter(v, lambda x: x <= 0))), 0) AS zero_cells,
       CASE WHEN coalesce(sum(len(list_filter(v, lambda x: x IS NOT NULL))), 0) > 0
            THEN coalesce(sum(len(list_filter(v, lambda x: x <= 0))), 0)::DOUBLE
                 / sum(len(list_filter(v, lambda x: x IS NOT NULL))) END AS zero_share
FROM f GROUP BY tensor_id, channel
"""


def dead_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channels whose observed elements (neither NULL nor NaN) are all 0 or
    less in every slice, so rectification gives 0 throughout, with the number
    of samples observed.  Repeats cannot change either answer, so none are
    removed; the first aggregation per (tensor, channel, sample) shrinks the
    data map-side before the per-channel one."""
    slices = read_table(spark, folder, "tensor_slices")
    flat = _flat(F.col("data"))
    observed = F.filter(flat, lambda x: x.isNotNull() & ~F.isnan(x))
    per_slice = slices.select("tensor_id", "channel", "sample",
                              F.array_size(observed).alias("n_obs"),
                              F.array_max(observed).alias("top"))
    per_sample = (per_slice.where(F.col("n_obs") > 0)
                  .groupBy("tensor_id", "channel", "sample").agg(F.max("top").alias("top")))
    return (per_sample.groupBy("tensor_id", "channel")
            .agg(F.count(F.lit(1)).alias("n_samples"), F.max("top").alias("top"))
            .where(F.col("top") <= F.lit(0).cast("float"))
            .select("tensor_id", "channel", "n_samples"))


DEAD_CHANNELS_SQL = """
WITH e AS (
  SELECT tensor_id, channel, sample, unnest(flatten(list_filter(data, lambda r: r IS NOT NULL))) AS x
  FROM tensor_slices
)
SELECT tensor_id, channel, count(DISTINCT sample) AS n_samples
FROM e WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY tensor_id, channel
HAVING max(x) <= 0
"""


def tensor_slice_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every slice for a missing or ill-shaped 2-D array; passing and
    failing slices go to separate outputs in one pass, and the failing ones
    are returned with the first problem found."""
    slices = read_table(spark, folder, "tensor_slices")
    catalog = read_table(spark, folder, "tensors").select(
        "tensor_id", F.col("n_cols").alias("w"), F.lit(True).alias("_known"))
    joined = lookup_join(slices, catalog, ["tensor_id"], "left")
    data = F.col("data")
    lengths = F.transform(F.filter(data, lambda r: r.isNotNull()), lambda r: F.array_size(r))
    problem = first_problem([
        (data.isNull(), "null_data"),
        (F.col("_known").isNull(), "unknown_tensor"),
        (F.exists(data, lambda r: r.isNull()), "null_inner"),
        (F.exists(data, lambda r: F.array_size(r) == 0), "empty_inner"),
        (F.array_min(lengths) != F.array_max(lengths), "ragged"),
        (F.col("w").isNotNull() & (F.array_max(lengths) != F.col("w")), "wrong_width"),
    ])
    audited = joined.select("slice_id", "tensor_id", "sample", "channel", "data", "written_at",
                            F.array_size(data).alias("height"), problem.alias("problem"))
    out = run_dir(spark, "tensor_slice_audit")
    write_split(audited, "problem", out)
    failing = read_outcome(spark, out, FAILING, audited.schema)
    return failing.select("slice_id", "tensor_id", "height", "problem")


TENSOR_SLICE_AUDIT_SQL = """
WITH a AS (
  SELECT s.slice_id, s.tensor_id, len(s.data)::INT AS height,
         CASE WHEN s.data IS NULL THEN 'null_data'
              WHEN t.tensor_id IS NULL THEN 'unknown_tensor'
              WHEN list_bool_or(list_transform(s.data, lambda r: r IS NULL)) THEN 'null_inner'
              WHEN list_bool_or(list_transform(s.data, lambda r: len(r) = 0)) THEN 'empty_inner'
              WHEN list_min(list_transform(s.data, lambda r: len(r)))
                   <> list_max(list_transform(s.data, lambda r: len(r))) THEN 'ragged'
              WHEN t.n_cols IS NOT NULL AND list_max(list_transform(s.data, lambda r: len(r))) <> t.n_cols
                   THEN 'wrong_width'
         END AS problem
  FROM tensor_slices s LEFT JOIN tensors t USING (tensor_id)
)
SELECT * FROM a WHERE problem IS NOT NULL
"""
