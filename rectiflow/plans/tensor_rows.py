"""Jobs over row-form tensors (``tensor_rows``: one ARRAY<FLOAT> per matrix row).

Each public function takes a session and the folder holding the tables and
returns the job's result.  Jobs that produce a table write it to a fresh run
folder (see ``rectiflow.session.run_dir``) and return the written table.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rectiflow.functions.activation import relu_scalar
from rectiflow.operators.audit import first_problem, read_outcome, write_split, FAILING
from rectiflow.operators.joins import lookup_join
from rectiflow.operators.latest import latest_distinct, latest_of_few, vector_fingerprint
from rectiflow.operators.relu import relu
from rectiflow.operators.reshape import rows_to_cells
from rectiflow.operators.stats import batch_scaled_sums, element_counts, exact_moments, is_finite, unit_flags
from rectiflow.schemas import TENSOR_ROWS
from rectiflow.session import run_dir, ship_package
from rectiflow.sources.outputs import read_written
from rectiflow.sources.tables import read_table

ROW_KEY = ["tensor_id", "row_id"]
MAX_PUSHED_IDS = 1000


# -- rectify -----------------------------------------------------------------

def rectify_rows(rows: DataFrame) -> DataFrame:
    """ReLU of every element of ``values``; all other columns unchanged."""
    return relu(rows, "values")


def relu_tensor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rectify every stored matrix row and write the result with the input's
    schema: one output row per input row, repeats and rewrites included."""
    rows = read_table(spark, folder, "tensor_rows")
    return read_written(spark, rectify_rows(rows), run_dir(spark, "relu_tensor_rows"))


RELU_TENSOR_ROWS_SQL = """
SELECT tensor_id, row_id,
       list_transform("values", lambda x: CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END) AS "values",
       produced_at, written_at
FROM tensor_rows
"""


def relu_row_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Row form to cell form: one row per array element, rectified."""
    rows = read_table(spark, folder, "tensor_rows")
    cells = rows_to_cells(rows, "values", ["tensor_id", "row_id", "written_at"])
    return cells.select("tensor_id", "row_id", "pos",
                        relu_scalar(F.col("value")).alias("value"), "written_at")


RELU_ROW_CELLS_SQL = """
SELECT tensor_id, row_id, (generate_subscripts("values", 1) - 1)::INT AS pos,
       unnest(list_transform("values", lambda x: CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END)) AS value,
       written_at
FROM tensor_rows
"""


# -- latest versions ---------------------------------------------------------

def latest_rows(rows: DataFrame, tied: str | None = None) -> DataFrame:
    """Each matrix row at its latest ``written_at`` (all rows sharing it),
    with rows identical in every column kept once.  ``tied``: see ``latest_distinct``.

    Identity is checked on a 128-bit fingerprint of the columns outside the
    key and version, so the de-duplication groups by small values only.
    """
    marked = rows.select("*", *vector_fingerprint("values", "produced_at"))
    return latest_distinct(marked, ROW_KEY, ["_fp1", "_fp2"], tied=tied).drop("_fp1", "_fp2")


def latest_rows_in_place(rows: DataFrame) -> DataFrame:
    """``latest_rows`` where few rows are stored more than once: the others stay
    where they are read."""
    return latest_of_few(rows, ROW_KEY, lambda: vector_fingerprint("values", "produced_at"))


def relu_tensor_rows_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rectified table: each matrix row at its latest written version,
    exact repeats removed, written as Parquet.

    Rows are rectified before repeats are removed, so two stored versions
    that only differ in negative values (and so rectify alike) give one row:
    the table never holds two identical rows and rerunning the job on its
    own output changes nothing.
    """
    rows = rectify_rows(read_table(spark, folder, "tensor_rows"))
    return read_written(spark, latest_rows(rows).select(*TENSOR_ROWS.fieldNames()),
                        run_dir(spark, "relu_tensor_rows_latest"))


LATEST_ROWS_SQL = """
WITH ranked AS (
  SELECT *, max(written_at) OVER (PARTITION BY tensor_id, row_id) AS latest FROM tensor_rows
)
SELECT DISTINCT tensor_id, row_id, "values", produced_at, written_at
FROM ranked WHERE written_at = latest
"""

RELU_TENSOR_ROWS_LATEST_SQL = f"""
SELECT DISTINCT tensor_id, row_id,
       list_transform("values", lambda x: CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END) AS "values",
       produced_at, written_at
FROM ({LATEST_ROWS_SQL})
"""


# -- activation statistics ---------------------------------------------------

def _latest_row_parts(rows: DataFrame, parts: dict) -> DataFrame:
    """Per-row parts of the latest, distinct rows, reduced before the shuffle."""
    slim = rows.select(*ROW_KEY, "written_at", *vector_fingerprint("values", "produced_at"),
                       *[expr.alias(name) for name, expr in parts.items()])
    return latest_distinct(slim, ROW_KEY, ["_fp1", "_fp2"])


def sparsity_parts(values) -> dict:
    counts = element_counts(values)
    return {"null_row": values.isNull().cast("long"), **counts}


def sparsity_by_tensor(parts: DataFrame) -> DataFrame:
    """Sum per-row sparsity parts to one row per tensor."""
    sums = parts.groupBy("tensor_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("null_row").alias("null_rows"),
        F.sum("n_cells").alias("n_cells"),
        F.sum("null_cells").alias("null_cells"),
        F.sum("nan_cells").alias("nan_cells"),
        F.sum("zero_cells").alias("zero_cells"))
    share = F.when(F.col("n_cells") > 0, F.col("zero_cells") / F.col("n_cells"))
    return sums.select("tensor_id", "n_rows", "null_rows", "n_cells", "null_cells",
                       "nan_cells", "zero_cells", share.cast("double").alias("zero_share"))


def activation_sparsity(spark: SparkSession, folder: str) -> DataFrame:
    """Per tensor: rows counted (latest versions, repeats once), NULL rows,
    and how many elements are present, NULL, NaN, or rectified to zero."""
    rows = read_table(spark, folder, "tensor_rows")
    return sparsity_by_tensor(_latest_row_parts(rows, sparsity_parts(F.col("values"))))


ACTIVATION_SPARSITY_SQL = f"""
SELECT tensor_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE "values" IS NULL) AS null_rows,
       coalesce(sum(len(list_filter("values", lambda x: x IS NOT NULL))), 0) AS n_cells,
       coalesce(sum(len(list_filter("values", lambda x: x IS NULL))), 0) AS null_cells,
       coalesce(sum(len(list_filter("values", lambda x: isnan(x)))), 0) AS nan_cells,
       coalesce(sum(len(list_filter("values", lambda x: x <= 0))), 0) AS zero_cells,
       CASE WHEN coalesce(sum(len(list_filter("values", lambda x: x IS NOT NULL))), 0) > 0
            THEN coalesce(sum(len(list_filter("values", lambda x: x <= 0))), 0)::DOUBLE
                 / sum(len(list_filter("values", lambda x: x IS NOT NULL))) END AS zero_share
FROM ({LATEST_ROWS_SQL})
GROUP BY tensor_id
"""


MOMENTS_SCHEMA = ("tensor_id BIGINT, n_values BIGINT, mean DOUBLE, variance DOUBLE, "
                  "relu_mean DOUBLE, relu_variance DOUBLE")


def _merge_tensor_moments(groups):
    import pandas as pd
    n, mean, variance, relu_mean, relu_variance, _ = exact_moments(groups)
    return pd.DataFrame([{"tensor_id": int(groups["tensor_id"].iloc[0]), "n_values": n,
                          "mean": mean, "variance": variance, "relu_mean": relu_mean,
                          "relu_variance": relu_variance}])


def activation_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per tensor: mean and population variance of the finite elements of the
    latest row versions, before and after rectification.

    Sums are exact (see ``rectiflow.operators.stats.scaled_sums``): rows
    holding values near the FLOAT maximum that cancel would otherwise make
    the mean depend on the order of summation.  Elements are folded into at
    most a few hundred scale buckets per tensor where they are read, so the
    hot tensor reaches the final merge as a few hundred rows.  Each Arrow batch of
    latest rows is folded in numpy (``batch_scaled_sums``), so elements never
    become Spark rows.
    """
    ship_package(spark)
    rows = read_table(spark, folder, "tensor_rows")
    latest = latest_rows_in_place(rows)
    sums = batch_scaled_sums(latest, "tensor_id", "values")
    return sums.groupBy("tensor_id").applyInPandas(_merge_tensor_moments, MOMENTS_SCHEMA)


def activation_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per tensor: exact count and approximate median and 99th percentile of
    the rectified, non-NULL, non-NaN elements of the latest row versions.

    ``percentile_approx`` merges small quantile summaries map-side, so a hot
    tensor is summarised by many tasks and only the summaries meet; its
    default accuracy bounds the rank error by n / 10000.
    """
    rows = read_table(spark, folder, "tensor_rows")
    latest = latest_rows_in_place(rows)
    cells = rows_to_cells(latest, "values", ["tensor_id"])
    present = cells.where(F.col("value").isNotNull() & ~F.isnan("value"))
    rectified = relu_scalar(F.col("value")).cast("double")
    quantiles = F.percentile_approx(rectified, [0.5, 0.99])
    return (present.groupBy("tensor_id")
            .agg(F.count(F.lit(1)).alias("n_values"), quantiles.alias("_q"))
            .select("tensor_id", "n_values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99")))


def dead_units(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of row-form tensors whose rectified output is 0 in every
    latest row that observes them (element present and not NaN).

    Rows are reduced to a byte per element before they are shuffled.
    """
    return units_never_active(
        _latest_row_parts(read_table(spark, folder, "tensor_rows"), {"flags": unit_flags(F.col("values"))}))


def units_never_active(rows: DataFrame) -> DataFrame:
    """Positions that no row (``tensor_id``, ``flags``) has above 0, and the rows that observe them."""
    observed = rows_to_cells(rows, "flags", ["tensor_id"], value="flag").where(F.col("flag") > 0)
    return (observed.groupBy("tensor_id", "pos")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("flag").alias("_top"))
            .where(F.col("_top") == 1)
            .select("tensor_id", "pos", "n_rows"))


DEAD_UNITS_SQL = f"""
WITH cells AS (
  SELECT tensor_id, (generate_subscripts("values", 1) - 1)::INT AS pos, unnest("values") AS x
  FROM ({LATEST_ROWS_SQL})
)
SELECT tensor_id, pos, count(*) AS n_rows
FROM cells WHERE x IS NOT NULL AND NOT isnan(x)
GROUP BY tensor_id, pos
HAVING max(x) <= 0
"""


def unit_last_activation(spark: SparkSession, folder: str) -> DataFrame:
    """For every position of a row-form tensor that was ever above 0 in a latest
    row: when it last was, and how many matrix rows have observed it since.

    The latest rows are written once, a byte per element, and read twice: to find
    the last activations, and to count what came after them.  In between, a tensor's
    last activations are one array, so rows are joined to them whole.  Rows tied at the
    latest time count as one matrix row; only their elements are brought together.
    """
    flags = (read_table(spark, folder, "tensor_rows")
             .select(*ROW_KEY, "written_at", "produced_at", unit_flags(F.col("values")).alias("flags"),
                     *vector_fingerprint("values", "produced_at")))
    latest = latest_distinct(flags, ROW_KEY, ["_fp1", "_fp2"], tied="tied")
    rows = read_written(spark, latest.select(*ROW_KEY, "produced_at", "flags", "tied"), run_dir(spark, "unit_last_activation"))

    cells = rows_to_cells(rows, "flags", [*ROW_KEY, "produced_at", "tied"], value="flag")
    active_at = F.when(F.col("flag") == 2, F.col("produced_at"))
    alone = cells.where(~F.col("tied")).select("tensor_id", "pos", "flag", active_at.alias("active_at"))
    merged = (cells.where("tied").groupBy(*ROW_KEY, "pos").agg(F.max("flag").alias("flag"), F.max(active_at).alias("active_at"))
              .select("tensor_id", "pos", "flag", "active_at"))
    # Unobserved positions stay, so that a unit's place in its tensor's array is its position.
    units = (alone.unionByName(merged).groupBy("tensor_id", "pos")
             .agg(F.count(F.when(F.col("flag") > 0, 1)).alias("n_rows"), F.count("active_at").alias("active_rows"),
                  F.max("active_at").alias("last_active_at")))
    units = read_written(spark, units, run_dir(spark, "unit_last_activation"))
    last = units.groupBy("tensor_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "last_active_at"))), lambda unit: unit["last_active_at"]).alias("last"))

    since = F.transform("flags", lambda flag, pos: (flag > 0) & (F.col("produced_at") > F.col("last")[pos]))
    later = lookup_join(rows, last, ["tensor_id"], "inner").select(*ROW_KEY, "tied", since.alias("since"))
    later = rows_to_cells(later.where(F.exists("since", lambda x: x)), "since", [*ROW_KEY, "tied"], value="silent").where("silent")
    silent = (later.where(~F.col("tied")).select("tensor_id", "pos")
              .unionByName(later.where("tied").select(*ROW_KEY, "pos").distinct().select("tensor_id", "pos"))
              .groupBy("tensor_id", "pos").agg(F.count(F.lit(1)).alias("silent_rows")))
    return (units.where(F.col("active_rows") > 0).join(silent, ["tensor_id", "pos"], "left")
            .select("tensor_id", "pos", "n_rows", "active_rows", "last_active_at",
                    F.coalesce("silent_rows", F.lit(0)).cast("bigint").alias("silent_rows")))


UNIT_LAST_ACTIVATION_SQL = f"""
WITH cells AS (
  SELECT tensor_id, row_id, produced_at, (generate_subscripts("values", 1) - 1)::INT AS pos, unnest("values") AS x
  FROM ({LATEST_ROWS_SQL})
), observed AS (
  SELECT *, max(produced_at) FILTER (WHERE x > 0) OVER (PARTITION BY tensor_id, pos) AS last_active_at
  FROM cells WHERE x IS NOT NULL AND NOT isnan(x)
)
SELECT tensor_id, pos, count(DISTINCT row_id) AS n_rows, count(DISTINCT row_id) FILTER (WHERE x > 0) AS active_rows,
       last_active_at, count(DISTINCT row_id) FILTER (WHERE produced_at > last_active_at) AS silent_rows
FROM observed WHERE last_active_at IS NOT NULL
GROUP BY tensor_id, pos, last_active_at
"""


BIN_WIDTH = 0.25
# From here on every FLOAT is a multiple of the bin width.
WHOLE_BINS_FROM = 2.0 ** 22


def activation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per row-form tensor: how many finite elements of its latest rows, as
    stored, fall into each bin of width 0.25; empty bins are absent."""
    latest = latest_rows_in_place(read_table(spark, folder, "tensor_rows"))
    values = rows_to_cells(latest, "values", ["tensor_id"]).where(is_finite(F.col("value")))
    x = F.col("value").cast("double")
    start = F.when(F.abs(x) >= WHOLE_BINS_FROM, x).otherwise(F.floor(x / BIN_WIDTH) * F.lit(BIN_WIDTH))
    return (values.groupBy("tensor_id", start.alias("bin_start")).agg(F.count(F.lit(1)).alias("n_values")))


ACTIVATION_HISTOGRAM_SQL = f"""
SELECT tensor_id, floor(x::DOUBLE * 4) / 4 + 0.0 AS bin_start, count(*) AS n_values
FROM (SELECT tensor_id, unnest("values") AS x FROM ({LATEST_ROWS_SQL}))
WHERE isfinite(x)
GROUP BY ALL
"""


# -- catalog checks ----------------------------------------------------------

def catalog_widths(spark: SparkSession, folder: str) -> DataFrame:
    """tensor_id, its declared width and a marker that the tensor exists."""
    return (read_table(spark, folder, "tensors")
            .select("tensor_id", "n_cols", F.lit(True).alias("_known")))


def tensor_shape_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every stored row against its tensor's declared width.

    Conforming rows and failing rows are written to separate outputs in one
    pass; the failing rows are returned with the first problem found.
    """
    rows = read_table(spark, folder, "tensor_rows")
    joined = lookup_join(rows, catalog_widths(spark, folder), ["tensor_id"], "left")
    length = F.array_size("values")
    problem = first_problem([
        (F.col("values").isNull(), "null_array"),
        (F.col("_known").isNull(), "unknown_tensor"),
        (F.col("n_cols").isNull(), "unknown_width"),
        (length != F.col("n_cols"), "wrong_length"),
    ])
    audited = joined.select(*TENSOR_ROWS.fieldNames(), length.alias("length"),
                            "n_cols", problem.alias("problem"))
    out = run_dir(spark, "tensor_shape_audit")
    write_split(audited, "problem", out)
    failing = read_outcome(spark, out, FAILING, audited.schema)
    return failing.select("tensor_id", "row_id", "written_at", "length", "n_cols", "problem")


TENSOR_SHAPE_AUDIT_SQL = """
SELECT r.tensor_id, r.row_id, r.written_at, len(r."values")::INT AS length, t.n_cols,
       CASE WHEN r."values" IS NULL THEN 'null_array'
            WHEN t.tensor_id IS NULL THEN 'unknown_tensor'
            WHEN t.n_cols IS NULL THEN 'unknown_width'
            ELSE 'wrong_length' END AS problem
FROM tensor_rows r LEFT JOIN tensors t USING (tensor_id)
WHERE r."values" IS NULL OR t.tensor_id IS NULL OR t.n_cols IS NULL
   OR len(r."values") <> t.n_cols
"""


# -- selection by layer name -------------------------------------------------

@F.pandas_udf(T.StringType())
def fold_name(names):
    """Layer name for matching: surrounding white space removed, Unicode
    case folding applied (so 'ß' matches 'SS' and final sigma matches sigma)."""
    return names.str.strip(" \t\n\r\f\v").str.casefold()


def normalise_layer(name: str) -> str:
    return name.strip(" \t\n\r\f\v").casefold()


def default_layer(spark: SparkSession, folder: str) -> str:
    """The stored name of the first row-form tensor in the catalog."""
    first = (read_table(spark, folder, "tensors").where(F.col("kind") == "rows")
             .orderBy("tensor_id").select("name").first())
    return first[0] if first else ""


def relu_tensor_by_name(spark: SparkSession, folder: str, layer: str | None = None) -> DataFrame:
    """Rectified rows of every tensor whose catalog name matches ``layer``,
    ignoring case and surrounding blanks; the stored name comes along.

    Without ``layer`` the first row-form tensor's stored name is used.
    """
    ship_package(spark)
    layer = default_layer(spark, folder) if layer is None else layer
    matches = (read_table(spark, folder, "tensors")
               .where(fold_name("name") == F.lit(normalise_layer(layer)))
               .select("tensor_id", "name"))
    rows = read_table(spark, folder, "tensor_rows")
    few = matches.limit(MAX_PUSHED_IDS + 1).collect()
    if len(few) <= MAX_PUSHED_IDS:
        # A short id list goes into the scan as a filter, so Parquet skips
        # row groups holding none of the matched tensors.
        ids = [r.tensor_id for r in few]
        names = spark.createDataFrame(few, matches.schema)
        picked = rows.where(F.col("tensor_id").isin(ids)).join(F.broadcast(names), ["tensor_id"])
    else:
        picked = lookup_join(rows, matches, ["tensor_id"], "inner")
    return rectify_rows(picked).select("name", "tensor_id", "row_id", "values", "written_at")
