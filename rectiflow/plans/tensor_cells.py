"""Jobs over sparse cell-form tensors (``tensor_cells``: one stored cell per row).

A cell may be stored twice, rewritten with a later ``written_at``, or carry a
position outside its matrix.  The per-cell key is (tensor_id, row_id, pos);
hashing on it spreads even the hottest matrix over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rectiflow.functions.activation import relu_scalar
from rectiflow.operators.audit import FAILING, first_problem, read_outcome, write_split
from rectiflow.operators.joins import lookup_join
from rectiflow.operators.latest import latest_distinct
from rectiflow.operators.relu import relu
from rectiflow.operators.reshape import cells_to_dense_rows
from rectiflow.schemas import TENSOR_CELLS
from rectiflow.session import run_dir, ship_package
from rectiflow.sources.outputs import read_written, write_table
from rectiflow.sources.tables import read_table

CELL_KEY = ["tensor_id", "row_id", "pos"]
CELL_COLUMNS = TENSOR_CELLS.fieldNames()


def relu_tensor_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Rectify the value of every stored cell; one output row per input row."""
    return relu(read_table(spark, folder, "tensor_cells"), "value")


RELU_TENSOR_CELLS_SQL = """
SELECT tensor_id, row_id, pos, CASE WHEN value <= 0 THEN 0::FLOAT ELSE value END AS value, written_at
FROM tensor_cells
"""


def latest_cells(cells: DataFrame) -> DataFrame:
    """Each cell at its latest ``written_at`` (all cells sharing it), exact
    repeats once (``rectiflow.operators.latest.latest_distinct``)."""
    return latest_distinct(cells, CELL_KEY, ["value"])


LATEST_CELLS_SQL = """
SELECT DISTINCT tensor_id, row_id, pos, value, written_at
FROM (SELECT *, max(written_at) OVER (PARTITION BY tensor_id, row_id, pos) AS latest FROM tensor_cells)
WHERE written_at = latest
"""


def cell_sparsity(spark: SparkSession, folder: str) -> DataFrame:
    """Per tensor: counted cells (latest versions, repeats once, out-of-range
    positions included), NULL and NaN values, and values rectified to 0."""
    cells = latest_cells(read_table(spark, folder, "tensor_cells"))
    value = F.col("value")
    sums = cells.groupBy("tensor_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count(F.when(value.isNull(), 1)).alias("null_cells"),
        F.count(F.when(F.isnan(value), 1)).alias("nan_cells"),
        F.count(F.when(value <= F.lit(0).cast("float"), 1)).alias("zero_cells"))
    present = F.col("n_cells") - F.col("null_cells")
    share = F.when(present > 0, F.col("zero_cells") / present).cast("double")
    return sums.select("tensor_id", "n_cells", "null_cells", "nan_cells", "zero_cells",
                       share.alias("zero_share"))


CELL_SPARSITY_SQL = f"""
SELECT tensor_id, count(*) AS n_cells,
       count(*) FILTER (WHERE value IS NULL) AS null_cells,
       count(*) FILTER (WHERE isnan(value)) AS nan_cells,
       count(*) FILTER (WHERE value <= 0) AS zero_cells,
       CASE WHEN count(value) > 0 THEN (count(*) FILTER (WHERE value <= 0))::DOUBLE / count(value) END
         AS zero_share
FROM ({LATEST_CELLS_SQL})
GROUP BY tensor_id
"""


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return (read_table(spark, folder, "tensors")
            .select("tensor_id", "n_cols", F.lit(True).alias("_known")))


def _in_range() -> F.Column:
    return (F.col("pos") >= 0) & (F.col("n_cols").isNull() | (F.col("pos") < F.col("n_cols")))


def relu_tensor_cells_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rectified cells: exact repeats once, each in-range cell at its
    latest version.  Cells with a negative position, or one at or beyond
    their tensor's declared width, are written to a table of their own.

    Values are rectified before repeats are removed, so the clean table never
    holds two identical rows.
    """
    cells = read_table(spark, folder, "tensor_cells")
    placed = lookup_join(cells, _catalog(spark, folder), ["tensor_id"], "left")
    out = run_dir(spark, "relu_tensor_cells_latest")
    write_table(placed.where(~_in_range()).select(*CELL_COLUMNS, "n_cols"), f"{out}/set_aside")
    clean = latest_cells(relu(placed.where(_in_range()).select(*CELL_COLUMNS), "value"))
    return read_written(spark, clean, f"{out}/cells")


RELU_TENSOR_CELLS_LATEST_SQL = """
WITH placed AS (
  SELECT c.* FROM tensor_cells c LEFT JOIN tensors t USING (tensor_id)
  WHERE c.pos >= 0 AND (t.n_cols IS NULL OR c.pos < t.n_cols)
)
SELECT DISTINCT tensor_id, row_id, pos, CASE WHEN value <= 0 THEN 0::FLOAT ELSE value END AS value,
       written_at
FROM (SELECT *, max(written_at) OVER (PARTITION BY tensor_id, row_id, pos) AS latest FROM placed)
WHERE written_at = latest
"""


def tensor_cell_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check every stored cell against the catalog; passing and failing cells
    go to separate outputs in one pass and the failing ones are returned with
    the first problem found (an unknown width is not a failure)."""
    cells = read_table(spark, folder, "tensor_cells")
    placed = lookup_join(cells, _catalog(spark, folder), ["tensor_id"], "left")
    problem = first_problem([
        (F.col("_known").isNull(), "unknown_tensor"),
        (F.col("pos") < 0, "negative_pos"),
        (F.col("n_cols").isNotNull() & (F.col("pos") >= F.col("n_cols")), "pos_out_of_range"),
        (F.col("value").isNull(), "null_value"),
    ])
    audited = placed.select(*CELL_COLUMNS, "n_cols", problem.alias("problem"))
    out = run_dir(spark, "tensor_cell_audit")
    write_split(audited, "problem", out)
    failing = read_outcome(spark, out, FAILING, audited.schema)
    return failing.select("tensor_id", "row_id", "pos", "written_at", "n_cols", "problem")


TENSOR_CELL_AUDIT_SQL = """
SELECT c.tensor_id, c.row_id, c.pos, c.written_at, t.n_cols,
       CASE WHEN t.tensor_id IS NULL THEN 'unknown_tensor'
            WHEN c.pos < 0 THEN 'negative_pos'
            WHEN t.n_cols IS NOT NULL AND c.pos >= t.n_cols THEN 'pos_out_of_range'
            ELSE 'null_value' END AS problem
FROM tensor_cells c LEFT JOIN tensors t USING (tensor_id)
WHERE t.tensor_id IS NULL OR c.pos < 0 OR (t.n_cols IS NOT NULL AND c.pos >= t.n_cols)
   OR c.value IS NULL
"""


def relu_cells_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dense rectified row form of sparse matrices with a declared width.

    Repeats count once, positions outside ``[0, n_cols)`` are ignored, each
    position takes its latest stored value (rectified), and unstored
    positions are 0.0.  Should different values share the latest time, the
    greatest rectified one is used, so reruns agree.

    After the latest-version selection, each group is one matrix row,
    bounded by its declared width.
    """
    ship_package(spark)
    cells = read_table(spark, folder, "tensor_cells")
    widths = read_table(spark, folder, "tensors").where(F.col("n_cols").isNotNull()) \
        .select("tensor_id", "n_cols")
    placed = lookup_join(cells, widths, ["tensor_id"], "inner") \
        .where((F.col("pos") >= 0) & (F.col("pos") < F.col("n_cols")))
    latest = latest_cells(placed.select(*CELL_COLUMNS, "n_cols"))
    per_pos = latest.groupBy("tensor_id", "row_id", "pos").agg(
        F.first("n_cols").alias("n_cols"),
        F.max(relu_scalar(F.col("value"))).alias("value"),
        F.count(F.col("value")).alias("_present"),
        F.count(F.lit(1)).alias("_stored"))
    # max() skips NULL; a position whose only latest value is NULL stays NULL.
    value = F.when(F.col("_present") > 0, F.col("value"))
    return cells_to_dense_rows(per_pos.withColumn("value", value), ["tensor_id", "row_id"])
