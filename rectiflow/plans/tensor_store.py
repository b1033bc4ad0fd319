"""Jobs over all tensors, whichever of the three tables stores their values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rectiflow.functions.activation import relu_scalar
from rectiflow.operators.asof import asof_join
from rectiflow.operators.audit import PASSING, first_problem, read_outcome, write_split
from rectiflow.operators.joins import lookup_join
from rectiflow.operators.latest import latest_distinct, nested_fingerprint
from rectiflow.operators.reshape import rows_to_cells, slices_to_cells
from rectiflow.plans.tensor_cells import LATEST_CELLS_SQL, latest_cells
from rectiflow.plans.tensor_rows import LATEST_ROWS_SQL, latest_rows
from rectiflow.session import run_dir
from rectiflow.sources.outputs import write_table
from rectiflow.sources.tables import read_table

# The table that each kind of tensor is stored in.
KIND_TABLES = {"rows": "tensor_rows", "slices": "tensor_slices", "cells": "tensor_cells"}


def kind_name() -> Column:
    return F.lower(F.trim("kind"))


def tensor_kind_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Declared kinds, from the catalog or a producer, that the stored data
    belies: some of it sits in a table the kind doesn't name (``other_table``),
    or there is none at all (``no_data``)."""
    declared = (read_table(spark, folder, "tensors").select("tensor_id", kind_name().alias("kind"))
                .unionByName(read_table(spark, folder, "tensor_declarations")
                             .select("tensor_id", kind_name().alias("kind"))).distinct())
    stored = reduce(DataFrame.unionByName, [
        read_table(spark, folder, table).select("tensor_id", F.lit(kind).alias("stored"))
        for kind, table in KIND_TABLES.items()])
    counts = stored.groupBy("tensor_id").agg(*[
        F.count(F.when(F.col("stored") == kind, 1)).alias(f"n_{kind}") for kind in KIND_TABLES])
    found = declared.join(counts, "tensor_id", "left").fillna(0, [f"n_{kind}" for kind in KIND_TABLES])
    elsewhere = reduce(Column.__or__, [(F.col(f"n_{kind}") > 0) & (F.col("kind") != kind) for kind in KIND_TABLES])
    problem = first_problem([
        (F.col("n_rows") + F.col("n_slices") + F.col("n_cells") == 0, "no_data"), (elsewhere, "other_table")])
    return (found.select("tensor_id", "kind", "n_rows", "n_slices", "n_cells", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


TENSOR_KIND_AUDIT_SQL = """
WITH declared AS (
  SELECT DISTINCT tensor_id, lower(trim(kind)) AS kind
  FROM (SELECT tensor_id, kind FROM tensors UNION ALL SELECT tensor_id, kind FROM tensor_declarations)
), counted AS (
  SELECT *, (SELECT count(*) FROM tensor_rows r WHERE r.tensor_id = d.tensor_id) AS n_rows,
         (SELECT count(*) FROM tensor_slices s WHERE s.tensor_id = d.tensor_id) AS n_slices,
         (SELECT count(*) FROM tensor_cells c WHERE c.tensor_id = d.tensor_id) AS n_cells
  FROM declared d
)
SELECT *, CASE WHEN n_rows + n_slices + n_cells = 0 THEN 'no_data' ELSE 'other_table' END AS problem
FROM counted
WHERE n_rows + n_slices + n_cells = 0 OR n_rows > 0 AND kind <> 'rows' OR n_slices > 0 AND kind <> 'slices'
   OR n_cells > 0 AND kind <> 'cells'
"""


def declared_kind_at_write(spark: SparkSession, folder: str) -> DataFrame:
    """Which declaration of its tensor was in force when each stored record was
    written: a row per tensor, table and declaration (none, for records written
    before any), with the number of records and their first and last times."""
    records = reduce(DataFrame.unionByName, [
        read_table(spark, folder, table).select("tensor_id", F.lit(kind).alias("stored_kind"), "written_at")
        for kind, table in KIND_TABLES.items()])
    declared = read_table(spark, folder, "tensor_declarations").select(
        "tensor_id", "declared_at", "declaration_id", kind_name().alias("declared_kind"), "declared_by")
    found = asof_join(records, declared, ["tensor_id"], "written_at", "declared_at", "declaration_id")
    names = ["declaration_id", "declared_kind", "declared_by"]
    return (found.groupBy("tensor_id", "stored_kind", *[F.col(f"match.{name}").alias(name) for name in names])
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("written_at").alias("first_written_at"),
                 F.max("written_at").alias("last_written_at")))


DECLARED_KIND_AT_WRITE_SQL = """
WITH records AS (
  SELECT tensor_id, 'rows' AS stored_kind, written_at FROM tensor_rows
  UNION ALL SELECT tensor_id, 'slices', written_at FROM tensor_slices
  UNION ALL SELECT tensor_id, 'cells', written_at FROM tensor_cells
), declared AS (
  SELECT * FROM tensor_declarations
  QUALIFY row_number() OVER (PARTITION BY tensor_id, declared_at ORDER BY declaration_id DESC) = 1
)
SELECT r.tensor_id, stored_kind, declaration_id, lower(trim(kind)) AS declared_kind, declared_by,
       count(*) AS n_records, min(written_at) AS first_written_at, max(written_at) AS last_written_at
FROM records r ASOF LEFT JOIN declared d ON r.tensor_id = d.tensor_id AND r.written_at >= d.declared_at
GROUP BY ALL
"""


def _latest_slices(slices: DataFrame) -> DataFrame:
    """Each (tensor, sample, channel) at its latest version, resent slices once, and
    whether it is ``tied`` with others."""
    marked = slices.select("*", *nested_fingerprint("data"))
    return latest_distinct(marked, ["tensor_id", "sample", "channel"], ["_fp1", "_fp2"], tied="tied")


def relu_tensor_store(spark: SparkSession, folder: str) -> DataFrame:
    """Rectified elements of every catalog tensor in one table: ``tensor_id``,
    ``index`` (row and position, or sample, channel, height and width) and
    ``value``, from the latest versions, equal elements once.

    Records of unknown tensors, or in a table that their tensor's kind doesn't
    name, are set aside with the reason, and so are elements outside the
    tensor's declared width.
    """
    out = run_dir(spark, "relu_tensor_store")
    catalog = read_table(spark, folder, "tensors").select("tensor_id", kind_name().alias("_kind"), "n_cols")

    def rectified(found: DataFrame, last: str) -> DataFrame:
        misfit = first_problem([(F.col(last) < 0, "negative_index"), (F.col(last) >= F.col("n_cols"), "index_out_of_range")])
        value = F.when(misfit.isNull(), relu_scalar(F.col("value"))).otherwise(F.col("value"))
        return found.withColumns({"value": value, "problem": misfit})

    def once(found: DataFrame, index: list[str]) -> DataFrame:
        """Only arrays tied at the latest time can hold equal elements."""
        return (found.where(~F.col("tied"))
                .unionByName(found.where("tied").dropDuplicates(["tensor_id", *index, "value"])))

    def row_elements(found: DataFrame, index: list[str]) -> DataFrame:
        cells = rows_to_cells(latest_rows(found, tied="tied"), "values", ["tensor_id", "n_cols", "row_id", "tied"])
        return once(rectified(cells, "pos"), index)

    def slice_elements(found: DataFrame, index: list[str]) -> DataFrame:
        cells = slices_to_cells(_latest_slices(found), "data", ["tensor_id", "n_cols", "sample", "channel", "tied"])
        return once(rectified(cells, "j"), index)

    forms = {
        "rows": (["row_id", "pos"], row_elements),
        "slices": (["sample", "channel", "i", "j"], slice_elements),
        # Rectified first, so that cells that rectify alike count as repeats.
        "cells": (["row_id", "pos"], lambda found, index: latest_cells(rectified(found, "pos"))),
    }
    elements = []
    for kind, (index, to_elements) in forms.items():
        placed = lookup_join(read_table(spark, folder, KIND_TABLES[kind]), catalog, ["tensor_id"], "left")
        problem = first_problem([(F.col("_kind").isNull(), "unknown_tensor"), (F.col("_kind") != kind, "other_table")])
        write_table(placed.withColumn("problem", problem).where(F.col("problem").isNotNull()).drop("_kind"),
                    f"{out}/set_aside/{kind}")
        found = to_elements(placed.where(F.col("_kind") == kind), index)
        elements.append(found.select("tensor_id", F.array(*[F.col(c).cast("bigint") for c in index]).alias("index"),
                                     "value", "problem"))
    table = reduce(DataFrame.unionByName, elements)
    write_split(table, "problem", f"{out}/elements")
    return read_outcome(spark, f"{out}/elements", PASSING, table.schema).drop("problem")


RELU_TENSOR_STORE_SQL = f"""
WITH latest_slices AS (
  SELECT tensor_id, sample, channel, generate_subscripts(data, 1) - 1 AS i, unnest(data) AS inner_row
  FROM (SELECT *, max(written_at) OVER (PARTITION BY tensor_id, sample, channel) AS latest FROM tensor_slices)
  WHERE written_at = latest
), elements AS (
  SELECT tensor_id, 'rows' AS kind, [row_id, generate_subscripts("values", 1) - 1] AS index, unnest("values") AS x
  FROM ({LATEST_ROWS_SQL})
  UNION ALL
  SELECT tensor_id, 'slices', [sample, channel, i, generate_subscripts(inner_row, 1) - 1], unnest(inner_row)
  FROM latest_slices
  UNION ALL
  SELECT tensor_id, 'cells', [row_id, pos], value FROM ({LATEST_CELLS_SQL})
)
SELECT DISTINCT tensor_id, index, CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END AS value
FROM elements JOIN (SELECT tensor_id, lower(trim(kind)) AS kind, n_cols FROM tensors) USING (tensor_id, kind)
WHERE index[-1] >= 0 AND (n_cols IS NULL OR index[-1] < n_cols)
"""
