"""ReLU over a named column of a DataFrame, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from rectiflow.functions.activation import relu_expr


def relu(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Rectify ``column`` (numeric, or array of numeric at any depth).

    The result replaces ``column`` in place unless ``output`` names a new
    column.  The element type, row count, array lengths and all other columns
    are kept.  The input must be a named column: a random expression such as
    ``randn()`` used directly would be evaluated twice (once in the condition,
    once in the result) and give negative outputs.

    This is a single narrow projection, so it needs no shuffle and works the
    same on a streaming DataFrame.
    """
    dtype = df.schema[column].dataType
    return df.withColumn(output or column, relu_expr(F.col(column), dtype))
