"""Writing job outputs.

Outputs go to folders that no earlier run used (see ``session.run_dir``), so
a write never replaces data; ``errorifexists`` makes a clash loud instead of
silently overwriting.  Reading a written table back also cuts the lineage:
later steps start from the files, not from recomputing the plan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def read_written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
