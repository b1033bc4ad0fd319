"""Rule-based audits that route every input row to a passing or failing output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

PASSING = "passing"
FAILING = "failing"
OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def first_problem(checks: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first check whose condition is true, else NULL."""
    expr = None
    for condition, label in checks:
        expr = F.when(condition, F.lit(label)) if expr is None else expr.when(condition, F.lit(label))
    return expr


def write_split(df: DataFrame, problem: str, path: str) -> None:
    """Write ``df`` once, into ``path/outcome=passing`` and ``path/outcome=failing``.

    One pass over the input feeds both outputs.  Tasks keep a file open for each
    outcome; by default Spark would sort all their rows by outcome first.
    """
    outcome = F.when(F.col(problem).isNull(), F.lit(PASSING)).otherwise(F.lit(FAILING))
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_KEY)
    conf.set(OPEN_FILES_KEY, str(max(int(before), 4)))
    try:
        df.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    finally:
        conf.set(OPEN_FILES_KEY, before)


def read_outcome(spark: SparkSession, path: str, outcome: str, schema) -> DataFrame:
    """One side of a split written by ``write_split`` (empty if no row went there)."""
    full = T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])
    return (spark.read.schema(full).option("basePath", path).parquet(path)
            .where(F.col("outcome") == outcome).drop("outcome"))
