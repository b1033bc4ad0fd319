"""Jobs over tables shared with other projects: ``embeddings`` and ``customer``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rectiflow.functions.activation import relu_scalar
from rectiflow.functions.draws import normal_draw
from rectiflow.operators.generate import partitions_for
from rectiflow.operators.project import multiply, random_weights
from rectiflow.operators.relu import relu
from rectiflow.operators.reshape import rows_to_cells
from rectiflow.sources.tables import read_table

STAND_IN_SEED = 42
STAND_IN_COLS = 64
PROJECTION_SEED = 42
PROJECTION_UNITS = 32


def relu_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embedding vectors in cell form (``vec_id, pos, value``), rectified."""
    vectors = read_table(spark, folder, "embeddings")
    cells = rows_to_cells(vectors, "embedding", ["vec_id"])
    return cells.withColumn("value", relu_scalar(F.col("value")))


RELU_EMBEDDINGS_SQL = """
SELECT vec_id, (generate_subscripts(embedding, 1) - 1)::INT AS pos,
       unnest(list_transform(embedding, lambda x: CASE WHEN x <= 0 THEN 0::FLOAT ELSE x END)) AS value
FROM embeddings
"""


def relu_account_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Customer balances with ReLU applied: below zero becomes 0.0 (DOUBLE)."""
    customers = read_table(spark, folder, "customer").select("c_custkey", F.col("c_acctbal").alias("value"))
    return relu(customers, "value")


RELU_ACCOUNT_BALANCE_SQL = """
SELECT c_custkey, CASE WHEN c_acctbal <= 0 THEN 0::DOUBLE ELSE c_acctbal END AS value FROM customer
"""


def normal_like(spark: SparkSession, rows: int, cols: int, seed: int, rectify: bool) -> DataFrame:
    """A ``rows`` x ``cols`` standard-normal matrix in cell form
    (``row_id, pos, value``) straight from ``spark.range``: no shuffle, and
    every draw compiled into the scan's generated code."""
    n_partitions = min(partitions_for(spark, rows * cols), max(rows * cols, 1))
    ids = spark.range(0, rows * cols, numPartitions=n_partitions)
    cells = ids.select(F.floor(F.col("id") / cols).cast("long").alias("row_id"),
                       F.pmod(F.col("id"), F.lit(cols)).cast("int").alias("pos"))
    value = normal_draw(F.lit(seed).cast("long"), F.col("row_id"), F.col("pos"))
    cells = cells.withColumn("value", value)
    return relu(cells, "value") if rectify else cells


def random_normal_like_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """A stand-in for the embeddings: as many rows as the table holds, 64
    standard-normal columns drawn from seed 42, in cell form."""
    rows = read_table(spark, folder, "embeddings").count()
    return normal_like(spark, rows, STAND_IN_COLS, STAND_IN_SEED, rectify=False)


def rectified_normal_like_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings stand-in with ReLU applied, in cell form."""
    rows = read_table(spark, folder, "embeddings").count()
    return normal_like(spark, rows, STAND_IN_COLS, STAND_IN_SEED, rectify=True)


def _keyed_draw_sql(value: str) -> str:
    return f"""
SELECT row_id, pos::INT AS pos, {value} AS value
FROM (
  SELECT row_id, pos,
         (sqrt(-2 * ln((('0x' || substr(h, 1, 8))::BIGINT + 0.5::DOUBLE) / 4294967296))
          * cos(2 * pi() * ((('0x' || substr(h, 9, 8))::BIGINT + 0.5::DOUBLE) / 4294967296)))::FLOAT AS draw
  FROM (SELECT row_id, pos, md5(concat_ws(':', 42, row_id, pos)) AS h
        FROM (SELECT row_number() OVER () - 1 AS row_id FROM embeddings), range(64) p(pos))
)
"""


RANDOM_NORMAL_LIKE_EMBEDDINGS_SQL = _keyed_draw_sql("draw")
RECTIFIED_NORMAL_LIKE_EMBEDDINGS_SQL = _keyed_draw_sql("CASE WHEN draw <= 0 THEN 0::FLOAT ELSE draw END")


def rectified_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings run through an untrained layer: 32 random features of each vector,
    one per row (``vec_id, unit, activation``), rectified."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding").where("embedding IS NOT NULL")
    weights = random_weights(vectors, "embedding", PROJECTION_UNITS, PROJECTION_SEED)
    products = multiply(vectors, "embedding", weights, "activations")
    units = products.select("vec_id", F.posexplode("activations").alias("unit", "activation"))
    return relu(units, "activation")
