"""Streaming jobs: tables processed file by file as producers add them.

Every job reads a table as a file stream (``name*.parquet`` files in the
input folder, declared schema), keeps its progress in a checkpoint under the
job's stable folder (``rectiflow.session.stream_dir``), and runs with an
``availableNow`` trigger: it processes every file not yet processed and then
stops.  Running the job again later resumes from the checkpoint, so each
input file is handled exactly once however often the job is stopped.

* Row-by-row jobs (rectify, reshape, draw) append to Parquet file sinks;
  the sink's own commit log makes each row appear exactly once, and batch
  readers of the folder see only committed files.
* Jobs that follow the latest version of each matrix row append what they need
  of every version, with a fingerprint that tells versions apart, and merge them
  by key when the result is read.  Late rows, rewrites and repeats need no state.

Each function returns the job's current result read back as a batch table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from rectiflow.operators.generate import draw_rows, fixed_salt, partitions_for
from rectiflow.operators.latest import latest_distinct, vector_fingerprint
from rectiflow.operators.reshape import rows_to_cells
from rectiflow.functions.activation import relu_scalar
from rectiflow.operators.relu import relu
from rectiflow.operators.stats import unit_flags
from rectiflow.plans.draws import rejected_requests, seeded_requests
from rectiflow.plans.tensor_rows import (LATEST_ROWS_SQL, ROW_KEY, rectify_rows, sparsity_by_tensor, sparsity_parts,
                                         units_never_active)
from rectiflow.schemas import TENSOR_CELLS, TENSOR_ROWS, TENSOR_SLICES
from rectiflow.session import stream_dir
from rectiflow.sources.outputs import read_if_written
from rectiflow.sources.tables import stream_table


def _finish(query: StreamingQuery) -> None:
    """Wait until the stream has processed all available input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def append_to_folder(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet folder until the input is caught up."""
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _finish(query)


def _read_folder(spark: SparkSession, path: str, schema) -> DataFrame:
    """The sink folder as a table; empty if no input file has arrived yet."""
    written = read_if_written(spark, schema, path)
    return spark.createDataFrame([], schema) if written is None else written


# -- rectify as files arrive -------------------------------------------------

def relu_tensor_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rectify row-form tensors as files of tensor_rows arrive, appending the
    rectified rows (repeats and late rows included) to the job's folder."""
    base = stream_dir(spark, "relu_tensor_stream", folder)
    rows = stream_table(spark, folder, "tensor_rows")
    append_to_folder(rectify_rows(rows), f"{base}/rows", f"{base}/_checkpoint")
    return _read_folder(spark, f"{base}/rows", TENSOR_ROWS)


def relu_tensor_cells_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rectify sparse cells as files of tensor_cells arrive."""
    base = stream_dir(spark, "relu_tensor_cells_stream", folder)
    cells = stream_table(spark, folder, "tensor_cells")
    append_to_folder(relu(cells, "value"), f"{base}/cells", f"{base}/_checkpoint")
    return _read_folder(spark, f"{base}/cells", TENSOR_CELLS)


def relu_tensor_slices_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rectify tensor slices as files of tensor_slices arrive."""
    base = stream_dir(spark, "relu_tensor_slices_stream", folder)
    slices = stream_table(spark, folder, "tensor_slices")
    append_to_folder(relu(slices, "data"), f"{base}/slices", f"{base}/_checkpoint")
    return _read_folder(spark, f"{base}/slices", TENSOR_SLICES)


def relu_embeddings_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rectified embedding cells (``vec_id, pos, value``) from a stream of
    embeddings files; the same cells as the batch job."""
    base = stream_dir(spark, "relu_embeddings_stream", folder)
    vectors = stream_table(spark, folder, "embeddings")
    cells = rows_to_cells(vectors, "embedding", ["vec_id"])
    append_to_folder(cells.withColumn("value", relu_scalar(F.col("value"))),
                     f"{base}/cells", f"{base}/_checkpoint")
    return _read_folder(spark, f"{base}/cells", "vec_id BIGINT, pos INT, value FLOAT")


# -- generation requests -----------------------------------------------------

def _serve_requests(spark: SparkSession, folder: str, job: str, rectify: bool) -> DataFrame:
    base = stream_dir(spark, job, folder)
    salt = fixed_salt(base)
    requests = stream_table(spark, folder, "draw_requests")
    append_to_folder(rejected_requests(requests), f"{base}/rejected", f"{base}/_checkpoint/rejected")
    append_to_folder(seeded_requests(requests, salt), f"{base}/seeds", f"{base}/_checkpoint/seeds")
    # A stream cannot size each micro-batch ahead, so blocks are spread over
    # the cluster's cores.
    n_partitions = partitions_for(spark, 0)
    matrices = draw_rows(seeded_requests(requests, salt), n_partitions, rectify=rectify)
    append_to_folder(matrices, f"{base}/matrices", f"{base}/_checkpoint/matrices")
    return _read_folder(spark, f"{base}/matrices",
                        "request_id BIGINT, row_id BIGINT, values ARRAY<FLOAT>")


def random_normal_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Serve generation requests as they arrive: rejected requests, the seed
    used per request and each standard-normal matrix go to their own folders."""
    return _serve_requests(spark, folder, "random_normal_stream", rectify=False)


def rectified_normal_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Serve generation requests with the end-to-end job: draw, rectify,
    append."""
    return _serve_requests(spark, folder, "rectified_normal_stream", rectify=True)


# -- latest versions -----------------------------------------------------------

FINGERPRINT = ["_fp1", "_fp2"]


def row_versions(rows: DataFrame, parts: dict[str, Column]) -> DataFrame:
    """Every version of every matrix row: its key, time, fingerprint and ``parts``."""
    return rows.select(*ROW_KEY, "written_at", *vector_fingerprint("values", "produced_at"),
                       *[part.alias(name) for name, part in parts.items()])


def _latest_so_far(spark: SparkSession, folder: str, job: str, versions: DataFrame) -> DataFrame:
    """Append a stream of versions to the job's folder, then give the latest of each
    matrix row, equal ones once."""
    base = stream_dir(spark, job, folder)
    append_to_folder(versions, f"{base}/versions", f"{base}/_checkpoint")
    return latest_distinct(_read_folder(spark, f"{base}/versions", versions.schema), ROW_KEY, FINGERPRINT)


def relu_tensor_rows_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a rectified table of row-form tensors current while tensor_rows arrives,
    the latest written version winning per (tensor_id, row_id)."""
    rows = rectify_rows(stream_table(spark, folder, "tensor_rows"))
    versions = row_versions(rows, {"values": F.col("values"), "produced_at": F.col("produced_at")})
    return _latest_so_far(spark, folder, "relu_tensor_rows_upsert", versions).select(*TENSOR_ROWS.fieldNames())


def activation_sparsity_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-tensor activation sparsity kept current while tensor_rows arrives.  Of each
    version, only a few counts are kept."""
    rows = stream_table(spark, folder, "tensor_rows")
    versions = row_versions(rows, sparsity_parts(F.col("values")))
    return sparsity_by_tensor(_latest_so_far(spark, folder, "activation_sparsity_stream", versions))


def dead_units_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of row-form tensors whose rectified output is 0 in every counted row,
    kept current while tensor_rows arrives.  Versions are kept as a byte per element."""
    rows = stream_table(spark, folder, "tensor_rows")
    versions = row_versions(rows, {"flags": unit_flags(F.col("values"))})
    return units_never_active(_latest_so_far(spark, folder, "dead_units_stream", versions))


# -- alerts --------------------------------------------------------------------

ALERT_SCHEMA = "tensor_id BIGINT, collapsed_at TIMESTAMP, n_cells BIGINT, zero_cells BIGINT"
HOUR = 3_600


def first_collapses(versions: DataFrame) -> DataFrame:
    """Per tensor, the first hour in which rectification turns at least nine tenths of
    its values into 0."""
    hours = (latest_distinct(versions, ROW_KEY, FINGERPRINT).groupBy("tensor_id", "hour")
             .agg(F.sum("n_cells").alias("n_cells"), F.sum("zero_cells").alias("zero_cells"))
             .where((F.col("n_cells") > 0) & (10 * F.col("zero_cells") >= 9 * F.col("n_cells"))))
    return (hours.groupBy("tensor_id").agg(F.min(F.struct("hour", "n_cells", "zero_cells")).alias("first"))
            .select("tensor_id", F.timestamp_seconds(F.col("first.hour") * HOUR).alias("collapsed_at"),
                    "first.n_cells", "first.zero_cells"))


def activation_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Warn of collapsing layers while tensor_rows arrives: each tensor with the first
    hour in which at least nine tenths of its values rectify to 0.

    A micro-batch adds its rows' counts, looks at the tensors it brought rows of and
    writes the alerts that are not yet raised.  Late rows or rewrites that change an
    alert raise it anew.  A batch repeated after a stop adds counts that are there
    already, which count once, and finds its alerts raised.
    """
    base = stream_dir(spark, "activation_alerts", folder)
    counts = sparsity_parts(F.col("values"))
    versions = row_versions(stream_table(spark, folder, "tensor_rows"), {
        "hour": F.floor(F.unix_seconds("produced_at") / HOUR), "n_cells": counts["n_cells"], "zero_cells": counts["zero_cells"]})
    schema = versions.schema

    def stored(session: SparkSession) -> DataFrame:
        return _read_folder(session, f"{base}/versions", schema)

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.write.mode("append").parquet(f"{base}/versions")
        touched = stored(session).join(batch.select("tensor_id").distinct(), "tensor_id", "left_semi")
        raised = _read_folder(session, f"{base}/alerts", ALERT_SCHEMA)
        first_collapses(touched).join(raised, raised.columns, "left_anti").write.mode("append").parquet(f"{base}/alerts")

    _finish(versions.writeStream.foreachBatch(raise_alerts).option("checkpointLocation", f"{base}/_checkpoint")
            .trigger(availableNow=True).start())
    return first_collapses(stored(spark))


ACTIVATION_ALERTS_SQL = f"""
WITH hours AS (
  SELECT tensor_id, date_trunc('hour', produced_at) AS collapsed_at,
         sum(len(list_filter("values", lambda x: x IS NOT NULL))) AS n_cells,
         sum(len(list_filter("values", lambda x: x <= 0))) AS zero_cells
  FROM ({LATEST_ROWS_SQL}) GROUP BY ALL
)
SELECT * FROM hours WHERE n_cells > 0 AND 10 * zero_cells >= 9 * n_cells
QUALIFY collapsed_at = min(collapsed_at) OVER (PARTITION BY tensor_id)
"""
