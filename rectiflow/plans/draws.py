"""Serving requests for random standard-normal matrices (``draw_requests``).

A request asks for an ``n_rows`` x ``n_cols`` matrix drawn from ``seed``.  It
is valid when both sizes are non-NULL and at least 0; others are set aside
with a reason.  A NULL seed is replaced by one derived from the requests'
folder and the request id, so every job and every rerun chooses the same.  The matrix job writes three tables side by
side: rejected requests, the seed used per request (so any matrix can be
drawn again), and the matrices - drawn from the written seed table, so the
recorded seeds are exactly the ones used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from rectiflow.functions.draws import chosen_seed
from rectiflow.operators.audit import first_problem
from rectiflow.operators.generate import (draw_cells, draw_rows, fixed_salt, partitions_for,
                                          total_cells)
from rectiflow.operators.stats import exact_moments, scaled_sums
from rectiflow.session import run_dir, ship_package
from rectiflow.sources.outputs import read_written, write_table
from rectiflow.sources.tables import read_table

REQUEST_COLUMNS = ["request_id", "n_rows", "n_cols", "seed"]


def request_problem() -> F.Column:
    """Why a request cannot be served, or NULL when it can."""
    return first_problem([
        (F.col("n_rows").isNull(), "null_rows"),
        (F.col("n_cols").isNull(), "null_cols"),
        (F.col("n_rows") < 0, "negative_rows"),
        (F.col("n_cols") < 0, "negative_cols"),
    ])


def rejected_requests(requests: DataFrame) -> DataFrame:
    return (requests.select(*REQUEST_COLUMNS, request_problem().alias("problem"))
            .where(F.col("problem").isNotNull()))


def valid_requests(requests: DataFrame) -> DataFrame:
    return requests.where(request_problem().isNull())


def seeded_requests(requests: DataFrame, salt: int) -> DataFrame:
    """Valid requests with the seed their matrix is drawn from."""
    valid = valid_requests(requests)
    return valid.select(
        "request_id",
        chosen_seed(F.col("seed"), salt, F.col("request_id")).alias("seed"),
        F.col("seed").isNotNull().alias("seed_given"),
        (F.col("n_rows") * F.col("n_cols")).alias("n_cells"),
        "n_rows", "n_cols")


DRAW_REQUEST_VALIDATION_SQL = """
SELECT request_id, n_rows, n_cols, seed,
       CASE WHEN n_rows IS NULL THEN 'null_rows' WHEN n_cols IS NULL THEN 'null_cols'
            WHEN n_rows < 0 THEN 'negative_rows' ELSE 'negative_cols' END AS problem
FROM draw_requests
WHERE n_rows IS NULL OR n_cols IS NULL OR n_rows < 0 OR n_cols < 0
"""


def draw_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be served, with the first reason, written to a
    table of rejected requests."""
    requests = read_table(spark, folder, "draw_requests")
    return read_written(spark, rejected_requests(requests),
                        run_dir(spark, "draw_request_validation"))


@dataclass(frozen=True)
class DrawOutputs:
    """Folders written by one run of the matrix job."""
    rejected: str
    seeds: str
    matrices: str


def draw_matrices(spark: SparkSession, requests: DataFrame, out: str, rectify: bool, salt: int) -> DrawOutputs:
    """Set aside invalid requests, record seeds, write the matrices.

    Matrices come from the written seed table: a retried or recomputed task
    reads the same seeds, and the table holds exactly what was used.
    """
    outputs = DrawOutputs(f"{out}/rejected", f"{out}/seeds", f"{out}/matrices")
    write_table(rejected_requests(requests), outputs.rejected)
    seeds = read_written(spark, seeded_requests(requests, salt), outputs.seeds)
    n_partitions = partitions_for(spark, total_cells(seeds))
    write_table(draw_rows(seeds, n_partitions, rectify=rectify), outputs.matrices)
    return outputs


def _matrix_job(spark: SparkSession, folder: str, job: str, rectify: bool) -> DrawOutputs:
    requests = read_table(spark, folder, "draw_requests")
    return draw_matrices(spark, requests, run_dir(spark, job), rectify, fixed_salt(folder))


def _read_matrices(spark: SparkSession, outputs: DrawOutputs) -> DataFrame:
    return spark.read.schema("request_id BIGINT, row_id BIGINT, values ARRAY<FLOAT>") \
        .parquet(outputs.matrices)


def random_normal_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request, its reproducible standard-normal matrix in row
    form (``request_id, row_id, values``), written with the seed and
    rejected-request tables."""
    return _read_matrices(spark, _matrix_job(spark, folder, "random_normal_matrix", False))


def rectified_normal_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The end-to-end job: each request's standard-normal matrix with ReLU
    applied, negative draws becoming +0.0."""
    return _read_matrices(spark, _matrix_job(spark, folder, "rectified_normal_matrix", True))


def draw_request_seeds(spark: SparkSession, folder: str) -> DataFrame:
    """The seed each valid request's matrix was drawn from (chosen once for a
    NULL seed), as written alongside the matrices by the matrix job."""
    outputs = _matrix_job(spark, folder, "draw_request_seeds", False)
    return (spark.read.parquet(outputs.seeds)
            .select("request_id", "seed", "seed_given", "n_cells"))


def _cells(spark: SparkSession, folder: str, rectify: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    requests = read_table(spark, folder, "draw_requests")
    seeds = seeded_requests(requests, fixed_salt(folder))
    n_partitions = partitions_for(spark, total_cells(seeds))
    return draw_cells(seeds, n_partitions, rectify=rectify, keep=keep)


def random_normal_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request, its standard-normal matrix in cell form
    (``request_id, row_id, pos, value``); the same values as the row form."""
    return _cells(spark, folder, False)


def rectified_normal_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request, its rectified standard-normal matrix in cell form."""
    return _cells(spark, folder, True)


DRAW_MOMENTS_SCHEMA = ("request_id BIGINT, n_cells BIGINT, mean DOUBLE, variance DOUBLE, "
                       "relu_mean DOUBLE, relu_variance DOUBLE, zero_share DOUBLE")


def _merge_request_moments(groups):
    import pandas as pd
    _, mean, variance, relu_mean, relu_variance, zero_share = exact_moments(groups)
    return pd.DataFrame([{"request_id": int(groups["request_id"].iloc[0]),
                          "n_cells": int(groups["n_cells"].iloc[0]), "mean": mean,
                          "variance": variance, "relu_mean": relu_mean,
                          "relu_variance": relu_variance, "zero_share": zero_share}])


def draw_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid request with at least one cell: mean and population variance
    of its draws before and after ReLU, and the share at or below zero.

    Sums are exact (``rectiflow.operators.stats.scaled_sums``), so two
    requests with the same seed and shape give identical rows however their
    cells were spread over tasks.  Cells are folded into per-scale sums where
    they are drawn; only those (about 130 per request) meet in the final
    merge, so the largest request never lands in one task.
    """
    ship_package(spark)
    cells = _cells(spark, folder, False, keep=("n_cells",))
    sums = scaled_sums(cells, ["request_id", "n_cells"], "value")
    return sums.groupBy("request_id").applyInPandas(_merge_request_moments, DRAW_MOMENTS_SCHEMA)
