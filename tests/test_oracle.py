"""Every job whose result SQL can state, compared with DuckDB on the tables."""

import pytest

from compare import assert_same
from rectiflow.plans import draws, shared, tensor_cells, tensor_rows, tensor_slices, tensor_store

EXACT = [
    (tensor_rows.relu_tensor_rows, tensor_rows.RELU_TENSOR_ROWS_SQL),
    (tensor_rows.relu_row_cells, tensor_rows.RELU_ROW_CELLS_SQL),
    (tensor_rows.relu_tensor_rows_latest, tensor_rows.RELU_TENSOR_ROWS_LATEST_SQL),
    (tensor_rows.activation_sparsity, tensor_rows.ACTIVATION_SPARSITY_SQL),
    (tensor_rows.dead_units, tensor_rows.DEAD_UNITS_SQL),
    (tensor_rows.unit_last_activation, tensor_rows.UNIT_LAST_ACTIVATION_SQL),
    (tensor_rows.activation_histogram, tensor_rows.ACTIVATION_HISTOGRAM_SQL),
    (tensor_store.tensor_kind_audit, tensor_store.TENSOR_KIND_AUDIT_SQL),
    (tensor_store.declared_kind_at_write, tensor_store.DECLARED_KIND_AT_WRITE_SQL),
    (tensor_store.relu_tensor_store, tensor_store.RELU_TENSOR_STORE_SQL),
    (tensor_rows.tensor_shape_audit, tensor_rows.TENSOR_SHAPE_AUDIT_SQL),
    (tensor_cells.relu_tensor_cells, tensor_cells.RELU_TENSOR_CELLS_SQL),
    (tensor_cells.cell_sparsity, tensor_cells.CELL_SPARSITY_SQL),
    (tensor_cells.relu_tensor_cells_latest, tensor_cells.RELU_TENSOR_CELLS_LATEST_SQL),
    (tensor_cells.tensor_cell_audit, tensor_cells.TENSOR_CELL_AUDIT_SQL),
    (tensor_slices.relu_tensor_slices, tensor_slices.RELU_TENSOR_SLICES_SQL),
    (tensor_slices.relu_slice_cells, tensor_slices.RELU_SLICE_CELLS_SQL),
    (tensor_slices.slice_sparsity, tensor_slices.SLICE_SPARSITY_SQL),
    (tensor_slices.dead_channels, tensor_slices.DEAD_CHANNELS_SQL),
    (tensor_slices.tensor_slice_audit, tensor_slices.TENSOR_SLICE_AUDIT_SQL),
    (shared.relu_embeddings, shared.RELU_EMBEDDINGS_SQL),
    (shared.relu_account_balance, shared.RELU_ACCOUNT_BALANCE_SQL),
    (shared.random_normal_like_embeddings, shared.RANDOM_NORMAL_LIKE_EMBEDDINGS_SQL),
    (shared.rectified_normal_like_embeddings, shared.RECTIFIED_NORMAL_LIKE_EMBEDDINGS_SQL),
    (draws.draw_request_validation, draws.DRAW_REQUEST_VALIDATION_SQL),
]


@pytest.mark.parametrize("job, sql", EXACT, ids=[job.__name__ for job, _ in EXACT])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)


def test_counts_without_ansi_mode(spark, odd):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for job, sql in ((tensor_rows.activation_sparsity, tensor_rows.ACTIVATION_SPARSITY_SQL),
                         (tensor_slices.slice_sparsity, tensor_slices.SLICE_SPARSITY_SQL),
                         (tensor_slices.dead_channels, tensor_slices.DEAD_CHANNELS_SQL),
                         (tensor_slices.tensor_slice_audit, tensor_slices.TENSOR_SLICE_AUDIT_SQL),
                         (tensor_rows.tensor_shape_audit, tensor_rows.TENSOR_SHAPE_AUDIT_SQL)):
            assert_same(job(spark, odd), odd, sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
