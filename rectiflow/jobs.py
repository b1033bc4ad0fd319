"""Every job by name, for running from the command line."""

from __future__ import annotations

from rectiflow.plans import draws, shared, tensor_cells, tensor_rows, tensor_slices, tensor_store, training
from rectiflow.streaming import jobs as streams

JOBS = {
    name: getattr(module, name)
    for module, names in [
        (tensor_rows, ["relu_tensor_rows", "relu_row_cells", "relu_tensor_rows_latest",
                       "activation_sparsity", "activation_moments", "activation_quantiles",
                       "dead_units", "unit_last_activation",
                       "activation_histogram", "tensor_shape_audit", "relu_tensor_by_name"]),
        (tensor_cells, ["relu_tensor_cells", "cell_sparsity", "relu_tensor_cells_latest",
                        "tensor_cell_audit", "relu_cells_to_rows"]),
        (tensor_slices, ["relu_tensor_slices", "relu_slice_cells", "slice_sparsity",
                         "dead_channels", "tensor_slice_audit"]),
        (tensor_store, ["tensor_kind_audit", "relu_tensor_store", "declared_kind_at_write"]),
        (training, ["activation_drift", "relu_normalised_rows", "pooled_sample_features", "unit_coactivation",
                    "relu_network_labels"]),
        (draws, ["draw_request_validation", "random_normal_matrix", "rectified_normal_matrix",
                 "draw_request_seeds", "random_normal_cells", "rectified_normal_cells",
                 "draw_moments"]),
        (shared, ["relu_embeddings", "relu_account_balance", "random_normal_like_embeddings",
                  "rectified_normal_like_embeddings", "rectified_projection"]),
        (streams, ["relu_tensor_stream", "relu_tensor_cells_stream", "relu_tensor_slices_stream",
                   "relu_embeddings_stream", "random_normal_stream", "rectified_normal_stream",
                   "relu_tensor_rows_upsert", "activation_sparsity_stream", "dead_units_stream",
                   "activation_alerts"]),
    ]
    for name in names
}
