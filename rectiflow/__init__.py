"""rectiflow: float32 tensors stored as Spark tables.

Rectify (ReLU) scalar, vector and nested-array columns in batch or streaming
tables, draw reproducible standard-normal matrices that do not depend on
partitioning, and compute activation statistics and shape audits over
tensors stored in row, slice or sparse cell form.
"""

from rectiflow.operators.relu import relu
from rectiflow.operators.generate import random_normal, rectified_normal

__all__ = ["relu", "random_normal", "rectified_normal"]
