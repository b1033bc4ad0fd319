"""Column expressions: the ReLU activation and keyed normal draws."""

from rectiflow.functions.activation import relu_expr, relu_scalar, is_zero_after_relu, zero_of
from rectiflow.functions.draws import normal_draw, normal_row, chosen_seed

__all__ = ["relu_expr", "relu_scalar", "is_zero_after_relu", "zero_of",
           "normal_draw", "normal_row", "chosen_seed"]
