"""The rectified linear unit as a Spark column expression.

``relu(x)`` is ``x`` when ``x > 0`` and a positive zero otherwise.  Written
as ``when(x <= 0, zero).otherwise(x)`` with a zero of the column's own type,
it has these properties, all of them built-in Spark semantics:

* negative numbers, ``-0.0``, ``0.0`` and ``-Infinity`` become ``+0.0``;
* NaN passes through, because Spark orders NaN above every number, so
  ``NaN <= 0`` is false; ``+Infinity`` and positive values are kept exactly;
* NULL stays NULL (the condition is NULL, so ``otherwise`` returns ``x``);
* the type does not widen: a FLOAT column stays FLOAT.

``greatest(x, 0)`` would turn NULL into 0 and keep ``-0.0``; ``lit(0.0)``
would widen FLOAT to DOUBLE.  Arrays (at any nesting depth) are rectified
element by element with one ``transform`` per level, keeping NULL arrays,
NULL elements, empty and ragged arrays as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T


def zero_of(dtype: T.DataType) -> Column:
    """A positive zero of the given numeric type."""
    return F.lit(0).cast(dtype)


def relu_scalar(x: Column, dtype: T.DataType = T.FloatType()) -> Column:
    zero = zero_of(dtype)
    return F.when(x <= zero, zero).otherwise(x)


def relu_expr(x: Column, dtype: T.DataType) -> Column:
    """ReLU of a numeric column, or of every element of a (nested) array."""
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType
        return F.transform(x, lambda e: relu_expr(e, element))
    if isinstance(dtype, T.NumericType):
        return relu_scalar(x, dtype)
    raise TypeError(f"ReLU needs a numeric or array-of-numeric column, not {dtype.simpleString()}")


def is_zero_after_relu(x: Column) -> Column:
    """True where ReLU gives 0: negative, -0.0, 0.0 or -Infinity."""
    return x <= F.lit(0).cast(T.FloatType())
