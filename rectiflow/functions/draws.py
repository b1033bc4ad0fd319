"""Keyed standard-normal draws.

Every value is a pure function of ``(seed, row_id, pos)``: the 128-bit MD5 of
the text ``"seed:row_id:pos"`` gives two 32-bit integers ``a`` and ``b``
(hex digits 1-8 and 9-16), turned into uniforms ``u = (k + 0.5) / 2^32`` and
then into one normal deviate by the Box-Muller transform
``sqrt(-2 ln u1) * cos(2 pi u2)`` (Box and Muller, 1958), cast to FLOAT.
This is counter-based generation in the sense of Salmon et al. (2011): no
generator state, so the values do not depend on partitioning, task order or
retries, and any cell can be recomputed alone.  The ``+ 0.5`` keeps the
logarithm away from zero, which bounds |value| by about 6.76.

Spark's own ``randn(seed)`` is not used because its values change with the
partition count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, functions as F

TWO_POW_32 = 4294967296.0


def _uniform(hex_digits: Column) -> Column:
    return (F.conv(hex_digits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(TWO_POW_32)


def normal_draw(seed: Column, row_id: Column, pos: Column) -> Column:
    """One FLOAT standard-normal value for cell (row_id, pos) of the matrix
    drawn from ``seed``."""
    h = F.md5(F.concat_ws(":", seed.cast("string"), row_id.cast("string"), pos.cast("string")))
    u1 = _uniform(F.substring(h, 1, 8))
    u2 = _uniform(F.substring(h, 9, 8))
    return (F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)).cast("float")


def normal_row(seed: Column, row_id: Column, n_cols: Column) -> Column:
    """The ARRAY<FLOAT> of ``n_cols`` draws of one matrix row; empty when
    ``n_cols`` is 0 (``sequence(0, -1)`` would count down instead)."""
    positions = F.when(n_cols > 0, F.sequence(F.lit(0), n_cols.cast("int") - F.lit(1)))
    draws = F.transform(positions, lambda p: normal_draw(seed, row_id, p))
    return F.coalesce(draws, F.array().cast("array<float>"))


def chosen_seed(seed: Column, salt: int, request_id: Column) -> Column:
    """The given seed, or, where it is NULL, one derived from a run salt and
    the request id: fixed for the request once the salt is fixed."""
    return F.coalesce(seed, F.xxhash64(F.lit(salt).cast("bigint"), request_id))
