"""Statistics without a SQL statement, checked against brute force in Python."""

import math
from collections import defaultdict
from fractions import Fraction

import pytest

from compare import duck
from rectiflow.plans import tensor_rows


def latest_elements(folder):
    """Elements of the latest, distinct row versions per tensor (DuckDB)."""
    sql = f'SELECT tensor_id, "values" FROM ({tensor_rows.LATEST_ROWS_SQL})'
    out = defaultdict(list)
    for tensor_id, values in duck(folder).execute(sql).fetchall():
        out[tensor_id].extend(values or [])
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_moments_are_exact(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.tensor_id: tuple(r)[1:] for r in tensor_rows.activation_moments(spark, folder).collect()}
    want = {}
    for tensor_id, values in latest_elements(folder).items():
        xs = [Fraction(x) for x in values if x is not None and math.isfinite(x)]
        if not xs:
            want[tensor_id] = (0, None, None, None, None)
            continue
        n = len(xs)
        mean = sum(xs) / n
        rs = [x if x > 0 else Fraction(0) for x in xs]
        relu_mean = sum(rs) / n
        want[tensor_id] = (n, float(mean), float(sum((x - mean) ** 2 for x in xs) / n),
                           float(relu_mean), float(sum((r - relu_mean) ** 2 for r in rs) / n))
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r.tensor_id: r for r in tensor_rows.activation_quantiles(spark, folder).collect()}
    per_tensor = {}
    for tensor_id, values in latest_elements(folder).items():
        xs = sorted((x if x > 0 else 0.0) for x in values if x is not None and not math.isnan(x))
        if xs:
            per_tensor[tensor_id] = xs
    assert set(got) == set(per_tensor)
    for tensor_id, xs in per_tensor.items():
        row = got[tensor_id]
        n = len(xs)
        assert row.n_values == n
        for q, value in ((0.5, row.p50), (0.99, row.p99)):
            assert value in xs
            below = sum(1 for x in xs if x < value)
            at_most = sum(1 for x in xs if x <= value)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n


def test_no_negative_or_signed_zero(spark, odd):
    rows = tensor_rows.relu_tensor_rows(spark, odd).collect()
    for row in rows:
        for x in row["values"] or []:
            if x is not None and not math.isnan(x):
                assert x > 0 or (x == 0 and math.copysign(1.0, x) == 1.0)
