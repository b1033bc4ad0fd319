"""Jobs on training activations against plain numpy."""
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from compare import duck, spark_rows
from rectiflow.operators import coactivation
from rectiflow.operators.latest import latest_of_few, vector_fingerprint
from rectiflow.plans import tensor_rows
from rectiflow.session import work_root
from rectiflow.sources.tables import read_table


def counted_rows(folder):
    return duck(folder).execute(tensor_rows.LATEST_ROWS_SQL).fetchall()


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("limit", ["10m", "-1"])
def test_latest_of_few_equals_latest(spark, odd, limit):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    rows = read_table(spark, odd, "tensor_rows")
    found = latest_of_few(rows, ["tensor_id", "row_id"], lambda: vector_fingerprint("values", "produced_at"))
    try:
        assert spark_rows(found) == spark_rows(tensor_rows.latest_rows(rows))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_coactivation_sums_in_parts():
    """Sums passed on early, for rows of uneven length, add up to plain counts."""
    rng = np.random.default_rng(3)
    rows = [rng.normal(size=n).astype(np.float32).tolist() for n in rng.integers(0, 700, 60)]
    batches = [pa.RecordBatch.from_pydict({"layer": pa.array([7] * 20, pa.int64()),
                                           "values": pa.array(rows[i:i + 20], pa.list_(pa.float32()))}) for i in (0, 20, 40)]
    sums = {}
    for part in coactivation._count(iter(batches)):
        _, own, other, height, counts = (c[0].as_py() for c in part.columns)
        sums[own, other] = coactivation.add_up(sums.get((own, other)), np.frombuffer(counts, np.int64).reshape(height, -1).copy())
    dense = np.array([np.pad(np.array(r) > 0, (0, 768 - len(r))) for r in rows], int)
    expected = dense.T @ dense
    for (own, other), counts in sums.items():
        at = expected[own * 256:, other * 256:]
        assert (counts == at[:counts.shape[0], :counts.shape[1]]).all()
    assert sum(c.sum() for c in sums.values()) == expected.sum()


def test_coactivation_of_layers_dealt_by_rows(spark):
    """Layers taken whole and in parts, some wider than a block, have the same partners."""
    rng = np.random.default_rng(5)
    rows = [(layer, rng.normal(size=rng.integers(1, width)).tolist()) for layer, width in ((1, 20), (2, 300)) for _ in range(2_500)]
    df = spark.createDataFrame(rows, "layer BIGINT, v ARRAY<FLOAT>")
    whole = spark_rows(coactivation.closest_units(df, "layer", "v"))
    assert len(whole) > 1_000
    assert spark_rows(coactivation.closest_units(df, "layer", "v", part_rows=100)) == whole


def test_coactivation_writes_no_sums_larger_than_its_rows(spark):
    # made-up layers: a few rows of many units, whose sums are a hundred times larger
    df = spark.range(8).selectExpr("id % 4 AS layer", "transform(sequence(1, 600), i -> float(i % 3 - 1)) AS v")
    runs = Path(work_root(spark).removeprefix("file:")) / "rectiflow/closest_units"
    before = set(runs.glob("*"))
    assert coactivation.closest_units(df, "layer", "v").count() == 4 * 200 * 5
    written = [file for run in set(runs.glob("*")) - before for file in run.glob("*.parquet")]
    assert sum(file.stat().st_size for file in written) < 8 * 600 * 4
