"""ReLU on scalars, vectors and nested arrays, in batch and streaming."""

import math

import pytest
from pyspark.sql import functions as F, types as T

from rectiflow import relu
from rectiflow.sources.tables import read_table

NAN, INF = float("nan"), float("inf")


def test_edge_values_keep_float(spark):
    values = [-1.5, -0.0, 0.0, 2.5, NAN, INF, -INF, None]
    df = spark.createDataFrame([(v,) for v in values], "x float")
    out = relu(df, "x")
    assert out.schema["x"].dataType == T.FloatType()
    got = [r.x for r in out.collect()]
    assert got[:4] == [0.0, 0.0, 0.0, 2.5]
    assert all(math.copysign(1.0, g) == 1.0 for g in got[:3])
    assert math.isnan(got[4]) and got[5] == INF and got[6] == 0.0 and got[7] is None


def test_nested_ragged_and_null_arrays(spark):
    schema = "m array<array<float>>"
    df = spark.createDataFrame([([[-1.0, 2.0, None], [], None],), (None,), ([],)], schema)
    got = [r.m for r in relu(df, "m").collect()]
    assert got == [[[0.0, 2.0, None], [], None], None, []]
    assert relu(df, "m").schema["m"].dataType == T.ArrayType(T.ArrayType(T.FloatType()))


def test_output_column_and_other_columns_kept(spark):
    df = spark.createDataFrame([(1, -3.0), (2, 4.0)], "k int, x double")
    out = relu(df, "x", output="y")
    assert out.columns == ["k", "x", "y"]
    assert [tuple(r) for r in out.collect()] == [(1, -3.0, 0.0), (2, 4.0, 4.0)]
    assert out.schema["y"].dataType == T.DoubleType()


def test_rejects_non_numeric(spark):
    df = spark.createDataFrame([("a",)], "s string")
    with pytest.raises(TypeError):
        relu(df, "s")


def test_idempotent_and_plan_has_no_shuffle_or_python(spark, sf0001):
    rows = read_table(spark, sf0001, "tensor_rows")
    once = relu(rows, "values")
    twice = relu(once, "values")
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_filter_pushed_below_relu(spark, sf0001):
    emb = read_table(spark, sf0001, "embeddings")
    plan = relu(emb, "embedding").where(F.col("label") == 1)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(label), EqualTo(label,1)]" in plan


def test_stream_equals_batch(spark, sf0001, tmp_path):
    schema = read_table(spark, sf0001, "embeddings").schema
    stream = (spark.readStream.schema(schema).option("pathGlobFilter", "embeddings.parquet")
              .parquet(sf0001))
    query = (relu(stream, "embedding").writeStream.format("parquet")
             .option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "out"))
    batch = relu(read_table(spark, sf0001, "embeddings"), "embedding")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_properties_on_generated_arrays(spark):
    from hypothesis import HealthCheck, given, settings, strategies as st

    element = st.one_of(st.none(), st.floats(width=32, allow_nan=True, allow_infinity=True))
    arrays = st.lists(st.one_of(st.none(), st.lists(element, max_size=6)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(arrays)
    def check(batch):
        df = spark.createDataFrame([(i, a) for i, a in enumerate(batch)], "i int, a array<float>")
        out = {r.i: r.a for r in relu(df, "a").collect()}
        for i, a in enumerate(batch):
            got = out[i]
            if a is None:
                assert got is None
                continue
            assert len(got) == len(a)
            for x, y in zip(a, got):
                if x is None:
                    assert y is None
                elif math.isnan(x):
                    assert math.isnan(y)
                elif x > 0:
                    assert y == x
                else:
                    assert y == 0.0 and math.copysign(1.0, y) == 1.0

    check()


def test_embedding_cells_and_zero_count(spark, sf0001):
    from rectiflow.plans.shared import relu_embeddings
    cells = relu_embeddings(spark, sf0001)
    counts = cells.agg(F.count(F.lit(1)), F.count(F.when(F.col("value") == 0, 1))).first()
    assert tuple(counts) == (32000, 16229)
