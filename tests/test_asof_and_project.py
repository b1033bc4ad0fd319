"""As-of joins and projections against plain Python."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rectiflow import random_normal
from rectiflow.operators.asof import asof_join
from rectiflow.operators.project import multiply
from rectiflow.plans import shared
from rectiflow.sources.tables import read_table


@pytest.mark.parametrize("partitions", [1, 13])
def test_asof_join_matches_search(spark, partitions):
    draw = random.Random(1)
    # Key 0 holds most rows, many of one moment.
    left = [(draw.choice([0, 0, 0, 1, 2, None]), draw.choice([50, None, *range(100)]), i) for i in range(2_000)]
    right = [(draw.choice([0, 1, 3, None]), draw.choice([None, *range(0, 100, 7)]), i) for i in range(60)]
    rows = spark.createDataFrame(left, "k INT, at INT, _right INT").repartition(3)
    others = spark.createDataFrame(right, "k INT, at INT, id INT")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = asof_join(rows, others, ["k"], "at", "at", "id").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")

    def latest(k, at):
        usable = [(t, i) for key, t, i in right if key == k is not None and None not in (t, at) and t <= at]
        return max(usable)[1] if usable else None

    assert len(found) == len(left)
    assert {(r._right, r.match.id if r.match else None) for r in found} == {(i, latest(k, at)) for k, at, i in left}


def test_asof_join_without_matches(spark):
    rows, none = spark.range(3).withColumn("at", F.lit(1)), spark.createDataFrame([], "id LONG, at INT")
    assert [r.match for r in asof_join(rows, none, ["id"], "at", "at", "at").collect()] == [None] * 3
    assert asof_join(none, rows, ["id"], "at", "at", "at").count() == 0


def test_products_of_odd_vectors(spark):
    inf, nan = math.inf, math.nan
    vectors = [None, [], [None, 1.0], [1.0], [1.0, 2.0, 3.0], [inf, 1.0, -1.0], [nan], [inf, -inf]]
    df = spark.createDataFrame(list(enumerate(vectors)), "id INT, v ARRAY<FLOAT>").coalesce(1)
    found = {r.id: r.out for r in multiply(df, "v", np.array([[1.0, -2.0], [0.5, 0.0], [0.25, 4.0]]), "out").collect()}
    assert found[0] is None and found[1] == [0, 0] and found[2] == [None, None]
    assert found[3] == [1, -2] and found[4] == [2.75, 10.0]
    assert found[5][0] == inf and found[5][1] == -inf and all(map(math.isnan, [*found[6], *found[7]][:3]))


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_rectified_projection(spark, request, which):
    folder = request.getfixturevalue(which)
    weights = np.array([r[0] for r in random_normal(spark, 64, 32, 42).orderBy("row_id").select("values").collect()], float)
    expected = {}
    for vec_id, vector in read_table(spark, folder, "embeddings").select("vec_id", "embedding").collect():
        if vector is not None:
            known = None not in vector
            expected[vec_id] = (np.array(vector, float) @ weights[:len(vector)] if known else [None] * 32,
                                np.abs(np.array(vector, float)) @ np.abs(weights[:len(vector)]) if known else None)
    found = shared.rectified_projection(spark, folder).collect()
    assert {(r.vec_id, r.unit) for r in found} == {(i, unit) for i in expected for unit in range(32)}
    for r in found:
        exact, size = expected[r.vec_id]
        exact = exact[r.unit]
        if exact is None or math.isnan(exact):
            assert r.activation is None if exact is None else math.isnan(r.activation)
        else:
            assert abs(r.activation - max(exact, 0)) <= 1e-6 * size[r.unit] and math.copysign(1, r.activation) == 1
