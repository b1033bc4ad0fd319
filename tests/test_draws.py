"""Keyed standard-normal draws and the request-serving jobs."""

import math

import pytest
from pyspark.sql import functions as F

from rectiflow import random_normal, rectified_normal
from rectiflow.operators.generate import draw_cells, draw_rows
from rectiflow.plans import draws, shared
from rectiflow.sources.tables import read_table


def test_two_by_three_seed_42_values(spark):
    rows = {r.row_id: r.values for r in random_normal(spark, 2, 3, seed=42).collect()}
    assert [round(v, 6) for v in rows[0]] == [-0.272040, 0.218838, 1.762882]
    assert [round(v, 6) for v in rows[1]] == [-0.385646, 1.478839, -1.841559]
    rect = {r.row_id: r.values for r in rectified_normal(spark, 2, 3, seed=42).collect()}
    assert [round(v, 6) for v in rect[1]] == [0.0, 1.478839, 0.0]


def test_shapes_and_errors(spark):
    assert random_normal(spark, 0, 3, seed=1).count() == 0
    assert [r.values for r in random_normal(spark, 2, 0, seed=1).collect()] == [[], []]
    with pytest.raises(ValueError):
        random_normal(spark, -1, 3)
    with pytest.raises(ValueError):
        random_normal(spark, 1, -3)


def test_independent_of_partitioning_and_blocks(spark):
    one = random_normal(spark, 300, 7, seed=5, n_partitions=1)
    many = random_normal(spark, 300, 7, seed=5, n_partitions=6)
    assert one.exceptAll(many).count() == 0
    requests = spark.createDataFrame([(1, 5, 300, 7)], "request_id long, seed long, n_rows long, n_cols int")
    small_blocks = draw_rows(requests, 4, cells_per_block=10).select("row_id", "values")
    assert small_blocks.exceptAll(one).count() == 0 and one.exceptAll(small_blocks).count() == 0
    cells = draw_cells(requests, 3, cells_per_block=13)
    exploded = one.select("row_id", F.posexplode("values").alias("pos", "value")) \
        .withColumn("pos", F.col("pos").cast("int"))
    assert cells.select("row_id", "pos", "value").exceptAll(exploded).count() == 0
    assert cells.count() == 2100


def test_seeds_differ(spark):
    a = [v for r in random_normal(spark, 10, 10, seed=1).collect() for v in r.values]
    b = [v for r in random_normal(spark, 10, 10, seed=2).collect() for v in r.values]
    assert a != b


def test_distribution(spark):
    cells = random_normal(spark, 10000, 100, seed=42).select(F.explode("values").alias("x"))
    x = F.col("x").cast("double")
    r = F.when(x > 0, x).otherwise(F.lit(0.0))
    s = cells.agg(F.avg(x), F.var_pop(x), F.avg(r), F.var_pop(r), F.avg((x <= 0).cast("double")),
                  F.max(F.abs(x))).first()
    assert abs(s[0]) < 0.005 and abs(s[1] - 1) < 0.007
    assert abs(s[2] - 1 / math.sqrt(2 * math.pi)) < 0.003
    assert abs(s[3] - (0.5 - 1 / (2 * math.pi))) < 0.004
    assert abs(s[4] - 0.5) < 0.0025 and s[5] < 6.8


def _requests(spark, folder):
    return {r.request_id: r for r in read_table(spark, folder, "draw_requests").collect()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matrix_job(spark, request, which):
    folder = request.getfixturevalue(which)
    reqs = _requests(spark, folder)
    valid = {k: r for k, r in reqs.items()
             if r.n_rows is not None and r.n_cols is not None and r.n_rows >= 0 and r.n_cols >= 0}
    rows = draws.random_normal_matrix(spark, folder).collect()
    per_request = {}
    for row in rows:
        per_request.setdefault(row.request_id, []).append(row)
        assert len(row["values"]) == valid[row.request_id].n_cols
    for key, r in valid.items():
        got = sorted(x.row_id for x in per_request.get(key, []))
        assert got == list(range(r.n_rows)) if r.n_cols >= 0 else True
    # equal non-NULL seeds agree on shared cells
    by_seed = {}
    for row in rows:
        seed = valid[row.request_id].seed
        if seed is not None:
            by_seed.setdefault((seed, row.row_id), []).append(row["values"])
    for versions in by_seed.values():
        for v in versions[1:]:
            n = min(len(v), len(versions[0]))
            assert v[:n] == versions[0][:n]
    # rectified job equals ReLU of the draws for given seeds
    rect = {(r.request_id, r.row_id): r["values"] for r in draws.rectified_normal_matrix(spark, folder).collect()}
    for row in rows:
        if valid[row.request_id].seed is not None:
            assert rect[(row.request_id, row.row_id)] == [x if x > 0 else 0.0 for x in row["values"]]


def test_seed_table_reproduces_matrix(spark, sf001):
    seeds = draws.draw_request_seeds(spark, sf001).collect()
    reqs = _requests(spark, sf001)
    assert all(s.seed is not None for s in seeds)
    for s in seeds:
        r = reqs[s.request_id]
        assert s.seed_given == (r.seed is not None)
        if r.seed is not None:
            assert s.seed == r.seed
        assert s.n_cells == r.n_rows * r.n_cols
    assert {tuple(s) for s in draws.draw_request_seeds(spark, sf001).collect()} == {tuple(s) for s in seeds}
    chosen = [s for s in seeds if not s.seed_given and s.n_cells][0]
    r = reqs[chosen.request_id]
    again = random_normal(spark, r.n_rows, r.n_cols, seed=chosen.seed).collect()
    drawn = draws.random_normal_matrix(spark, sf001).where(F.col("request_id") == chosen.request_id).collect()
    assert {a.row_id: a["values"] for a in again} == {d.row_id: d["values"] for d in drawn}


def test_cells_equal_matrix_for_given_seeds(spark, sf001):
    reqs = _requests(spark, sf001)
    cells = {(c.request_id, c.row_id, c.pos): c.value for c in draws.random_normal_cells(spark, sf001).collect()}
    given = [k for k, r in reqs.items() if r.seed is not None]
    for row in draws.random_normal_matrix(spark, sf001).where(F.col("request_id").isin(given)).collect():
        for pos, v in enumerate(row["values"]):
            assert cells[(row.request_id, row.row_id, pos)] == v


def test_validation_and_moments(spark, odd):
    rejected = {r.request_id: r.problem for r in draws.draw_request_validation(spark, odd).collect()}
    for key, r in _requests(spark, odd).items():
        expected = ("null_rows" if r.n_rows is None else "null_cols" if r.n_cols is None
                    else "negative_rows" if r.n_rows < 0 else "negative_cols" if r.n_cols < 0 else None)
        assert rejected.get(key) == expected
    for m in draws.draw_moments(spark, odd).collect():
        n = m.n_cells
        assert n > 0
        if n >= 1000:
            assert abs(m.mean) <= 6 / math.sqrt(n) and abs(m.variance - 1) <= 6 * math.sqrt(2 / n)
            assert abs(m.zero_share - 0.5) <= 3 / math.sqrt(n)
            # A rectified standard normal has mean 1/sqrt(2 pi) and variance 1/2 - 1/(2 pi).
            assert abs(m.relu_mean - 1 / math.sqrt(2 * math.pi)) <= 6 / math.sqrt(n)
            assert abs(m.relu_variance - 0.5 + 1 / (2 * math.pi)) <= 8 / math.sqrt(n)


def test_like_embeddings_shape(spark, sf0001):
    m = read_table(spark, sf0001, "embeddings").count()
    cells = shared.random_normal_like_embeddings(spark, sf0001)
    assert cells.count() == 64 * m
    rect = shared.rectified_normal_like_embeddings(spark, sf0001)
    joined = cells.join(rect.withColumnRenamed("value", "r"), ["row_id", "pos"])
    bad = joined.where(F.col("r") != F.when(F.col("value") > 0, F.col("value")).otherwise(F.lit(0.0)))
    assert bad.count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_equal_requests_give_equal_moments(spark, request, which):
    folder = request.getfixturevalue(which)
    reqs = _requests(spark, folder)
    by_shape = {}
    for m in draws.draw_moments(spark, folder).collect():
        r = reqs[m.request_id]
        if r.seed is not None:
            by_shape.setdefault((r.seed, r.n_rows, r.n_cols), []).append(tuple(m)[1:])
    for rows in by_shape.values():
        assert all(row == rows[0] for row in rows)


def test_rectified_cells_are_relu_of_cells(spark, sf001):
    from rectiflow.plans.draws import seeded_requests
    seeds = seeded_requests(read_table(spark, sf001, "draw_requests"), 11)
    raw = draw_cells(seeds, 4).withColumnRenamed("value", "raw")
    rect = draw_cells(seeds, 3, rectify=True)
    joined = raw.join(rect, ["request_id", "row_id", "pos"])
    assert joined.count() == raw.count() == rect.count()
    wrong = joined.where(F.col("value") != F.when(F.col("raw") > 0, F.col("raw")).otherwise(F.lit(0.0)))
    assert wrong.count() == 0
    rows = draw_rows(seeds, 2, rectify=True).select("request_id", "row_id", F.posexplode("values"))
    assert rows.count() == rect.count()


def test_job_registry_runs_from_command_line(spark, sf0001, capsys):
    from rectiflow.__main__ import main
    from rectiflow.jobs import JOBS
    assert len(JOBS) == 51
    main(["relu_account_balance", sf0001])
    assert "c_custkey" in capsys.readouterr().out
