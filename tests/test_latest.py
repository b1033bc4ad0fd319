"""Latest-version selection: the hot-key path agrees with the window path; split outputs."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from rectiflow.operators.audit import FAILING, OPEN_FILES_KEY, PASSING, read_outcome, write_split
from rectiflow.operators.latest import (hot_keys, latest_distinct, latest_distinct_by, nested_fingerprint,
                                        vector_fingerprint)
from rectiflow.plans.tensor_rows import unit_last_activation
from rectiflow.schemas import TENSOR_ROWS
from rectiflow.session import work_root
from rectiflow.sources.tables import read_table


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hot_path_equals_window_path_for_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = read_table(spark, folder, "tensor_rows").select("*", *vector_fingerprint("values", "produced_at"))
    keys, identity = ["tensor_id", "row_id"], ["_fp1", "_fp2"]
    assert len(hot_keys(rows, keys, hot_rows=2)) > 0
    window = latest_distinct_by(rows, keys, identity)
    split = latest_distinct(rows, keys, identity, hot_rows=2)
    assert _same(window, split)


def test_hot_copies_and_versions(spark):
    # made-up cells: one key copied many times and rewritten, one cold key
    hot = [(1, 0, 0, 1.0, 10)] * 50 + [(1, 0, 0, 2.0, 20)] * 30 + [(1, 0, 0, 3.0, 20)] \
        + [(1, 0, 0, None, 20)] * 3 + [(1, 0, 0, float("nan"), 5)]
    cold = [(2, 0, 1, -1.0, 7), (2, 0, 1, -1.0, 7), (2, 0, 1, 4.0, 3)]
    df = spark.createDataFrame(hot + cold, "tensor_id long, row_id long, pos int, value float, v int")
    keys = ["tensor_id", "row_id", "pos"]
    got = latest_distinct(df, keys, ["value"], "v", hot_rows=10)
    rows = sorted((r.tensor_id, r.value if r.value is not None else -99.0, r.v) for r in got.collect())
    assert rows == [(1, -99.0, 20), (1, 2.0, 20), (1, 3.0, 20), (2, -1.0, 7)]
    assert _same(got, latest_distinct_by(df, keys, ["value"], "v"))


def test_hot_keys_are_those_with_enough_rows(spark):
    # made-up keys: key k has k rows
    df = spark.range(60).selectExpr("id AS k", "explode(sequence(0, id)) AS n").where("n > 0")
    for hot_rows in (1, 20, 59, 60, 5_000):
        assert sorted(r.k for r in hot_keys(df, ["k"], hot_rows)) == list(range(hot_rows, 60))


def test_long_hot_lists_are_not_broadcast(spark):
    df = spark.range(3_000).selectExpr("id % 500 AS k", "id % 3 AS x", "id % 7 AS written_at")
    expected = latest_distinct_by(df, ["k"], ["x"])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    try:
        found = latest_distinct(df, ["k"], ["x"], hot_rows=5)
        assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert _same(found, expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_fingerprints_tell_nulls_and_shapes_apart(spark):
    vectors = [[1.0, None], [1.0], [None, 1.0], None, [], [None]]
    rows = spark.createDataFrame([(v, None) for v in vectors] + [([1.0], 5)], "v ARRAY<FLOAT>, at INT")
    assert rows.select(*vector_fingerprint("v", "at")).distinct().count() == len(vectors) + 1
    nested = [[[1.0, 2.0], [3.0]], [[1.0], [2.0, 3.0]], [[1.0, 2.0, 3.0]], [[1.0, 2.0], [3.0], None],
              [[1.0, 2.0], [3.0], []], None, []]
    rows = spark.createDataFrame([(v,) for v in nested], "v ARRAY<ARRAY<FLOAT>>")
    assert rows.select(*nested_fingerprint("v")).distinct().count() == len(nested)


@pytest.mark.parametrize("hot_rows", [2, 100])
def test_rows_tied_at_the_latest_time_are_told(spark, hot_rows):
    # made-up rows: key 1 has two latest ones, key 2 one that is stored twice, key 3 a single one
    rows = [(1, 5, 9), (1, 6, 9), (1, 7, 8), (2, 5, 9), (2, 5, 9), (2, 4, 8), (3, 5, 1)]
    df = spark.createDataFrame(rows, "k long, x long, v long")
    found = latest_distinct(df, ["k"], ["x"], "v", hot_rows=hot_rows, tied="tied").collect()
    assert sorted((r.k, r.x) for r in found) == [(1, 5), (1, 6), (2, 5), (3, 5)]
    assert {r.k for r in found if not r.tied} == ({3} if hot_rows == 2 else {2, 3})


def test_split_is_written_without_sorting_its_rows(spark, tmp_path, monkeypatch):
    writers, write = [], DataFrameWriter.parquet

    def noted(self, path):
        writers.append(int(spark.conf.get(OPEN_FILES_KEY)))
        write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    before = spark.conf.get(OPEN_FILES_KEY)
    df = spark.range(0, 1_000, 1, 2).selectExpr("id", "if(id % 3 = 0, 'third', null) AS problem")
    write_split(df, "problem", f"{tmp_path}/split")
    # A writer for each outcome, or else Spark sorts a task's rows.
    assert writers[0] > 2 and spark.conf.get(OPEN_FILES_KEY) == before
    assert read_outcome(spark, f"{tmp_path}/split", FAILING, df.schema).count() == 334
    assert read_outcome(spark, f"{tmp_path}/split", PASSING, df.schema).count() == 666


def test_last_activations_keep_no_row_per_element(spark, tmp_path):
    # made-up matrix: 50 units, of which unit u last activates in row 3 * u; row 199 is tied with a second one
    at = [datetime(2026, 3, 1) + timedelta(minutes=i) for i in range(201)]
    rows = [(1, i, [1.0 if i == 3 * u else -1.0 for u in range(50)], at[i], at[i]) for i in range(200)]
    rows.append((1, 199, [-2.0] * 49 + [None], at[200], at[199]))
    spark.createDataFrame(rows, TENSOR_ROWS).write.parquet(f"{tmp_path}/tensor_rows.parquet")
    runs = Path(work_root(spark).removeprefix("file:")) / "rectiflow/unit_last_activation"
    before = set(runs.glob("*"))
    found = {r.pos: (r.n_rows, r.active_rows, r.silent_rows) for r in unit_last_activation(spark, str(tmp_path)).collect()}
    assert found == {u: (200, 1, 199 - 3 * u) for u in range(50)}
    assert sum(spark.read.parquet(str(run)).count() for run in set(runs.glob("*")) - before) <= len(rows) + 50
