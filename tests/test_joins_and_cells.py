"""Size-checked joins, cell-to-row conversion, name matching and audits."""

import math
from pathlib import Path
from collections import defaultdict

from pyspark.sql import functions as F

from compare import duck
from rectiflow.operators.joins import lookup_join, possible_matches
from rectiflow.plans import tensor_cells, tensor_rows, tensor_slices
from rectiflow.sources.tables import read_table


def test_heat_split_join_equals_broadcast_join(spark, sf001):
    rows = read_table(spark, sf001, "tensor_rows").select("tensor_id", "row_id")
    # made-up rows with a NULL key and a key missing from the catalog
    extra = spark.createDataFrame([(None, 1), (12345, 2)], "tensor_id long, row_id long")
    big = rows.unionByName(extra)
    catalog = read_table(spark, sf001, "tensors").select("tensor_id", "n_cols")
    broadcast = lookup_join(big, catalog, ["tensor_id"], "left")
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    split = lookup_join(big, catalog, ["tensor_id"], "left", max_broadcast_bytes=0, hot_share=0.05)
    assert split.count() == big.count()
    assert broadcast.exceptAll(split).count() == 0 and split.exceptAll(broadcast).count() == 0
    inner = lookup_join(big, catalog, ["tensor_id"], "inner", max_broadcast_bytes=0, hot_share=0.05)
    assert inner.count() == rows.count()


def test_cells_to_rows_brute_force(spark, odd):
    con = duck(odd)
    widths = dict(con.execute("SELECT tensor_id, n_cols FROM tensors WHERE n_cols IS NOT NULL").fetchall())
    cells = defaultdict(list)
    for t, r, p, v, w in set(con.execute("SELECT * FROM tensor_cells").fetchall()):
        if t in widths and 0 <= p < widths[t]:
            cells[(t, r, p)].append((w, v))
    want = {}
    for (t, r, p), versions in cells.items():
        latest = max(w for w, _ in versions)
        values = {v for w, v in versions if w == latest}
        row = want.setdefault((t, r), [0.0] * widths[t])
        if len(values) == 1:
            v = values.pop()
            row[p] = None if v is None else (v if (v > 0 or math.isnan(v)) else 0.0)
        else:
            row[p] = "open"
    got = {(x.tensor_id, x.row_id): x["values"] for x in tensor_cells.relu_cells_to_rows(spark, odd).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert len(got[key]) == len(row)
        for a, b in zip(got[key], row):
            if b == "open":
                continue
            assert (a is None and b is None) or (math.isnan(a) and math.isnan(b)) or a == b


def test_by_name_ignores_case_and_blanks(spark, odd, sf001):
    for folder in (odd, sf001):
        names = [r.name for r in read_table(spark, folder, "tensors").where(F.col("kind") == "rows").collect()]
        name = names[0]
        plain = tensor_rows.relu_tensor_by_name(spark, folder, name)
        shouted = tensor_rows.relu_tensor_by_name(spark, folder, "  " + name.upper() + "\t")
        assert plain.count() > 0
        assert plain.exceptAll(shouted).count() == 0 and shouted.exceptAll(plain).count() == 0
        assert tensor_rows.relu_tensor_by_name(spark, folder, "no such layer").count() == 0


def test_by_name_case_folding(spark, tmp_path):
    # made-up catalog and rows for the test
    catalog = spark.createDataFrame(
        [(1, "  STRASSE.pre\t", "rows", 2), (2, "straße.pre", "rows", 2), (3, "other", "rows", 2)],
        "tensor_id long, name string, kind string, n_cols int") \
        .withColumn("created_at", F.current_timestamp()).withColumn("notes", F.lit(None).cast("string"))
    rows = spark.createDataFrame([(1, 0, [-1.0, 2.0]), (2, 0, [3.0, -4.0]), (3, 0, [1.0, 1.0])],
                                 "tensor_id long, row_id long, values array<float>") \
        .withColumn("produced_at", F.current_timestamp()).withColumn("written_at", F.current_timestamp())
    catalog.write.parquet(str(tmp_path / "tensors.parquet"))
    rows.write.parquet(str(tmp_path / "tensor_rows.parquet"))
    got = tensor_rows.relu_tensor_by_name(spark, str(tmp_path), "Strasse.PRE")
    assert sorted((r.tensor_id, tuple(r["values"])) for r in got.collect()) == [(1, (0.0, 2.0)), (2, (3.0, 0.0))]


def test_audits_split_every_row(spark, odd):
    for job, table in ((tensor_rows.tensor_shape_audit, "tensor_rows"),
                       (tensor_cells.tensor_cell_audit, "tensor_cells"),
                       (tensor_slices.tensor_slice_audit, "tensor_slices")):
        failing = job(spark, odd)
        assert failing.where(F.col("problem").isNull()).count() == 0
        assert failing.count() <= read_table(spark, odd, table).count()


def test_audit_outputs_hold_every_row(spark, odd):
    from rectiflow.session import work_root
    failing = tensor_rows.tensor_shape_audit(spark, odd)
    root = f"{work_root(spark)}/rectiflow/tensor_shape_audit"
    newest = max(Path(root.replace("file:", "")).iterdir(), key=lambda p: p.stat().st_mtime)
    written = spark.read.parquet(str(newest))
    total = read_table(spark, odd, "tensor_rows").count()
    assert written.count() == total
    passing = written.where(F.col("outcome") == "passing")
    assert passing.count() + failing.count() == total
    assert passing.where(F.array_size("values") != F.col("n_cols")).count() == 0


def test_set_aside_cells(spark, odd):
    from rectiflow.session import work_root
    clean = tensor_cells.relu_tensor_cells_latest(spark, odd)
    root = f"{work_root(spark)}/rectiflow/relu_tensor_cells_latest"
    newest = max(Path(root.replace("file:", "")).iterdir(), key=lambda p: p.stat().st_mtime)
    aside = spark.read.parquet(str(newest / "set_aside"))
    assert aside.where((F.col("pos") >= 0) & (F.col("n_cols").isNull() | (F.col("pos") < F.col("n_cols")))).count() == 0
    assert clean.where(F.col("pos") < 0).count() == 0
    assert clean.count() == clean.distinct().count()


def test_heat_split_semi_and_anti_joins(spark, sf001):
    rows = read_table(spark, sf001, "tensor_rows").select("tensor_id", "row_id")
    # made-up rows with a NULL key and a key missing from the catalog
    extra = spark.createDataFrame([(None, 1), (12345, 2)], "tensor_id long, row_id long")
    big = rows.unionByName(extra)
    catalog = read_table(spark, sf001, "tensors").where(F.col("kind") == "rows").select("tensor_id")
    for how in ("left_semi", "left_anti"):
        split = lookup_join(big, catalog, ["tensor_id"], how, max_broadcast_bytes=0, hot_share=0.05)
        plain = big.join(catalog, ["tensor_id"], how)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0


def test_possible_matches_keep_all_matches_and_few_others(spark):
    few = spark.range(0, 50_000, 100).unionByName(spark.createDataFrame([(None,)], "id BIGINT"))
    found = possible_matches(spark.range(50_000).selectExpr("id", "id % 7 AS x"), few, "id")
    assert found.columns == ["id", "x"]
    assert found.where("id % 100 = 0").count() == 500
    assert found.count() < 1_000
