"""Comparing a Spark result with a DuckDB statement as multisets of rows."""

import math
from collections import Counter
from datetime import datetime, timezone

import duckdb
import numpy as np

TABLES = ["tensors", "tensor_rows", "tensor_slices", "tensor_cells", "draw_requests", "tensor_declarations",
          "embeddings", "customer"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits):
    if value is None:
        return None
    if isinstance(value, (float, np.floating)):
        value = float(value)
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        if value == 0.0:
            return ("zero", math.copysign(1.0, value))
        return float(f"{value:.{digits}g}")
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    return value


def rows_of(records, digits):
    return Counter(tuple(_norm(v, digits) for v in row) for row in records)


def spark_rows(df, digits=9):
    return rows_of([tuple(r) for r in df.collect()], digits)


def sql_rows(folder, sql, digits=9):
    return rows_of(duck(folder).execute(sql).fetchall(), digits)


def assert_same(df, folder, sql, digits=9):
    got, want = spark_rows(df, digits), sql_rows(folder, sql, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
