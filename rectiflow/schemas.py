"""Declared schemas of the tables the jobs read.

Jobs read with these schemas instead of inferring them, so a file with an
unexpected layout fails loudly and streams (which cannot infer) share them.
"""

from pyspark.sql import types as T

FLOAT_ARRAY = T.ArrayType(T.FloatType(), True)
FLOAT_MATRIX = T.ArrayType(FLOAT_ARRAY, True)

TENSORS = T.StructType([
    T.StructField("tensor_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("notes", T.StringType()),
])

TENSOR_ROWS = T.StructType([
    T.StructField("tensor_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("values", FLOAT_ARRAY),
    T.StructField("produced_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])

TENSOR_SLICES = T.StructType([
    T.StructField("slice_id", T.LongType()),
    T.StructField("tensor_id", T.LongType()),
    T.StructField("sample", T.LongType()),
    T.StructField("channel", T.IntegerType()),
    T.StructField("data", FLOAT_MATRIX),
    T.StructField("written_at", T.TimestampType()),
])

TENSOR_CELLS = T.StructType([
    T.StructField("tensor_id", T.LongType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("value", T.FloatType()),
    T.StructField("written_at", T.TimestampType()),
])

DRAW_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_cols", T.IntegerType()),
    T.StructField("seed", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("requested_by", T.StringType()),
])

TENSOR_DECLARATIONS = T.StructType([
    T.StructField("declaration_id", T.LongType()),
    T.StructField("tensor_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("declared_at", T.TimestampType()),
    T.StructField("declared_by", T.StringType()),
])

EMBEDDINGS = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("embedding", FLOAT_ARRAY),
    T.StructField("label", T.IntegerType()),
])

CUSTOMER = T.StructType([
    T.StructField("c_custkey", T.LongType()),
    T.StructField("c_name", T.StringType()),
    T.StructField("c_nationkey", T.IntegerType()),
    T.StructField("c_acctbal", T.DoubleType()),
    T.StructField("c_mktsegment", T.StringType()),
])

TABLES = {
    "tensors": TENSORS,
    "tensor_rows": TENSOR_ROWS,
    "tensor_slices": TENSOR_SLICES,
    "tensor_cells": TENSOR_CELLS,
    "draw_requests": DRAW_REQUESTS,
    "tensor_declarations": TENSOR_DECLARATIONS,
    "embeddings": EMBEDDINGS,
    "customer": CUSTOMER,
}
