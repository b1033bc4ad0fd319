"""A classifier with one hidden ReLU layer, trained over all rows of a table.

The hidden layer starts with two units for each input, one for its positive and one
for its negative part.  What they pass on still tells every input, so the network
begins no worse than the best one without a hidden layer: its output layer is fitted
as a multinomial regression on the hidden units.  Steps along the gradient of all
weights follow, each kept only if it lowers the loss.

Sums over rows are made where the rows are read and added up by Spark.  Only weights
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from rectiflow.session import ship_package
from rectiflow.sources.outputs import write_table

FIT_STEPS = 300
FIT_TOLERANCE = 1e-8
GRADIENT_STEPS = 5
# Lengths of a step, all tried in one pass over the rows.
STEP_LENGTHS = tuple(4.0 ** -i for i in range(-2, 6))
STEP_ROWS = 4096
WEIGHTS_SCHEMA = "layer INT, unit INT, label INT, bias DOUBLE, weights ARRAY<DOUBLE>"


class Network(NamedTuple):
    """Weights (inputs x units) and biases of both layers, and the label of each output."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    labels: list[int]

    def moved(self, by: list[np.ndarray], length: float) -> Network:
        return Network(*(w + length * d for w, d in zip(self[:4], by, strict=True)), self.labels)


def in_order(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A matrix product whose rows don't depend on each other to the last bit."""
    total = np.zeros((len(rows), weights.shape[1]))
    for i, own in enumerate(weights):
        total += rows[:, i:i + 1] * own
    return total


def forward(network: Network, rows: np.ndarray, times: Callable = np.matmul) -> tuple[np.ndarray, np.ndarray]:
    """What the hidden units pass on, and the logarithm of each label's probability."""
    hidden = np.maximum(times(rows, network.hidden) + network.hidden_bias, 0)
    scores = times(hidden, network.output) + network.output_bias
    scores -= scores.max(axis=1, keepdims=True)
    return hidden, scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def gradient(network: Network, rows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
    """How the summed loss of ``rows`` grows with the weights and biases."""
    hidden, logs = forward(network, rows)
    wrong = np.exp(logs)
    wrong[np.arange(len(rows)), classes] -= 1
    back = (wrong @ network.output.T) * (hidden > 0)
    return [rows.T @ back, back.sum(axis=0), hidden.T @ wrong, wrong.sum(axis=0)]


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Pieces of batches, with their last column as a matrix."""
    for whole in batches:
        for start in range(0, whole.num_rows, STEP_ROWS):
            batch = whole.slice(start, STEP_ROWS)
            yield batch, batch.column(batch.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(vectors, classes)`` over all ``rows`` (class, vector)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch, vectors in _matrices(batches):
            found = part(vectors, batch.column(0).to_numpy())
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(add, "at INT, value DOUBLE").groupBy("at").agg(F.sum("value").alias("value")).collect()
    result = np.zeros(len(sums))
    for at, value in sums:
        result[at] = value
    return result


def _fit_output(rows: DataFrame, labels: list[int], width: int) -> Network:
    """The network whose hidden units are the inputs' positive and negative parts."""
    hidden = np.hstack([np.eye(width), -np.eye(width)])
    if len(labels) == 1:
        return Network(hidden, np.zeros(2 * width), np.zeros((2 * width, 1)), np.zeros(1), labels)
    zero = F.lit(0.0)
    parts = F.concat(F.transform("vector", lambda x: F.greatest(x, zero)), F.transform("vector", lambda x: F.greatest(-x, zero)))
    model = LogisticRegression(family="multinomial", maxIter=FIT_STEPS, tol=FIT_TOLERANCE).fit(
        rows.select(F.col("class").cast("double").alias("label"), array_to_vector(parts).alias("features")))
    return Network(hidden, np.zeros(2 * width), model.coefficientMatrix.toArray().T.copy(),
                   model.interceptVector.toArray(), labels)


def train(rows: DataFrame, label: str, vector: str, steps: int = GRADIENT_STEPS) -> Network | None:
    """A network that tells ``label`` (INT) from ``vector``, or None without rows.

    All vectors have the same length and finite elements, and no label is NULL.  The
    labels, one output each, are taken to the driver, and the rows are read many times.
    """
    spark = rows.sparkSession
    ship_package(spark)
    labels = sorted(row[0] for row in rows.select(label).distinct().collect())
    if not labels:
        return None
    width = rows.select(F.array_size(vector)).first()[0]
    classes = F.broadcast(spark.createDataFrame(list(enumerate(labels)), f"class INT, {label} INT"))
    rows = rows.join(classes, label).select("class", F.col(vector).cast("array<double>").alias("vector"))
    network = _fit_output(rows, labels, width)
    for _ in range(steps if len(labels) > 1 else 0):
        now = network

        def slope(vectors: np.ndarray, own: np.ndarray, now: Network = now) -> np.ndarray:
            return np.concatenate([[len(own)], *(g.ravel() for g in gradient(now, vectors, own))])

        count, *flat = np.split(_summed(rows, slope), np.cumsum([1, *(w.size for w in now[:4])])[:-1])
        down = [-part.reshape(w.shape) / count[0] for part, w in zip(flat, now[:4], strict=True)]
        tried = [now, *(now.moved(down, length) for length in STEP_LENGTHS)]

        def losses(vectors: np.ndarray, own: np.ndarray, tried: list[Network] = tried) -> np.ndarray:
            return np.array([-forward(one, vectors)[1][np.arange(len(own)), own].sum() for one in tried])

        network = tried[int(np.nanargmin(_summed(rows, losses)))]
        if network is now:
            break
    return network


def write_weights(spark: SparkSession, network: Network, path: str) -> str:
    """Write a network as a table with a row for each unit of its two layers."""
    units = [(1, i, None, float(b), w.tolist()) for i, (b, w) in enumerate(zip(network.hidden_bias, network.hidden.T, strict=True))]
    units += [(2, i, label, float(b), w.tolist()) for i, (label, b, w) in enumerate(
        zip(network.labels, network.output_bias, network.output.T, strict=True))]
    return write_table(spark.createDataFrame(units, WEIGHTS_SCHEMA), path)


def read_weights(spark: SparkSession, path: str) -> Network:
    """The network written at ``path``."""
    units = spark.read.schema(WEIGHTS_SCHEMA).parquet(path).orderBy("layer", "unit").collect()
    layers = [[u for u in units if u.layer == layer] for layer in (1, 2)]
    weights = [part for layer in layers for part in (np.array([u.weights for u in layer]).T, np.array([u.bias for u in layer]))]
    return Network(*weights, [u.label for u in layers[1]])


def classify(rows: DataFrame, label: str, vector: str, network: Network) -> DataFrame:
    """``rows`` with ``predicted``, its probability and that of the row's own ``label``
    (NULL without one) in place of ``vector``.  Equal vectors get equal probabilities."""
    ship_package(rows.sparkSession)
    others = [c for c in rows.columns if c not in (label, vector)]
    labels = np.array(network.labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors in _matrices(batches):
            chances = np.exp(forward(network, vectors, in_order)[1])
            best = chances.argmax(axis=1)
            own = batch.column(len(others))
            at = np.searchsorted(labels, own.fill_null(network.labels[0]).to_numpy(zero_copy_only=False))
            every = np.arange(len(best))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(labels[best].astype(np.int32)), pa.array(chances[every, best]),
                 pa.array(chances[every, at], mask=own.is_null().to_numpy(zero_copy_only=False))],
                [*others, label, "predicted", "predicted_probability", "label_probability"])

    schema = T.StructType([rows.schema[c] for c in (*others, label)]).add("predicted", T.IntegerType()).add(
        "predicted_probability", T.DoubleType()).add("label_probability", T.DoubleType())
    return rows.select(*others, label, F.col(vector).cast("array<double>")).mapInArrow(score, schema)
