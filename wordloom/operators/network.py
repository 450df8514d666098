"""Training a classifier with one hidden layer on sparse vectors.

MLlib's own training copies every vector into a dense block, which takes thousands of times the
memory of a short text's few terms. Here the gradient is summed from the terms that are there, in parallel
and batch by batch, and only sums of the size of the weights reach the driver. The result is an ordinary
MLlib model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def _unpack(weights: np.ndarray, layers: list[int]) -> list[np.ndarray]:
    """Views on the weights and biases of both layers, in MLlib's order."""
    inputs, hidden, outputs = layers
    ends = np.cumsum([inputs * hidden, hidden, hidden * outputs])
    first, first_bias, second, second_bias = np.split(weights, ends)
    return [first.reshape(inputs, hidden), first_bias, second.reshape(hidden, outputs), second_bias]


def _add_gradient(batch: pa.RecordBatch, weights: np.ndarray, gradient: np.ndarray, layers: list[int]) -> float:
    """Adds the batch's gradient of the weighted cross-entropy to ``gradient`` and returns that cross-entropy."""
    first, first_bias, second, second_bias = _unpack(weights, layers)
    to_first, to_first_bias, to_second, to_second_bias = _unpack(gradient, layers)
    features, label, weight = batch.column(0), batch.column(1).to_numpy().astype(int), batch.column(2).to_numpy()
    column = features.field("indices").flatten().to_numpy()
    value = features.field("values").flatten().to_numpy()
    row = np.repeat(np.arange(len(label)), features.field("indices").value_lengths().to_numpy())

    into_hidden = np.column_stack([np.bincount(row, value * unit[column], len(label)) for unit in first.T]) + first_bias
    active = 1 / (1 + np.exp(-into_hidden))
    scores = active @ second + second_bias
    scores -= scores.max(axis=1, keepdims=True)
    log_p = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))

    error = np.exp(log_p)
    error[np.arange(len(label)), label] -= 1
    error *= weight[:, None]
    hidden_error = error @ second.T * active * (1 - active)
    to_second += active.T @ error
    to_second_bias += error.sum(axis=0)
    to_first_bias += hidden_error.sum(axis=0)
    for unit, errors in enumerate(hidden_error.T):
        to_first[:, unit] += np.bincount(column, value * errors[row], layers[0])
    return -float(weight @ log_p[np.arange(len(label)), label])


def mean_cross_entropy(train: DataFrame, layers: list[int]) -> Objective:
    """The loss and its gradient at given weights, over ``train`` (features, label, weight) with sparse features."""
    context = train.sparkSession.sparkContext
    rows = train.select("features", F.col("label").cast("int"), F.col("weight").cast("double")).coalesce(context.defaultParallelism)
    total = train.agg(F.sum("weight")).first()[0]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        shared = context.broadcast(weights)

        def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            gradient = np.zeros_like(shared.value)
            loss = sum(_add_gradient(batch, shared.value, gradient, layers) for batch in batches)
            yield pa.RecordBatch.from_pydict({"loss": [float(loss)], "gradient": [gradient.tobytes()]})

        parts = rows.mapInArrow(part, "loss double, gradient binary").collect()
        shared.destroy()
        return sum(p.loss for p in parts) / total, sum(np.frombuffer(p.gradient) for p in parts) / total

    return objective


def _step(along: Callable[[float], tuple[float, float]], loss: float, slope: float, length: float, tries: int = 20) -> float:
    """A step length with enough descent and a clearly flatter slope (the strong Wolfe conditions), by bisection."""
    low, high = 0.0, None
    for _ in range(tries):
        new_loss, new_slope = along(length)
        if not new_loss <= loss + 1e-4 * length * slope or new_slope > -0.9 * slope:
            high = length
        elif new_slope < 0.9 * slope:
            low = length
        else:
            return length
        length = (low + high) / 2 if high else length * 2
    return low


def minimise(objective: Objective, weights: np.ndarray, iterations: int, memory: int = 10) -> np.ndarray:
    """L-BFGS: the weights after ``iterations`` steps, or earlier where no step leads further down."""
    seen: dict[float, tuple[float, np.ndarray]] = {}
    loss, gradient = objective(weights)
    changes: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        direction, shares = -gradient, []
        for moved, bent in reversed(changes):
            shares.append(moved @ direction / (moved @ bent))
            direction = direction - shares[-1] * bent
        if changes:
            moved, bent = changes[-1]
            direction = direction * (moved @ bent / (bent @ bent))
        for (moved, bent), share in zip(changes, reversed(shares)):
            direction = direction + (share - bent @ direction / (moved @ bent)) * moved

        def along(length: float) -> tuple[float, float]:
            seen[length] = objective(weights + length * direction)
            return seen[length][0], seen[length][1] @ direction

        seen.clear()
        slope = gradient @ direction
        length = _step(along, loss, slope, 1.0 if changes else 1 / np.linalg.norm(direction)) if slope < 0 else 0.0
        if not length:
            break
        loss, new_gradient = seen[length]
        changes = [*changes, (length * direction, new_gradient - gradient)][-memory:]
        weights, gradient = weights + length * direction, new_gradient
    return weights


def train_network(train: DataFrame, layers: list[int], iterations: int, seed: int) -> MultilayerPerceptronClassificationModel:
    """A network with layers of three sizes, fitted to ``train`` (features, label, weight) by cross-entropy."""
    untrained = MultilayerPerceptronClassifier(layers=layers, maxIter=0, seed=seed)
    # Without iterations, MLlib only wraps the starting weights, whatever the row.
    any_row = train.sparkSession.createDataFrame([(Vectors.sparse(layers[0], {}), 0.0)], ["features", "label"])
    start = untrained.fit(any_row).weights.toArray()
    weights = minimise(mean_cross_entropy(train, layers), start, iterations)
    return untrained.setInitialWeights(Vectors.dense(weights)).fit(any_row)
