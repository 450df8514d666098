"""The classifier with a hidden layer, trained on sparse vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors

from wordloom.operators.network import mean_cross_entropy, train_network

LAYERS = [6, 4, 3]


@pytest.fixture(scope="module")
def rows(spark):
    """Texts of up to two terms; one is empty and some count several times."""
    rows = [(Vectors.sparse(6, {i % 6: 1.0, (i * i + 1) % 6: 0.5}), float(i % 3), i % 4 + 1) for i in range(40)]
    return spark.createDataFrame([*rows, (Vectors.sparse(6, {}), 1.0, 2)], ["features", "label", "weight"])


def test_gradient(rows):
    objective = mean_cross_entropy(rows, LAYERS)
    weights = np.random.default_rng(3).normal(size=6 * 4 + 4 + 4 * 3 + 3)
    gradient = objective(weights)[1]
    for i in (0, 13, 25, 30, 42):
        nudge = np.eye(len(weights))[i] * 1e-5
        slope = (objective(weights + nudge)[0] - objective(weights - nudge)[0]) / 2e-5
        assert gradient[i] == pytest.approx(slope, abs=1e-7)


def test_same_loss_as_dense_training(rows):
    """Weighted rows count like repeated ones, and the model's probabilities give the loss that was minimised."""
    def loss(model):
        scored = model.transform(rows).select("label", "weight", vector_to_array("probability").alias("p")).collect()
        return sum(-np.log(r.p[int(r.label)]) * r.weight for r in scored) / sum(r.weight for r in scored)

    repeated = rows.selectExpr("features", "label", "explode(sequence(1, weight))").select("features", "label")
    dense = MultilayerPerceptronClassifier(layers=LAYERS, maxIter=20, seed=1, blockSize=128).fit(repeated.coalesce(1))
    network = train_network(rows, LAYERS, 20, 1)
    assert loss(network) == pytest.approx(mean_cross_entropy(rows, LAYERS)(network.weights.toArray())[0])
    assert loss(network) <= loss(dense) + 0.02


def test_long_vectors_stay_sparse(spark):
    """As dense rows these vectors would take 16 GB."""
    width = 1_000_000
    rows = spark.range(2000).rdd.map(lambda r: (Vectors.sparse(width, {r.id * 499: 1.0, width - 1 - r.id % 2: 1.0}), float(r.id % 2), 1))
    network = train_network(spark.createDataFrame(rows, ["features", "label", "weight"]), [width, 1, 2], 3, 1)
    assert len(network.weights) == width + 1 + 2 + 2
