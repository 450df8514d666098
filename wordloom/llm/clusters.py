"""Centroid clustering of vectors in whole numbers, exact and repeatable on any cluster.

Between two centroids lies a bisecting plane, and the sign of one linear form tells
on which side of it a vector is. The planes' normals and thresholds are computed once
for all pairs, so a vector finds its nearest centroid in a tournament of k - 1 sign
tests; only the winner's distance is worked out. A vector on the plane goes to the smaller number.

Vectors stay where they are: each task sums the vectors per centroid, Spark adds up the tasks'
sums, and k sums reach the driver. No cluster is ever gathered, so its size doesn't matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize

# Larger components could take squared distances beyond 64 bits.
LARGEST = 2.0**21


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, dtype=np.int64)
        squares = (self.centroids**2).sum(axis=1)
        self.normals = 2 * (self.centroids[None, :, :] - self.centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each row's nearest centroid, the smallest one of several."""
        winner = np.zeros(len(vectors), dtype=np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("nd,nd->n", vectors, self.normals[winner, rival])
            winner[side > self.thresholds[winner, rival]] = rival
        return winner

    def distances(self, vectors: np.ndarray, winner: np.ndarray) -> np.ndarray:
        return ((vectors - self.centroids[winner]) ** 2).sum(axis=1)


def matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def in_whole_numbers(vectors: DataFrame, vector_col: str, size: int, scale: int) -> DataFrame:
    """(row, point): the rows that have a usable vector, and the vector with components floor(scale * x)."""
    usable = (F.size(vector_col) == size) & F.forall(vector_col, lambda x: F.abs(x) <= LARGEST)
    point = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    return vectors.where(usable).select(F.struct("*").alias("row"), point.alias("point"))


def first_centroids(points: DataFrame, id_col: str, k: int, seed: int) -> list[list[int]]:
    """The ``k`` points whose ids have the smallest digests; a repeated id may give several."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[id_col].cast("string"), F.lit(""))), 256)
    chosen = points.select(key.alias("key"), "point").orderBy("key", "point").limit(k)
    return [row.point for row in chosen.collect()]


def moved(points: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid at the rounded-down mean of the points nearest to it; one without points stays."""
    planes, size = Bisectors(centroids), len(centroids[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(centroids), dtype=np.int64)
        totals = np.zeros((len(centroids), size), dtype=np.int64)
        for batch in batches:
            vectors = matrix(batch.column("point"), size)
            winner = planes.nearest(vectors)
            counts += np.bincount(winner, minlength=len(centroids))
            np.add.at(totals, winner, vectors)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(found, pa.int32()), "n": pa.array(counts[found]),
            "total": pa.array(totals[found].tolist(), pa.list_(pa.int64()))})

    partial = points.select("point").mapInArrow(sums, "cluster int, n long, total array<long>")
    added = (partial.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos")
             .agg(F.sum("col").alias("total"), F.sum("n").alias("n")))
    new = [list(c) for c in centroids]
    for row in added.collect():
        new[row.cluster][row.pos] = row.total // row.n
    return new


def clustered(vectors: DataFrame, k: int = 16, rounds: int = 3, id_col: str = "vec_id", vector_col: str = "embedding",
              size: int = 64, scale: int = 64, seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """(row, cluster, distance) per usable row, ``row`` holding all its columns, and the final centroids.

    Vectors that are null, have another size, or a component that is null, not finite
    or beyond 2^21 are left out. With fewer vectors than ``k`` there are as many
    centroids as vectors. ``distance`` is squared, in units of 1 / ``scale``.
    """
    points = materialize(in_whole_numbers(vectors, vector_col, size, scale), "points")
    centroids = first_centroids(points, id_col, k, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved(points, centroids)
    planes = Bisectors(centroids or [[0] * size])

    @F.arrow_udf("struct<cluster: int, distance: long>")
    def assign(column: pa.Array) -> pa.Array:
        found = matrix(column, size)
        winner = planes.nearest(found)
        return pa.StructArray.from_arrays([pa.array(winner, pa.int32()), pa.array(planes.distances(found, winner))],
                                          ["cluster", "distance"])

    return points.select("row", assign("point").alias("found")).select("row", "found.*"), centroids


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector: its cluster, its distance, the summed distances of the cluster and of all, the centroid's digest."""
    vectors = corpus_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    found, centroids = clustered(vectors)
    found = materialize(found.select("row.vec_id", "cluster", "distance"), "clustered")
    # One row per centroid from here on.
    sums = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame(
        [(i, sums.get(i, 0), sum(sums.values()), ",".join(map(str, c))) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, components string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
