"""Exact nearest neighbours among vectors, by blocks.

The known vectors are cut into blocks of bounded size, and a task compares a batch of
queries with one block as a matrix product. Only the best few of each block go on to be merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Known vectors per block and queries per group: together they bound what a task holds.
BLOCK = 20_000


def _unit_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length == 0, 1, length)


def _blocks(vectors: DataFrame, name: str, block: int) -> tuple[DataFrame, int]:
    n = max(1, -(-vectors.count() // block))
    return vectors.select("word", "vector", F.pmod(F.xxhash64("word"), F.lit(n)).alias(name)), n


def nearest_words(queries: DataFrame, known: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """(word, neighbours, similarity): each query's ``k`` known words with the highest cosine, most similar first.

    Both sides have a unique ``word`` and a ``vector``, all of one length. Cosines equal to nine
    decimals tie and go by word. ``similarity`` is the first neighbour's. Queries are left out when nothing is known.
    """
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        near, words = [], np.array(right.column("word").to_pylist(), dtype=object)
        if not left.num_rows or not right.num_rows:
            return pa.table({"word": pa.array([], pa.string()), "known": pa.array([], pa.string()),
                             "cosine": pa.array([], pa.float64())})
        theirs = _unit_rows(right.column("vector").combine_chunks())
        order = np.argsort(words, kind="stable")
        words, theirs = words[order], theirs[order]
        ours = _unit_rows(left.column("vector").combine_chunks())
        for start in range(0, len(ours), 256):
            cosines = np.round(ours[start:start + 256] @ theirs.T, 9)
            near.append(np.argsort(-cosines, axis=1, kind="stable")[:, :k])
        near = np.concatenate(near)
        best = np.einsum("nd,nkd->nk", ours, theirs[near])
        return pa.table({"word": pa.array(np.repeat(left.column("word").to_pylist(), near.shape[1]), pa.string()),
                         "known": pa.array(words[near].ravel(), pa.string()), "cosine": pa.array(best.ravel())})

    # Every group of queries meets every block of known words: a copy of the one for each of the other.
    ours, n_ours = _blocks(queries, "ours", block)
    theirs, n_theirs = _blocks(known, "theirs", block)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    ours = ours.withColumn("theirs", each(n_theirs))
    theirs = theirs.withColumn("ours", each(n_ours))
    found = ours.groupBy("ours", "theirs").cogroup(theirs.groupBy("ours", "theirs")).applyInArrow(
        compare, "word string, known string, cosine double")
    rank = F.row_number().over(Window.partitionBy("word").orderBy(F.desc(F.round("cosine", 9)), "known"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    merged = best.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("rank", "known", "cosine"))).alias("near"))
    return merged.select("word", F.col("near.known").alias("neighbours"), F.col("near")[0]["cosine"].alias("similarity"))
