"""Keeping CPU-heavy text work spread over the cluster's cores."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``min_partitions`` partitions when the input has fewer.

    Tokenising and n-gram extraction cost far more per byte than scanning.
    When such work runs before the first shuffle it gets one task per input
    split, which for a small table stored as a single row group is one task.
    Large inputs already have many splits and are returned unchanged, so the
    extra shuffle only ever moves small inputs.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df
