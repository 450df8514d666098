"""Exact, seeded, stratified train/test split.

Quotas: the test set holds ``ceil(test_fraction * n)`` rows. Class k with c_k
rows gets ``floor(c_k * m / n)`` training rows (m = n - test size), and the
rows still missing from m go one each to the classes with the largest
fractional remainders, ties to the smaller label.

Membership: rows are ordered inside their class by a seeded hash of the
document key, so the split depends only on the seed and the keys, never on
partitioning. The first ``test_k`` rows in that order are the test rows.

To avoid putting a whole class into one task, the order is (bucket, hash,
key), where bucket b of B holds the b-th stretch of hashes, so the order is the same for any B: per-bucket counts (K x B small rows) give
each bucket's starting offset, and a running sum inside each (class, bucket)
window gives each document's offset. Repeated documents arrive as one row
with a ``copies`` count; a document straddling the boundary is split
between train and test by count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.joins import maybe_broadcast

# Target number of distinct documents per (class, bucket) window.
DOCS_PER_BUCKET = 100_000
MAX_CLASSES = 10_000


def split_quotas(class_counts: dict[int, int], test_fraction: float = 0.2) -> dict[int, tuple[int, int]]:
    """label -> (train quota, test quota)."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    singles = [k for k, c in class_counts.items() if c == 1]
    if singles:
        raise ValueError(f"classes {singles} have a single row; a stratified split needs at least two")
    test = math.ceil(test_fraction * n)
    m = n - test
    train = {k: (c * m) // n for k, c in class_counts.items()}
    missing = m - sum(train.values())
    by_remainder = sorted(class_counts, key=lambda k: (-((class_counts[k] * m) % n), k))
    for k in by_remainder[:missing]:
        train[k] += 1
    return {k: (train[k], class_counts[k] - train[k]) for k in class_counts}


def assign_split(docs: DataFrame, key_col: str, label_col: str = "label", copies_col: str = "copies",
                 seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """docs (key, label, copies) -> (key, label, copies, test_copies).

    ``test_copies`` of each document's ``copies`` rows belong to the test set.
    """
    stats = (docs.groupBy(label_col)
             .agg(F.sum(copies_col).alias("rows"), F.count(F.lit(1)).alias("docs"))
             .limit(MAX_CLASSES + 1).collect())
    if len(stats) > MAX_CLASSES:
        raise ValueError("too many classes for a stratified split")
    counts = {int(r[label_col]): int(r["rows"]) for r in stats}
    quotas = split_quotas(counts, test_fraction)
    n_docs = sum(int(r["docs"]) for r in stats)
    buckets = max(1, math.ceil(n_docs / DOCS_PER_BUCKET))

    h = F.xxhash64(F.lit(seed), F.col(key_col))
    keyed = docs.select(key_col, label_col, copies_col, h.alias("_h"),
                        F.floor((h.cast("double") / 2.0**64 + 0.5) * buckets).alias("_b"))
    test_quota = F.element_at(
        F.create_map(*[x for k, (_, t) in sorted(quotas.items()) for x in (F.lit(k), F.lit(t))]), F.col(label_col))

    per_bucket = keyed.groupBy(label_col, "_b").agg(F.sum(copies_col).alias("_bucket_rows"))
    bucket_start = per_bucket.select(
        label_col, "_b",
        F.coalesce(F.sum("_bucket_rows").over(
            Window.partitionBy(label_col).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_start"))
    within = Window.partitionBy(label_col, "_b").orderBy("_h", key_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.withColumn("_before", F.coalesce(F.sum(copies_col).over(within), F.lit(0)))
    # classes x buckets rows: small for a handful of classes, but checked like any lookup.
    placed = offsets.join(maybe_broadcast(bucket_start), [label_col, "_b"])
    remaining = test_quota - F.col("_start") - F.col("_before")
    test_copies = F.least(F.col(copies_col), F.greatest(remaining, F.lit(0)))
    return placed.select(key_col, label_col, copies_col, test_copies.cast("bigint").alias("test_copies"))


def replicate(df: DataFrame, count_col: str, chunk: int = 10_000, spread_by: list[str] | None = None) -> DataFrame:
    """Emit each row ``count_col`` times (rows with count 0 vanish).

    Large counts are first cut into chunks of at most ``chunk`` rows and the
    chunks are spread over tasks, so one heavily repeated row does not
    produce its copies in a single task.
    """
    n_chunks = F.ceil(F.col(count_col) / F.lit(chunk)).cast("int")
    chunked = (df.where(F.col(count_col) > 0)
               .withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1))))
    heavy = chunked.where(F.col(count_col) > chunk)
    if spread_by:
        heavy = heavy.repartition(*[F.col(c) for c in spread_by], F.col("_chunk"))
    light = chunked.where(F.col(count_col) <= chunk)
    both = light.unionByName(heavy)
    size = F.least(F.lit(chunk), F.col(count_col) - F.col("_chunk") * F.lit(chunk))
    return both.withColumn("_i", F.explode(F.sequence(F.lit(1), size))).drop("_chunk", "_i")


def split_rows(assigned: DataFrame, key_col: str, label_col: str = "label") -> DataFrame:
    """One output row per input row: (key, label, split)."""
    test = assigned.select(key_col, label_col, F.col("test_copies").alias("_n"), F.lit("test").alias("split"))
    train = assigned.select(key_col, label_col, (F.col("copies") - F.col("test_copies")).alias("_n"),
                            F.lit("train").alias("split"))
    return replicate(test.unionByName(train), "_n", spread_by=[key_col]).drop("_n")
