"""Commit logs, size-checked broadcasts and the spreading of small inputs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from wordloom.operators import joins
from wordloom.operators.partitioning import spread
from wordloom.session import materialize


def test_broadcast_only_below_the_checked_size(spark):
    small = spark.range(10)
    assert joins.fits_broadcast(small, max_rows=10)
    assert not joins.fits_broadcast(spark.range(11), max_rows=10)
    big = spark.range(1000).withColumn("v", F.lit(1))
    probe = spark.range(1000)
    plan = probe.join(joins.maybe_broadcast(big, max_rows=100), "id")._jdf.queryExecution().logical().toString()
    assert "broadcast" not in plan.lower()
    plan = probe.join(joins.maybe_broadcast(small, max_rows=100), "id")._jdf.queryExecution().logical().toString()
    assert "broadcast" in plan.lower()


def test_spread_only_touches_small_inputs(spark):
    target = spark.sparkContext.defaultParallelism
    one = spark.range(100).coalesce(1)
    assert spread(one, target).rdd.getNumPartitions() == target
    many = spark.range(100).repartition(target + 2)
    assert spread(many, target).rdd.getNumPartitions() == target + 2


def test_materialize_writes_once_and_reads_back(spark):
    df = spark.range(7).withColumn("y", F.col("id") * 2)
    out = materialize(df, "test_table")
    assert sorted(r.y for r in out.collect()) == [0, 2, 4, 6, 8, 10, 12]


def test_lookup_beyond_the_broadcast_limit_splits_frequent_keys(spark):
    words = spark.range(3000).select(F.expr("CASE WHEN id % 3 = 0 THEN 'the' WHEN id = 1 THEN NULL ELSE 'w' || id END").alias("word"), "id")
    lookup = words.where("word IS NOT NULL AND (id % 2 = 0)").select("word", F.length("word").alias("n")).distinct()
    joined = joins.lookup_join(words, lookup, "word", max_rows=10)
    assert joined.columns == ["word", "id", "n"]
    expected = {r.id: (r.word, len(r.word) if r.word == "the" or r.word and r.id % 2 == 0 else None)
                for r in words.collect()}
    assert {r.id: (r.word, r.n) for r in joined.collect()} == expected
    assert joined.count() == 3000
