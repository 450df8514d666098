"""Skip-gram word vectors, trained over all executors.

Skip-gram training seeks vectors whose products tell which words stand near each
other, which is a factorisation of the table of neighbouring words. That table is a plain
aggregation, and MLlib's alternating least squares factorises it in blocks spread over the
cluster: neither the sentences nor the vocabulary pass through one task or the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import lookup_join
from wordloom.session import materialize


def numbered_words(counts: DataFrame) -> DataFrame:
    """``counts`` (word, ...) with ``id``, gapless from 0 in the order of the words."""
    ordered = materialize(counts.repartitionByRange("word").sortWithinPartitions("word").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(2**33 - 1).alias("place")),
        "ordered_words")
    starts, total = {}, 0
    for part in ordered.groupBy("part").count().orderBy("part").collect():
        starts[part["part"]], total = total, total + part["count"]
    if total > 2**31 - 1:
        raise ValueError("more than 2^31 distinct words; raise min_count")
    offsets = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]) if starts else F.lit(None)
    return ordered.select(*counts.columns, (F.col("place") + F.element_at(offsets, F.col("part"))).cast("int").alias("id"))


def neighbours(sentences: DataFrame, tokens_col: str, window: int) -> DataFrame:
    """(word, context, n): how often two words stand at most ``window`` places apart, each word also with itself."""
    t, size = F.col(tokens_col), F.size(tokens_col)

    def apart(distance: int) -> DataFrame:
        n = F.greatest(size - distance, F.lit(0))
        return F.arrays_zip(F.slice(t, 1, n).alias("word"), F.slice(t, distance + 1, n).alias("context"))

    pairs = sentences.select(F.inline(reduce(F.concat, [apart(d) for d in range(window + 1)])).alias("word", "context"))
    counts = pairs.groupBy("word", "context").agg(F.count(F.lit(1)).alias("n"))
    other_way = counts.where("word <> context").select(F.col("context").alias("word"), F.col("word").alias("context"), "n")
    return counts.unionByName(other_way).groupBy("word", "context").agg(F.sum("n").alias("n"))


def train_word_vectors(sentences: DataFrame, tokens_col: str = "tokens", vector_size: int = 10, window: int = 2,
                       min_count: int = 1, passes: int = 5, seed: int = 1) -> DataFrame:
    """(word, vector array<float>) for every word with at least ``min_count`` occurrences in an array column of sentences.

    With a fixed seed and layout reruns give the same vectors.
    """
    pairs = materialize(neighbours(sentences, tokens_col, window), "neighbours")
    # A word's row with itself counts its occurrences at distance 0, and more if it stands next to itself.
    words = materialize(numbered_words(pairs.where((F.col("word") == F.col("context")) & (F.col("n") >= min_count))
                                       .select("word")), "numbered_words")
    other = words.select(F.col("word").alias("context"), F.col("id").alias("context_id"))
    table = lookup_join(lookup_join(pairs, words, "word", "inner"), other, "context", "inner")
    table = materialize(table.select("id", "context_id", F.ln(F.col("n") + 1).cast("float").alias("strength"))
                        .repartition("id").sortWithinPartitions("id", "context_id"), "neighbour_table")
    if words.isEmpty():
        return words.select("word", F.array().cast("array<float>").alias("vector"))
    model = ALS(rank=vector_size, maxIter=passes, implicitPrefs=True, regParam=0.01, seed=seed, userCol="id",
                itemCol="context_id", ratingCol="strength").fit(table)
    return materialize(words.join(model.userFactors, "id").select("word", F.col("features").alias("vector")), "word_vectors")


def token_vectors(tokens: DataFrame, vectors: DataFrame, token_col: str = "token") -> DataFrame:
    """Attach each token occurrence's vector (not a per-document average)."""
    return lookup_join(tokens, vectors.withColumnRenamed("word", token_col), token_col, "left")
