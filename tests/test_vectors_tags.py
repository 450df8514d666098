"""Word vectors (coverage, repeatability, neighbourhood quality) and part-of-speech rules."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from wordloom.functions.text import treebank_tokens
from wordloom.operators import embeddings, tagging
from wordloom.plans import news


def cosine(a, b):
    na = math.sqrt(sum(x * x for x in a))
    nb = math.sqrt(sum(x * x for x in b))
    return sum(x * y for x, y in zip(a, b)) / (na * nb)


def test_word_vectors_cover_repeat_and_capture_context(spark, sf001):
    rows = news.news(spark, sf001).where(F.col("headline").isNotNull())
    sentences = rows.select(treebank_tokens(F.lower("headline")).alias("tokens")).cache()
    first = {r.word: r.vector for r in embeddings.train_word_vectors(sentences).collect()}
    second = {r.word: r.vector for r in embeddings.train_word_vectors(sentences).collect()}
    assert first == second
    token_lists = [r.tokens for r in sentences.collect()]
    assert {t for ts in token_lists for t in ts} == set(first)
    assert all(len(v) == 10 and all(math.isfinite(x) for x in v) and any(x != 0 for x in v) for v in first.values())
    near = [cosine(first[ts[i]], first[ts[j]]) for ts in token_lists for i in range(len(ts))
            for j in range(i + 1, min(i + 3, len(ts))) if ts[i] != ts[j]]
    rng = random.Random(7)
    words = sorted(first)
    far = [cosine(first[rng.choice(words)], first[rng.choice(words)]) for _ in range(len(near))]
    assert sum(near) / len(near) > sum(far) / len(far) + 0.1


def test_tagging_rules(spark):
    lexicon = spark.createDataFrame([("the", "DT"), ("dog", "NN"), ("runs", "VBZ"), ("to", "TO"), ("can", "MD")],
                                    "word string, tag string")
    tokens = [(1, i, t) for i, t in enumerate(["The", "dog", "runs", "quickly", "to", "glorbing", "3.5", ",", "Paris"])]
    tokens += [(2, i, t) for i, t in enumerate(["can", "blorp", "."])]
    df = spark.createDataFrame(tokens, "id long, pos int, token string")
    got = {(r.id, r.pos): r.tag for r in tagging.pos_tag(df, lexicon, ["id"]).collect()}
    assert got[(1, 0)] == "DT" and got[(1, 1)] == "NN" and got[(1, 2)] == "VBZ"
    assert got[(1, 3)] == "RB" and got[(1, 5)] == "VBG" and got[(1, 6)] == "CD"
    assert got[(1, 7)] == "," and got[(1, 8)] == "NNP"
    assert got[(2, 1)] == "VB" and got[(2, 2)] == "."


def test_word_class_of_tag(spark):
    df = spark.createDataFrame([("VBD",), ("MD",), ("JJR",), ("RB",), ("NNS",), ("DT",)], "t string")
    assert [r.c for r in df.select(tagging.word_class_of_tag("t").alias("c")).collect()] == ["v", "v", "a", "r", "n", "n"]
