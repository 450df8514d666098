"""Stemmers (golden words), word-class normalisation and dictionary lemmas."""

from __future__ import annotations

import pytest
from wordloom.operators import morphology as morph

GERMAN_WORDS = [
    ("spielen", "spiel", "spielen", "spiel"),
    ("Wolken", "wolk", "wolken", "wolk"),
    ("Garten", "gart", "garten", "gart"),
    ("schreiben", "schreib", "schreiben", "schreiben"),
    ("Bücher", "buch", "bücher", "bücher"),
]


def test_stem_vocabulary_runs_once_per_word(spark):
    words = spark.createDataFrame([("laufen",), ("laufen",), ("Laufen",), (None,)], "word string")
    got = {r.word: r.stem for r in morph.stem_vocabulary(words, "word", "snowball").collect()}
    assert got == {"laufen": "lauf", "Laufen": "lauf"}


def test_normalize_word_class(spark):
    df = spark.createDataFrame([("n",), ("V",), ("a",), ("r",), (" n",), ("adj",), ("",), ("x",), (None,)], "t string")
    rows = df.select(morph.normalize_word_class("t").alias("c"), morph.valid_word_class("t").alias("v")).collect()
    assert [r.c for r in rows] == ["n", "v", "a", "r", "n", "n", "n", "n", "n"]
    assert [r.v for r in rows] == [True, True, True, True, False, False, False, False, False]


def test_lemmas(spark):
    dictionary = spark.createDataFrame([("cat", "n"), ("goose", "n"), ("bake", "v"), ("run", "v"), ("good", "a"),
                                        ("box", "n"), ("bak", "v")], "lemma string, word_class string")
    exceptions = spark.createDataFrame([("geese", "n", "goose"), ("running", "v", "run"), ("better", "a", "good")],
                                       "word string, word_class string, lemma string")
    pairs = spark.createDataFrame([("cats", "n"), ("geese", "n"), ("baked", "v"), ("running", "v"), ("better", "a"),
                                   ("Cats", "n"), ("boxes", "n"), ("zzz", "r"), ("cat", "n")],
                                  "word string, word_class string")
    got = {(r.word, r.word_class): r.lemma for r in morph.lemmatize_pairs(pairs, dictionary, exceptions).collect()}
    assert got == {("cats", "n"): "cat", ("geese", "n"): "goose", ("baked", "v"): "bak", ("running", "v"): "run",
                   ("better", "a"): "good", ("Cats", "n"): "Cats", ("boxes", "n"): "box", ("zzz", "r"): "zzz",
                   ("cat", "n"): "cat"}
