"""Tokenizers and profiling counts on small hand-written rows, including odd ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordloom.functions import text as X


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("x")).first()["x"]


def test_strip_ascii_punctuation_keeps_unicode_punctuation(spark):
    text = "aujourd'hui 3.14 «quote» ¿qué? ¡sí! — … {x}"
    assert one(spark, text, X.strip_ascii_punctuation) == "aujourdhui 314 «quote» ¿qué ¡sí — … x"


def test_whitespace_pieces(spark):
    assert one(spark, "  Haus,\tund Hof  ", X.whitespace_pieces) == ["Haus,", "und", "Hof"]
    assert one(spark, " ", X.whitespace_pieces) == []


def test_term_tokens(spark):
    assert one(spark, "Don't stop-me now_ok a 42 glücklich", X.term_tokens) == [
        "don", "stop", "me", "now_ok", "42", "glücklich"]


def test_bigrams_cross_sentence_ends(spark):
    assert one(spark, "Red fox. Blue dog", X.unigrams_and_bigrams) == [
        "red", "fox", "blue", "dog", "red fox", "fox blue", "blue dog"]
    assert one(spark, "a", X.unigrams_and_bigrams) == []
    assert one(spark, "solo", X.unigrams_and_bigrams) == ["solo"]


def test_char_ngrams_of_one_word(spark):
    assert sorted(one(spark, "ab", X.char_ngrams)) == sorted(["a", "b", " a", "ab", "b ", " ab", "ab "])
    assert one(spark, "123 !!", X.char_ngrams) == []


def test_char_ngrams_count_every_padded_substring(spark):
    grams = one(spark, "Ab, c", X.char_ngrams)
    expected = []
    for word in ("ab", "c"):
        padded = f" {word} "
        for n in (1, 2, 3):
            expected += [padded[i:i + n] for i in range(len(padded) - n + 1) if padded[i:i + n] != " "]
    assert sorted(grams) == sorted(expected)


def test_treebank_tokens(spark):
    assert one(spark, 'He said "hi" to 3.14 and 1,000 people. Then left.', X.treebank_tokens) == [
        "He", "said", "``", "hi", "''", "to", "3.14", "and", "1,000", "people", ".", "Then", "left", "."]
    assert one(spark, "I can't go", X.treebank_tokens) == ["I", "ca", "n't", "go"]
    assert one(spark, "well-known (test)!", X.treebank_tokens) == ["well-known", "(", "test", ")", "!"]


def test_polarity_tokens(spark):
    assert one(spark, "Not GOOD!! it's", X.polarity_tokens) == ["not", "good", "!", "!", "it's"]


@pytest.mark.parametrize("word", ["a", "né", "𐐨𐐩", "a𐐨b𐐩"])
def test_word_ngrams_in_any_script(spark, word):
    """Three grams per letter and one more, also for letters beyond U+FFFF."""
    padded = f" {word} "
    expected = [padded[i:i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1) if padded[i:i + n] != " "]
    assert sorted(one(spark, word, X.word_ngrams)) == sorted(expected) and len(expected) == 3 * len(word) + 1
