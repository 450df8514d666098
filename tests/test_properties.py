"""Property tests over generated strings (each example list runs as one Spark job)."""

from __future__ import annotations

import math
import string

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordloom.functions import text as X
from wordloom.operators import split

# Letters, digits, ASCII punctuation, Unicode spaces and a few quotes and marks.
ALPHABET = st.sampled_from(list(string.ascii_letters + string.digits + string.punctuation)
                           + [" ", "\t", "\n", " ", " ", "　", "\x0b", "\x85", "«", "»", "“", "”",
                              "é", "ß", "İ", "́", "ж", "क"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def evaluate(spark, texts, *exprs):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [tuple(r)[1:] for r in df.select("i", *exprs).orderBy("i").collect()]


@SETTINGS
@given(TEXTS)
def test_whitespace_pieces_rejoin_to_normalised_text(spark, texts):
    rows = evaluate(spark, texts, X.whitespace_pieces("t"))
    for text, (pieces,) in zip(texts, rows):
        assert pieces == text.split()


@SETTINGS
@given(TEXTS)
def test_strip_punctuation_is_idempotent_and_exact(spark, texts):
    rows = evaluate(spark, texts, X.strip_ascii_punctuation("t").alias("s"),
                    X.strip_ascii_punctuation(X.strip_ascii_punctuation("t")))
    for text, (once, twice) in zip(texts, rows):
        assert once == twice == "".join(c for c in text if c not in string.punctuation)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcxyzéüж")), min_size=1, max_size=12),
                min_size=1, max_size=20))
def test_word_grams_count(spark, words):
    rows = evaluate(spark, words, F.size(X.word_ngrams("t")), X.char_ngrams("t"))
    for word, (n, whole_text_grams) in zip(words, rows):
        assert n == 3 * len(word) + 1
        assert len(whole_text_grams) == n


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(0, 9), st.integers(2, 10_000), min_size=1, max_size=6),
       st.floats(0.05, 0.5))
def test_split_quotas_are_exact_and_proportional(counts, fraction):
    quotas = split.split_quotas(counts, fraction)
    n = sum(counts.values())
    test_total = sum(t for _, t in quotas.values())
    train_total = sum(tr for tr, _ in quotas.values())
    assert train_total + test_total == n
    assert test_total == math.ceil(fraction * n)
    m = n - test_total
    for k, (tr, te) in quotas.items():
        assert tr + te == counts[k]
        assert abs(tr - counts[k] * m / n) < 1 + 1e-9
