"""Noun phrases of tagged tokens, and their monthly counts."""

from __future__ import annotations

from collections import Counter

from wordloom.operators.tagging import noun_phrases
from wordloom.plans import news_text


def test_noun_phrases(spark):
    texts = {1: "The/DT old/JJ Port/NNP city/NN votes/VBZ late/JJ", 2: "Rain/NN heavy/JJ snow/NN", 3: "is/VBZ",
             4: "new/JJ big/JJ deal/NN ,/, deal/NN"}
    rows = [(key, i, *piece.rsplit("/", 1)) for key, text in texts.items() for i, piece in enumerate(text.split())]
    got = noun_phrases(spark.createDataFrame(rows, "id int, pos int, token string, tag string"), ["id"])
    assert sorted(map(tuple, got.collect())) == [
        (1, 1, "old port city", 3), (2, 0, "rain", 1), (2, 1, "heavy snow", 2), (4, 0, "new big deal", 3), (4, 4, "deal", 1)]


def test_monthly_ranks(spark, sf001):
    rows = news_text.headline_noun_phrases(spark, sf001).collect()
    assert rows and len({(r.month, r.phrase) for r in rows}) == len(rows)
    counts = {month: Counter(r.n_articles for r in rows if r.month == month) for month in {r.month for r in rows}}
    for r in rows:
        assert r.rank == 1 + sum(n for size, n in counts[r.month].items() if size > r.n_articles)
        assert r.n_words == len(r.phrase.split(" "))
