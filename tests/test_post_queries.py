"""Queries over posts whose output is learned or depends on a model: what they promise, given the model's scores."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wordloom.operators.neighbours import nearest_words
from wordloom.plans import posts


def test_decoded_predictions(spark, sf001):
    """The label is the first of the largest probabilities; confidence is that in percent."""
    names = posts.class_names(spark, sf001)
    rows = posts.decode_predictions(spark, sf001).collect()
    actual = {r.post_id: r.sentiment for r in posts.drop_incomplete(spark, sf001).collect()}
    assert {r.post_id for r in rows} == set(actual)
    for r in rows:
        best = max(range(len(names)), key=lambda i: (r.probabilities[i], -i))
        assert (r.predicted, r.predicted_class) == (best, names[best])
        assert r.confidence == pytest.approx(100 * r.probabilities[best])
        assert names[r.actual] == actual[r.post_id]


def test_equal_probabilities_take_the_first_label(spark):
    from wordloom.operators.classify import predicted_label

    rows = spark.createDataFrame([([0.4, 0.4, 0.2], 0), ([0.2, 0.4, 0.4], 1)], "probabilities array<double>, label int")
    assert rows.where(predicted_label() != F.col("label")).count() == 0


def test_unlabelled_posts_get_the_model_class(spark, sf01):
    rows = {r.post_id: r for r in posts.predict_sentiment(spark, sf01).collect()}
    waiting = posts.posts_quarantine(spark, sf01).where("reason = 'missing_label'").select("post_id", "text").distinct()
    scored = posts.sentiment_model(spark, sf01).classifier.predict(waiting).collect()
    assert scored and {r.post_id: (r.predicted_class, r.confidence) for r in scored} == {
        i: (r.sentiment, r.confidence) for i, r in rows.items()}


def test_model_lexicon_agreement(spark, sf001):
    model = {r.post_id: r.predicted_class for r in posts.decode_predictions(spark, sf001).collect()}
    lexicon = {r.post_id: r.label for r in posts.polarity_label(spark, sf001).collect()}
    got = {(r.model_class, r.lexicon_label): r.n for r in posts.model_lexicon_agreement(spark, sf001).collect()}
    assert got == Counter((c, lexicon[i]) for i, c in model.items())


def test_emotion_report(spark, sf01):
    """Posts without a hit have an empty map, posts without a text none."""
    emotions = defaultdict(dict)
    for r in posts.emotion_counts(spark, sf01).collect():
        emotions[r.post_id][r.emotion] = r.n
    labels = {r.post_id: r.label for r in posts.polarity_label(spark, sf01).collect()}
    rows = posts.lexicon_emotion_report(spark, sf01).collect()
    assert {r.post_id: (r.sentiment, r.emotions) for r in rows} == {
        i: (label, None if label is None else emotions.get(i, {})) for i, label in labels.items()}
    assert any(r.emotions == {} for r in rows) and any(r.emotions is None for r in rows)


def test_nearest_words_by_blocks(spark):
    pick = np.random.default_rng(3)
    made = {f"w{i}": pick.integers(-3, 4, 4).tolist() for i in range(90)} | {"zero": [0, 0, 0, 0]}
    made = {w: [float(x) for x in v] for w, v in made.items()}
    queries, known = dict(list(made.items())[:40]), dict(list(made.items())[30:])
    unit = lambda v: np.array(v) / (np.linalg.norm(v) or 1)
    table = lambda words: spark.createDataFrame(list(words.items()), "word string, vector array<float>")
    for block in (7, 1000):
        got = {r.word: (r.neighbours, r.similarity) for r in nearest_words(table(queries), table(known), 5, block).collect()}
        for word, vector in queries.items():
            cosines = {w: float(unit(vector) @ unit(v)) for w, v in known.items()}
            best = sorted(cosines, key=lambda w: (-round(cosines[w], 9), w))[:5]
            assert got[word] == (best, pytest.approx(cosines[best[0]]))
    assert nearest_words(table(queries), table(known).limit(0)).count() == 0


def test_lexicon_expansion(spark, sf001):
    polarity = {r.word: r.polarity for r in spark.read.parquet(f"{sf001}/polarity_lexicon.parquet").where("NOT is_modifier").collect()}
    rows = posts.lexicon_expansion(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.word not in polarity and r.n_occurrences >= 5 and len(set(r.neighbours)) == 10
        assert r.polarity == pytest.approx(sum(polarity[w] for w in r.neighbours) / 10)


def test_posts_are_weighted_by_as_many_tasks_as_their_terms_need(spark, sf001, monkeypatch):
    n = posts.term_counts(spark, sf001).count()
    monkeypatch.setattr(posts, "COUNTS_PER_TASK", n // 40)
    # With the join to the labels, too.
    assert posts.feature_vectors(spark, sf001).rdd.getNumPartitions() >= 40
    assert posts.post_weights(spark, sf001).rdd.getNumPartitions() >= 40
