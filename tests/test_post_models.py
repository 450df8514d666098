"""Laws of the jobs that train models on posts and headlines."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from wordloom.operators import classify, tfidf
from wordloom.plans import news_terms, post_models, posts


def test_saved_classifier_predicts_as_before(spark, sf001, tmp_path):
    docs = post_models.single_posts(spark, sf001)
    fitted = classify.fit_classifier(docs, tfidf.term_counts(docs, ["post_id"], "text"), "text", "sentiment")
    fitted.save(spark, str(tmp_path / "model"))
    loaded = classify.load_classifier(spark, str(tmp_path / "model"), "text")
    scores = lambda clf: sorted(map(tuple, clf.predict(docs).select("post_id", "predicted_class", "probabilities").collect()))
    assert scores(loaded) == scores(fitted)


def test_drift_counts_the_later_posts(spark, sf001):
    rows = post_models.saved_model_drift(spark, sf001).collect()
    later = post_models.single_posts(spark, sf001).where("posted_at >= '2024-01-01'")
    assert sum(r.n_posts for r in rows) == later.count()
    assert all(r.accuracy == r.n_correct / r.n_posts and str(r.month) >= "2024-01-01" for r in rows)
    with pytest.raises(ValueError):
        post_models.saved_model_drift(spark, sf001, first_day="1999-01-01")


def test_suspect_labels(spark, sf001):
    rows = post_models.suspect_post_labels(spark, sf001).collect()
    assert len({r.post_id for r in rows}) == len(rows) == post_models.single_posts(spark, sf001).count()
    assert {r.fold for r in rows} == set(range(5))
    own = defaultdict(list)
    for r in rows:
        own[r.sentiment].append(r.p_label)
    for r in rows:
        assert r.p_label <= r.p_predicted
        assert r.suspect == (r.predicted != r.sentiment and r.p_predicted >= mean(own[r.predicted]))


def test_classifier_comparison(spark, sf001):
    linear, hidden = post_models.classifier_comparison(spark, sf001).orderBy("hidden_units").collect()
    assert (linear.model, linear.hidden_units, hidden.model, hidden.hidden_units) == ("linear", 0, "hidden", 32)
    assert (linear.n_train, linear.n_test) == (hidden.n_train, hidden.n_test)
    assert linear.chosen == (linear.macro_f1 >= hidden.macro_f1) == (not hidden.chosen)


def test_topics(spark, sf001, tmp_path):
    """Similarity is exact given the topics, and equal headlines share one."""
    rows = {r.article_id: r for r in news_terms.news_topics(spark, sf001, terms_path=str(tmp_path / "terms")).collect()}
    docs = news_terms.latest_headlines(spark, sf001).withColumn("copies", F.lit(1))
    counts = tfidf.term_counts(docs, ["article_id"], "headline")
    weights = defaultdict(dict)
    for r in tfidf.tfidf_weights(counts, tfidf.fit_vocabulary(counts, docs.count()), ["article_id"]).collect():
        weights[r.article_id][r.term] = r.tfidf
    assert len(rows) == docs.count()
    centres, topics = defaultdict(lambda: defaultdict(float)), defaultdict(set)
    for article, terms in weights.items():
        topics[tuple(sorted(terms.items()))].add(rows[article].topic)
        for term, weight in terms.items():
            centres[rows[article].topic][term] += weight
    assert all(len(found) == 1 for found in topics.values())
    for article, row in rows.items():
        if article not in weights:
            assert (row.topic, row.similarity) == (None, None)
            continue
        centre = centres[row.topic]
        length = math.sqrt(sum(w * w for w in centre.values()))
        assert row.similarity == pytest.approx(sum(w * centre[t] for t, w in weights[article].items()) / length)
        assert 0 <= row.topic < 20
    terms = spark.read.parquet(str(tmp_path / "terms")).collect()
    assert {r.topic for r in terms} == set(centres) and all(1 <= r["rank"] <= 10 for r in terms)


def test_reasons_equal_scoring_without_the_term(spark, sf001):
    clf = posts.sentiment_model(spark, sf001).classifier
    docs = clf.featurizer().transform(posts.post_documents(spark, sf001).orderBy("post_id").limit(25))
    reasons = defaultdict(list)
    for r in post_models.prediction_reasons(spark, sf001).orderBy("post_id", "rank").collect():
        reasons[r.post_id].append((r.rank, r.term, r.predicted_class, r.effect))
    for doc in docs.collect():
        before = clf.model.predictProbability(doc.features)
        best, found = int(before.toArray().argmax()), []
        for index in doc.features.indices.tolist():
            without = {i: v for i, v in zip(doc.features.indices.tolist(), doc.features.values.tolist()) if i != index}
            effect = before[best] - clf.model.predictProbability(Vectors.sparse(clf.tfidf.size, without))[best]
            found.append((-round(effect, 9), clf.tfidf.terms[index]))
        found = [(i + 1, term, clf.class_names[best], pytest.approx(-effect, abs=1e-8))
                 for i, (effect, term) in enumerate(sorted(found)[:3]) if effect < 0]
        assert reasons[doc.post_id] == found


def test_calibration_bands(spark, sf01, tmp_path):
    path = str(tmp_path / "correction")
    rows = sorted(post_models.confidence_calibration(spark, sf01, correction_path=path).collect())
    assert all(r.band * 10 <= r.confidence <= r.band * 10 + 10 and r.accuracy == r.n_correct * 100 / r.n_posts for r in rows)
    corrected = [r.corrected for r in rows]
    assert corrected == sorted(corrected) and 0 <= corrected[0] and corrected[-1] <= 100
    unseen = posts.scored_posts(spark, sf01).where("test_copies = copies").count()
    assert 0.4 * unseen < sum(r.n_posts for r in rows) < 0.6 * unseen
    assert rows == sorted(post_models.confidence_calibration(spark, sf01).collect())
