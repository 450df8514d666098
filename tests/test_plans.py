"""Ready-made queries on the small odd tables (nulls, repeated rows, repeated keys): their laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from wordloom.functions.missing import is_missing
from wordloom.plans import console, news, news_text, posts
from wordloom.sources.tables import read_table


def test_profile_corpus_laws(spark, odd):
    rows = news.news_profile_corpus(spark, odd)
    source = read_table(spark, odd, "news_articles")
    assert rows.count() == source.count()
    missing = rows.where(is_missing("headline"))
    assert missing.where(F.col("word_count").isNotNull() | (F.col("detected_language") != "unknown")).count() == 0
    present = rows.where(~is_missing("headline"))
    assert present.where(F.col("word_count").isNull()).count() == 0
    assert present.where((F.col("word_count") == 0) != (F.col("sentence_count") == 0)).count() == 0
    assert rows.where(F.col("word_count") != F.col("token_count")).count() == 0
    langs = {r.detected_language for r in rows.select("detected_language").distinct().collect()}
    trained = {r.lang for r in news.fit_language_profiles(spark, odd).select("lang").distinct().collect()}
    assert langs <= trained | {"unknown"}


def test_text_profile_matches_profile_corpus(spark, odd):
    profile = news.news_text_profile(spark, odd)
    keys = read_table(spark, odd, "news_articles").select("article_id", "ingested_at").distinct().count()
    assert profile.count() == keys
    assert profile.where(F.size("tokens") != F.col("word_count")).count() == 0


def test_split_sentences_law(spark, odd):
    sentences = news.split_sentences(spark, odd)
    joined = sentences.groupBy("article_id", "ingested_at").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "sentence"))), lambda x: x["sentence"]),
                     " ").alias("joined"))
    docs = news.distinct_news(spark, odd, "headline")
    normalised = F.trim(F.regexp_replace("headline", r"[\s\p{Z}\x0B\x1C-\x1F\x85]+", " "))
    check = joined.join(docs, ["article_id", "ingested_at"]).where(F.col("joined") != normalised)
    assert check.count() == 0


def test_whitespace_tokens_law(spark, odd):
    tokens = console.whitespace_tokens(spark, odd)
    assert tokens.where(F.col("token") == "").count() == 0
    rebuilt = tokens.groupBy("request_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]),
                     " ").alias("joined"))
    lines = read_table(spark, odd, "stem_requests")
    normalised = F.trim(F.regexp_replace("line", r"[\s\p{Z}\x0B\x1C-\x1F\x85]+", " "))
    assert rebuilt.join(lines, "request_id").where(F.col("joined") != normalised).count() == 0


def test_stemmer_comparison_law(spark, odd):
    comparison = console.stemmer_comparison(spark, odd)
    occurrences = comparison.agg(F.sum("n_occurrences")).first()[0]
    assert occurrences == console.german_stem_console(spark, odd).count()
    assert comparison.where(F.col("snowball").rlike(r"\p{Lu}") | F.col("porter").rlike(r"\p{Lu}")).count() == 0


def test_lemma_vocabulary_law(spark, odd):
    vocabulary = lemma = console.lemma_vocabulary(spark, odd)
    requests = read_table(spark, odd, "lemma_requests").count()
    assert vocabulary.agg(F.sum("n_requests")).first()[0] == requests
    answered = console.lemma_console(spark, odd)
    assert answered.count() == requests
    joined = answered.join(lemma.withColumnRenamed("lemma", "l2"), ["word", "word_class"])
    assert joined.where(F.col("lemma") != F.col("l2")).count() == 0
    coverage = console.lemma_coverage(spark, odd).collect()
    assert all(r.n_changed <= r.n_in_dictionary <= r.n_requests for r in coverage)


def test_encode_and_split(spark, odd):
    classes = posts.encode_labels(spark, odd).orderBy("label").collect()
    assert [r.label for r in classes] == list(range(len(classes)))
    assert [r.class_name for r in classes] == sorted(r.class_name for r in classes)
    complete = posts.drop_incomplete(spark, odd).count()
    assert sum(r.n_rows for r in classes) == complete
    split_rows = posts.stratified_split(spark, odd)
    assert split_rows.count() == complete
    test_rows = split_rows.where(F.col("split") == "test").count()
    assert test_rows == math.ceil(0.2 * complete)


def test_quarantine_partitions_the_input(spark, odd):
    bad = posts.posts_quarantine(spark, odd)
    assert bad.count() + posts.drop_incomplete(spark, odd).count() == read_table(spark, odd, "sentiment_posts").count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"missing_text", "missing_label",
                                                                            "missing_both"}


def test_feature_vectors_laws(spark, odd):
    vectors = posts.feature_vectors(spark, odd).collect()
    size = vectors[0].size
    for v in vectors:
        assert len(set(v.indices)) == len(v.indices) and all(0 <= i < size for i in v.indices)
        assert v.indices == sorted(v.indices)
        if v.values:
            assert sum(x * x for x in v.values) == pytest.approx(1.0)
    distinct = posts.drop_incomplete(spark, odd).select("post_id").distinct().count()
    assert len(vectors) == distinct


def test_model_outputs(spark, odd):
    probabilities = posts.predict_probabilities(spark, odd).collect()
    for r in probabilities:
        assert sum(r.probabilities) == pytest.approx(1.0, abs=1e-6)
    cells = posts.confusion_matrix(spark, odd)
    k = len(posts.class_names(spark, odd))
    assert cells.count() == k * k
    test_rows = posts.stratified_split(spark, odd).where(F.col("split") == "test").count()
    assert cells.agg(F.sum("n")).first()[0] == test_rows
    report = {r.row: r for r in posts.classification_report(spark, odd).collect()}
    assert report["accuracy"].support == test_rows
    history = posts.training_history(spark, odd).orderBy("epoch").collect()
    assert [h.epoch for h in history] == [1, 2]
    assert all(0 <= h.accuracy <= 1 and 0 <= h.loss <= math.log(1e7) for h in history)
    trained = posts.train_classifier(spark, odd).collect()
    largest_share = max(r.n_train for r in trained) / sum(r.n_train for r in trained)
    assert sum(r.n_correct for r in trained) / sum(r.n_train for r in trained) > largest_share


def test_news_sentiment_prediction_nulls_missing(spark, odd):
    scored = news_text.news_sentiment_prediction(spark, odd)
    docs = news.distinct_news(spark, odd, "headline")
    joined = scored.join(docs, ["article_id", "ingested_at"])
    assert joined.where(is_missing("headline") & F.col("sentiment").isNotNull()).count() == 0
    k = len(posts.class_names(spark, odd))
    bad = joined.where(~is_missing("headline") & ((F.col("confidence") < 100 / k - 1e-9) | (F.col("confidence") > 100)))
    assert bad.count() == 0


def test_lexicon_reports_null_missing_text(spark, odd):
    report = posts.lexicon_valence_report(spark, odd)
    docs = posts.distinct_posts(spark, odd)
    joined = report.join(docs, "post_id")
    assert joined.where(is_missing("text") & (F.col("sentiment").isNotNull() | F.col("emotion").isNotNull())).count() == 0
    assert joined.where(~is_missing("text") & F.col("sentiment").isNull()).count() == 0
    agreement = posts.lexicon_label_agreement(spark, odd)
    shares = agreement.groupBy("sentiment").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)


def test_category_language_mix_shares(spark, odd):
    shares = news.category_language_mix(spark, odd).groupBy("category").agg(F.sum("share").alias("s")).collect()
    assert all(r.s == pytest.approx(1.0) for r in shares)


def test_word_vectors_cover_every_token(spark, odd):
    vectors = news_text.train_word_vectors(spark, odd)
    tokens = news_text.token_vectors(spark, odd)
    assert tokens.where(F.col("vector").isNull()).count() == 0
    assert vectors.where(F.size("vector") != 10).count() == 0


def test_open_output_queries_cover_every_token(spark, odd):
    tokens = news.word_tokens(spark, odd)
    assert tokens.where((F.col("token") == "") | F.col("token").isNull()).count() == 0
    lower = news.lowercase_tokens(spark, odd)
    assert lower.where(F.col("token").rlike(r"\p{Lu}")).count() == 0
    tagged = news_text.pos_tag_corpus(spark, odd)
    assert tagged.count() == tokens.count()
    assert tagged.where(F.col("tag").isNull() | (F.col("tag") == "")).count() == 0
    lemmas = news_text.lemmatize_news_tokens(spark, odd)
    assert lemmas.where(F.col("lemma").isNull() | ~F.col("word_class").isin("n", "v", "a", "r")).count() == 0
    lines = news_text.sentence_tagging_tfidf(spark, odd)
    assert lines.where(F.col("tag").isNull()).count() == 0
    assert lines.where(F.col("tfidf").isNotNull() & ((F.col("tfidf") <= 0) | (F.col("tfidf") > 1))).count() == 0
    vectors = news_text.sentence_word_vectors(spark, odd)
    assert vectors.where(F.col("vector").isNull()).count() == 0
    assert vectors.where(F.size("vector") != 10).count() == 0
