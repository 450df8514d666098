"""TF-IDF: worked examples, vocabulary bounds and ties, vectors."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from wordloom.operators import tfidf


def corpus(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = tfidf.documents(df, ["doc_id"], "text")
    return df, docs, tfidf.term_counts(docs, ["doc_id"], "text", bigrams=False)


def test_worked_example(spark):
    _, docs, counts = corpus(spark, ["red red fox", "red dog", "blue dog"])
    model = tfidf.fit_vocabulary(counts, 3, min_df=1, max_df=1.0)
    idf = dict(zip(model.terms, model.idf))
    assert idf["red"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["fox"] == pytest.approx(1.693147, abs=1e-6)
    got = {(r.doc_id, r.term): r.tfidf for r in tfidf.tfidf_weights(counts, model, ["doc_id"]).collect()}
    expected = {(0, "red"): 0.835592, (0, "fox"): 0.549351, (1, "red"): 0.707107, (1, "dog"): 0.707107,
                (2, "blue"): 0.795961, (2, "dog"): 0.605349}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, abs=1e-6)


def test_terms_are_counted_inside_each_document(spark):
    """Without a table of all terms in a task's memory; the texts are made up."""
    texts = ["red red fox red fox", "", None, "é", "dog", "dog dog Dog cat"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("copies", F.lit(2))
    counts = tfidf.term_counts(df, ["doc_id"], "text")
    assert counts.columns == ["doc_id", "term", "n", "copies"]
    assert sorted(map(tuple, counts.collect())) == [
        (0, "fox", 2, 2), (0, "fox red", 1, 2), (0, "red", 3, 2), (0, "red fox", 2, 2), (0, "red red", 1, 2),
        (4, "dog", 1, 2), (5, "cat", 1, 2), (5, "dog", 3, 2), (5, "dog cat", 1, 2), (5, "dog dog", 2, 2)]
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()


def test_vocabulary_bounds_ties_and_cap(spark):
    texts = ["aa bb cc", "aa bb", "aa cc", "aa dd", "ee ff"]
    _, docs, counts = corpus(spark, texts)
    model = tfidf.fit_vocabulary(counts, len(texts), min_df=2, max_df=0.7, max_features=2)
    # aa is in 4/5 documents (> 0.7), bb and cc tie on total count 2; dd, ee, ff occur once.
    assert model.terms == ("bb", "cc")
    model = tfidf.fit_vocabulary(counts, len(texts), min_df=2, max_df=0.7, max_features=1)
    assert model.terms == ("bb",)


def test_empty_vocabulary_is_an_error(spark):
    _, docs, counts = corpus(spark, ["aa", "bb"])
    with pytest.raises(ValueError):
        tfidf.fit_vocabulary(counts, 2, min_df=5)


def test_repeated_documents_count_in_df(spark):
    df = spark.createDataFrame([(1, "aa bb"), (1, "aa bb"), (2, "aa")], "doc_id long, text string")
    docs = tfidf.documents(df, ["doc_id"], "text")
    counts = tfidf.term_counts(docs, ["doc_id"], "text", bigrams=False)
    model = tfidf.fit_vocabulary(counts, 3, min_df=1, max_df=1.0)
    assert dict(zip(model.terms, model.df)) == {"aa": 3, "bb": 2}


def test_per_document_tfidf_sample_sentence(spark):
    df = spark.createDataFrame([(1, "Bonjour le monde ! Comment ça va aujourd'hui ?"), (2, "!!")],
                               "doc_id long, text string")
    rows = tfidf.per_document_tfidf(df, ["doc_id"], "text").orderBy("index").collect()
    assert [r.term for r in rows] == sorted(["bonjour", "le", "monde", "comment", "ça", "va", "aujourd", "hui"])
    assert all(r.weight == pytest.approx(0.353553, abs=1e-6) for r in rows)
    assert [r["index"] for r in rows] == list(range(8))


def test_featurizer_matches_long_form_and_keeps_empty_documents(spark):
    texts = ["red red fox", "red dog", "blue dog", "", None, "unknown words only"]
    df, docs, counts = corpus(spark, texts)
    model = tfidf.TfidfModel(terms=("blue", "dog", "fox", "red"), df=(1, 2, 1, 2), total=(1, 2, 1, 3), n_docs=3)
    feats = tfidf.Featurizer(model, "text", bigrams=False).transform(df)
    vectors = {r.doc_id: r.v for r in feats.select("doc_id", vector_to_array("features").alias("v")).collect()}
    assert vectors[0] == pytest.approx([0, 0, 0.549351, 0.835592], abs=1e-6)
    for empty in (3, 4, 5):
        assert vectors[empty] == [0.0, 0.0, 0.0, 0.0]
    for v in vectors.values():
        norm = math.sqrt(sum(x * x for x in v))
        assert norm == pytest.approx(1.0) or norm == 0.0


def test_sparse_arrays(spark):
    _, docs, counts = corpus(spark, ["red red fox", "red dog", "zz"])
    model = tfidf.TfidfModel(terms=("dog", "fox", "red"), df=(1, 1, 2), total=(1, 1, 3), n_docs=3)
    arrays = tfidf.sparse_arrays(tfidf.tfidf_weights(counts, model, ["doc_id"]), docs, ["doc_id"])
    got = {r.doc_id: (r.indices, r.values) for r in arrays.collect()}
    assert got[0][0] == [1, 2] and got[1][0] == [0, 2]
    assert got[2] == ([], [])
    assert sum(x * x for x in got[0][1]) == pytest.approx(1.0)


def test_no_python_in_tfidf_plan(spark):
    df, docs, counts = corpus(spark, ["red dog", "blue dog"])
    model = tfidf.fit_vocabulary(counts, 2, min_df=1, max_df=1.0)
    plan = tfidf.tfidf_weights(counts, model, ["doc_id"])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
