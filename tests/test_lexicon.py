"""Lexicon polarity, valence and emotions: each rule on hand-made lexicons and texts."""

from __future__ import annotations

import pytest

from wordloom.operators import lexicon


@pytest.fixture(scope="module")
def lexicons(spark):
    polarity = spark.createDataFrame(
        [("good", 0.7, 1.0, False), ("bad", -0.7, 1.0, False), ("very", 0.0, 1.3, True), ("great", 0.9, 1.0, False)],
        "word string, polarity double, intensity double, is_modifier boolean")
    modifiers = spark.createDataFrame(
        [("very", 0.293, False), ("barely", -0.293, False), ("not", 0.0, True), ("never", 0.0, True)],
        "word string, boost double, is_negator boolean")
    valence = spark.createDataFrame([("good", 2.0), ("bad", -2.0), (":)", 2.0)], "word string, valence double")
    emotions = spark.createDataFrame(
        [("good", "joy"), ("good", "positive"), ("bad", "anger"), ("bad", "negative")], "word string, emotion string")
    return polarity, modifiers, valence, emotions


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


@pytest.mark.parametrize("text, expected, hits", [
    ("good", 0.7, 1),
    ("very good", 0.91, 1),
    ("not good", -0.35, 1),
    ("not very good", -0.455, 1),
    ("good!", 0.875, 1),
    ("very very GOOD!", 1.0, 1),
    ("good bad", 0.0, 2),
    ("nothing here", 0.0, 0),
    ("great and bad", 0.1, 2),
])
def test_polarity_rules(spark, lexicons, text, expected, hits):
    polarity, modifiers, _, _ = lexicons
    row = lexicon.polarity_scores(docs(spark, [text]), polarity, modifiers, ["id"], "text").first()
    assert row.polarity == pytest.approx(expected)
    assert row.n_hits == hits


@pytest.mark.parametrize("text, compound", [
    ("good", 0.4588),
    ("very good", 0.5095),
    ("not good", -0.357),
    ("good!!", 0.555),
    ("GOOD day", 0.5766),
    ("GOOD", 0.4588),
    ("good but bad", -0.4588),
    ("good??", 0.5204),
    ("good????", 0.6072),
    (":)", 0.4588),
    ("(good)", 0.4588),
    ("   ", 0.0),
    ("no words we know!!!", 0.0),
])
def test_valence_rules(spark, lexicons, text, compound):
    _, modifiers, valence, _ = lexicons
    row = lexicon.valence_scores(docs(spark, [text]), valence, modifiers, ["id"], "text").first()
    assert row.compound == pytest.approx(compound, abs=1e-4)


def test_labels_thresholds(spark):
    df = spark.createDataFrame([(0.0,), (1e-9,), (-1e-9,), (None,), (float("nan"),), (0.05,), (-0.05,), (0.0499,)],
                               "s double")
    rows = df.select(lexicon.polarity_label("s").alias("p"), lexicon.polarity_label("s", long=True).alias("pl"),
                     lexicon.valence_label("s").alias("v")).collect()
    assert [r.p for r in rows] == ["Neutral", "Positive", "Negative", None, None, "Positive", "Negative", "Positive"]
    assert rows[1].pl == "Positive Sentiment"
    assert [r.v for r in rows] == ["Neutral Emotion", "Neutral Emotion", "Neutral Emotion", None, None,
                                   "Positive Emotion", "Negative Emotion", "Neutral Emotion"]


def test_emotion_counts_and_maps(spark, lexicons):
    *_, emotions = lexicons
    d = docs(spark, ["Good good BAD", "nothing", "good-bad"])
    counts = lexicon.emotion_counts(d, emotions, ["id"], "text")
    got = {(r.id, r.emotion): r.n for r in counts.collect()}
    assert got == {(0, "joy"): 2, (0, "positive"): 2, (0, "anger"): 1, (0, "negative"): 1,
                   (2, "joy"): 1, (2, "positive"): 1, (2, "anger"): 1, (2, "negative"): 1}
    maps = {r.id: r.emotions for r in lexicon.emotion_maps(d, counts, ["id"]).collect()}
    assert maps[1] == {}
    assert maps[0] == {"anger": 1, "joy": 2, "negative": 1, "positive": 2}
