"""Language profiles and detection against a brute-force scorer on small rows."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

from wordloom.operators import language as L

TRAINING = [
    ("the cat sat on the mat", "en"), ("the dog and the bird", "en"), ("a house by the river", "en"),
    ("le chat est sur le tapis", "fr"), ("le chien et la maison", "fr"), ("une maison près de la rivière", "fr"),
    ("der hund und die katze", "de"), ("das haus am fluss", "DE "), ("die maus ist klein", "de"),
    ("NA", "en"), (None, "fr"), ("ignored without a language", None),
]


def grams(text: str) -> list[str]:
    words = re.findall(r"[^\W\d_]+", text[:10000].lower()) if text else []
    words = ["".join(ch for ch in w) for w in words]
    out = []
    for w in words:
        p = f" {w} "
        for n in (1, 2, 3):
            out += [p[i:i + n] for i in range(len(p) - n + 1) if p[i:i + n] != " "]
    return out


def brute_force(train, texts):
    counts: dict[str, Counter] = {}
    for text, lang in train:
        if text is None or lang is None or text == "NA":
            continue
        counts.setdefault(lang.strip().lower(), Counter()).update(grams(text))
    vocab = set().union(*counts.values())
    out = {}
    for key, text in texts:
        scores = {}
        known = [g for g in grams(text) if g in vocab]
        if not known:
            out[key] = "unknown"
            continue
        for lang, c in counts.items():
            denom = sum(c.values()) + 0.5 * len(vocab)
            scores[lang] = sum(math.log((c[g] + 0.5) / denom) for g in known)
        best = max(scores.values())
        out[key] = min(lang for lang, s in scores.items() if s == best)
    return out


def test_profiles_match_brute_force(spark):
    df = spark.createDataFrame(TRAINING, "text string, lang string")
    model = L.fit_language_profiles(df, "text", "lang")
    got = {(r.lang, r.gram): (r.n, r.log_prob) for r in model.profiles.collect()}
    counts: dict[str, Counter] = {}
    for text, lang in TRAINING:
        if text and lang and text != "NA":
            counts.setdefault(lang.strip().lower(), Counter()).update(grams(text))
    vocab = set().union(*counts.values())
    expected = {}
    for lang, c in counts.items():
        denom = sum(c.values()) + 0.5 * len(vocab)
        for g, n in c.items():
            expected[(lang, g)] = (n, math.log((n + 0.5) / denom))
    assert got.keys() == expected.keys()
    for k, (n, lp) in expected.items():
        assert got[k][0] == n and abs(got[k][1] - lp) < 1e-9


def test_detection_matches_brute_force_and_handles_odd_texts(spark):
    train = spark.createDataFrame(TRAINING, "text string, lang string")
    model = L.fit_language_profiles(train, "text", "lang")
    texts = [(1, "the bird sat by the river"), (2, "la maison et le chat"), (3, "die katze und das haus"),
             (4, "42 !!!"), (5, None), (6, "NA"), (7, "   "), (8, "the bird sat by the river"),
             (9, "qqq zzz"), (10, "Émile à la maison")]
    docs = spark.createDataFrame(texts, "id long, text string")
    got = {r.id: r.detected_language for r in L.detect_language(docs, model, ["id"], "text").collect()}
    expected = brute_force(TRAINING, [(k, t) for k, t in texts if t not in (None, "NA")])
    expected.update({5: "unknown", 6: "unknown"})
    assert got == expected
    assert got[1] == got[8] == "en"
    assert got[4] == got[7] == "unknown"


def test_combining_marks_stay_inside_words(spark):
    text = unicodedata.normalize("NFD", "café")
    df = spark.createDataFrame([(text, "fr")], "text string, lang string")
    model = L.fit_language_profiles(df, "text", "lang")
    assert {r.gram for r in model.profiles.collect()} >= {" ca", "é "}


def test_each_distinct_word_is_scored_once(spark):
    model = L.fit_language_profiles(spark.createDataFrame(TRAINING, "text string, lang string"), "text", "lang")
    docs = spark.createDataFrame([("the cat the cat",), ("The river",), ("qqq",), (None,)], "text string")
    assert sorted(r._word for r in L.word_scores(docs, model, "text").collect()) == ["cat", "river", "the"]
