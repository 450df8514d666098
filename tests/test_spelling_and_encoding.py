"""Repair of garbled text, and dictionary words spelled nearly like typed ones."""

from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wordloom.functions.encoding import repair_text
from wordloom.operators.spelling import similar_spellings
from wordloom.plans import console, posts


def repaired_piece_by_piece(text: str) -> str:
    """The first piece that is UTF-8 for one character of the two ranges replaced, again and again."""
    while True:
        for start, size in ((i, n) for i in range(len(text)) for n in (2, 3)):
            piece = text[start:start + size]
            try:
                char = piece.encode("latin-1").decode("utf-8")
            except UnicodeError:
                continue
            if len(piece) == size and len(char) == 1 and re.match("[\u0080-ÿ -⇿]", char):
                text = text[:start] + char + text[start + size:]
                break
        else:
            return text


# Texts garbled on purpose.
@pytest.mark.parametrize("garbled, right", [
    ("cafÃ©", "café"), ("Â£20", "£20"), ("«CAFÉ»", "«CAFÉ»"), ("â\u0080\u009chiâ\u0080\u009d", "“hi”"), ("", ""),
    ("naïve — ok", "naïve — ok"), ("é".encode().decode("latin-1").encode().decode("latin-1"), "é")])
def test_repair_examples(garbled, right):
    assert repair_text(garbled) == right == repaired_piece_by_piece(garbled)


@given(st.text(alphabet="aÂÃâ\u0080\u0082\u0083\u0087\u008f¢©¬¿é€", max_size=14))
def test_repair_equals_piecewise_repair(text):
    assert repair_text(text) == repaired_piece_by_piece(text)
    assert repair_text(repair_text(text)) == repair_text(text)


def test_repaired_posts(spark, odd, tmp_path):
    got = {r.post_id: r for r in posts.post_text_repair(spark, odd, str(tmp_path / "posts")).collect()}
    rows = posts.posts(spark, odd)
    for row in rows.collect():
        right = None if row.text is None else repair_text(row.text)
        assert (got[row.post_id].text, got[row.post_id].repaired) == (right, right != row.text)
    written = spark.read.parquet(str(tmp_path / "posts"))
    assert (written.count(), written.columns) == (rows.count(), [*rows.columns, "repaired"])


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def test_similar_spellings(spark):
    words = ["", "a", "hosue", "house", "mouses", "bä", "aaaa", "🦉wl", "x" * 3000]
    entries = ["house", "mouse", "hose", "use", "a", "to", "bär", "owl", "aa", "aaaaaa"]
    got = similar_spellings(spark.createDataFrame([(w,) for w in words], "word string"),
                            spark.createDataFrame([(e,) for e in entries], "suggestion string"))
    assert sorted(map(tuple, got.collect())) == sorted(
        (w, e, edits(w, e)) for w in words[:-1] for e in entries if edits(w, e) <= 2)


def test_lemma_suggestions(spark, sf001):
    got = {}
    for r in console.lemma_suggestions(spark, sf001).collect():
        got.setdefault(r.word, {})[r.rank] = (r.distance, r.suggestion)
        assert r.n_requests > 0
    lemmas = {r.lemma for r in console.read_table(spark, sf001, "lemma_dictionary").select("lemma").collect()}
    assert got and not lemmas & set(got)
    for word in sorted(got)[:20]:
        near = sorted((edits(word, lemma), lemma) for lemma in lemmas if abs(len(word) - len(lemma)) <= 2)
        assert [got[word][i + 1] for i in range(len(got[word]))] == [n for n in near if n[0] <= 2][:5]
    typed = console.lemma_requests(spark, sf001).where(F.lower(F.trim("word")).isin(*got)).count()
    assert typed >= len(got)
