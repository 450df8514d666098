"""Token counts, packing, quality measures and license notices against plain versions."""

from __future__ import annotations

import re
import zlib
from array import array

import pytest
from tokenizers import Tokenizer

from wordloom.llm import licenses, packing, quality, token_counts
from wordloom.llm.common import tokenizer_text

VOCABULARY = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(tokenizer_text(VOCABULARY))


@pytest.mark.parametrize("text", ["", "It's A test, isn't it?", "ΣΑΣ İI ǅ ﬁ ½²٣", "a\x1cb\x85c\xa0d", "x<|endoftext|>y 'LL",
                                  "é É", "word" * 200, "👍🏽👨‍👩‍👧 中文", "\0﻿"])
def test_counts_equal_the_tokenizers(tokenizer, text):
    expected = len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert token_counts.counter_for(tokenizer_text(VOCABULARY)).count(text) == expected


def test_token_counts_of_a_table(docs, no_docs, rows, tokenizer):
    got = token_counts.with_token_counts(docs, tokenizer_text(VOCABULARY)).select("doc_id", "n_tokens").collect()
    expected = [(r[0], len(tokenizer.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))
    assert token_counts.with_token_counts(no_docs, tokenizer_text(VOCABULARY)).count() == 0


def test_packing_is_a_round_trip(docs, no_docs, rows, tokenizer):
    pieces = packing.pack_documents(docs, tokenizer_text(VOCABULARY), size=64).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for inside in by_sequence.values():
        at = 0
        for p in sorted(inside, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == 64 or at & (at - 1) == 0 and at < 64
    single = {i: t for i, t, *_ in rows if i is not None and i != rows[6][0]}
    for doc_id, text in single.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(array("I", ids[at:at + p.length]).tobytes())
            at += p.length
        assert at == len(ids)
    assert packing.pack_documents(no_docs, tokenizer_text(VOCABULARY)).count() == 0


def test_repeated_windows():
    words = "a b c d e x a b c d e f".split()
    assert quality.repeated_window_words(words) == 10
    assert quality.repeated_window_words(["a"] * 8) == 8
    assert quality.measure("a#b\n\n \na#b\nA!") == (3, 8, 2, 1, 0, 3, 1)
    assert quality.measure(None) == (0,) * 7


def test_binomial_bound():
    assert quality.chance_of_at_most(0, 100, 0.02) == pytest.approx(0.98 ** 100)
    assert quality.chance_of_at_most(1, 3, 0.5) == pytest.approx(0.5)
    assert quality.chance_of_at_most(5, 5, 0.3) == pytest.approx(1)


def test_rules_need_proof(spark, tmp_path):
    """Junk is rejected once enough good documents are labelled, and never by a rule they fail."""
    clean, junk = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}###" for i in range(20))
    rows = [(i, clean, "en") for i in range(1500)] + [(9000, junk, "en"), (9001, junk, "fr"), (9002, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(1500)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.good_documents(docs, labels).collect()}
    assert kept == {*range(1500), 9001}
    assert quality.good_documents(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("n, proven", [(140, False), (160, True)])
def test_few_labels_prove_all_rules_together(spark, n, proven):
    """With one language, 149 good documents that no rule rejects prove a share of at most 2 %."""
    clean, junk = " ".join(f"w{i}" for i in range(20)), " ".join(f"w{i}$$$" for i in range(20))
    docs = spark.createDataFrame([(i, clean, "de") for i in range(n)] + [(9000, junk, "de")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(n)], "doc_id long, quality int")
    assert quality.good_documents(docs, labels).count() == n + (not proven)


def test_license_places(spark, no_docs):
    texts = ["MIT-License, mit license! Apache License version 2.0 (CC BY-NC 4.0)", None, "", "gnu general public licence",
             "Released under the GNU General Public License v3", "transmit license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in licenses.scanned(docs).collect()}
    assert tuple(got[0])[1:7] == (14, 4, 0, 9, "apache,cc-by,mit", "apache,apache-2.0,cc-by,cc-by-nc-4.0,mit")
    assert tuple(got[1])[1:] == (0, 0, None, None, "", "", 0.0)
    assert (got[3].n_base, got[3].labels) == (0, "gpl")
    assert (got[4].first_word, got[4].base_labels, got[4].labels) == (3, "gpl", "gpl,gpl-3")
    assert (got[5].n_base, got[5].labels) == (0, "")
    assert licenses.scanned(no_docs).count() == 0
    assert all(re.compile(rule[3]) for rule in licenses.signature_rules())


def wordings(pattern):
    """All texts that a rule's pattern matches."""
    if part := re.search(r"\(\?:([^()]*)\)(\??)|\[(\w+)\]|(.)\?", pattern):
        group, optional, letters, letter = part.groups()
        choices = group.split("|") if group is not None else list(letters or letter)
        choices += [""] if optional or letter else []
        return [text for c in choices for text in wordings(pattern[:part.start()] + c + pattern[part.end():])]
    return [pattern]


def test_every_license_rule_finds_its_wordings(spark):
    rules = licenses.signature_rules()
    texts = [(label, text) for _, label, _, pattern, _ in rules for text in wordings(pattern)]
    docs = spark.createDataFrame([(i, text.upper().replace(" ", "\n")) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in licenses.scanned(docs).collect()}
    assert [(label, text, got[i]) for i, (label, text) in enumerate(texts) if label not in got[i]] == []


@pytest.mark.parametrize("text, label", [
    ("Released under the GNU GPL version 3.", "gpl,gpl-3"), ("GPLv3 license", "gpl-3"), ("LGPLv2", "lgpl-2"),
    ("Creative Commons Attribution 4.0 International", "cc-by-4.0"), ("Distributed under Apache 2.0", "apache-2.0"),
    ("BSD 3-Clause", "bsd-3-clause"), ("It is in the public\ndomain.", "public-domain"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit")])
def test_license_notices_without_the_word(spark, text, label):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert licenses.scanned(docs).first().labels == label
