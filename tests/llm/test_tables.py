"""Operators that compare documents with each other, against brute-force versions on small tables."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wordloom.llm import exact_dedup, language_model, mixing, repeats, similar_documents, warc


def as_multiset(rows):
    return Counter(tuple(row) for row in rows)


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies(docs, no_docs, rows, weak):
    """Also with an identifier that many chunks share."""
    identifier = (lambda c: F.pmod(F.xxhash64(c), F.lit(3))) if weak else exact_dedup.chunk_identifier
    got = exact_dedup.grouped_copies(docs, identifier=identifier).collect()
    bare = lambda t: "".join(c for c in t or "" if c not in " \t\n\v\f\r")
    groups: dict = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(bare(text), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = as_multiset((doc_id, min(groups[bare(text)])[3], len(groups[bare(text)]),
                            hashlib.sha256(bare(text).encode()).hexdigest()) for doc_id, text, *_ in rows)
    assert as_multiset((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)
    if not weak:
        stays = exact_dedup.without_copies(docs)
        assert (stays.columns, stays.count()) == (docs.columns, len(groups))
        assert exact_dedup.grouped_copies(no_docs).count() == 0


def test_chunks_fall_into_step_again(spark):
    """After an insertion at the front most chunks are the same, in any script."""
    pick = random.Random(8)
    for letters in ("abcdefghilmnoprstu", "абвгдеиклмнопрстуя", "日本語中文字書人大小山川"):
        text = "".join(pick.choices(letters, k=30_000))
        rows = spark.createDataFrame([(text,), ("Something new" + text,)], "text string")
        old, new = (r.chunks for r in rows.select(exact_dedup.chunks_of(F.col("text")).alias("chunks")).collect())
        assert "".join(old).encode("latin-1").decode() == text
        assert len(set(old) & set(new)) >= 0.9 * len(old) and len(old) > 15


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 60)])
def test_similar_documents(docs, no_docs, rows, n, percent):
    sets = [shingles(text, n) for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = lambda i: min((r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None), default=None)
    got = similar_documents.grouped_by_similarity(docs, n, percent / 100)
    assert as_multiset(got.select("doc.doc_id", "_sketch.n_shingles", "_stays.id").collect()) == as_multiset(
        (r[0], len(sets[i]), smallest(i)) for i, r in enumerate(rows))
    stays = similar_documents.without_similar(docs, n, percent / 100)
    assert (stays.columns, stays.count()) == (docs.columns, len(set(group)))
    assert similar_documents.without_similar(no_docs).count() == 0


def test_long_texts_are_screened_before_their_words_are_compared(spark):
    """Random words, made up for the test: every text has 9000 of them, the second shares 95 % with the first, the third 70 %."""
    pick = random.Random(3)
    first = [f"w{pick.random()}" for _ in range(9000)]
    texts = [" ".join(first[:n] + [f"v{pick.random()}" for _ in range(9000 - n)]) for n in (9000, 8550, 6300)]
    sketched = similar_documents.with_sketches(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), "text", 1, 0.8)
    rows = [r["_row"] for r in sketched.orderBy("doc.doc_id").collect()]
    pairs = spark.createDataFrame([(rows[1], rows[0]), (rows[2], rows[0])], "a long, b long")
    assert [tuple(r) for r in similar_documents.plausible(pairs, sketched, 0.8).collect()] == [(rows[1], rows[0])]


@pytest.mark.parametrize("sorted_segments, broadcast", [(400, 100_000), (1, 100_000), (1, 0)])
def test_repeated_strings(docs, no_docs, rows, monkeypatch, sorted_segments, broadcast):
    monkeypatch.setattr(repeats, "SORTED_SEGMENTS", sorted_segments)
    monkeypatch.setattr(repeats, "BROADCAST_HASHES", broadcast)
    data = [(text or "").encode() for _, text, *_ in rows]
    strings = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    expected = Counter()
    for (doc_id, *_), d in zip(rows, data):
        gone = bytearray(len(d))
        for i in range(len(d) - 399):
            if strings[d[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        expected[doc_id, sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)] += 1
    got = repeats.without_repeats(docs).select("doc_id", "n_removed", "n_spans", "kept").collect()
    assert as_multiset((r[0], r[1], r[2], bytes(r[3])) for r in got) == expected
    assert repeats.without_repeats(no_docs).count() == 0


def test_suffix_array():
    pick = random.Random(1)
    for _ in range(200):
        data = bytes(pick.choices(b"abc", k=pick.randint(1, 80))) * pick.choice([1, 3])
        assert repeats.suffix_array(data, 300).tolist() == sorted(range(len(data)), key=lambda i: data[i:])


def test_backoff_scores(docs, no_docs, rows):
    texts = [(r[1] or "").encode().lower().split() for r in rows]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip(t, t[1:]))
    expected = []
    for (doc_id, *_), text in zip(rows, texts):
        own, own_pairs, total = Counter(text), Counter(zip(text, text[1:])), 0.0
        for i, word in enumerate(text):
            before = text[i - 1] if i else None
            if i and (n := pairs[before, word] - own_pairs[before, word]):
                total += math.log(n / (words[before] - own[before]))
            else:
                share = max(words[word] - own[word], 0.4) / (sum(words.values()) - len(text) + 1)
                total += math.log((0.4 if i else 1) * share)
        expected.append((doc_id, len(text), round(total / len(text), 6) if text else None))
    got = language_model.with_backoff_scores(docs).collect()
    assert as_multiset((r.doc_id, r.n_words, r.mean_log_score and round(r.mean_log_score, 6)) for r in got) == as_multiset(expected)
    assert language_model.with_backoff_scores(no_docs).count() == 0


@pytest.mark.parametrize("weights", [
    {"a": 0.9, "b": 0.1}, {"a": 5, "b": 3.3, "c": 0.01, "d": 1.7}, {"a": 1, "b": 0.0001},
    {"a": 9.5, **{f"s{i}": 1 for i in range(19)}}])
def test_every_source_keeps_within_two_rows_of_its_share(weights):
    """At any place, also far into the mix."""
    paths, total = mixing.pair_paths(weights), sum(weights.values())
    for m in [*range(3000), *range(10**10, 10**10 + 3000)]:
        taken = {}
        for name, path in paths.items():
            taken[name] = m
            for pair in reversed(path):
                taken[name] = mixing.rows_among(taken[name], *pair)
            assert abs(taken[name] - m * weights[name] / total) < 2
        assert sum(taken.values()) == m


def test_earliest_deadline_first(spark):
    """Equal to a plain scheduler, and every row has its place between its release and its deadline."""
    pick = random.Random(6)
    cases = [[1], [5, 0, 3], [1, 1, 1], [1000, 1, 23]] + [[pick.choice([0, 1, 2, 7, 30]) for _ in range(9)] + [1] for _ in range(20)]
    table = spark.createDataFrame([(i, q, sum(q)) for i, q in enumerate(cases)], "id int, quotas array<long>, length long")
    for row in table.select("*", mixing.earliest_deadline_first(F.col("quotas"), F.col("length")).alias("places")).collect():
        taken, n = [0] * len(row.quotas), row.length
        for place, got in enumerate(row.places):
            released = [(-(-(k + 1) * n // q), i, k) for i, (k, q) in enumerate(zip(taken, row.quotas)) if k < q and k * n // q <= place]
            deadline, source, k = min(released)
            assert tuple(got) == (source, k) and place < deadline
            taken[source] += 1
        assert taken == row.quotas


def test_mixed_positions(spark):
    """Shares hold until a source runs out; sources without a weight share evenly in what is theirs."""
    sizes = {"a": 3000, "b": 700, "x": 400, "y": 100, None: 50}
    docs = spark.createDataFrame([(i, s) for s, n in sizes.items() for i in range(n)], "doc_id long, source string")
    got = sorted((r.position, r.doc.source or "") for r in mixing.mixed(docs, {"a": 0.897, "b": 0.103}).collect())
    assert [place for place, _ in got] == list(range(4250))
    order = [source for _, source in got]
    others = [s for s in order if s in ("x", "y", "")]
    for m in range(1200):
        assert abs(order[:m].count("a") - m * 0.897 / 1.5) < 3
        assert abs(order[:m].count("b") - m * 0.103 / 1.5) < 3
    for m in range(550):
        assert abs(others[:m].count("y") - m * 100 / 550) < 3


def test_mixing_keeps_every_row(docs, no_docs, rows):
    got = mixing.mixed(docs, {"s0": 3, "s1": 1})
    assert sorted(r[0] for r in got.select("position").collect()) == list(range(len(rows)))
    assert as_multiset(got.select("doc.doc_id", "mixed_as").collect()) == as_multiset(
        (r[0], r[3] if r[3] in ("s0", "s1") else mixing.OTHERS) for r in rows)
    assert mixing.interleaved(docs).columns == docs.columns
    assert mixing.mixed(no_docs).count() == 0


def test_archives_are_a_round_trip(spark, tmp_path):
    pages = [(1, "http://a/b c\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (3, "http://c", None),
             (None, "http://d", "<p>é</p>"), (5, "http://e", "WARC/1.1\r\n\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(table, "page_id", "html"), str(tmp_path / "w"))
    got = warc.read_archives(spark, str(tmp_path / "w")).collect()
    assert {r.kind for r in got} == {"record"} and len(got) == 6
    kinds = Counter((r.payload_digest, r.record_type) for r in got)
    digest = warc.sha1_base32
    assert kinds == {(digest("<p>é</p>".encode()), "response"): 1, (digest("<p>é</p>".encode()), "revisit"): 2,
                     (digest(b""), "response"): 1, (digest(b""), "revisit"): 1, (digest(pages[5][2].encode()), "response"): 1}
    assert {r.refers_to.split(":")[2] for r in got if r.refers_to} == {"1", "3"}


def test_long_records_get_their_own_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 10_000)
    pages = [(i, None, "x" * (4000 if i % 5 == 0 else 9)) for i in range(20)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(warc.with_revisits(table, "page_id", "html", at_least=5000), str(tmp_path / "w"), 10)
    got = warc.read_archives(spark, str(tmp_path / "w")).groupBy("archive").agg(F.count("*"), F.max("payload_bytes")).collect()
    assert sorted(tuple(r)[1:] for r in got if r[2]) == [(2, 4000), (2, 4000), (6, 9), (10, 9)]


@pytest.mark.parametrize("packed", [True, False])
def test_salvage_recovers_later_records(packed):
    """Deliberately damaged archives: bytes changed in the second record, and rubbish before the fourth."""
    records = [warc.record_bytes(f"urn:page:{i}:0", None, f"page {i} ".encode() * 50) for i in range(5)]
    parts = [warc.members(r) if packed else r for r in records]
    damaged = parts[1][:60] + b"???" + parts[1][63:] if packed else parts[1].replace(b"page 1 page", b"page 1 pagE", 1)
    data = b"".join([parts[0], damaged, parts[2], b"rubbish", *parts[3:]])
    found = list(warc.salvage(data))
    assert [r and r["record_id"] for _, _, r in found] == ["urn:page:0:0", None, "urn:page:2:0", None, "urn:page:3:0", "urn:page:4:0"]
    assert [n for _, n, r in found if r is None] == [len(damaged), 7]
    assert sum(n for _, n, _ in found) == len(data)


def test_long_records_span_members():
    record = warc.record_bytes("urn:page:1:0", None, bytes(range(256)) * 70_000)
    data = warc.members(record)
    assert data[-1] == 0
    (offset, length, found), = warc.salvage(data)
    assert (offset, length, found["payload_bytes"]) == (0, len(data), 256 * 70_000)
