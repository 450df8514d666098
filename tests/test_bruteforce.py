"""Queries without SQL checked against plain-Python brute force over the same tables, and a skewed input."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from wordloom.functions.missing import NULL_MARKERS
from wordloom.plans import news, posts

# Python's \S+ splits exactly where str.split() does (all Unicode white space).
WS = r"\S+"


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def present(v):
    return v is not None and v not in NULL_MARKERS


def within(estimate, exact, rel=0.05, small=2, limit=40):
    return abs(estimate - exact) <= (small if exact < limit else rel * exact)


def test_approximate_counts_within_bounds(spark, sf01):
    rows = [r for r in table(sf01, "news_articles") if present(r["headline"])]
    by_lang = defaultdict(set)
    n_docs = Counter()
    for r in rows:
        key = r["feed_lang"].strip().lower() if r["feed_lang"] is not None else None
        n_docs[key] += 1
        by_lang[key].update(re.findall(r"[\w]{2,}", r["headline"].lower()))
    got = {r.feed_lang: r for r in news.approx_distinct_terms(spark, sf01).collect()}
    assert set(got) == set(n_docs)
    for key, r in got.items():
        assert r.n_docs == n_docs[key]
        assert within(r.approx_terms, len(by_lang[key]))

    counts = Counter(t for r in rows for t in re.findall(r"[\w]{2,}", r["headline"].lower()))
    total = sum(counts.values())
    top = news.approx_top_terms(spark, sf01).collect()
    assert len(top) == min(100, len(counts))
    for r in top:
        assert abs(r.approx_count - counts[r.term]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    must = {t for t, c in counts.items() if c > hundredth + 0.002 * total}
    assert must <= {r.term for r in top}


def test_a_post_holding_a_third_of_all_rows(spark, tmp_path):
    # Made-up export: post 1 is repeated so that it holds a third of all rows.
    rows = [(1, None, "app", "h", "good good great service", "Positive")] * 300
    rows += [(i, None, "web", f"h{i}", f"word{i % 7} word{i % 5} shared text", ["Negative", "Neutral", "Positive"][i % 3])
             for i in range(2, 602)]
    df = spark.createDataFrame(rows, "post_id long, posted_at timestamp, channel string, author_handle string, "
                                     "text string, sentiment string")
    df.write.parquet(str(tmp_path / "sentiment_posts.parquet"))
    folder = str(tmp_path)
    vocabulary = {r.term: r.df for r in posts.fit_vocabulary(spark, folder).collect()}
    assert vocabulary["shared"] == 600 and vocabulary["word0"] > 5
    assert "good" not in vocabulary or vocabulary["good"] == 300
    split = posts.stratified_split(spark, folder)
    assert split.count() == 900
    test_rows = split.where("split = 'test'").count()
    assert test_rows == 180
    hot = split.where("post_id = 1").groupBy("split").count().collect()
    assert sum(r["count"] for r in hot) == 300
