"""Exactly-once sinks, restarts and incremental runs on small made-up feeds."""

from __future__ import annotations

import datetime as dt

import pytest

from wordloom.operators import language as L
from wordloom.sources.tables import NEWS_ARTICLES
from wordloom.streaming import jobs

KEY = ["article_id", "ingested_at"]
COLUMNS = ["article_id", "ingested_at", "headline", "category", "detected_language", "word_count",
           "sentence_count", "token_count"]


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def news_rows():
    # Made-up feed rows: repeats, a correction, a missing headline and a marker.
    return [
        (1, "the cat sat on the mat", None, " politics", None, None, None, "en", ts(1), ts(1, 1)),
        (1, "the cat sat on the mat", None, " politics", None, None, None, "en", ts(1), ts(1, 1)),
        (1, "the cat sat on the big mat", None, "POLITICS", None, None, None, "en", ts(1), ts(3, 1)),
        (2, "le chat est sur le tapis", None, "world", None, None, None, "fr", ts(2), ts(2, 1)),
        (3, None, None, None, None, None, None, "de", ts(2), ts(2, 5)),
        (4, "NA", None, "world", None, None, None, None, None, ts(4, 1)),
        (5, "der hund und die katze", None, "World ", None, None, None, "de", ts(3), ts(5, 1)),
    ]


@pytest.fixture()
def news(spark):
    return spark.createDataFrame(news_rows(), NEWS_ARTICLES)


@pytest.fixture()
def model(spark, news):
    return L.fit_language_profiles(news, "headline", "feed_lang")


def test_hourly_watermark_drops_rows_behind_the_watermark(spark, tmp_path):
    source = tmp_path / "feed"

    def row(article, published, ingested):
        # Made-up feed row with only the fields the hourly job reads.
        return (article, "h", None, "world", None, None, None, "en", published, ingested)

    batches = [
        [row(1, ts(1, 10), ts(1, 11)), row(2, ts(1, 10), ts(1, 11)), row(3, ts(1, 11), ts(1, 12))],
        [row(4, ts(3, 9), ts(3, 10)), row(5, ts(1, 10), ts(3, 10))],   # 5 is late but inside the one-day delay
        [row(6, ts(1, 10), ts(4, 1)), row(7, ts(3, 9), ts(4, 1))],     # 6 is behind the watermark now
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, NEWS_ARTICLES).coalesce(1).write.parquet(str(source / f"part{i}"))
        stream = spark.readStream.schema(NEWS_ARTICLES).option("recursiveFileLookup", True).parquet(str(source))
        jobs.hourly_volume_watermarked(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt"))
    got = {(r.category, r.hour_start): r.n_rows for r in spark.read.parquet(str(tmp_path / "sink")).collect()}
    assert got[("WORLD", ts(1, 10))] == 3
    assert got[("WORLD", ts(1, 11))] == 1
    assert ("WORLD", ts(3, 9)) not in got
