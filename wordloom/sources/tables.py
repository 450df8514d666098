"""Explicit schemas and readers for the corpus tables.

Every reader declares its schema instead of inferring it, so a file with an
unexpected column type fails at read time rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NEWS_ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("headline", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("authors", T.StringType()),
    T.StructField("keywords", T.ArrayType(T.StringType())),
    T.StructField("link", T.StringType()),
    T.StructField("feed_lang", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

SENTIMENT_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("author_handle", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

STEM_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LEMMA_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("entered_at", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("word_class", T.StringType()),
])

LEMMA_DICTIONARY = T.StructType([
    T.StructField("lemma", T.StringType()),
    T.StructField("word_class", T.StringType()),
])

LEMMA_EXCEPTIONS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("word_class", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

TAG_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("tag", T.StringType()),
])

ABBREVIATIONS = T.StructType([
    T.StructField("abbreviation", T.StringType()),
])

POLARITY_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
    T.StructField("is_modifier", T.BooleanType()),
])

VALENCE_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("valence", T.DoubleType()),
])

MODIFIER_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("boost", T.DoubleType()),
    T.StructField("is_negator", T.BooleanType()),
])

EMOTION_LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("emotion", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "news_articles": NEWS_ARTICLES,
    "sentiment_posts": SENTIMENT_POSTS,
    "stem_requests": STEM_REQUESTS,
    "lemma_requests": LEMMA_REQUESTS,
    "lemma_dictionary": LEMMA_DICTIONARY,
    "lemma_exceptions": LEMMA_EXCEPTIONS,
    "tag_lexicon": TAG_LEXICON,
    "abbreviations": ABBREVIATIONS,
    "polarity_lexicon": POLARITY_LEXICON,
    "valence_lexicon": VALENCE_LEXICON,
    "modifier_words": MODIFIER_WORDS,
    "emotion_lexicon": EMOTION_LEXICON,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the corpus with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, path).news_articles``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
