"""Queries over the news feed: profiling, language, tokens, sentences, data quality.

Each function takes a session and the folder holding the Parquet tables and
returns a DataFrame. News rows are keyed by (article_id, ingested_at); rows
equal in that key are exact copies, so per-text work runs once per key and
is joined (or weighted) back when repeats must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.missing import NULL_MARKERS, is_present
from wordloom.functions.text import (normalize_label, normalize_lang, strip_ascii_punctuation, term_tokens, treebank_tokens,
                                     whitespace_pieces)
from wordloom.functions.time import utc_date
from wordloom.operators import language as lang_ops
from wordloom.operators import profile as prof
from wordloom.operators.partitioning import spread
from wordloom.operators.sentences import split_sentences as split_sentences_op
from wordloom.operators.summaries import central_sentences
from wordloom.plans import sql_fragments as S
from wordloom.plans.common import NEWS_KEY, fitted
from wordloom.session import materialize
from wordloom.sources.tables import read_table


def news(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "news_articles")


def news_language_model(spark: SparkSession, tables_dir: str) -> lang_ops.LanguageProfiles:
    """Profiles fitted on every news row with a present headline and a declared language."""
    return fitted(spark, tables_dir, "news_articles", "news_language_model",
                  lambda: lang_ops.fit_language_profiles(news(spark, tables_dir), "headline", "feed_lang"))


def fit_language_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Character n-gram profiles (lang, gram, n, log_prob) fitted on the declared feed languages."""
    return news_language_model(spark, tables_dir).profiles


def detect_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most likely language of every distinct news item version, or 'unknown'."""
    return lang_ops.detect_language(news(spark, tables_dir), news_language_model(spark, tables_dir),
                                    NEWS_KEY, "headline")


def profiled_news(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every news row plus detected_language, word_count, sentence_count, token_count (lazy)."""
    return prof.profile_corpus(news(spark, tables_dir), news_language_model(spark, tables_dir), NEWS_KEY, "headline")


def news_profile_corpus(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Profile every headline and write the profiled table; returns the written table.

    Without ``output_path`` the table goes to a fresh folder under the
    checkpoint folder and is reused by the summaries of the same session.
    """
    if output_path is not None:
        profiled_news(spark, tables_dir).write.parquet(output_path)
        return spark.read.parquet(output_path)
    return fitted(spark, tables_dir, "news_articles", "news_profile_corpus",
                  lambda: materialize(profiled_news(spark, tables_dir), "news_profile_corpus"))


def news_text_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language, counts and lower-cased token list of each distinct news item version."""
    return prof.text_profile(news(spark, tables_dir), news_language_model(spark, tables_dir), NEWS_KEY, "headline")


def distinct_news(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return news(spark, tables_dir).select(*NEWS_KEY, *cols).dropDuplicates(NEWS_KEY)


def latest_headlines(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    """(article_id, headline, further columns) of each article's latest version, if that has a headline."""
    latest = news(spark, tables_dir).groupBy("article_id").agg(
        F.max_by(F.struct("headline", *cols), "ingested_at").alias("version"))
    return latest.select("article_id", "version.*").where(is_present("headline"))


def text_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, sentence and token counts of every distinct headline after ASCII punctuation is deleted."""
    docs = distinct_news(spark, tables_dir, "headline")
    return docs.select(*NEWS_KEY, prof.word_count("headline").alias("word_count"),
                       prof.sentence_count("headline").alias("sentence_count"),
                       prof.token_count("headline").alias("token_count"))


def strip_punctuation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct headline with the 32 ASCII punctuation characters deleted."""
    docs = distinct_news(spark, tables_dir, "headline")
    return docs.select(*NEWS_KEY, strip_ascii_punctuation("headline").alias("stripped"))


def _token_rows(spark: SparkSession, tables_dir: str, lower: bool) -> DataFrame:
    docs = distinct_news(spark, tables_dir, "headline").where(is_present("headline"))
    text = F.lower("headline") if lower else F.col("headline")
    return docs.select(*NEWS_KEY, F.posexplode(treebank_tokens(text)).alias("pos", "token"))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treebank-style tokens of every raw headline, case kept: (article_id, ingested_at, pos, token)."""
    return _token_rows(spark, tables_dir, lower=False)


def lowercase_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Treebank-style tokens of every lower-cased headline: (article_id, ingested_at, pos, token)."""
    return _token_rows(spark, tables_dir, lower=True)


def split_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentences of every distinct raw headline, not breaking after abbreviations or initials."""
    docs = distinct_news(spark, tables_dir, "headline")
    return split_sentences_op(docs, read_table(spark, tables_dir, "abbreviations"), NEWS_KEY, "headline")


def news_sentence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per news item version: real sentences of headline and teaser, and how long the teaser's are in words.

    Punctuation is still in place, unlike in ``text_counts``. A missing text gives null, a blank one 0.
    """
    docs = distinct_news(spark, tables_dir, "headline", "short_description")
    texts = docs.select(*NEWS_KEY, F.explode(F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("text")) for c in
                                                       ("headline", "short_description")])).alias("t")).select(*NEWS_KEY, "t.*")
    found = split_sentences_op(texts, read_table(spark, tables_dir, "abbreviations"), [*NEWS_KEY, "field"], "text")
    words = F.when(F.col("field") == "short_description", F.size(whitespace_pieces("sentence")))
    counts = found.groupBy(*NEWS_KEY).agg(
        F.count_if(F.col("field") == "headline").alias("headline_sentences"), F.count(words).alias("description_sentences"),
        F.sum(words).alias("description_words"), F.max(words).alias("longest_sentence"))
    number = lambda column, text: F.when(F.col(text), F.coalesce(column, F.lit(0))).cast("int").alias(column)
    # Which texts are there is all that the join needs, so the texts themselves move once.
    items = news(spark, tables_dir).groupBy(*NEWS_KEY).agg(
        *[F.first(is_present(c)).alias(c) for c in ("headline", "short_description")])
    return items.join(counts, NEWS_KEY, "left").select(
        *NEWS_KEY, number("headline_sentences", "headline"),
        *[number(c, "short_description") for c in ("description_sentences", "description_words", "longest_sentence")],
        F.when(F.col("short_description"), F.try_divide("description_words", "description_sentences"))
        .alias("words_per_sentence"))


def teaser_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most central sentences of each article's latest teaser."""
    latest = news(spark, tables_dir).groupBy("article_id").agg(F.max_by("short_description", "ingested_at").alias("teaser"))
    found = split_sentences_op(latest, read_table(spark, tables_dir, "abbreviations"), ["article_id"], "teaser")
    return central_sentences(found, "article_id")


def language_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detected language: headline count, mean and maximum word count."""
    rows = news_profile_corpus(spark, tables_dir)
    return rows.groupBy("detected_language").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.avg("word_count").alias("avg_word_count"),
        F.max("word_count").cast("int").alias("max_word_count"))


def category_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: the share of each detected language and the mean headline length."""
    rows = news_profile_corpus(spark, tables_dir).withColumn("category", normalize_label("category"))
    counts = rows.groupBy("category", "detected_language").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("word_count").alias("avg_word_count"))
    per_category = Window.partitionBy("category")
    return counts.select("category", "detected_language", "n_rows",
                         (F.col("n_rows") / F.sum("n_rows").over(per_category)).alias("share"),
                         "avg_word_count")


def feed_language_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News items whose declared feed language differs from the detected one."""
    declared = distinct_news(spark, tables_dir, "feed_lang").where(F.col("feed_lang").isNotNull())
    detected = detect_language(spark, tables_dir)
    return (declared.join(detected, NEWS_KEY)
            .select(*NEWS_KEY, normalize_lang("feed_lang").alias("declared"), "detected_language")
            .where(F.col("declared") != F.col("detected_language")))


def language_detection_accuracy(spark: SparkSession, tables_dir: str, holdout_modulus: int = 5) -> DataFrame:
    """Held-out agreement of the detector with the declared language, per declared language.

    Rows whose article_id is divisible by ``holdout_modulus`` are held out;
    profiles are fitted on the other rows only.
    """
    rows = news(spark, tables_dir)
    held_out = (F.col("article_id") % holdout_modulus) == 0
    model = lang_ops.fit_language_profiles(rows.where(~held_out), "headline", "feed_lang")
    test = rows.where(held_out & is_present("headline") & F.col("feed_lang").isNotNull())
    keyed = test.select(*NEWS_KEY, "headline", normalize_lang("feed_lang").alias("declared"))
    detected = lang_ops.detect_language(keyed, model, NEWS_KEY, "headline")
    scored = keyed.join(detected, NEWS_KEY, "left")
    return scored.groupBy("declared").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("detected_language") == F.col("declared")).alias("n_correct"),
        F.count_if(F.col("detected_language") == lang_ops.UNKNOWN).alias("n_unknown"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def corpus_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` news rows in arrival order with the total row count on each."""
    rows = news(spark, tables_dir)
    total = rows.count()
    first = rows.orderBy("ingested_at", "article_id").limit(n)
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("ingested_at", "article_id")))
    return ranked.select(F.col("rank").cast("int").alias("rank"), "article_id", "ingested_at", "headline", "category",
                         F.lit(total).cast("bigint").alias("n_rows"))


def news_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of missing headlines, marker headlines, exact copies, corrections and late rows."""
    rows = news(spark, tables_dir)
    versions = rows.groupBy(*NEWS_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("headline").alias("headline"),
        F.first("published_at").alias("published_at"))
    first_seen = F.min("ingested_at").over(Window.partitionBy("article_id"))
    versions = versions.withColumn("is_correction", F.col("ingested_at") > first_seen)
    late = (F.col("published_at").isNotNull()
            & (F.unix_micros("ingested_at") - F.unix_micros("published_at") > 86_400_000_000))
    c = F.col("copies")
    return versions.groupBy(utc_date("ingested_at").alias("day")).agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(F.col("headline").isNull(), c).otherwise(0)).alias("n_null_headline"),
        F.sum(F.when(F.col("headline").isin(*NULL_MARKERS), c).otherwise(0)).alias("n_marker_headline"),
        F.sum(c - 1).alias("n_exact_copies"),
        F.sum(F.when(F.col("is_correction"), c).otherwise(0)).alias("n_corrections"),
        F.sum(F.when(late, c).otherwise(0)).alias("n_late"),
    )


def approx_headline_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of headline word count per category."""
    rows = spread(news(spark, tables_dir)).select(normalize_label("category").alias("category"),
                                                  prof.word_count("headline").alias("word_count"))
    q = F.percentile_approx("word_count", [0.5, 0.9], accuracy)
    return (rows.where(F.col("word_count").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("category", "n_rows", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per declared feed language: headline count and the approximate number of distinct terms."""
    rows = spread(news(spark, tables_dir).where(is_present("headline")))
    per_doc = rows.groupBy(normalize_lang("feed_lang").alias("feed_lang")).agg(F.count(F.lit(1)).alias("n_docs"))
    terms = (rows.select(normalize_lang("feed_lang").alias("feed_lang"), F.explode(term_tokens("headline")).alias("t"))
             .groupBy("feed_lang").agg(F.approx_count_distinct("t", rsd).alias("approx_terms")))
    return (per_doc.join(terms, per_doc["feed_lang"].eqNullSafe(terms["feed_lang"]), "left")
            .select(per_doc["feed_lang"], "n_docs", F.coalesce("approx_terms", F.lit(0)).cast("bigint").alias("approx_terms")))


def approx_top_terms(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent headline terms of the whole feed with their counts.

    Counts come from a map-side-combined aggregation, so they are exact (and
    hence within any approximation bound) at the cost of one shuffle of
    partial counts; the top-k is a distributed take-ordered.
    """
    rows = spread(news(spark, tables_dir).where(is_present("headline")))
    counts = rows.select(F.explode(term_tokens("headline")).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), "term").limit(k)


def headline_language_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared-by-detected language counts over rows with a headline and a declared language.

    Shows which languages the detector takes for which declared feed
    language; rows count with their repeats.
    """
    rows = news(spark, tables_dir).where(is_present("headline") & F.col("feed_lang").isNotNull())
    detected = detect_language(spark, tables_dir)
    return (rows.select(*NEWS_KEY, normalize_lang("feed_lang").alias("declared"))
            .join(detected, NEWS_KEY)
            .groupBy("declared", "detected_language").agg(F.count(F.lit(1)).alias("n_rows")))


# Separators between names in the authors field, and the by-line prefix.
AUTHOR_SEPARATORS = r",\s+|\s+and\s+|\s+&\s+"
BYLINE_PREFIX = r"^(?i)by\s+"


def news_author_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles per author and category: authors split on ', ', ' and ', ' & ', a leading 'By ' removed.

    An article counts once per author and category, however many versions
    or copies name that author.
    """
    rows = news(spark, tables_dir).where(F.col("authors").isNotNull())
    names = F.split(F.regexp_replace(F.trim("authors"), BYLINE_PREFIX, ""), AUTHOR_SEPARATORS)
    authors = rows.select("article_id", normalize_label("category").alias("category"),
                          F.explode(names).alias("author")).where(F.trim("author") != "")
    return authors.groupBy(F.trim("author").alias("author"), "category").agg(
        F.countDistinct("article_id").alias("n_articles"))


# Reference SQL (DuckDB, tables registered as views under their names) ---------

STRIPPED_HEADLINES_SQL = f"""
SELECT DISTINCT article_id, ingested_at, {S.strip_punct('headline')} AS stripped FROM news_articles"""

HEADLINE_COUNTS_SQL = f"""
SELECT DISTINCT article_id, ingested_at, {S.profile_counts('headline')} FROM news_articles"""

HEADLINE_SENTENCES_SQL = f"""
SELECT n.article_id, n.ingested_at, s.pos, s.sentence
FROM ({S.sentences(S.DISTINCT_NEWS, 'doc_key', 'headline')}) s JOIN ({S.DISTINCT_NEWS}) n USING (doc_key)"""

LANGUAGE_PROFILES_SQL = f"SELECT lang, gram, n, log_prob FROM ({S.language_profiles()})"

DETECTED_LANGUAGE_SQL = f"""
SELECT n.article_id, n.ingested_at, d.detected_language
FROM ({S.detected_languages(S.DISTINCT_NEWS, 'doc_key', 'headline')}) d JOIN ({S.DISTINCT_NEWS}) n USING (doc_key)"""

PROFILED_NEWS_SQL = S.NEWS_PROFILED

TEXT_PROFILE_SQL = f"""
SELECT article_id, ingested_at, language, word_count, sentence_count, tokens FROM (
  SELECT n.article_id, n.ingested_at, d.detected_language AS language, {S.profile_counts('n.headline')},
         CASE WHEN {S.present('n.headline')}
              THEN {S.profile_tokens(S.lower_full(S.strip_punct('n.headline')))} END AS tokens
  FROM ({S.detected_languages(S.DISTINCT_NEWS, 'doc_key', 'headline')}) d JOIN ({S.DISTINCT_NEWS}) n USING (doc_key))"""

LANGUAGE_SUMMARY_SQL = f"""
SELECT detected_language, count(*) AS n_docs, avg(word_count) AS avg_word_count,
       CAST(max(word_count) AS INTEGER) AS max_word_count
FROM ({S.NEWS_PROFILED}) GROUP BY detected_language"""

CATEGORY_LANGUAGE_MIX_SQL = f"""
WITH c AS (SELECT upper(trim(category)) AS category, detected_language, count(*) AS n_rows,
                  avg(word_count) AS avg_word_count
           FROM ({S.NEWS_PROFILED}) GROUP BY ALL)
SELECT category, detected_language, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY category) AS share,
       avg_word_count FROM c"""

LANGUAGE_MISMATCH_SQL = f"""
SELECT n.article_id, n.ingested_at, lower(trim(n.feed_lang)) AS declared, d.detected_language
FROM ({S.detected_languages(S.DISTINCT_NEWS, 'doc_key', 'headline')}) d
JOIN (SELECT DISTINCT {S.NEWS_DOC_KEY} AS doc_key, article_id, ingested_at, feed_lang FROM news_articles) n
USING (doc_key)
WHERE n.feed_lang IS NOT NULL AND lower(trim(n.feed_lang)) <> d.detected_language"""

HELD_OUT_ROWS = (f"SELECT {S.NEWS_DOC_KEY} AS doc_key, headline, lower(trim(feed_lang)) AS declared FROM news_articles "
                 f"WHERE article_id % 5 = 0 AND {S.present('headline')} AND feed_lang IS NOT NULL")

DETECTION_ACCURACY_SQL = f"""
WITH rows AS ({HELD_OUT_ROWS}),
detected AS ({S.detected_languages('SELECT DISTINCT doc_key, headline FROM rows', 'doc_key', 'headline',
                                   'article_id % 5 <> 0')})
SELECT declared, count(*) AS n_rows, count(*) FILTER (WHERE detected_language = declared) AS n_correct,
       count(*) FILTER (WHERE detected_language = 'unknown') AS n_unknown,
       count(*) FILTER (WHERE detected_language = declared) / count(*) AS accuracy
FROM rows JOIN detected USING (doc_key) GROUP BY declared"""

CORPUS_PREVIEW_SQL = """
WITH ranked AS (
  SELECT article_id, ingested_at, headline, category, row_number() OVER (ORDER BY ingested_at, article_id) AS rank,
         count(*) OVER () AS n_rows
  FROM news_articles)
SELECT CAST(rank AS INTEGER) AS rank, article_id, ingested_at, headline, category, n_rows FROM ranked WHERE rank <= 5"""

QUALITY_REPORT_SQL = f"""
WITH versions AS (
  SELECT article_id, ingested_at, count(*) AS copies, any_value(headline) AS headline,
         any_value(published_at) AS published_at
  FROM news_articles GROUP BY article_id, ingested_at),
flagged AS (SELECT *, ingested_at > min(ingested_at) OVER (PARTITION BY article_id) AS is_correction FROM versions)
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day,
       CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(sum(CASE WHEN headline IS NULL THEN copies ELSE 0 END) AS BIGINT) AS n_null_headline,
       CAST(sum(CASE WHEN headline IN ({S.MARKERS}) THEN copies ELSE 0 END) AS BIGINT) AS n_marker_headline,
       CAST(sum(copies - 1) AS BIGINT) AS n_exact_copies,
       CAST(sum(CASE WHEN is_correction THEN copies ELSE 0 END) AS BIGINT) AS n_corrections,
       CAST(sum(CASE WHEN published_at IS NOT NULL AND ingested_at > published_at + INTERVAL 1 DAY
                     THEN copies ELSE 0 END) AS BIGINT) AS n_late
FROM flagged GROUP BY ALL"""


LANGUAGE_CONFUSION_SQL = f"""
WITH rows AS (SELECT {S.NEWS_DOC_KEY} AS doc_key, lower(trim(feed_lang)) AS declared FROM news_articles
              WHERE {S.present('headline')} AND feed_lang IS NOT NULL)
SELECT r.declared, d.detected_language, count(*) AS n_rows
FROM rows r JOIN ({S.detected_languages(S.DISTINCT_NEWS, 'doc_key', 'headline')}) d USING (doc_key)
GROUP BY ALL"""

AUTHOR_COUNTS_SQL = """
WITH names AS (
  SELECT article_id, upper(trim(category)) AS category,
         unnest(regexp_split_to_array(regexp_replace(trim(authors), '^(?i)by\\s+', ''), ',\\s+|\\s+and\\s+|\\s+&\\s+')) AS author
  FROM news_articles WHERE authors IS NOT NULL)
SELECT trim(author) AS author, category, count(DISTINCT article_id) AS n_articles
FROM names WHERE trim(author) <> '' GROUP BY ALL"""

_FIELDS = f"""
SELECT DISTINCT {S.NEWS_DOC_KEY} || '/h' AS doc_key, headline AS text FROM news_articles
UNION ALL SELECT DISTINCT {S.NEWS_DOC_KEY} || '/d', short_description FROM news_articles"""

SENTENCE_PROFILE_SQL = f"""
WITH found AS (SELECT doc_key, count(*) AS n, sum(len(regexp_extract_all(sentence, '[^{S.WS}]+'))) AS words,
                      max(len(regexp_extract_all(sentence, '[^{S.WS}]+'))) AS longest
               FROM ({S.sentences(_FIELDS, 'doc_key', 'text')}) GROUP BY doc_key),
items AS (SELECT DISTINCT {S.NEWS_DOC_KEY} AS doc_key, article_id, ingested_at, {S.present('headline')} AS has_headline,
                 {S.present('short_description')} AS has_description FROM news_articles)
SELECT article_id, ingested_at, CASE WHEN has_headline THEN coalesce(h.n, 0) END AS headline_sentences,
       CASE WHEN has_description THEN coalesce(d.n, 0) END AS description_sentences,
       CASE WHEN has_description THEN coalesce(d.words, 0) END AS description_words,
       CASE WHEN has_description THEN coalesce(d.longest, 0) END AS longest_sentence,
       CASE WHEN has_description THEN d.words / d.n END AS words_per_sentence
FROM items LEFT JOIN found h ON h.doc_key = items.doc_key || '/h' LEFT JOIN found d ON d.doc_key = items.doc_key || '/d'"""
