"""Queries over console input: German stemming requests and lemma requests.

Lines typed into the stemming console are split on white space with
punctuation attached; every word is stemmed through a per-vocabulary stem
table. Lemma requests are normalised to a word class and answered through a
per-(word, class) lemma table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.snowball import with_german_stem
from wordloom.functions.stemmers import stem_column
from wordloom.functions.text import WHITESPACE_CLASS, whitespace_pieces
from wordloom.functions.time import utc_month
from wordloom.operators import morphology as morph
from wordloom.operators.joins import lookup_join
from wordloom.operators.spelling import similar_spellings
from wordloom.plans import sql_fragments as S
from wordloom.session import materialize
from wordloom.sources.tables import read_table


def stem_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stem_requests")


def console_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, session_id, entered_at, pos, token) for every word typed into the stemming console."""
    return morph.whitespace_tokens(stem_requests(spark, tables_dir), ["request_id"], "line",
                                   keep=("session_id", "entered_at"))


def whitespace_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(request_id, pos, token): white-space pieces of every console line."""
    return console_words(spark, tables_dir).select("request_id", F.col("pos").cast("int"), "token")


def german_stem_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every typed word, in order, with its German Snowball stem."""
    words = console_words(spark, tables_dir).withColumnRenamed("token", "word")
    stemmed = morph.stem_tokens(words, "word", "snowball")
    return stemmed.select("request_id", "session_id", F.col("pos").cast("int"), "word", "stem")


def _vocabulary(spark: SparkSession, tables_dir: str, algorithm: str) -> DataFrame:
    words = console_words(spark, tables_dir).select(F.col("token").alias("word"))
    return morph.stem_vocabulary(words, "word", algorithm)


def stem_vocabulary_german(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, stem) German Snowball table for every distinct console word."""
    return _vocabulary(spark, tables_dir, "snowball")


def stem_vocabulary_porter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, stem) Porter table for every distinct console word."""
    return _vocabulary(spark, tables_dir, "porter")


def stem_vocabulary_lancaster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, stem) Lancaster table for every distinct console word."""
    return _vocabulary(spark, tables_dir, "lancaster")


def stemmer_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct console word with its Snowball, Porter and Lancaster stems and occurrence count."""
    counts = (console_words(spark, tables_dir).groupBy(F.col("token").alias("word"))
              .agg(F.count(F.lit(1)).alias("n_occurrences")))
    stemmed = with_german_stem(counts, "word", "snowball")
    return stemmed.select("word", "snowball",
                          stem_column("word", "porter").alias("porter"),
                          stem_column("word", "lancaster").alias("lancaster"),
                          "n_occurrences")


def approx_distinct_stems(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per calendar month: lines typed, and approximate distinct words and German stems."""
    lines = stem_requests(spark, tables_dir)
    words = lines.select(utc_month("entered_at").alias("month"),
                         F.posexplode_outer(whitespace_pieces("line")).alias("pos", "word"))
    return with_german_stem(words, "word", "stem").groupBy("month").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_lines"),
        F.approx_count_distinct("word", rsd).alias("approx_words"),
        F.approx_count_distinct("stem", rsd).alias("approx_stems"))


# Lemma console ---------------------------------------------------------------


def lemma_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lemma_requests")


def normalize_word_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed word class of every lemma request normalised to n, v, a or r (default n)."""
    req = lemma_requests(spark, tables_dir)
    return req.select("request_id", F.col("word_class").alias("typed"),
                      morph.normalize_word_class("word_class").alias("word_class"),
                      morph.valid_word_class("word_class").alias("valid"))


def _normalised_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = lemma_requests(spark, tables_dir)
    return req.select("request_id", "session_id", "word", morph.normalize_word_class("word_class").alias("word_class"),
                      morph.valid_word_class("word_class").alias("valid"))


def _lemma_table(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    pairs = requests.groupBy("word", "word_class").agg(F.count(F.lit(1)).alias("n_requests"))
    lemmas = morph.lemmatize_pairs(pairs.select("word", "word_class"),
                                   read_table(spark, tables_dir, "lemma_dictionary"),
                                   read_table(spark, tables_dir, "lemma_exceptions"))
    return pairs.join(lemmas, ["word", "word_class"])


def lemma_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct (typed word, normalised class) pair with its lemma and how often it was asked."""
    table = _lemma_table(spark, tables_dir, _normalised_requests(spark, tables_dir))
    return table.select("word", "word_class", "lemma", "n_requests")


def lemma_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lemma request answered: normalised class and dictionary lemma of the typed word."""
    requests = _normalised_requests(spark, tables_dir)
    table = _lemma_table(spark, tables_dir, requests).select("word", "word_class", "lemma")
    answered = lookup_join(requests, table, ["word", "word_class"], "left")
    return answered.select("request_id", "session_id", "word", "word_class", "lemma")


def lemma_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per normalised class: requests, changed lemmas, lemmas in the dictionary, invalid typed classes."""
    requests = _normalised_requests(spark, tables_dir)
    table = _lemma_table(spark, tables_dir, requests).select("word", "word_class", "lemma")
    table = morph.in_dictionary(table, read_table(spark, tables_dir, "lemma_dictionary"))
    answered = lookup_join(requests, table, ["word", "word_class"], "left")
    return answered.groupBy("word_class").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("lemma") != F.col("word")).alias("n_changed"),
        F.count_if(F.col("in_dictionary")).alias("n_in_dictionary"),
        F.count_if(~F.col("valid")).alias("n_invalid_class"))


def lemma_suggestions(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """For typed words that the lemma dictionary can't explain, up to ``top`` of its lemmas at most two edits away."""
    typed = F.lower(F.regexp_replace("word", f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$", ""))
    words = materialize(lemma_requests(spark, tables_dir).select(typed.alias("word")).where("word != ''").groupBy("word")
                        .agg(F.count(F.lit(1)).alias("n_requests")), "typed_words")
    dictionary = read_table(spark, tables_dir, "lemma_dictionary")
    unknown = materialize(morph.unexplained_words(words, dictionary, read_table(spark, tables_dir, "lemma_exceptions")),
                          "unknown_words")
    near = similar_spellings(unknown, dictionary.select(F.col("lemma").alias("suggestion")).distinct())
    rank = F.row_number().over(Window.partitionBy("word").orderBy("distance", "suggestion"))
    return (near.withColumn("rank", rank).where(F.col("rank") <= top).join(words, "word")
            .select("word", "rank", "suggestion", "distance", "n_requests"))


# Reference SQL (DuckDB, tables registered as views under their names) ---------

CONSOLE_WORDS_SQL = f"""
SELECT request_id, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
  SELECT request_id, unnest(p) AS token, generate_subscripts(p, 1) AS pos
  FROM (SELECT request_id, regexp_extract_all(line, '[^{S.WS}]+') AS p FROM stem_requests))"""

WORD_CLASS_SQL = """
SELECT request_id, word_class AS typed,
       CASE WHEN lower(word_class) IN ('n', 'v', 'a', 'r') THEN lower(word_class) ELSE 'n' END AS word_class,
       coalesce(lower(word_class) IN ('n', 'v', 'a', 'r'), false) AS valid
FROM lemma_requests"""

_RULES = ", ".join(f"('{c}', '{s}', '{r}')" for c, s, r in morph.LEMMA_RULES)

LEMMA_TABLE_SQL = f"""
WITH req AS (
  SELECT request_id, session_id, word,
         CASE WHEN lower(word_class) IN ('n', 'v', 'a', 'r') THEN lower(word_class) ELSE 'n' END AS word_class,
         coalesce(lower(word_class) IN ('n', 'v', 'a', 'r'), false) AS valid
  FROM lemma_requests),
pairs AS (SELECT word, word_class, count(*) AS n_requests FROM req GROUP BY ALL),
rules(word_class, suffix, replacement) AS (VALUES {_RULES}),
exc AS (SELECT p.word, p.word_class, e.lemma AS cand FROM pairs p JOIN lemma_exceptions e USING (word, word_class)),
ruled AS (
  SELECT p.word, p.word_class, left(p.word, length(p.word) - length(r.suffix)) || r.replacement AS cand
  FROM pairs p JOIN rules r ON p.word_class = r.word_class AND ends_with(p.word, r.suffix)
  WHERE NOT EXISTS (SELECT 1 FROM lemma_exceptions e WHERE e.word = p.word AND e.word_class = p.word_class)),
cands AS (SELECT word, word_class, word AS cand FROM pairs UNION ALL SELECT * FROM exc UNION ALL SELECT * FROM ruled),
found AS (SELECT c.* FROM cands c
          WHERE EXISTS (SELECT 1 FROM lemma_dictionary d WHERE d.lemma = c.cand AND d.word_class = c.word_class)),
best AS (SELECT word, word_class, first(cand ORDER BY length(cand), cand) AS lemma FROM found GROUP BY ALL)
SELECT p.word, p.word_class, coalesce(b.lemma, p.word) AS lemma, p.n_requests
FROM pairs p LEFT JOIN best b USING (word, word_class)"""

LEMMA_REQUESTS_SQL = f"""
WITH req AS (
  SELECT request_id, session_id, word,
         CASE WHEN lower(word_class) IN ('n', 'v', 'a', 'r') THEN lower(word_class) ELSE 'n' END AS word_class,
         coalesce(lower(word_class) IN ('n', 'v', 'a', 'r'), false) AS valid
  FROM lemma_requests)
SELECT r.request_id, r.session_id, r.word, r.word_class, t.lemma, r.valid
FROM req r JOIN ({LEMMA_TABLE_SQL}) t USING (word, word_class)"""

LEMMA_ANSWERS_SQL = f"SELECT request_id, session_id, word, word_class, lemma FROM ({LEMMA_REQUESTS_SQL})"

LEMMA_COVERAGE_SQL = f"""
SELECT r.word_class, count(*) AS n_requests, count(*) FILTER (WHERE r.lemma <> r.word) AS n_changed,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM lemma_dictionary d
                                      WHERE d.lemma = r.lemma AND d.word_class = r.word_class)) AS n_in_dictionary,
       count(*) FILTER (WHERE NOT r.valid) AS n_invalid_class
FROM ({LEMMA_REQUESTS_SQL}) r GROUP BY r.word_class"""
