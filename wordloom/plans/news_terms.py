"""What headlines are about: rising terms, word pairs, missing categories and topics.

Documents are articles, each in its latest version, so corrections and repeated
deliveries don't count twice.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.missing import is_missing, is_present
from wordloom.functions.text import bigrams, is_blank, normalize_label, normalize_lang, term_tokens
from wordloom.functions.time import utc_month
from wordloom.operators import tfidf
from wordloom.operators.joins import lookup_join
from wordloom.operators.naive_bayes import classify, fit_naive_bayes
from wordloom.operators.partitioning import spread
from wordloom.plans import sql_fragments as S
from wordloom.plans.common import NEWS_KEY
from wordloom.plans.news import distinct_news, latest_headlines, news
from wordloom.session import materialize, scratch_path


def trending_headline_terms(spark: SparkSession, tables_dir: str, k: int = 10, min_docs: int = 5) -> DataFrame:
    """Per month the ``k`` words and word pairs whose share of headlines rose most clearly against the month before.

    The two months' shares are compared by their z-score under a common share. A
    month after one without headlines has nothing to be compared with and gives no rows.
    """
    docs = latest_headlines(spark, tables_dir, "published_at").where(F.col("published_at").isNotNull())
    docs = spread(docs).select(utc_month("published_at").alias("month"), term_tokens("headline").alias("tokens"))
    docs = materialize(docs, "month_tokens")

    # Each count stands for its own month and, as the number before, for the next one.
    def with_next(counts: DataFrame, n: str) -> DataFrame:
        after = F.add_months("month", 1)
        both = F.array(F.struct("month", F.col(n).alias("now"), F.lit(0).cast("bigint").alias("before")),
                       F.struct(after.alias("month"), F.lit(0).cast("bigint").alias("now"), F.col(n).alias("before")))
        keys = [c for c in counts.columns if c not in ("month", n)]
        return (counts.select(*keys, F.inline(both)).groupBy("month", *keys)
                .agg(F.sum("now").alias("now"), F.sum("before").alias("before")))

    months = with_next(docs.groupBy("month").agg(F.count(F.lit(1)).alias("n")), "n").where("now > 0 AND before > 0")
    terms = docs.select("month", F.explode(F.array_distinct(F.concat("tokens", bigrams(F.col("tokens"))))).alias("term"))
    terms = with_next(terms.groupBy("month", "term").agg(F.count(F.lit(1)).alias("n")), "n").where(F.col("now") >= min_docs)
    months = months.select("month", F.col("now").alias("docs"), F.col("before").alias("docs_before"))
    both = terms.join(F.broadcast(months), "month")  # one row per calendar month
    share = (F.col("now") + F.col("before")) / (F.col("docs") + F.col("docs_before"))
    error = F.sqrt(share * (1 - share) * (1 / F.col("docs") + 1 / F.col("docs_before")))
    rise = F.col("now") / F.col("docs") - F.col("before") / F.col("docs_before")
    scored = both.where((share < 1) & (rise > 0)).withColumn("z", rise / error)
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc(F.round("z", 9)), "term"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "month", "rank", "term", F.col("now").alias("n_docs"), F.col("before").alias("n_docs_before"), "z")


def headline_collocations(spark: SparkSession, tables_dir: str, min_pairs: int = 5) -> DataFrame:
    """Word pairs that stand next to each other at least ``min_pairs`` times per feed language, with their association.

    ``pmi`` is the binary logarithm of how much more often the pair occurs than its
    words' own frequencies would have it.
    """
    docs = spread(latest_headlines(spark, tables_dir, "feed_lang"))
    tokens = docs.select(normalize_lang("feed_lang").alias("lang"), term_tokens("headline").alias("t"))
    n = F.greatest(F.size("t") - 1, F.lit(0))
    adjacent = F.arrays_zip(F.slice("t", 1, n).alias("first"), F.slice("t", 2, n).alias("second"))
    pairs = materialize(tokens.select("lang", F.inline(adjacent).alias("first", "second"))
                        .groupBy("lang", "first", "second").agg(F.count(F.lit(1)).alias("n_pair")), "adjacent_pairs")
    # One pass over the counted pairs gives both words' totals and the language's.
    totals = materialize(pairs.groupingSets([["lang", "first"], ["lang", "second"], ["lang"]], "lang", "first", "second").agg(
        F.grouping_id().alias("of"), F.sum("n_pair").alias("n")), "pair_totals")
    # A struct is equal to another also where both hold no language.
    key = F.struct("lang").alias("lang_key")

    def total(of: int, name: str, *words: str) -> DataFrame:
        return totals.where(F.col("of") == of).select(key, *words, F.col("n").alias(name))

    frequent = pairs.where(F.col("n_pair") >= min_pairs).select("*", key)
    found = lookup_join(frequent, total(1, "n_first", "first"), ["lang_key", "first"])
    found = lookup_join(found, total(2, "n_second", "second"), ["lang_key", "second"])
    found = lookup_join(found, total(3, "n"), "lang_key")
    pmi = F.log2(F.col("n_pair") * F.col("n") / (F.col("n_first").cast("double") * F.col("n_second")))
    return found.select("lang", "first", "second", "n_pair", "n_first", "n_second", pmi.alias("pmi"))


def news_category_fill(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """The likely category of every news item that has none, learned from the headlines of the others.

    Also writes the whole news table with the missing categories filled in, to
    ``output_path`` or a fresh folder under the checkpoint folder. Items
    whose headline is missing or has no known word keep theirs missing.
    """
    missing = is_missing("category") | is_blank("category")
    items = distinct_news(spark, tables_dir, "headline", "category")
    tokens = F.when(is_present("headline"), term_tokens("headline")).alias("tokens")
    model = fit_naive_bayes(spread(items.where(~missing & is_present("headline"))).select(
        normalize_label("category").alias("label"), tokens))
    unfilled = items.where(missing).select(*NEWS_KEY, tokens)
    found = classify(unfilled, model, NEWS_KEY).withColumnRenamed("label", "predicted_category")
    filled = materialize(unfilled.select(*NEWS_KEY).join(found, NEWS_KEY, "left"), "filled_categories")
    rows = news(spark, tables_dir)
    (lookup_join(rows, filled.drop("confidence"), NEWS_KEY)
     .withColumn("category", F.when(missing, F.col("predicted_category")).otherwise(F.col("category")))
     .select(*rows.columns).write.parquet(output_path or scratch_path(spark, "news_with_categories")))
    return filled


def news_topics(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 1, n_terms: int = 10,
                terms_path: str | None = None) -> DataFrame:
    """(article_id, topic, similarity): headlines grouped into at most ``k`` topics by the cosine of their TF-IDF weights.

    ``similarity`` is the cosine with the mean weights of the topic. The ``n_terms``
    heaviest terms of each topic are written to ``terms_path`` or a fresh folder under the checkpoint
    folder. Articles without a vocabulary term have no topic.
    """
    docs = materialize(spread(latest_headlines(spark, tables_dir)).withColumn("copies", F.lit(1)), "latest_headlines")
    counts = materialize(tfidf.term_counts(docs, ["article_id"], "headline"), "latest_term_counts")
    model = tfidf.fit_vocabulary(counts, docs.count())
    weights = materialize(tfidf.tfidf_weights(counts, model, ["article_id"]), "latest_weights")
    # Rows in a fixed order, so that reruns add up the same numbers alike.
    vectors = tfidf.Featurizer(model, "headline").transform(docs.select("article_id", "headline").orderBy("article_id"))
    known = materialize(vectors.join(weights.select("article_id").distinct(), "article_id", "left_semi")
                        .select("article_id", "features").orderBy("article_id"), "topic_vectors")
    clusters = KMeans(k=k, seed=seed, maxIter=20, distanceMeasure="cosine", featuresCol="features",
                      predictionCol="topic").fit(known)
    topics = materialize(clusters.transform(known).select("article_id", "topic"), "topics")

    # At most k times the vocabulary's rows.
    placed = weights.join(topics, "article_id")
    sums = placed.groupBy("topic", "term").agg(F.sum("tfidf").alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("topic")))
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc(F.round("weight", 9)), "term"))
    centres = materialize(sums.select("topic", "term", (F.col("weight") / length).alias("direction"), rank.alias("rank")),
                          "topic_terms")
    (centres.where(F.col("rank") <= n_terms).select("topic", "rank", "term", F.col("direction").alias("weight"))
     .write.parquet(terms_path or scratch_path(spark, "topic_terms")))
    similar = (placed.join(F.broadcast(centres), ["topic", "term"]).groupBy("article_id", "topic")
               .agg(F.sum(F.col("tfidf") * F.col("direction")).alias("similarity")))
    return docs.select("article_id").join(similar, "article_id", "left").select("article_id", "topic", "similarity")


# Reference SQL (DuckDB, tables registered as views under their names) ---------

_LATEST = f"""
SELECT * FROM (SELECT * FROM news_articles QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC) = 1)
WHERE {S.present('headline')}"""

TRENDING_TERMS_SQL = f"""
WITH docs AS (SELECT article_id, headline, CAST(date_trunc('month', timezone('UTC', published_at)) AS DATE) AS month
              FROM ({_LATEST}) WHERE published_at IS NOT NULL),
months AS (SELECT month, count(*) AS n FROM docs GROUP BY month),
terms AS (SELECT month, term, count(*) AS n
          FROM (SELECT DISTINCT article_id, term FROM ({S.term_rows('SELECT * FROM docs', 'article_id', 'headline')}))
          JOIN docs USING (article_id) GROUP BY ALL),
both_months AS (SELECT t.month, t.term, t.n AS a, coalesce(o.n, 0) AS b, x.n AS n, y.n AS m,
                       (t.n + coalesce(o.n, 0)) / (x.n + y.n) AS p
                FROM terms t JOIN months x USING (month) JOIN months y ON y.month = t.month - INTERVAL 1 MONTH
                LEFT JOIN terms o ON o.term = t.term AND o.month = t.month - INTERVAL 1 MONTH WHERE t.n >= 5),
scored AS (SELECT *, (a / n - b / m) / sqrt(p * (1 - p) * (1 / n + 1 / m)) AS z FROM both_months WHERE p < 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(z, 9) DESC, term) AS rank FROM scored WHERE z > 0)
SELECT month, CAST(rank AS INTEGER) AS rank, term, a AS n_docs, b AS n_docs_before, z FROM ranked WHERE rank <= 10"""

COLLOCATIONS_SQL = f"""
WITH tokens AS (SELECT lower(trim(feed_lang)) AS lang,
                       regexp_extract_all({S.lower_full('headline')}, '[\\p{{L}}\\p{{N}}_]{{2,}}') AS t FROM ({_LATEST})),
pairs AS (SELECT lang, p[1] AS first, p[2] AS second, count(*) AS n_pair
          FROM (SELECT lang, unnest(list_transform(range(1, len(t)), lambda i: [t[i], t[i + 1]])) AS p FROM tokens)
          GROUP BY ALL),
totals AS (SELECT *, sum(n_pair) OVER (PARTITION BY lang, first) AS n_first,
                  sum(n_pair) OVER (PARTITION BY lang, second) AS n_second, sum(n_pair) OVER (PARTITION BY lang) AS n
           FROM pairs)
SELECT lang, first, second, n_pair, CAST(n_first AS BIGINT) AS n_first, CAST(n_second AS BIGINT) AS n_second,
       log2(n_pair * n / (n_first * n_second)) AS pmi
FROM totals WHERE n_pair >= 5"""

CATEGORY_FILL_SQL = f"""
WITH items AS (SELECT DISTINCT {S.NEWS_DOC_KEY} AS doc_key, article_id, ingested_at, headline,
                      CASE WHEN {S.present('category')} AND NOT regexp_full_match(category, '[{S.WS}]*')
                           THEN upper(trim(category)) END AS category
               FROM news_articles),
training AS (SELECT * FROM items WHERE category IS NOT NULL AND {S.present('headline')}),
seen AS (SELECT category, term, count(*) AS c
         FROM ({S.term_rows('SELECT * FROM training', 'doc_key', 'headline', False)}) JOIN training USING (doc_key) GROUP BY ALL),
classes AS (SELECT category, count(*) / (SELECT count(*) FROM training) AS share,
                   (SELECT coalesce(sum(c), 0) FROM seen s WHERE s.category = t.category)
                   + (SELECT count(DISTINCT term) FROM seen) AS size
            FROM training t GROUP BY category),
unfilled AS (SELECT * FROM items WHERE category IS NULL AND {S.present('headline')}),
words AS (SELECT doc_key, term FROM ({S.term_rows('SELECT * FROM unfilled', 'doc_key', 'headline', False)})
          WHERE term IN (SELECT term FROM seen)),
scores AS (SELECT doc_key, k.category, ln(any_value(share)) + sum(ln((coalesce(c, 0) + 1) / size)) AS score
           FROM words CROSS JOIN classes k LEFT JOIN seen s ON s.category = k.category AND s.term = words.term GROUP BY ALL),
best AS (SELECT doc_key, first(category ORDER BY round(score, 9) DESC, category) AS predicted_category,
                100 / sum(exp(score - top)) AS confidence
         FROM (SELECT *, max(score) OVER (PARTITION BY doc_key) AS top FROM scores) GROUP BY doc_key)
SELECT article_id, ingested_at, predicted_category, confidence
FROM items LEFT JOIN best USING (doc_key) WHERE category IS NULL"""
