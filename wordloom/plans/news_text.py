"""Queries that apply the text models to the news feed.

TF-IDF on headlines, the sentiment model and lexicons applied to headlines,
German stems, part-of-speech tags, lemmas and word vectors. Per-text work
runs once per distinct (article_id, ingested_at); where repeats must count,
results are weighted by the number of copies of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.missing import is_present
from wordloom.functions.text import normalize_label, normalize_lang, term_tokens, treebank_tokens
from wordloom.functions.time import utc_month
from wordloom.operators import embeddings, lexicon, tagging, tfidf
from wordloom.operators import morphology as morph
from wordloom.operators.joins import lookup_join
from wordloom.operators.partitioning import spread
from wordloom.operators.sentences import split_sentences
from wordloom.plans import news as news_plans
from wordloom.plans import posts as post_plans
from wordloom.plans import sql_fragments as S
from wordloom.plans.common import NEWS_KEY, fitted
from wordloom.session import materialize
from wordloom.sources.tables import read_table


def headline_documents(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct key with a present headline: keys, headline, extra columns, copies."""
    rows = news_plans.news(spark, tables_dir).where(is_present("headline"))
    return tfidf.documents(rows, NEWS_KEY, "headline", extra)


# TF-IDF ------------------------------------------------------------------------


def tfidf_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF of each distinct headline as its own corpus (every idf is 1) with its term index."""
    docs = headline_documents(spark, tables_dir)
    return tfidf.per_document_tfidf(docs, NEWS_KEY, "headline")


def tfidf_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines weighted with the vocabulary and idf frozen from the labelled posts."""
    model = post_plans.tfidf_model(spark, tables_dir)
    docs = headline_documents(spark, tables_dir)
    counts = tfidf.term_counts(docs, NEWS_KEY, "headline", carry=())
    return tfidf.tfidf_weights(counts, model, NEWS_KEY).select(*NEWS_KEY, "term", "tfidf")


def headline_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(article_id, ingested_at, term, tfidf, category, copies) with a vocabulary fitted on the headlines.

    Documents are the rows with a present headline, repeats included; the
    vocabulary is fitted as for the posts (unigrams and bigrams,
    5 <= df <= 0.7 n, 5,000 most frequent). Fitted once per session.
    """
    def fit():
        docs = headline_documents(spark, tables_dir, ("category",))
        # Written once: the vocabulary fit and the weighting both read the counts.
        counts = materialize(tfidf.term_counts(docs, NEWS_KEY, "headline", carry=("copies", "category")),
                             "headline_term_counts")
        n_docs = news_plans.news(spark, tables_dir).where(is_present("headline")).count()
        model = tfidf.fit_vocabulary(counts, n_docs)
        return tfidf.tfidf_weights(counts, model, NEWS_KEY, carry=("category", "copies"))
    return fitted(spark, tables_dir, "news_articles", "headline_weights", fit)


def top_terms_per_category(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` headline terms with the highest summed TF-IDF weight in each category."""
    weighted = headline_weights(spark, tables_dir)
    scores = weighted.groupBy(normalize_label("category").alias("category"), "term").agg(
        F.sum(F.col("tfidf") * F.col("copies")).alias("score"))
    # Scores that are equal up to rounding noise tie, and ties go to the smaller term.
    rank = F.row_number().over(Window.partitionBy("category").orderBy(F.desc(F.round("score", 9)), F.asc("term")))
    return (scores.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
            .select("category", "rank", "term", "score"))


def keyword_tfidf_agreement(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """How well each item's keywords cover its ``k`` most salient headline terms.

    For every distinct news item version with a present headline and a
    keyword list: its top ``k`` vocabulary terms by TF-IDF weight (ties by
    term), the number of distinct lower-cased keywords, and how many of the
    top terms are keywords. Bigram terms can only match a keyword that is
    the same two words.
    """
    weights = headline_weights(spark, tables_dir)
    rank = F.row_number().over(Window.partitionBy(*NEWS_KEY).orderBy(F.desc(F.round("tfidf", 9)), F.asc("term")))
    top = weights.select(*NEWS_KEY, "term", rank.alias("rank")).where(F.col("rank") <= k)
    items = (news_plans.news(spark, tables_dir).where(is_present("headline") & F.col("keywords").isNotNull())
             .select(*NEWS_KEY, F.array_distinct(F.transform("keywords", lambda w: F.lower(w))).alias("kw"))
             .dropDuplicates(NEWS_KEY))
    per_item = top.groupBy(*NEWS_KEY).agg(F.collect_list("term").alias("top_terms"))
    joined = items.join(per_item, NEWS_KEY, "left").withColumn(
        "top_terms", F.coalesce("top_terms", F.array().cast("array<string>")))
    overlap = F.size(F.array_intersect("top_terms", F.filter("kw", lambda w: w.isNotNull())))
    return joined.select(*NEWS_KEY,
                         F.size(F.filter("kw", lambda w: w.isNotNull())).alias("n_keywords"),
                         F.size("top_terms").alias("n_top_terms"),
                         overlap.alias("n_overlap"))


# Sentiment on headlines --------------------------------------------------------


def news_sentiment_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sentiment model's class and confidence for every distinct headline (null when missing)."""
    clf = post_plans.sentiment_model(spark, tables_dir).classifier
    docs = news_plans.distinct_news(spark, tables_dir, "headline")
    present = docs.where(is_present("headline"))
    scored = clf.predict(present, "headline").select(*NEWS_KEY, F.col("predicted_class").alias("sentiment"), "confidence")
    return docs.select(*NEWS_KEY).join(scored, NEWS_KEY, "left")


def news_sentiment_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and publication month: polarity label counts and mean compound valence of headlines."""
    docs = headline_documents(spark, tables_dir, ("category", "published_at"))
    pol = post_plans.polarity_of(spark, tables_dir, docs, NEWS_KEY, "headline")
    val = post_plans.valence_of(spark, tables_dir, docs, NEWS_KEY, "headline")
    scored = docs.join(pol, NEWS_KEY).join(val, NEWS_KEY)
    label = lexicon.polarity_label("polarity")
    c = F.col("copies")
    return scored.groupBy(normalize_label("category").alias("category"),
                          utc_month("published_at").alias("month")).agg(
        F.sum(c).alias("n_rows"),
        F.sum(F.when(label == "Positive", c).otherwise(0)).alias("n_positive"),
        F.sum(F.when(label == "Negative", c).otherwise(0)).alias("n_negative"),
        F.sum(F.when(label == "Neutral", c).otherwise(0)).alias("n_neutral"),
        # Compounds have four decimals: summing them as decimals keeps the mean exact.
        (F.sum(F.col("compound").cast("decimal(18,4)") * c).cast("double") / F.sum(c)).alias("avg_compound"))


def emotion_profile_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and emotion: total lexicon hits in headlines and headlines showing the emotion."""
    docs = headline_documents(spark, tables_dir, ("category",))
    counts = lexicon.emotion_counts(docs, read_table(spark, tables_dir, "emotion_lexicon"), NEWS_KEY, "headline")
    weighted = counts.join(docs.select(*NEWS_KEY, "category", "copies"), NEWS_KEY)
    return weighted.groupBy(normalize_label("category").alias("category"), "emotion").agg(
        F.sum(F.col("n") * F.col("copies")).alias("total"),
        F.sum("copies").alias("n_docs"))


# Morphology on headlines ---------------------------------------------------------


def german_news_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stems of German headline words: distinct words, occurrences and headlines per stem."""
    rows = news_plans.news(spark, tables_dir).where(is_present("headline") & (normalize_lang("feed_lang") == "de"))
    docs = tfidf.documents(rows, NEWS_KEY, "headline")
    words = docs.select(*NEWS_KEY, "copies", F.explode(term_tokens("headline")).alias("word"))
    per_doc = words.groupBy(*NEWS_KEY, "word").agg(F.count(F.lit(1)).alias("n"), F.first("copies").alias("copies"))
    stemmed = morph.stem_tokens(per_doc, "word", "snowball")
    per_doc_stem = stemmed.groupBy(*NEWS_KEY, "stem").agg(F.sum("n").alias("n"), F.first("copies").alias("copies"))
    occurrences = per_doc_stem.groupBy("stem").agg(
        F.sum(F.col("n") * F.col("copies")).alias("n_occurrences"), F.sum("copies").alias("n_docs"))
    n_words = (morph.stem_vocabulary(per_doc, "word", "snowball")
               .groupBy("stem").agg(F.count(F.lit(1)).alias("n_words")))
    return n_words.join(occurrences, "stem").select("stem", "n_words", "n_occurrences", "n_docs")


def _headline_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = news_plans.distinct_news(spark, tables_dir, "headline").where(is_present("headline"))
    return docs.select(*NEWS_KEY, F.posexplode(treebank_tokens("headline")).alias("pos", "token"))


def pos_tag_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Penn Treebank tag for every word token of every distinct headline."""
    tokens = _headline_tokens(spark, tables_dir)
    tagged = tagging.pos_tag(tokens, read_table(spark, tables_dir, "tag_lexicon"), NEWS_KEY)
    return tagged.select(*NEWS_KEY, F.col("pos").cast("int"), "token", "tag")


def headline_noun_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month of ingestion, how many articles name each noun phrase in a headline, and its rank in that month.

    Only English headlines are read, as the tags are English.
    """
    detected = news_plans.detect_language(spark, tables_dir).where(F.col("detected_language") == "en")
    tokens = _headline_tokens(spark, tables_dir).join(detected.select(*NEWS_KEY), NEWS_KEY, "left_semi")
    tagged = tagging.pos_tag(tokens, read_table(spark, tables_dir, "tag_lexicon"), NEWS_KEY)
    named = tagging.noun_phrases(tagged, NEWS_KEY).select(
        "article_id", utc_month("ingested_at").alias("month"), "phrase", "n_words").distinct()
    counts = named.groupBy("month", "phrase", "n_words").agg(F.count(F.lit(1)).alias("n_articles"))
    # Phrases with equal counts share a rank, so it follows from how many phrases have each count.
    sizes = counts.groupBy("month", "n_articles").agg(F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy("month").orderBy(F.desc("n_articles")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("month", "n_articles", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("rank"))
    return counts.join(ranks, ["month", "n_articles"]).select("month", "rank", "phrase", "n_words", "n_articles")


def lemmatize_news_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lemma of every token of English headlines, with the word class its tag implies."""
    detected = news_plans.detect_language(spark, tables_dir).where(F.col("detected_language") == "en")
    tokens = _headline_tokens(spark, tables_dir).join(detected.select(*NEWS_KEY), NEWS_KEY, "left_semi")
    tagged = tagging.pos_tag(tokens, read_table(spark, tables_dir, "tag_lexicon"), NEWS_KEY)
    # Written once: the distinct pairs and the lookup both read the tagged tokens.
    classed = materialize(tagged.select(*NEWS_KEY, "pos", "token", "tag", F.lower("token").alias("word"),
                                        tagging.word_class_of_tag("tag").alias("word_class")), "tagged_tokens")
    pairs = classed.select("word", "word_class").distinct()
    lemmas = morph.lemmatize_pairs(pairs, read_table(spark, tables_dir, "lemma_dictionary"),
                                   read_table(spark, tables_dir, "lemma_exceptions"))
    return (lookup_join(classed, lemmas, ["word", "word_class"], "left")
            .select(*NEWS_KEY, F.col("pos").cast("int"), "token", "tag", "word_class", "lemma"))


# Word vectors ---------------------------------------------------------------------


def train_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10-dimensional skip-gram vectors of the lower-cased headline tokens, trained once per session."""
    def fit():
        rows = spread(news_plans.news(spark, tables_dir).where(is_present("headline")))
        return embeddings.train_word_vectors(rows.select(treebank_tokens(F.lower("headline")).alias("tokens")))
    return fitted(spark, tables_dir, "news_articles", "headline_word_vectors", fit)


def token_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vector of every lower-case token occurrence of every distinct headline, in order."""
    docs = news_plans.distinct_news(spark, tables_dir, "headline").where(is_present("headline"))
    tokens = docs.select(*NEWS_KEY, F.posexplode(treebank_tokens(F.lower("headline"))).alias("pos", "token"))
    vectors = train_word_vectors(spark, tables_dir)
    return (embeddings.token_vectors(tokens, vectors)
            .select(*NEWS_KEY, F.col("pos").cast("int"), "token", "vector"))


def sentence_word_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline sentences tagged word by word, with skip-gram vectors trained on the sentences."""
    docs = news_plans.distinct_news(spark, tables_dir, "headline")
    sentences = split_sentences(docs, read_table(spark, tables_dir, "abbreviations"), NEWS_KEY, "headline")
    sentences = sentences.withColumnRenamed("pos", "sentence_index")
    keys = [*NEWS_KEY, "sentence_index"]
    tokens = sentences.select(*keys, F.posexplode(treebank_tokens("sentence")).alias("pos", "token"))
    tagged = tagging.pos_tag(tokens, read_table(spark, tables_dir, "tag_lexicon"), keys)
    # Train on the lower-cased forms of exactly the tokens that are tagged, so every token has a vector
    # (tokenizing the lower-cased sentence can split differently, since some rules look at capitals).
    lowered = F.transform(treebank_tokens("sentence"), lambda t: F.lower(t))
    vectors = embeddings.train_word_vectors(sentences.select(lowered.alias("tokens"))).withColumnRenamed("word", "word_lower")
    out = lookup_join(tagged.withColumn("word_lower", F.lower("token")), vectors, "word_lower", "left")
    return out.select(*keys, F.col("pos").cast("int"), "token", "tag", "vector")


def sentence_tagging_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line typed into the console: every token with its tag and its term's TF-IDF weight in that line."""
    lines = read_table(spark, tables_dir, "stem_requests").select("request_id", "line")
    tokens = lines.select("request_id", F.posexplode(treebank_tokens("line")).alias("pos", "token"))
    tagged = tagging.pos_tag(tokens, read_table(spark, tables_dir, "tag_lexicon"), ["request_id"])
    weights = tfidf.per_document_tfidf(lines, ["request_id"], "line").select(
        "request_id", "term", F.col("weight").alias("tfidf"))
    return (tagged.withColumn("term", F.lower("token"))
            .join(weights, ["request_id", "term"], "left")
            .select("request_id", F.col("pos").cast("int"), "token", "tag", "tfidf"))


# Reference SQL (DuckDB, tables registered as views under their names) ---------

_HEADLINE_DOCS = f"""
SELECT {S.NEWS_DOC_KEY} AS doc_key, any_value(article_id) AS article_id, any_value(ingested_at) AS ingested_at,
       any_value(headline) AS headline, any_value(upper(trim(category))) AS category,
       any_value(published_at) AS published_at, count(*) AS copies
FROM news_articles WHERE {S.present('headline')} GROUP BY doc_key"""

PER_DOCUMENT_TFIDF_SQL = f"""
WITH docs AS ({_HEADLINE_DOCS}),
counts AS (SELECT doc_key, term, count(*) AS n FROM ({S.term_rows('SELECT * FROM docs', 'doc_key', 'headline', False)})
           GROUP BY ALL)
SELECT d.article_id, d.ingested_at, CAST(row_number() OVER (PARTITION BY doc_key ORDER BY term) - 1 AS INTEGER) AS "index",
       c.term, c.n / sqrt(sum(c.n * c.n) OVER (PARTITION BY doc_key)) AS weight
FROM counts c JOIN docs d USING (doc_key)"""

FROZEN_TFIDF_SQL = f"""
WITH docs AS ({_HEADLINE_DOCS}),
counts AS (SELECT doc_key, term, count(*) AS n FROM ({S.term_rows('SELECT * FROM docs', 'doc_key', 'headline')})
           GROUP BY ALL),
raw AS (SELECT c.doc_key, c.term, c.n * v.idf AS w FROM counts c JOIN ({S.POST_VOCABULARY}) v USING (term))
SELECT d.article_id, d.ingested_at, r.term, r.w / sqrt(sum(r.w * r.w) OVER (PARTITION BY doc_key)) AS tfidf
FROM raw r JOIN docs d USING (doc_key)"""

# CTEs ending in ``weights`` (doc_key, term, tfidf) for the headline vocabulary.
_HEADLINE_WEIGHT_CTES = f"""
docs AS ({_HEADLINE_DOCS}),
counts AS (SELECT doc_key, term, count(*) AS n FROM ({S.term_rows('SELECT * FROM docs', 'doc_key', 'headline')})
           GROUP BY ALL),
n AS (SELECT sum(copies) AS n FROM docs),
stats AS (SELECT term, sum(copies) AS df, sum(c.n * copies) AS total FROM counts c JOIN docs USING (doc_key)
          GROUP BY term),
vocab AS (SELECT term, ln((1.0 + n.n) / (1.0 + df)) + 1 AS idf FROM stats, n
          WHERE df >= 5 AND df <= 0.7 * n.n ORDER BY total DESC, term LIMIT 5000),
raw AS (SELECT c.doc_key, c.term, c.n * v.idf AS w FROM counts c JOIN vocab v USING (term)),
weights AS (SELECT doc_key, term, w / sqrt(sum(w * w) OVER (PARTITION BY doc_key)) AS tfidf FROM raw)"""

CATEGORY_TOP_TERMS_SQL = f"""
WITH {_HEADLINE_WEIGHT_CTES},
scores AS (SELECT d.category, w.term, sum(w.tfidf * d.copies) AS score FROM weights w JOIN docs d USING (doc_key)
           GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, term) AS rank FROM scores)
SELECT category, CAST(rank AS INTEGER) AS rank, term, score FROM ranked WHERE rank <= 10"""

KEYWORD_AGREEMENT_SQL = f"""
WITH {_HEADLINE_WEIGHT_CTES},
top AS (SELECT doc_key, term FROM (
          SELECT doc_key, term, row_number() OVER (PARTITION BY doc_key ORDER BY round(tfidf, 9) DESC, term) AS rank
          FROM weights) WHERE rank <= 5),
items AS (SELECT DISTINCT {S.NEWS_DOC_KEY} AS doc_key, article_id, ingested_at,
                 list_distinct(list_transform(keywords, lambda w: {S.lower_full('w')})) AS kw
          FROM news_articles WHERE {S.present('headline')} AND keywords IS NOT NULL)
SELECT i.article_id, i.ingested_at, CAST(len(i.kw) AS INTEGER) AS n_keywords,
       CAST(count(t.term) AS INTEGER) AS n_top_terms,
       CAST(count(t.term) FILTER (WHERE list_contains(i.kw, t.term)) AS INTEGER) AS n_overlap
FROM items i LEFT JOIN top t USING (doc_key) GROUP BY i.article_id, i.ingested_at, i.kw"""

CATEGORY_MONTH_TONE_SQL = f"""
WITH docs AS ({_HEADLINE_DOCS}),
pol AS ({S.polarity_sql('SELECT doc_key, headline FROM docs', 'doc_key', 'headline')}),
val AS ({S.valence_sql('SELECT doc_key, headline FROM docs', 'doc_key', 'headline')}),
scored AS (SELECT d.category, CAST(date_trunc('month', timezone('UTC', d.published_at)) AS DATE) AS month, d.copies,
                  {S.polarity_label_sql('p.polarity')} AS label, v.compound
           FROM docs d JOIN pol p USING (doc_key) JOIN val v USING (doc_key))
SELECT category, month, CAST(sum(copies) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(copies) FILTER (WHERE label = 'Positive'), 0) AS BIGINT) AS n_positive,
       CAST(coalesce(sum(copies) FILTER (WHERE label = 'Negative'), 0) AS BIGINT) AS n_negative,
       CAST(coalesce(sum(copies) FILTER (WHERE label = 'Neutral'), 0) AS BIGINT) AS n_neutral,
       CAST(sum(CAST(compound AS DECIMAL(18, 4)) * copies) AS DOUBLE) / sum(copies) AS avg_compound
FROM scored GROUP BY ALL"""

CATEGORY_EMOTIONS_SQL = f"""
WITH docs AS ({_HEADLINE_DOCS}),
words AS (SELECT doc_key, unnest(regexp_extract_all({S.lower_full('headline')}, '\\p{{L}}+')) AS word FROM docs),
counts AS (SELECT doc_key, emotion, count(*) AS n
           FROM words JOIN (SELECT DISTINCT word, emotion FROM emotion_lexicon) USING (word) GROUP BY ALL)
SELECT d.category, c.emotion, CAST(sum(c.n * d.copies) AS BIGINT) AS total, CAST(sum(d.copies) AS BIGINT) AS n_docs
FROM counts c JOIN docs d USING (doc_key) GROUP BY ALL"""
