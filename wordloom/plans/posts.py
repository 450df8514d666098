"""Queries over the labelled post export: cleaning, TF-IDF, the sentiment model, lexicon scoring.

Posts are keyed by post_id; rows equal in post_id are exact copies. Complete
posts are the rows whose text and sentiment label are both present (not null
and not a null marker). Jobs that weight by repeats work on one row per
post_id with a ``copies`` count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.functions.encoding import repaired
from wordloom.functions.missing import is_missing, is_present
from wordloom.functions.text import term_tokens
from wordloom.functions.time import utc_month
from wordloom.operators import classify, embeddings, lexicon, metrics, split, tfidf
from wordloom.operators.neighbours import nearest_words
from wordloom.operators.partitioning import spread
from wordloom.operators.shifts import clearest_shift
from wordloom.plans import sql_fragments as S
from wordloom.plans.common import fitted
from wordloom.session import materialize, scratch_path
from wordloom.sources.tables import read_table

KEY = ["post_id"]
# About as many term counts go to one task when posts are weighted.
COUNTS_PER_TASK = 1_000_000


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sentiment_posts")


def complete(df: DataFrame) -> DataFrame:
    return df.where(is_present("text") & is_present("sentiment"))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled posts that have both a text and a sentiment label, repeats kept."""
    return complete(posts(spark, tables_dir))


def quarantine(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with a reason)."""
    no_text, no_label = is_missing("text"), is_missing("sentiment")
    reason = (F.when(no_text & no_label, "missing_both").when(no_text, "missing_text")
              .when(no_label, "missing_label"))
    clean = df.where(~no_text & ~no_label)
    bad = df.where(no_text | no_label).select("post_id", "posted_at", "text", "sentiment", reason.alias("reason"))
    return clean, bad


def posts_quarantine(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the clean rows to one table and the rejected rows with their reason to another.

    Returns the quarantined rows as written.
    """
    base = output_dir or scratch_path(spark, "posts_quarantine")
    clean, bad = quarantine(posts(spark, tables_dir))
    clean.write.parquet(f"{base}/clean")
    bad.write.parquet(f"{base}/quarantined")
    return spark.read.parquet(f"{base}/quarantined")


def post_text_repair(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all posts with accents and quotes put right where UTF-8 text had been read as ISO-8859-1.

    The table goes to ``output_dir`` or a fresh folder under the checkpoint folder, with all columns, repeated rows
    and a column ``repaired``. Returns each distinct post's text and whether it changed.
    """
    path = output_dir or scratch_path(spark, "repaired_posts")
    rows = spread(posts(spark, tables_dir)).withColumn("_right", repaired("text"))
    changed = F.coalesce(F.col("_right") != F.col("text"), F.lit(False))
    rows.withColumn("repaired", changed).withColumn("text", F.col("_right")).drop("_right").write.parquet(path)
    return spark.read.parquet(path).select("post_id", "text", "repaired").dropDuplicates(KEY)


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment classes of complete posts numbered 0..K-1 in code-point order, with class sizes."""
    return classify.encode_labels(drop_incomplete(spark, tables_dir), "sentiment")


def class_names(spark: SparkSession, tables_dir: str) -> list[str]:
    def fit():
        rows = encode_labels(spark, tables_dir).orderBy("label").limit(10_001).collect()
        if len(rows) > 10_000:
            raise ValueError("too many sentiment classes")
        return [r["class_name"] for r in rows]
    return fitted(spark, tables_dir, "sentiment_posts", "class_names", fit)


def post_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct complete post: post_id, text, sentiment, copies."""
    return tfidf.documents(drop_incomplete(spark, tables_dir), KEY, "text", ("sentiment",))


def post_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, term, n, copies), written once per session: the vocabulary fit and the weights share it."""
    return fitted(spark, tables_dir, "sentiment_posts", "post_term_counts",
                  lambda: materialize(tfidf.term_counts(post_documents(spark, tables_dir), KEY, "text"),
                                      "post_term_counts"))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, term, n): unigram and bigram counts of every distinct complete post."""
    return post_term_counts(spark, tables_dir).select("post_id", "term", "n")


def tfidf_model(spark: SparkSession, tables_dir: str) -> tfidf.TfidfModel:
    def fit():
        n_docs = drop_incomplete(spark, tables_dir).count()
        return tfidf.fit_vocabulary(post_term_counts(spark, tables_dir), n_docs)
    return fitted(spark, tables_dir, "sentiment_posts", "tfidf_model", fit)


def fit_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept terms (5 <= df <= 0.7 n, top 5,000 by total count) with df, total and index."""
    return tfidf_model(spark, tables_dir).vocabulary(spark).select("term", "df", "total", "index")


def feature_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary in column order: (index, term)."""
    return tfidf_model(spark, tables_dir).vocabulary(spark).select("index", "term")


def idf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed idf of every vocabulary term: ln((1 + n) / (1 + df)) + 1."""
    return tfidf_model(spark, tables_dir).vocabulary(spark).select("term", "df", "idf")


def weighting_tasks(spark: SparkSession, tables_dir: str) -> int:
    counts = post_term_counts(spark, tables_dir)
    return max(counts.count() // COUNTS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def post_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tfidf.tfidf_weights(post_term_counts(spark, tables_dir), tfidf_model(spark, tables_dir), KEY,
                               parts=weighting_tasks(spark, tables_dir))


def tfidf_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, term, tfidf): L2-normalised weights of vocabulary terms per distinct complete post."""
    return post_weights(spark, tables_dir).select("post_id", "term", "tfidf")


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse TF-IDF vector (size, indices, values) and label per distinct complete post."""
    model = tfidf_model(spark, tables_dir)
    # Dealt out like the weights, so that joining them moves and gathers nothing more.
    docs = post_documents(spark, tables_dir).select("post_id", "sentiment").repartition(
        weighting_tasks(spark, tables_dir), "post_id")
    arrays = tfidf.sparse_arrays(post_weights(spark, tables_dir), docs, KEY)
    labels = docs.select("post_id", classify.label_of(class_names(spark, tables_dir), "sentiment").alias("label"))
    return arrays.join(labels, KEY).select("post_id", "label", F.lit(model.size).cast("int").alias("size"),
                                           "indices", "values")


def split_assignment(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """(post_id, text, label, copies, test_copies) per distinct complete post, written once per session."""
    def build():
        names = class_names(spark, tables_dir)
        docs = post_documents(spark, tables_dir).withColumn("label", classify.label_of(names, "sentiment"))
        assigned = split.assign_split(docs.select("post_id", "label", "copies"), "post_id", seed=seed)
        return materialize(docs.select("post_id", "text").join(assigned, "post_id")
                           .select("post_id", "text", "label", "copies", "test_copies"), "split_assignment")
    return fitted(spark, tables_dir, "sentiment_posts", f"split_assignment_{seed}", build)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, label, split) for every complete-post row, with exact per-class quotas and seed 42."""
    assigned = split_assignment(spark, tables_dir)
    return split.split_rows(assigned.select("post_id", "label", "copies", "test_copies"), "post_id")


@dataclass
class SentimentArtifacts:
    classifier: classify.TextClassifier
    path: str


def sentiment_model(spark: SparkSession, tables_dir: str) -> SentimentArtifacts:
    """Train (once per session) the TF-IDF softmax classifier on the training split and save it."""
    def fit():
        assigned = split_assignment(spark, tables_dir)
        docs = assigned.select("text", "label", (F.col("copies") - F.col("test_copies")).alias("train_weight"),
                               F.col("test_copies").alias("test_weight"))
        clf = classify.train_classifier(docs, tfidf_model(spark, tables_dir), class_names(spark, tables_dir), "text")
        path = scratch_path(spark, "sentiment_model")
        clf.save(spark, path)
        return SentimentArtifacts(clf, path)
    return fitted(spark, tables_dir, "sentiment_posts", "sentiment_model", fit)


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: training rows and training rows predicted correctly by the fitted model."""
    clf = sentiment_model(spark, tables_dir).classifier
    scored = scored_posts(spark, tables_dir).where(F.col("copies") > F.col("test_copies"))
    w = F.col("copies") - F.col("test_copies")
    per = scored.groupBy("label").agg(F.sum(w).alias("n_train"),
                                      F.sum(F.when(F.col("predicted") == F.col("label"), w).otherwise(0)).alias("n_correct"))
    return per.select(F.col("label").cast("int"), classify.class_name_of(clf.class_names, "label").alias("class_name"),
                      F.col("n_train").cast("bigint"), F.col("n_correct").cast("bigint"))


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation loss and accuracy after each epoch."""
    clf = sentiment_model(spark, tables_dir).classifier
    return spark.createDataFrame(clf.history, "epoch int, loss double, accuracy double, val_loss double, val_accuracy double")


def scored_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct complete post scored by the model, written once per session (six queries read it)."""
    def score():
        clf = sentiment_model(spark, tables_dir).classifier
        return materialize(clf.predict(split_assignment(spark, tables_dir)), "scored_posts")
    return fitted(spark, tables_dir, "sentiment_posts", "scored_posts", score)


def predict_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities of every distinct complete post, with its split ('test' if any copy is in test)."""
    scored = scored_posts(spark, tables_dir)
    return scored.select("post_id", F.when(F.col("test_copies") > 0, "test").otherwise("train").alias("split"),
                         "probabilities")


def decode_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted label, class name and confidence (percent) from each post's probabilities."""
    scored = scored_posts(spark, tables_dir)
    return scored.select("post_id", "probabilities", F.col("label").alias("actual"), "predicted", "predicted_class",
                         "confidence")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out actual-by-predicted counts (test rows, repeats counted), all K x K cells."""
    scored = scored_posts(spark, tables_dir).where(F.col("test_copies") > 0)
    pairs = scored.select(F.col("label").alias("actual"), "predicted", "test_copies")
    return metrics.confusion_matrix(pairs, len(class_names(spark, tables_dir)), "test_copies")


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test split, plus summary rows."""
    return metrics.classification_report(confusion_matrix(spark, tables_dir), class_names(spark, tables_dir))


def sentiment_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the TF-IDF sentiment classifier and report held-out metrics per class."""
    return classification_report(spark, tables_dir)


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model class and confidence for posts that arrived with text but without a label."""
    clf = sentiment_model(spark, tables_dir).classifier
    unlabeled = (posts(spark, tables_dir).where(is_present("text") & is_missing("sentiment"))
                 .select("post_id", "text").dropDuplicates(KEY))
    return clf.predict(unlabeled).select("post_id", F.col("predicted_class").alias("sentiment"), "confidence")


# Lexicon scoring -----------------------------------------------------------


def distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts(spark, tables_dir).select("post_id", "text").dropDuplicates(KEY)


def _lexicon_tables(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "polarity_lexicon"), read_table(spark, tables_dir, "modifier_words"),
            read_table(spark, tables_dir, "valence_lexicon"), read_table(spark, tables_dir, "emotion_lexicon"))


def polarity_of(spark: SparkSession, tables_dir: str, docs: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """(keys..., polarity, n_hits); null polarity and hits for a missing text."""
    pol, mods, _, _ = _lexicon_tables(spark, tables_dir)
    return lexicon.polarity_scores(docs, pol, mods, key_cols, text_col)


def valence_of(spark: SparkSession, tables_dir: str, docs: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """(keys..., compound); null for a missing text."""
    _, mods, val, _ = _lexicon_tables(spark, tables_dir)
    return lexicon.valence_scores(docs, val, mods, key_cols, text_col)


def polarity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lexicon polarity of every distinct post in [-1, 1], with the number of lexicon hits."""
    return polarity_of(spark, tables_dir, distinct_posts(spark, tables_dir), KEY, "text")


def polarity_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive / Negative / Neutral by the sign of the polarity, short and long wording."""
    scores = polarity_score(spark, tables_dir)
    return scores.select("post_id", lexicon.polarity_label("polarity").alias("label"),
                         lexicon.polarity_label("polarity", long=True).alias("label_long"))


def valence_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-based compound valence of every distinct post in [-1, 1]."""
    return valence_of(spark, tables_dir, distinct_posts(spark, tables_dir), KEY, "text")


def valence_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compound valence with its Positive / Negative / Neutral Emotion label."""
    scores = valence_score(spark, tables_dir)
    return scores.select("post_id", "compound", lexicon.valence_label("compound").alias("label"))


def emotion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, emotion, n) for every distinct post with present text and at least one hit."""
    _, _, _, emo = _lexicon_tables(spark, tables_dir)
    docs = distinct_posts(spark, tables_dir).where(is_present("text"))
    return lexicon.emotion_counts(docs, emo, KEY, "text")


def lexicon_valence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: long polarity label and valence label."""
    docs = distinct_posts(spark, tables_dir)
    pol = polarity_of(spark, tables_dir, docs, KEY, "text")
    val = valence_of(spark, tables_dir, docs, KEY, "text")
    return pol.join(val, KEY).select("post_id", lexicon.polarity_label("polarity", long=True).alias("sentiment"),
                                     lexicon.valence_label("compound").alias("emotion"))


def lexicon_emotion_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post: short polarity label and a map of emotion counts (empty map without hits, null for missing text)."""
    _, _, _, emo = _lexicon_tables(spark, tables_dir)
    docs = distinct_posts(spark, tables_dir)
    pol = polarity_of(spark, tables_dir, docs, KEY, "text")
    present = docs.where(is_present("text"))
    maps = lexicon.emotion_maps(present, lexicon.emotion_counts(present, emo, KEY, "text"), KEY)
    return (pol.join(maps, KEY, "left")
            .select("post_id", lexicon.polarity_label("polarity").alias("sentiment"), "emotions"))


def lexicon_expansion(spark: SparkSession, tables_dir: str, k: int = 10, min_count: int = 5) -> DataFrame:
    """Words that the polarity lexicon lacks, with the mean polarity of the ``k`` listed words used most like them.

    Words are compared by skip-gram vectors trained on the posts. Modifiers and words seen less than
    ``min_count`` times aren't proposed.
    """
    docs = spread(distinct_posts(spark, tables_dir).where(is_present("text")))
    sentences = materialize(docs.select(term_tokens("text").alias("tokens")), "post_sentences")
    vectors = embeddings.train_word_vectors(sentences)
    pol, mods, _, _ = _lexicon_tables(spark, tables_dir)
    known = materialize(vectors.join(pol.where(~F.col("is_modifier")).select("word", "polarity"), "word"), "known_words")
    counts = sentences.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    listed = pol.select("word").union(mods.select("word"))
    candidates = materialize(vectors.join(counts.where(F.col("n_occurrences") >= min_count), "word")
                             .join(listed, "word", "left_anti"), "candidate_words")
    near = materialize(nearest_words(candidates, known, k), "nearest_words")
    # Polarities are decimals with few digits: summed as such, the mean is exact.
    polarity = (near.select("word", F.explode("neighbours").alias("neighbour"))
                .join(known.select(F.col("word").alias("neighbour"), F.col("polarity").cast("decimal(18,9)")), "neighbour")
                .groupBy("word").agg((F.sum("polarity").cast("double") / F.count(F.lit(1))).alias("polarity")))
    return candidates.select("word", "n_occurrences").join(near, "word", "left").join(polarity, "word", "left").select(
        "word", "n_occurrences", F.coalesce("neighbours", F.array().cast("array<string>")).alias("neighbours"),
        "similarity", "polarity")


def lexicon_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (human label, lexicon label) pairs over complete-post rows, with shares per human label."""
    docs = post_documents(spark, tables_dir)
    pol = polarity_of(spark, tables_dir, docs, KEY, "text")
    pairs = docs.join(pol, KEY).groupBy("sentiment", lexicon.polarity_label("polarity").alias("lexicon_label")).agg(
        F.sum("copies").alias("n"))
    return pairs.select("sentiment", "lexicon_label", F.col("n").cast("bigint"),
                        (F.col("n") / F.sum("n").over(Window.partitionBy("sentiment"))).alias("share"))


def post_channel_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and month how often the human label equals the lexicon's, and the change since the channel's last month."""
    rows = drop_incomplete(spark, tables_dir)
    docs = tfidf.documents(rows, KEY, "text", ("sentiment", "channel", "posted_at"))
    pol = polarity_of(spark, tables_dir, docs, KEY, "text")
    labelled = docs.join(pol, KEY).select("channel", utc_month("posted_at").alias("month"), "copies",
                                          F.col("sentiment").alias("human"), lexicon.polarity_label("polarity").alias("lexicon"))
    count = lambda condition: F.sum(F.when(condition, F.col("copies")).otherwise(0))
    months = labelled.groupBy("channel", "month").agg(
        F.sum("copies").alias("n_rows"), count(F.col("human") == F.col("lexicon")).alias("n_agree"),
        *[count(F.col(who) == label).alias(f"{who}_{label.lower()}") for who in ("human", "lexicon")
          for label in ("Positive", "Negative")])
    agreement = F.col("n_agree") / F.col("n_rows")
    change = agreement - F.lag(agreement).over(Window.partitionBy("channel").orderBy("month"))
    return months.select("channel", "month", "n_rows", "n_agree", agreement.alias("agreement"), "human_positive",
                         "human_negative", "lexicon_positive", "lexicon_negative", change.alias("change"))


def author_tone_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author the moment at which the valence of their posts changed most clearly, with the means before and after."""
    docs = posts(spark, tables_dir).dropDuplicates(KEY)
    scored = valence_of(spark, tables_dir, docs, ["author_handle", "posted_at", "post_id"], "text")
    rows = materialize(scored.where("compound IS NOT NULL"), "author_valence")
    return clearest_shift(rows, "author_handle", "posted_at", "post_id", "compound")


def model_lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (model class, lexicon label) pairs over distinct complete posts."""
    scored = scored_posts(spark, tables_dir).select("post_id", "text", "predicted_class")
    pol = polarity_of(spark, tables_dir, scored, KEY, "text")
    return (scored.join(pol, KEY)
            .groupBy(F.col("predicted_class").alias("model_class"),
                     lexicon.polarity_label("polarity").alias("lexicon_label"))
            .agg(F.count(F.lit(1)).alias("n")))


# Reference SQL (DuckDB, tables registered as views under their names) ---------

COMPLETE_POSTS_SQL = S.COMPLETE_POSTS

QUARANTINED_POSTS_SQL = f"""
SELECT post_id, posted_at, text, sentiment,
       CASE WHEN NOT {S.present('text')} AND NOT {S.present('sentiment')} THEN 'missing_both'
            WHEN NOT {S.present('text')} THEN 'missing_text' ELSE 'missing_label' END AS reason
FROM sentiment_posts WHERE NOT ({S.present('text')} AND {S.present('sentiment')})"""

LABEL_ENCODING_SQL = f"""
SELECT sentiment AS class_name, CAST(row_number() OVER (ORDER BY sentiment) - 1 AS INTEGER) AS label,
       count(*) AS n_rows
FROM ({S.COMPLETE_POSTS}) GROUP BY sentiment"""

POST_TERM_COUNTS_SQL = f"SELECT post_id, term, n FROM ({S.POST_TERM_COUNTS})"

VOCABULARY_SQL = f'SELECT term, df, total, "index" FROM ({S.POST_VOCABULARY})'

FEATURE_NAMES_SQL = f'SELECT "index", term FROM ({S.POST_VOCABULARY})'

IDF_SQL = f"SELECT term, df, idf FROM ({S.POST_VOCABULARY})"

POST_TFIDF_SQL = f"SELECT post_id, term, tfidf FROM ({S.POST_TFIDF})"

FEATURE_VECTORS_SQL = f"""
WITH labels AS (SELECT class_name, label FROM ({LABEL_ENCODING_SQL})),
vec AS (SELECT post_id, list("index" ORDER BY "index") AS indices, list(tfidf ORDER BY "index") AS vals
        FROM ({S.POST_TFIDF}) GROUP BY post_id)
SELECT d.post_id, l.label, CAST((SELECT count(*) FROM ({S.POST_VOCABULARY})) AS INTEGER) AS size,
       coalesce(v.indices, []::INTEGER[]) AS indices, coalesce(v.vals, []::DOUBLE[]) AS "values"
FROM ({S.POST_DOCS}) d JOIN labels l ON l.class_name = d.sentiment LEFT JOIN vec v USING (post_id)"""

EMOTION_COUNTS_SQL = f"""
WITH docs AS (SELECT DISTINCT post_id, text FROM sentiment_posts WHERE {S.present('text')}),
words AS (SELECT post_id, unnest(regexp_extract_all({S.lower_full('text')}, '\\p{{L}}+')) AS word FROM docs)
SELECT post_id, emotion, count(*) AS n
FROM words JOIN (SELECT DISTINCT word, emotion FROM emotion_lexicon) USING (word) GROUP BY ALL"""

POLARITY_SQL = S.polarity_sql(S.DISTINCT_POSTS, "post_id", "text")

POLARITY_LABEL_SQL = f"""
SELECT post_id, {S.polarity_label_sql('polarity')} AS label, {S.polarity_label_sql('polarity', True)} AS label_long
FROM ({POLARITY_SQL})"""

VALENCE_SQL = S.valence_sql(S.DISTINCT_POSTS, "post_id", "text")

VALENCE_LABEL_SQL = f"SELECT post_id, compound, {S.valence_label_sql('compound')} AS label FROM ({VALENCE_SQL})"

AUTHOR_TONE_SHIFT_SQL = f"""
WITH rows AS (
  SELECT author_handle, posted_at, post_id, CAST(compound AS DECIMAL(18, 9)) AS v
  FROM ({VALENCE_SQL}) JOIN (SELECT DISTINCT post_id, author_handle, posted_at FROM sentiment_posts) USING (post_id)
  WHERE compound IS NOT NULL),
sums AS (
  SELECT author_handle, posted_at, count(*) OVER past AS a, count(*) OVER rest AS b, sum(v) OVER past AS s, sum(v) OVER rest AS t
  FROM rows
  WINDOW past AS (PARTITION BY author_handle ORDER BY posted_at, post_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         rest AS (PARTITION BY author_handle ORDER BY posted_at, post_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
cuts AS (SELECT *, CAST(s AS DOUBLE) / a AS before, CAST(t AS DOUBLE) / b AS after FROM sums WHERE a > 0)
SELECT author_handle, posted_at AS changed_at, a AS n_before, b AS n_after, before, after, after - before AS change
FROM cuts WHERE author_handle IN (SELECT author_handle FROM rows GROUP BY author_handle HAVING min(v) < max(v))
QUALIFY row_number() OVER (PARTITION BY author_handle ORDER BY round(abs(after - before) * sqrt(a * b / (a + b)), 9) DESC, a) = 1"""

LEXICON_VALENCE_REPORT_SQL = f"""
SELECT p.post_id, {S.polarity_label_sql('p.polarity', True)} AS sentiment, {S.valence_label_sql('v.compound')} AS emotion
FROM ({POLARITY_SQL}) p JOIN ({VALENCE_SQL}) v USING (post_id)"""

LEXICON_LABEL_AGREEMENT_SQL = f"""
WITH rows AS (
  SELECT c.sentiment, {S.polarity_label_sql('p.polarity')} AS lexicon_label
  FROM ({S.COMPLETE_POSTS}) c JOIN ({S.polarity_sql(S.POST_DOCS, 'post_id', 'text')}) p USING (post_id)),
pairs AS (SELECT sentiment, lexicon_label, count(*) AS n FROM rows GROUP BY ALL)
SELECT sentiment, lexicon_label, n, n / sum(n) OVER (PARTITION BY sentiment) AS share FROM pairs"""

CHANNEL_SENTIMENT_SQL = f"""
WITH rows AS (
  SELECT c.channel, CAST(date_trunc('month', timezone('UTC', c.posted_at)) AS DATE) AS month, c.sentiment AS human,
         {S.polarity_label_sql('p.polarity')} AS lexicon
  FROM ({S.COMPLETE_POSTS}) c JOIN ({S.polarity_sql(S.POST_DOCS, 'post_id', 'text')}) p USING (post_id)),
months AS (
  SELECT channel, month, count(*) AS n_rows, count(*) FILTER (WHERE human = lexicon) AS n_agree,
         count(*) FILTER (WHERE human = 'Positive') AS human_positive, count(*) FILTER (WHERE human = 'Negative') AS human_negative,
         count(*) FILTER (WHERE lexicon = 'Positive') AS lexicon_positive, count(*) FILTER (WHERE lexicon = 'Negative') AS lexicon_negative
  FROM rows GROUP BY ALL)
SELECT channel, month, n_rows, n_agree, n_agree / n_rows AS agreement, human_positive, human_negative, lexicon_positive,
       lexicon_negative, n_agree / n_rows - lag(n_agree / n_rows) OVER (PARTITION BY channel ORDER BY month) AS change
FROM months"""
