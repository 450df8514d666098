"""Uses of the sentiment model on the labelled posts: drift, doubtful labels, reasons, calibration, a rival model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.functions.time import utc_date, utc_month
from wordloom.operators import calibration, classify, metrics, tfidf
from wordloom.operators.joins import maybe_broadcast
from wordloom.operators.network import train_network
from wordloom.operators.reasons import strongest_terms
from wordloom.plans import posts
from wordloom.session import materialize, scratch_path


def single_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(post_id, text, sentiment, posted_at, copies): complete posts, each once and counted once."""
    return tfidf.documents(posts.drop_incomplete(spark, tables_dir), ["post_id"], "text", ("sentiment", "posted_at")
                           ).withColumn("copies", F.lit(1))


def saved_model_drift(spark: SparkSession, tables_dir: str, first_day: str = "2024-01-01",
                      model_path: str | None = None) -> DataFrame:
    """Monthly accuracy, on posts from ``first_day`` on, of a model saved after training on the posts before.

    The model is written to ``model_path`` or a fresh folder under the checkpoint
    folder, and scoring uses only what is read back from there.
    """
    docs = materialize(single_posts(spark, tables_dir), "single_posts")
    older = utc_date("posted_at") < F.lit(first_day).cast("date")
    training = docs.where(older)
    path = model_path or scratch_path(spark, "older_posts_model")
    counts = materialize(tfidf.term_counts(training, ["post_id"], "text"), "older_term_counts")
    classify.fit_classifier(training, counts, "text", "sentiment").save(spark, path)
    scored = classify.load_classifier(spark, path, "text").predict(docs.where(~older))
    return scored.groupBy(utc_month("posted_at").alias("month")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(F.col("predicted_class") == F.col("sentiment")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct") / F.col("n_posts"))


def cross_scored(spark: SparkSession, tables_dir: str, folds: int = 5, seed: int = 7) -> DataFrame:
    """(post_id, fold, sentiment, predicted, p_label, p_predicted): each post scored by a model that never saw its fold."""
    fold = F.pmod(F.xxhash64(F.lit(seed), "post_id"), F.lit(folds)).cast("int").alias("fold")
    docs = materialize(single_posts(spark, tables_dir).select("*", fold), "folded_posts")
    counts = materialize(tfidf.term_counts(docs, ["post_id"], "text", carry=("copies", "fold")), "folded_term_counts")
    scored = None
    for held_out in range(folds):
        seen = F.col("fold") != held_out
        model = classify.fit_classifier(docs.where(seen), counts.where(seen), "text", "sentiment")
        by_class = F.map_from_arrays(F.array(*map(F.lit, model.class_names)), "probabilities")
        part = model.predict(docs.where(~seen)).select(
            "post_id", "fold", "sentiment", F.col("predicted_class").alias("predicted"),
            F.coalesce(F.element_at(by_class, F.col("sentiment")), F.lit(0.0)).alias("p_label"),
            F.array_max("probabilities").alias("p_predicted"))
        scored = part if scored is None else scored.unionByName(part)
    return scored


def suspect_post_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post with whether its human label is doubtful.

    It is when a model that never saw the post prefers another class, at
    least as surely as posts with that label get their own class on average.
    """
    scored = materialize(cross_scored(spark, tables_dir), "cross_scored")
    usual = scored.groupBy(F.col("sentiment").alias("predicted")).agg(F.avg("p_label").alias("usual"))
    suspect = (F.col("predicted") != F.col("sentiment")) & (F.col("p_predicted") >= F.col("usual"))
    return scored.join(maybe_broadcast(usual), "predicted", "left").select(
        "post_id", "fold", "sentiment", "predicted", "p_label", "p_predicted",
        F.coalesce(suspect, F.lit(False)).alias("suspect"))


def prediction_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to three terms of each complete post that speak most for its predicted class, and how much of its probability."""
    return strongest_terms(posts.post_weights(spark, tables_dir), posts.scored_posts(spark, tables_dir),
                           posts.sentiment_model(spark, tables_dir).classifier, posts.KEY)


def confidence_calibration(spark: SparkSession, tables_dir: str, seed: int = 11,
                           correction_path: str | None = None) -> DataFrame:
    """Whether the sentiment model's confidence can be trusted, per ten percent of it, on posts it wasn't trained on.

    A correction is learned on one half of those posts and tested on the other. It is saved to
    ``correction_path`` or a fresh folder under the checkpoint folder, and applied as read back from there.
    """
    path = correction_path or scratch_path(spark, "confidence_correction")
    unseen = posts.scored_posts(spark, tables_dir).where("test_copies = copies").select(
        "confidence", (F.col("predicted") == F.col("label")).alias("correct"),
        (F.pmod(F.xxhash64(F.lit(seed), "post_id"), F.lit(2)) == 0).alias("learn"))
    calibration.fit_correction(unseen.where("learn")).save(path)
    return calibration.calibration_bands(IsotonicRegressionModel.load(path).transform(unseen.where("NOT learn")))


@dataclass
class Trained:
    """A trained MLlib model with its scores on the test rows."""

    name: str
    hidden_units: int
    model: object
    accuracy: float
    macro_f1: float
    test_loss: float


def _tested(name: str, hidden_units: int, model, test: DataFrame, n_classes: int) -> Trained:
    """``test`` has features, label and test_weight."""
    scored = materialize(model.transform(test).select(
        "label", "test_weight", vector_to_array("probability").alias("p")), "tested")
    pairs = scored.select(F.col("label").alias("actual"), classify.predicted_label("p").alias("predicted"), "test_weight")
    report = {r["row"]: r for r in metrics.classification_report(
        metrics.confusion_matrix(pairs, n_classes, "test_weight")).collect()}
    p_true = F.greatest(F.element_at("p", F.col("label").cast("int") + 1), F.lit(classify.PROB_FLOOR))
    loss = scored.agg(F.sum(-F.ln(p_true) * F.col("test_weight")) / F.sum("test_weight")).first()[0]
    return Trained(name, hidden_units, model, report["accuracy"]["f1"], report["macro avg"]["f1"], loss)


def classifier_comparison(spark: SparkSession, tables_dir: str, hidden_units: int = 32, iterations: int = 20,
                          seed: int = 1, model_path: str | None = None) -> DataFrame:
    """The sentiment classifier with and without a hidden layer, tested on the same held-out posts.

    Both minimise cross-entropy with L-BFGS, ``iterations`` steps in all. The one with the higher macro F1
    is saved to ``model_path`` or a fresh folder under the checkpoint folder, the linear one on a tie.
    """
    linear = posts.sentiment_model(spark, tables_dir).classifier
    docs = posts.split_assignment(spark, tables_dir)
    data = materialize(linear.featurizer("text").transform(docs).select(
        "post_id", "features", F.col("label").cast("double").alias("label"), "test_copies",
        (F.col("copies") - F.col("test_copies")).alias("train_copies")), "compared_posts")
    test = data.where("test_copies > 0").withColumnRenamed("test_copies", "test_weight")
    train = data.where("train_copies > 0").select("features", "label", F.col("train_copies").alias("weight"))
    n_classes = len(linear.class_names)
    network = train_network(train, [linear.tfidf.size, hidden_units, n_classes], iterations, seed)
    models = [_tested("linear", 0, linear.model, test, n_classes),
              _tested("hidden", hidden_units, network, test, n_classes)]
    chosen = max(models, key=lambda m: m.macro_f1)  # the first of equals
    chosen.model.save(model_path or scratch_path(spark, "chosen_classifier"))
    rows = data.agg(F.sum("train_copies"), F.sum("test_copies")).first()
    return spark.createDataFrame(
        [(m.name, m.hidden_units, rows[0], rows[1], m.accuracy, m.macro_f1, m.test_loss, m is chosen) for m in models],
        "model string, hidden_units int, n_train bigint, n_test bigint, accuracy double, macro_f1 double, test_loss double, "
        "chosen boolean")
