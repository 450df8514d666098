"""A multinomial naive Bayes text classifier kept as tables of counts.

Fitting is counting, so classes and vocabulary may be of any size and nothing is held on
the driver. Scoring touches only the classes that share a token with the text:
what all other classes get depends on the text's length alone, and is worked out once per length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.operators.joins import lookup_join, maybe_broadcast
from wordloom.session import materialize


@dataclass(frozen=True)
class NaiveBayes:
    """``classes``: (label, prior, spread), logarithms of the share of texts and of the smoothed number of tokens.

    ``tokens``: (token, gains), for each class that has the token how much more it gives than a class without it.
    """

    classes: DataFrame
    tokens: DataFrame


def fit_naive_bayes(docs: DataFrame) -> NaiveBayes:
    """Counts tokens per class over ``docs`` (label, tokens); every token counts as seen once more than it was."""
    counts = materialize(docs.select("label", F.explode("tokens").alias("token")).groupBy("label", "token")
                         .agg(F.count(F.lit(1)).alias("n")), "class_token_counts")
    tokens = materialize(counts.groupBy("token").agg(
        F.collect_list(F.struct("label", F.ln(F.col("n") + 1).alias("gain"))).alias("gains")), "token_gains")
    vocabulary = tokens.count()
    classes = docs.groupBy("label").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.size("tokens")).alias("tokens"))
    classes = materialize(classes, "class_counts")
    n_docs = classes.agg(F.sum("docs")).first()[0] or 0
    return NaiveBayes(classes.select("label", F.ln(F.col("docs") / F.lit(n_docs)).alias("prior"),
                                     F.ln(F.col("tokens") + F.lit(vocabulary)).alias("spread")), tokens)


def classify(docs: DataFrame, model: NaiveBayes, key_cols: list[str]) -> DataFrame:
    """(keys..., label, confidence): the most probable class and its probability in percent.

    ``docs`` has unique keys and ``tokens``. Texts without a known token are left out. Scores
    equal to nine decimals tie, and the first label in code-point order wins.
    """
    words = docs.select(*key_cols, F.explode("tokens").alias("token")).groupBy(*key_cols, "token").agg(
        F.count(F.lit(1)).alias("n"))
    known = materialize(lookup_join(words, model.tokens, "token", "inner"), "known_tokens")
    lengths = materialize(known.groupBy(*key_cols).agg(F.sum("n").alias("length")), "known_lengths")

    # As many rows as there are different lengths: at most the square root of twice the tokens.
    different = [row.length for row in lengths.select("length").distinct().collect()]
    plain = F.col("prior") - F.col("length") * F.col("spread")
    plain_scores = model.classes.select("*", F.explode(F.lit(different).cast("array<bigint>")).alias("length")).select(
        "length", "label", plain.alias("score"))
    highest = plain_scores.groupBy("length").agg(F.max("score").alias("highest"))
    rest = (plain_scores.join(highest, "length").groupBy("length", "highest").agg(
        F.sum(F.exp(F.col("score") - F.col("highest"))).alias("total"),
        F.min(F.struct((-F.round("score", 9)).alias("order"), "label", "score")).alias("best_plain"))
        .select("length", (F.col("highest") + F.ln("total")).alias("all_plain"), "best_plain"))

    gains = known.select(*key_cols, "n", F.inline("gains")).groupBy(*key_cols, "label").agg(
        F.sum(F.col("n") * F.col("gain")).alias("gain"))
    scored = (gains.join(lengths, key_cols).join(maybe_broadcast(model.classes), "label")
              .select(*key_cols, "length", "label", plain.alias("plain"), (plain + F.col("gain")).alias("score")))
    per_text = scored.groupBy(*key_cols, "length").agg(
        F.min(F.struct((-F.round("score", 9)).alias("order"), "label", "score")).alias("best_known"),
        F.collect_list(F.struct("plain", "score")).alias("found"))
    best = F.least("best_known", "best_plain")
    together = per_text.join(maybe_broadcast(materialize(rest, "plain_scores")), "length").withColumn("best", best)
    top = F.col("best.score")
    total = F.aggregate("found", F.exp(F.col("all_plain") - top),
                        lambda acc, s: acc + F.exp(s["score"] - top) - F.exp(s["plain"] - top))
    return together.select(*key_cols, "best.label", (100 / total).alias("confidence"))
