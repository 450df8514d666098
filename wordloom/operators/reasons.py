"""Which terms carried a text classifier's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.classify import TextClassifier


def strongest_terms(weights: DataFrame, scored: DataFrame, classifier: TextClassifier, key_cols: list[str],
                    top: int = 3) -> DataFrame:
    """(keys..., rank, term, effect, predicted_class, confidence): up to ``top`` terms per document.

    A term's effect is what the predicted class's probability loses when the
    term's weight becomes 0 and the other weights stay. Without the term, the
    odds of each class change by ``exp(-coefficient * weight)``, so the new
    probabilities follow from the old ones and no document is scored again.

    ``weights`` has a row (keys..., term, index, tfidf) per document and
    vocabulary term, ``scored`` one per document, as ``classifier.predict``
    returns it. Terms that speak against the class are left out.
    """
    coefficients = classifier.model.coefficientMatrix.toArray().T.tolist()
    by_term = weights.sparkSession.createDataFrame(list(enumerate(coefficients)), "index int, coefficients array<double>")
    rows = weights.join(F.broadcast(by_term), "index").join(
        scored.select(*key_cols, "probabilities", "predicted", "predicted_class", "confidence"), key_cols)
    without = F.zip_with("probabilities", "coefficients", lambda p, c: p * F.exp(-c * F.col("tfidf")))
    total = F.aggregate("without", F.lit(0.0), lambda a, b: a + b)
    place = F.col("predicted") + 1
    effect = F.element_at("probabilities", place) - F.element_at("without", place) / total
    ranked = Window.partitionBy(*key_cols).orderBy(F.round("effect", 9).desc(), "term")
    return (rows.withColumn("without", without).withColumn("effect", effect).where("effect > 0")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select(*key_cols, "rank", "term", "effect", "predicted_class", "confidence"))
