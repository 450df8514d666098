"""Learning how often predictions of a stated confidence are right."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_correction(predictions: DataFrame, steps: int = 1000) -> IsotonicRegressionModel:
    """From the stated ``confidence`` (percent) to the percentage of ``correct`` predictions, never falling.

    Predictions are first counted per step of confidence, so the fit itself
    sees at most ``steps`` + 1 rows however many predictions there are.
    """
    step = F.floor(F.col("confidence") * (steps / 100))
    counted = predictions.groupBy(step.alias("step")).agg(
        F.avg("confidence").alias("confidence"), F.count(F.lit(1)).cast("double").alias("weight"),
        (F.count_if("correct") * 100 / F.count(F.lit(1))).alias("label"))
    if counted.isEmpty():
        raise ValueError("no predictions to learn from")
    return IsotonicRegression(featuresCol="confidence", labelCol="label", weightCol="weight",
                              predictionCol="corrected").fit(counted)


def calibration_bands(predictions: DataFrame) -> DataFrame:
    """Per ten percent of stated confidence: predictions, correct ones, and mean stated and corrected confidence."""
    # Summed as decimals, means don't depend on the order of the rows.
    mean = lambda name: F.avg(F.col(name).cast("decimal(18,12)")).cast("double").alias(name)
    band = F.least(F.floor(F.col("confidence") / 10), F.lit(9)).cast("int")
    return predictions.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_if("correct").alias("n_correct"),
        (F.count_if("correct") * 100 / F.count(F.lit(1))).alias("accuracy"), mean("confidence"), mean("corrected"))
