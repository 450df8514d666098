"""Classification metrics from (actual, predicted) pairs: confusion matrix and report.

The confusion matrix is the only step that touches the scored rows (one
aggregation with map-side combining); the report works on its K x K cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def confusion_matrix(pairs: DataFrame, n_classes: int, weight_col: str | None = None) -> DataFrame:
    """(actual, predicted, n) for all K x K label pairs, zero cells included."""
    spark = pairs.sparkSession
    w = F.col(weight_col) if weight_col else F.lit(1)
    counts = pairs.groupBy(F.col("actual").cast("int").alias("actual"),
                           F.col("predicted").cast("int").alias("predicted")).agg(F.sum(w).alias("n"))
    grid = spark.range(n_classes).select(
        F.col("id").cast("int").alias("actual"),
        F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("predicted"))
    return (grid.join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def classification_report(cells: DataFrame, class_names: list[str] | None = None) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    Division by zero gives 0. Summary rows carry the total count as support.
    """
    spark: SparkSession = cells.sparkSession
    support = cells.groupBy(F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    predicted = cells.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_predicted"))
    correct = cells.where(F.col("actual") == F.col("predicted")).select(F.col("actual").alias("label"),
                                                                       F.col("n").alias("tp"))
    per = support.join(predicted, "label", "outer").join(correct, "label", "outer").fillna(0)
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("n_predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    per = per.select("label", "support", "tp", p.alias("precision"), r.alias("recall"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    per = per.withColumn("f1", f1)
    if class_names is not None:
        names = F.element_at(F.array(*[F.lit(c) for c in class_names]), F.col("label") + 1)
    else:
        names = F.col("label").cast("string")
    class_rows = per.select(names.alias("row"), "precision", "recall", "f1", F.col("support").cast("bigint"),
                            F.col("label").alias("_order"))
    totals = per.agg(F.sum("support").alias("total"), F.sum("tp").alias("tp"),
                     F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
                     F.sum(F.col("precision") * F.col("support")).alias("wp"),
                     F.sum(F.col("recall") * F.col("support")).alias("wr"),
                     F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("total")), F.lit(0.0))

    def wmean(c):
        return F.coalesce(F.try_divide(F.col(c), F.col("total")), F.lit(0.0))

    summary = totals.select(F.explode(F.array(
        F.struct(F.lit("accuracy").alias("row"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1"),
                 F.col("total").cast("bigint").alias("support"), F.lit(1_000_000).alias("_order")),
        F.struct(F.lit("macro avg").alias("row"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1"), F.col("total").cast("bigint").alias("support"),
                 F.lit(1_000_001).alias("_order")),
        F.struct(F.lit("weighted avg").alias("row"), wmean("wp").alias("precision"), wmean("wr").alias("recall"),
                 wmean("wf").alias("f1"), F.col("total").cast("bigint").alias("support"),
                 F.lit(1_000_002).alias("_order")),
    )).alias("s")).select("s.*")
    return class_rows.unionByName(summary).orderBy("_order").drop("_order")
