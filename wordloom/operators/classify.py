"""Label encoding, a softmax text classifier on TF-IDF vectors, and scoring.

The classifier is MLlib's multinomial logistic regression: K softmax outputs
trained with cross-entropy on the sparse TF-IDF vectors. Training runs on one
row per distinct document weighted by how many of its copies fall in the
training split, so repeats count without being materialised. Each
optimizer pass is a distributed gradient aggregation; the weights are the
only thing broadcast.

An "epoch" is a fixed number of L-BFGS iterations. Epoch e's model is the
fit with ``e * iterations_per_epoch`` iterations from the same start, which
is the same trajectory as continuing the previous fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.operators.tfidf import Featurizer, TfidfModel, fit_vocabulary

PROB_FLOOR = 1e-7


def encode_labels(df: DataFrame, class_col: str) -> DataFrame:
    """(class_name, label, n_rows): classes sorted by code point, numbered from 0."""
    counts = df.groupBy(F.col(class_col).alias("class_name")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select("class_name", (F.row_number().over(Window.orderBy("class_name")) - 1).cast("int").alias("label"),
                         "n_rows")


def label_of(class_names: list[str], col: str) -> F.Column:
    """Label index of a class-name column, from the ordered class list."""
    mapping = F.create_map(*[x for i, c in enumerate(class_names) for x in (F.lit(c), F.lit(i))])
    return F.element_at(mapping, F.col(col)).cast("int")


def class_name_of(class_names: list[str], col: str) -> F.Column:
    return F.element_at(F.array(*[F.lit(c) for c in class_names]), F.col(col) + 1)


def predicted_label(prob_col: str = "probabilities") -> F.Column:
    """0-based position of the largest probability, the first one on ties."""
    p = F.col(prob_col)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


@dataclass
class TextClassifier:
    """A fitted classifier with everything needed to score raw text."""

    tfidf: TfidfModel
    class_names: list[str]
    model: LogisticRegressionModel
    text_col: str
    history: list[dict] = field(default_factory=list)

    def featurizer(self, text_col: str | None = None) -> Featurizer:
        return Featurizer(self.tfidf, text_col or self.text_col)

    def probabilities(self, df: DataFrame, text_col: str | None = None) -> DataFrame:
        """Adds ``probabilities`` (array<double>, label order); empty vectors are scored too."""
        scored = self.model.transform(self.featurizer(text_col).transform(df))
        out = scored.withColumn("probabilities", vector_to_array("probability"))
        return out.drop("features", "rawPrediction", "probability", "prediction")

    def predict(self, df: DataFrame, text_col: str | None = None) -> DataFrame:
        """Adds ``probabilities``, ``predicted``, ``predicted_class`` and ``confidence`` (percent)."""
        p = self.probabilities(df, text_col)
        return (p.withColumn("predicted", predicted_label())
                .withColumn("predicted_class", class_name_of(self.class_names, "predicted"))
                .withColumn("confidence", F.array_max("probabilities") * 100.0))

    def save(self, spark: SparkSession, path: str) -> None:
        """Model, vocabulary and label table side by side under ``path``."""
        self.model.save(f"{path}/model")
        self.tfidf.vocabulary(spark).withColumn("n_docs", F.lit(self.tfidf.n_docs).cast("bigint")).write.parquet(
            f"{path}/vocabulary")
        labels = [(c, i) for i, c in enumerate(self.class_names)]
        spark.createDataFrame(labels, "class_name string, label int").write.parquet(f"{path}/labels")


def load_classifier(spark: SparkSession, path: str, text_col: str) -> TextClassifier:
    """The classifier that ``TextClassifier.save`` wrote to ``path``; nothing is fitted again."""
    terms = spark.read.parquet(f"{path}/vocabulary").orderBy("index").collect()
    labels = spark.read.parquet(f"{path}/labels").orderBy("label").collect()
    frozen = TfidfModel(terms=tuple(t["term"] for t in terms), df=tuple(t["df"] for t in terms),
                        total=tuple(t["total"] for t in terms), n_docs=terms[0]["n_docs"])
    return TextClassifier(frozen, [row["class_name"] for row in labels], LogisticRegressionModel.load(f"{path}/model"),
                          text_col)


def fit_classifier(docs: DataFrame, counts: DataFrame, text_col: str, class_col: str, iterations: int = 20) -> TextClassifier:
    """Labels, vocabulary, idf and model fitted on ``docs`` alone, which has one row per document.

    ``counts`` (keys..., term, n, copies) are the documents' term counts, with copies 1.
    """
    names = [row["class_name"] for row in encode_labels(docs, class_col).orderBy("label").collect()]
    if not names:
        raise ValueError("no documents to train on")
    weighted = docs.select(text_col, label_of(names, class_col).alias("label"), F.lit(1).alias("train_weight"),
                           F.lit(0).alias("test_weight"))
    return train_classifier(weighted, fit_vocabulary(counts, docs.count()), names, text_col, epochs=1,
                            iterations_per_epoch=iterations)


def _fit(train: DataFrame, iterations: int, reg_param: float, label_col: str, weight_col: str) -> LogisticRegressionModel:
    lr = LogisticRegression(featuresCol="features", labelCol=label_col, weightCol=weight_col,
                            family="multinomial", maxIter=iterations, regParam=reg_param,
                            elasticNetParam=0.0, standardization=False, tol=1e-9)
    return lr.fit(train)


def evaluate(model: LogisticRegressionModel, data: DataFrame, label_col: str,
             weight_cols: tuple[str, ...]) -> dict[str, dict]:
    """Weighted mean cross-entropy (probabilities floored at 1e-7) and accuracy, per weight column, in one pass."""
    scored = model.transform(data).withColumn("_p", vector_to_array("probability"))
    p_true = F.element_at("_p", F.col(label_col).cast("int") + 1)
    loss = -F.ln(F.greatest(p_true, F.lit(PROB_FLOOR)))
    correct = predicted_label("_p") == F.col(label_col)
    aggs = []
    for w in weight_cols:
        aggs += [F.sum(F.col(w) * loss).alias(f"{w}_loss"),
                 F.sum(F.when(correct, F.col(w)).otherwise(0.0)).alias(f"{w}_correct"),
                 F.sum(w).alias(f"{w}_weight")]
    row = scored.agg(*aggs).first()
    out = {}
    for w in weight_cols:
        weight = row[f"{w}_weight"] or 0.0
        out[w] = ({"loss": None, "accuracy": None} if weight == 0 else
                  {"loss": row[f"{w}_loss"] / weight, "accuracy": row[f"{w}_correct"] / weight})
    return out


def train_classifier(docs: DataFrame, tfidf: TfidfModel, class_names: list[str], text_col: str,
                     label_col: str = "label", train_weight: str = "train_weight",
                     test_weight: str = "test_weight", epochs: int = 2, iterations_per_epoch: int = 10,
                     reg_param: float = 1e-4) -> TextClassifier:
    """Fit on documents with ``train_weight > 0``; record loss and accuracy after every epoch.

    ``docs`` has the text, the integer label and per-split weights (the
    number of copies in each split). The test rows serve as validation data.
    """
    featurizer = Featurizer(tfidf, text_col)
    data = featurizer.transform(docs.select(text_col, F.col(label_col).cast("double").alias(label_col),
                                            F.col(train_weight).cast("double").alias(train_weight),
                                            F.col(test_weight).cast("double").alias(test_weight)))
    data = data.select("features", label_col, train_weight, test_weight).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(F.col(train_weight) > 0)
    history = []
    model = None
    for epoch in range(1, epochs + 1):
        model = _fit(train, epoch * iterations_per_epoch, reg_param, label_col, train_weight)
        metrics = evaluate(model, data, label_col, (train_weight, test_weight))
        tr, va = metrics[train_weight], metrics[test_weight]
        history.append({"epoch": epoch, "loss": tr["loss"], "accuracy": tr["accuracy"],
                        "val_loss": va["loss"], "val_accuracy": va["accuracy"]})
    data.unpersist()
    return TextClassifier(tfidf=tfidf, class_names=list(class_names), model=model, text_col=text_col, history=history)
