"""TF-IDF features: term counts, vocabulary fitting, weighting and vectors.

Terms are lower-cased runs of two or more letters, numbers or ``_``
(``term_tokens``) plus, optionally, adjacent pairs. Weighting is the smoothed
form ``tf * (ln((1 + n) / (1 + df)) + 1)``, L2-normalised over the kept terms
of each document.

Documents may repeat (exact copies under one key). The jobs first reduce to
one row per key with a ``copies`` count (an aggregation with map-side
combining, so a key holding a large share of the rows costs no more than any
other), then count terms per document on that partitioning and weight by
``copies`` wherever repeats count.

The fitted vocabulary is capped at ``max_features`` terms, which bounds
everything that is broadcast or kept on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wordloom.functions.text import bigrams as bigrams_of
from wordloom.functions.text import term_tokens, unigrams_and_bigrams


def document_terms(text: str | Column, bigrams: bool = True) -> Column:
    return unigrams_and_bigrams(text) if bigrams else term_tokens(text)


def documents(df: DataFrame, key_cols: list[str], text_col: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per key with its text, ``copies`` (rows under the key) and any extra columns."""
    return df.groupBy(*key_cols).agg(
        F.first(text_col).alias(text_col),
        *[F.first(c).alias(c) for c in extra_cols],
        F.count(F.lit(1)).alias("copies"))


def term_counts(docs: DataFrame, key_cols: list[str], text_col: str, bigrams: bool = True,
                carry: tuple[str, ...] = ("copies",)) -> DataFrame:
    """(keys..., term, n, carried columns...): occurrences of each term in each document.

    ``docs`` has one row per document. Its terms are sorted and counted inside the row, so a
    task holds one document at a time and not a table of all its documents' terms.
    Each step has its own projection, so that expressions that read it several times do not re-run it.
    """
    tokens = docs.select(*key_cols, *carry, term_tokens(text_col).alias("_tokens"))
    terms = F.concat(F.col("_tokens"), bigrams_of(F.col("_tokens"))) if bigrams else F.col("_tokens")
    ordered = tokens.select(*key_cols, *carry, F.sort_array(terms).alias("_terms"))
    is_first = lambda term, i: F.when((i == 0) | (term != F.get("_terms", i - 1)), i)
    starts = ordered.select("*", F.array_compact(F.transform("_terms", is_first)).alias("_starts"))
    runs = F.transform("_starts", lambda start, i: F.struct(
        F.get("_terms", start).alias("term"),
        (F.coalesce(F.get("_starts", i + 1), F.size("_terms")) - start).cast("long").alias("n")))
    return starts.select(*key_cols, *carry, F.inline(runs)).select(*key_cols, "term", "n", *carry)


@dataclass(frozen=True)
class TfidfModel:
    """A frozen vocabulary: terms in index order with their document frequencies and idf."""

    terms: tuple[str, ...]
    df: tuple[int, ...]
    total: tuple[int, ...]
    n_docs: int

    @property
    def size(self) -> int:
        return len(self.terms)

    @property
    def idf(self) -> list[float]:
        return [math.log((1 + self.n_docs) / (1 + d)) + 1 for d in self.df]

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """(term, df, total, index, idf) as a small DataFrame."""
        rows = [(t, d, tot, i, w) for i, (t, d, tot, w) in enumerate(zip(self.terms, self.df, self.total, self.idf))]
        schema = "term string, df bigint, total bigint, index int, idf double"
        return spark.createDataFrame(rows, schema)


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df: int = 5, max_df: float = 0.7,
                   max_features: int = 5000) -> TfidfModel:
    """Keep terms with ``min_df <= df <= max_df * n_docs``, then the ``max_features`` most frequent.

    ``counts`` is (keys..., term, n, copies). Ties in total count go to the
    smaller term. At most ``max_features`` rows reach the driver.
    """
    stats = counts.groupBy("term").agg(
        F.sum("copies").alias("df"),
        F.sum(F.col("n") * F.col("copies")).alias("total"))
    kept = stats.where((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    top = kept.orderBy(F.desc("total"), F.asc("term")).limit(max_features).collect()
    if not top:
        raise ValueError("empty vocabulary: no term passes the document-frequency bounds")
    ordered = sorted(top, key=lambda r: r["term"])
    return TfidfModel(terms=tuple(r["term"] for r in ordered), df=tuple(int(r["df"]) for r in ordered),
                      total=tuple(int(r["total"]) for r in ordered), n_docs=int(n_docs))


def tfidf_weights(counts: DataFrame, model: TfidfModel, key_cols: list[str],
                  carry: tuple[str, ...] = (), parts: int | None = None) -> DataFrame:
    """(keys..., term, index, tfidf, carried columns...) for vocabulary terms.

    With ``parts`` the documents are dealt out to that many tasks, which bounds what one has to sort.
    Out-of-vocabulary terms drop before normalising. The vocabulary is capped
    at ``max_features`` terms, so broadcasting it is always safe.
    """
    spark = counts.sparkSession
    vocab = F.broadcast(model.vocabulary(spark).select("term", "index", "idf"))
    raw = counts.join(vocab, "term").withColumn("_raw", F.col("n") * F.col("idf"))
    raw = raw.repartition(parts, *key_cols) if parts else raw
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(*key_cols)))
    return raw.select(*key_cols, "term", "index", (F.col("_raw") / norm).alias("tfidf"), *carry)


def sparse_arrays(weights: DataFrame, docs: DataFrame, key_cols: list[str]) -> DataFrame:
    """(keys..., indices, values) per document, indices ascending; empty arrays for documents with no term."""
    grouped = weights.groupBy(*key_cols).agg(F.array_sort(F.collect_list(F.struct("index", "tfidf"))).alias("_p"))
    return (docs.select(*key_cols).join(grouped, key_cols, "left")
            .select(*key_cols,
                    F.coalesce(F.col("_p.index"), F.array().cast("array<int>")).alias("indices"),
                    F.coalesce(F.col("_p.tfidf"), F.array().cast("array<double>")).alias("values")))


def per_document_tfidf(docs: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """Each document as its own one-document corpus: every idf is 1, unigrams, no pruning.

    (keys..., index, term, weight) with index the term's position among the
    document's terms in code-point order.
    """
    # Rows with the same keys are parts of one document.
    counts = term_counts(docs, key_cols, text_col, bigrams=False, carry=()).groupBy(*key_cols, "term").agg(F.sum("n").alias("n"))
    doc = Window.partitionBy(*key_cols)
    return counts.select(
        *key_cols,
        (F.row_number().over(doc.orderBy("term")) - 1).cast("int").alias("index"),
        "term",
        (F.col("n") / F.sqrt(F.sum(F.col("n") * F.col("n")).over(doc))).alias("weight"))


class Featurizer:
    """Turns text into the model's L2-normalised sparse TF-IDF vector, entirely in the JVM."""

    def __init__(self, model: TfidfModel, text_col: str, features_col: str = "features", bigrams: bool = True):
        self.model = model
        self.text_col = text_col
        self.features_col = features_col
        self.bigrams = bigrams
        self._counts = CountVectorizerModel.from_vocabulary(list(model.terms), inputCol="_terms", outputCol="_tf")
        self._scale = ElementwiseProduct(scalingVec=Vectors.dense(model.idf), inputCol="_tf", outputCol="_tfidf")
        self._norm = Normalizer(p=2.0, inputCol="_tfidf", outputCol=features_col)

    def transform(self, df: DataFrame) -> DataFrame:
        with_terms = df.withColumn("_terms", F.coalesce(document_terms(self.text_col, self.bigrams),
                                                        F.array().cast(T.ArrayType(T.StringType()))))
        out = self._norm.transform(self._scale.transform(self._counts.transform(with_terms)))
        return out.drop("_terms", "_tf", "_tfidf")
