"""Quality rules whose cutoffs are chosen from labelled documents with a guaranteed error limit.

Each rule rejects documents whose measure is above a cutoff. The cutoffs of all
rules tighten together, step by step. A step is used only if labelled good
documents prove, by an exact binomial test, that its rules together reject at
most a small share of the good documents of a stratum (here: the language). The
steps are tested from the loosest to the strictest, so that sequence needs no
correction; the error probability is divided over the strata (Bonferroni). With
probability ``1 - error`` no stratum loses more than ``tolerated`` of its good
documents. A stratum whose labels are too few for any proof (about 220 good ones
are needed with four strata) gets no cutoffs and loses nothing.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.operators.joins import maybe_broadcast

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_lines long, n_shouts long"

# Each rule compares the quotient of two counts with a cutoff: the counts, and
# the cutoffs it may take, from the loosest to the strictest.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", (2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2)),
    "chars_per_word": ("word_chars", "n_words", (40.0, 25.0, 18.0, 14.0, 12.0, 11.0, 10.0)),
    "duplicate_lines": ("n_dup_lines", "n_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2)),
    "shouts_per_word": ("n_shouts", "n_words", (2.0, 1.5, 1.0, 0.7, 0.5, 0.3, 0.2)),
}
# The cutoffs of all rules at each step; a rule with fewer cutoffs stays at its last.
STEPS = [{name: cutoffs[min(step, len(cutoffs) - 1)] for name, (_, _, cutoffs) in RULES.items()}
         for step in range(max(len(cutoffs) for _, _, cutoffs in RULES.values()))]


def repeated_window_words(words: list[str]) -> int:
    """Words that lie in a five-word window found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if found[window] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words), len(lines), text.count("!"))


def measures_of(texts: pd.Series) -> pd.DataFrame:
    names = [part.split()[0] for part in MEASURES.split(", ")]
    return pd.DataFrame([measure(t) for t in texts], columns=names, dtype="int64")


def with_measures(docs: DataFrame, text_col: str = "text", into: str = "_measures") -> DataFrame:
    """``docs`` with a struct of counts over each whole text; null and empty texts count zero throughout."""
    return docs.withColumn(into, F.pandas_udf(measures_of, MEASURES)(F.col(text_col)))


def base_failed(measures: str = "_measures"):
    """Too few words, or more than a fifth of them in repeated windows."""
    m = F.col(measures)
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def rule_value(name: str, measures: str = "_measures"):
    """The rule's measure as a column; 0 where its denominator is 0."""
    m = F.col(measures)
    over, under, _ = RULES[name]
    return F.coalesce(F.try_divide(m[over], m[under]), F.lit(0.0))


def rejected_by(cutoffs):
    """Whether any rule's measure is above its cutoff; a rule without one rejects nothing."""
    return reduce(lambda a, b: a | b, [F.coalesce(rule_value(name) > cutoffs[name], F.lit(False)) for name in RULES])


def chance_of_at_most(k: int, n: int, share: float) -> float:
    """The exact probability of at most ``k`` rejections among ``n`` documents when each has probability ``share``."""
    i = np.arange(0, k + 1)
    steps = np.log(np.maximum(n - i[:-1], 1)) - np.log(i[:-1] + 1) + math.log(share) - math.log1p(-share)
    logs = n * math.log1p(-share) + np.concatenate([[0.0], np.cumsum(steps)])
    top = logs.max()
    return float(min(1.0, math.exp(top) * np.exp(logs - top).sum()))


def safe_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", id_col: str = "doc_id",
                 tolerated: float = 0.02, error: float = 0.05) -> DataFrame:
    """Per stratum a map from rule to its cutoff at the strictest proven step.

    ``labels`` has ``id_col`` and ``quality`` (1: good). Documents labelled
    both ways count as good; those with no label, label or id null are left out.
    """
    good = labels.where((F.col("quality") == 1) & F.col(id_col).isNotNull()).select(id_col).distinct()
    labelled = measured.where(~base_failed()).select(
        id_col, F.coalesce(F.col(stratum), F.lit("")).alias("_stratum"), "_measures").join(good, id_col, "left_semi")
    counted = labelled.groupBy("_stratum").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.struct(F.lit(step).alias("step"), F.count_if(rejected_by(cutoffs)).alias("rejected"))
                  for step, cutoffs in enumerate(STEPS)]).alias("_tests"))

    @F.pandas_udf("double")
    def chance(k: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([chance_of_at_most(int(a), int(b), tolerated) for a, b in zip(k, n)], dtype="float64")

    counted = materialize(counted, "quality-tests")
    allowed = error / max(1, counted.count())
    tests = counted.select("_stratum", "n", F.inline("_tests")).withColumn("_chance", chance("rejected", "n"))
    # Stricter steps reject more, so the chances only rise: those that pass are the first ones of the sequence.
    proven = tests.where(F.col("_chance") <= allowed).groupBy("_stratum").agg(F.max("step").alias("step"))
    maps = F.array(*[F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair]) for cutoffs in STEPS])
    return proven.select("_stratum", F.get(maps, F.col("step")).alias("_cutoffs"))


def judged(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang", into: str = "_kept") -> DataFrame:
    """``measured`` with a verdict: true unless a base rule or a proven cutoff rejects the document."""
    return (measured.withColumn("_stratum", F.coalesce(F.col(stratum), F.lit("")))
            .join(maybe_broadcast(cutoffs), "_stratum", "left")
            .withColumn(into, ~base_failed() & ~rejected_by(F.col("_cutoffs")))
            .drop("_stratum", "_cutoffs"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with their columns as they came."""
    rows = docs.select("doc_id", "lang", "text", F.struct("*").alias("doc"))
    measured = materialize(with_measures(rows).drop("text"), "quality-measured")
    return judged(measured, safe_cutoffs(measured, labels)).where("_kept").select("doc.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: counts over its whole text, whether a base rule rejects it, and whether it is kept."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    measured = materialize(with_measures(docs).drop("text"), "quality-measured")
    verdicts = judged(measured, safe_cutoffs(measured, corpus_table(spark, tables_dir, "labels")))
    return verdicts.select("doc_id", "_measures.n_words", "_measures.word_chars", "_measures.n_symbols",
                           "_measures.n_dup_lines", "_measures.n_repeat_words",
                           base_failed().alias("base_failed"), F.col("_kept").alias("kept"))
