"""Character n-gram language identification.

Fitting counts every 1- to 3-gram of the padded words of each training text
per declared language. Texts repeat their words, so words are counted first and
each distinct word is cut into grams once. Detection likewise scores each
distinct word once, by joining its grams to a per-gram table of log
probabilities, and sums the scores of a document's words in one aggregation; the
best-scoring language wins, exact ties going to the alphabetically smallest code.

Scoring model (naive Bayes, add-0.5 smoothing, uniform prior)::

    log_prob(L, g) = ln((count(L, g) + 0.5) / (T_L + 0.5 G))
    unseen(L)      = ln(0.5 / (T_L + 0.5 G))
    score(L)       = sum over known gram occurrences of log_prob(L, g), or unseen(L)

where T_L is the number of gram occurrences of L and G the number of distinct
grams over all languages. Grams no language has seen are ignored; a document
with no known gram is ``unknown``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.functions.missing import is_present
from wordloom.functions.text import ngram_words, normalize_lang, word_ngrams
from wordloom.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join, maybe_broadcast
from wordloom.operators.partitioning import spread
from wordloom.session import materialize

UNKNOWN = "unknown"
MAX_LANGUAGES = 10_000


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted profiles.

    ``profiles`` has (lang, gram, n, log_prob); ``unseen`` maps each language
    to its unseen-gram log probability; ``weights`` has one row per known gram
    with a column ``d<i>`` per language (``languages`` order): log_prob minus
    unseen, 0 when that language lacks the gram.
    """

    profiles: DataFrame
    unseen: dict[str, float]
    weights: DataFrame

    @property
    def languages(self) -> list[str]:
        return sorted(self.unseen)


def fit_language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                          max_chars: int = 10000) -> LanguageProfiles:
    """Fit n-gram profiles from rows with a present text and a declared language.

    Every row counts, repeats included. The per-(lang, gram) counts are
    written once because they feed three aggregates.
    """
    training = spread(docs.where(is_present(text_col) & F.col(lang_col).isNotNull()))
    words = training.select(normalize_lang(lang_col).alias("lang"),
                            F.explode(ngram_words(text_col, max_chars)).alias("_word"))
    repeated = words.groupBy("lang", "_word").agg(F.count(F.lit(1)).alias("_times"))
    grams = repeated.select("lang", "_times", F.explode(word_ngrams("_word")).alias("gram"))
    counts = materialize(grams.groupBy("lang", "gram").agg(F.sum("_times").alias("n")), "language_gram_counts")

    totals = counts.groupBy("lang").agg(F.sum("n").alias("total")).limit(MAX_LANGUAGES + 1).collect()
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} declared languages; clean the language column first")
    if not totals:
        raise ValueError("no training rows with both a text and a declared language")
    distinct_grams = counts.select("gram").distinct().count()

    denominators = {r["lang"]: r["total"] + 0.5 * distinct_grams for r in totals}
    unseen = {lang: math.log(0.5 / d) for lang, d in denominators.items()}
    denominator = F.element_at(
        F.create_map(*[x for lang, d in sorted(denominators.items()) for x in (F.lit(lang), F.lit(d))]),
        F.col("lang"))
    profiles = counts.select("lang", "gram", "n", F.ln((F.col("n") + 0.5) / denominator).alias("log_prob"))
    return LanguageProfiles(profiles=profiles, unseen=unseen, weights=gram_weights(profiles, unseen))


def gram_weights(profiles: DataFrame, unseen: dict[str, float]) -> DataFrame:
    """One row per known gram with, for each language, log_prob minus unseen (0 when that language lacks it).

    Materialised once: every detection job joins against it.
    """
    cols = [
        F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("log_prob") - F.lit(unseen[lang]))), F.lit(0.0))
        .alias(f"d{i}")
        for i, lang in enumerate(sorted(unseen))
    ]
    return materialize(profiles.groupBy("gram").agg(*cols), "language_gram_weights")


def word_scores(docs: DataFrame, model: LanguageProfiles, text_col: str, max_chars: int = 10000,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(_word, _known, w0, w1, ...) per distinct word with a known gram: how many it has, and their weights' sums."""
    texts = spread(docs.select(text_col).where(is_present(text_col)))
    words = texts.select(F.explode(ngram_words(text_col, max_chars)).alias("_word"))
    grams = words.distinct().select("_word", F.explode(word_ngrams("_word")).alias("gram"))
    return (grams.join(maybe_broadcast(model.weights, max_broadcast_rows), "gram").groupBy("_word")
            .agg(F.count(F.lit(1)).alias("_known"),
                 *[F.sum(f"d{i}").alias(f"w{i}") for i in range(len(model.languages))]))


def score_languages(docs: DataFrame, scores: DataFrame, model: LanguageProfiles, key_cols: list[str],
                    text_col: str = "text", max_chars: int = 10000,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(keys..., detected_language) for every row of ``docs`` (one row per key), from the ``word_scores`` of its words.

    Texts that are missing or have no known gram are ``unknown``. Words are
    exploded with ``explode_outer`` and left-joined to their scores, so every
    document reaches the single per-document aggregation and no join back is needed.
    """
    langs = model.languages
    word_list = F.when(is_present(text_col), ngram_words(text_col, max_chars))
    words = docs.select(*key_cols, F.explode_outer(word_list).alias("_word"))
    sums = lookup_join(words, scores, "_word", max_rows=max_broadcast_rows).groupBy(*key_cols).agg(
        F.coalesce(F.sum("_known"), F.lit(0)).alias("_known"),
        *[F.sum(f"w{i}").alias(f"_s{i}") for i in range(len(langs))])
    totals = [F.col(f"_s{i}") + F.col("_known") * F.lit(model.unseen[lang])
              for i, lang in enumerate(langs)]
    best = F.greatest(*totals) if len(totals) > 1 else totals[0]
    detected = F.coalesce(*[F.when(s == best, F.lit(lang)) for s, lang in zip(totals, langs)])
    return sums.select(*key_cols, F.when(F.col("_known") == 0, F.lit(UNKNOWN)).otherwise(detected)
                       .alias("detected_language"))


def detect_language(docs: DataFrame, model: LanguageProfiles, key_cols: list[str], text_col: str = "text",
                    max_chars: int = 10000) -> DataFrame:
    """(keys..., detected_language) for every distinct key; missing or gram-less texts are ``unknown``.

    The words of all rows are scored first and written once. Then the rows are
    de-duplicated by key, and the scoring aggregation reuses that partitioning.
    """
    scores = materialize(word_scores(docs, model, text_col, max_chars), "word_language_scores")
    distinct_docs = docs.select(*key_cols, text_col).dropDuplicates(key_cols)
    return score_languages(distinct_docs, scores, model, key_cols, text_col, max_chars)
