"""Corpus morphology: stem and lemma tables built once per distinct word and joined back.

Stemming and lemmatization are per-word functions, but a corpus repeats its
words many times. Every job here reduces the input to its distinct
vocabulary first (one aggregation with map-side combining), normalises each
word once, and joins the result back to the occurrences. The join
broadcasts the vocabulary table only after checking its size.

Lemmas are looked up with joins: candidate forms come from the exception
list (broadcast) and from the constant suffix rules (inline expressions), a
semi join keeps the candidates present in the dictionary, and the shortest
candidate wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.functions.snowball import with_german_stem
from wordloom.functions.stemmers import stem_column
from wordloom.functions.text import whitespace_pieces
from wordloom.operators.joins import lookup_join, maybe_broadcast

WORD_CLASSES = ("n", "v", "a", "r")

# Regular inflection rules per word class: (class, suffix, replacement).
# Adverbs have none.
LEMMA_RULES = (
    ("n", "s", ""), ("n", "ses", "s"), ("n", "ves", "f"), ("n", "xes", "x"), ("n", "zes", "z"),
    ("n", "ches", "ch"), ("n", "shes", "sh"), ("n", "men", "man"), ("n", "ies", "y"),
    ("v", "s", ""), ("v", "ies", "y"), ("v", "es", "e"), ("v", "es", ""), ("v", "ed", "e"), ("v", "ed", ""),
    ("v", "ing", "e"), ("v", "ing", ""),
    ("a", "er", ""), ("a", "est", ""), ("a", "er", "e"), ("a", "est", "e"),
)


def whitespace_tokens(lines: DataFrame, key_cols: list[str], line_col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(keys..., kept columns..., pos, token): white-space pieces of each line, punctuation attached."""
    return lines.select(*key_cols, *keep, F.posexplode(whitespace_pieces(line_col)).alias("pos", "token"))


def stem_vocabulary(words: DataFrame, word_col: str = "word", algorithm: str = "snowball",
                    stem_col: str = "stem") -> DataFrame:
    """(word, stem) for each distinct word.

    German Snowball runs as column expressions in the JVM; Porter and
    Lancaster run in an Arrow-batched pandas UDF, once per distinct word.
    """
    vocab = words.select(F.col(word_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    if algorithm in ("snowball", "german"):
        return with_german_stem(vocab, "word", stem_col)
    return vocab.select("word", stem_column("word", algorithm).alias(stem_col))


def stem_tokens(tokens: DataFrame, word_col: str, algorithm: str = "snowball", stem_col: str = "stem") -> DataFrame:
    """Attach the stem of ``word_col`` to every row.

    German stems are worked out in place, so rows never move; the other
    algorithms stem each distinct word once and look the stems up.
    """
    if algorithm in ("snowball", "german"):
        return with_german_stem(tokens, word_col, stem_col)
    vocab = stem_vocabulary(tokens, word_col, algorithm, stem_col).withColumnRenamed("word", word_col)
    return lookup_join(tokens, vocab, word_col, "left")


def normalize_word_class(typed: Column | str) -> Column:
    """lower(typed) when it is exactly n, v, a or r (no trimming), else n."""
    c = F.lower(F.col(typed) if isinstance(typed, str) else typed)
    return F.when(c.isin(*WORD_CLASSES), c).otherwise(F.lit("n"))


def valid_word_class(typed: Column | str) -> Column:
    c = F.lower(F.col(typed) if isinstance(typed, str) else typed)
    return F.coalesce(c.isin(*WORD_CLASSES), F.lit(False))


def rule_candidates(word: Column, word_class: Column) -> Column:
    """Every single suffix-rule rewrite of ``word`` for its class (the rules are constants, so no join)."""
    rewrites = [
        F.when((word_class == cls) & word.endswith(suffix),
               F.concat(F.substring(word, F.lit(1), F.length(word) - len(suffix)), F.lit(replacement)))
        for cls, suffix, replacement in LEMMA_RULES
    ]
    return F.filter(F.array(*rewrites), lambda c: c.isNotNull())


def lemmatize_pairs(pairs: DataFrame, dictionary: DataFrame, exceptions: DataFrame) -> DataFrame:
    """(word, word_class) distinct pairs -> (word, word_class, lemma).

    Candidates are the word plus its exception lemmas for that class or, when
    it has none, the word plus each single suffix-rule rewrite. The lemma is
    the shortest candidate found in the dictionary for the class (ties
    alphabetical); with none, the word itself. Matching is exact.

    One row per pair is expanded into its candidates with narrow operations
    (the exception lists and the dictionary are broadcast after a size
    check), so the final aggregation stays on the pairs' partitioning.
    """
    keys = ["word", "word_class"]
    exc = maybe_broadcast(exceptions.groupBy("word", "word_class")
                          .agg(F.collect_set("lemma").alias("_exceptions")))
    with_exc = pairs.join(exc, keys, "left")
    rules = rule_candidates(F.col("word"), F.col("word_class"))
    candidates = F.when(F.col("_exceptions").isNotNull(), F.array_union(F.array("word"), F.col("_exceptions"))) \
        .otherwise(F.array_union(F.array("word"), rules))
    exploded = with_exc.select(*keys, F.explode(candidates).alias("candidate"))
    known = maybe_broadcast(dictionary.select(F.col("lemma").alias("candidate"), "word_class").distinct())
    found = exploded.join(known, ["candidate", "word_class"], "left_semi")
    best = found.groupBy(*keys).agg(F.min(F.struct(F.length("candidate").alias("len"), "candidate")).alias("_b"))
    return (pairs.join(best, keys, "left")
            .select(*keys, F.coalesce(F.col("_b.candidate"), F.col("word")).alias("lemma")))


def in_dictionary(df: DataFrame, dictionary: DataFrame, lemma_col: str = "lemma",
                  class_col: str = "word_class") -> DataFrame:
    """Adds ``in_dictionary``: whether (lemma, class) is a dictionary entry."""
    known = maybe_broadcast(dictionary.select(F.col("lemma").alias(lemma_col), F.col("word_class").alias(class_col))
                            .distinct().withColumn("in_dictionary", F.lit(True)))
    return (df.join(known, [lemma_col, class_col], "left")
            .withColumn("in_dictionary", F.coalesce("in_dictionary", F.lit(False))))


def unexplained_words(words: DataFrame, dictionary: DataFrame, exceptions: DataFrame) -> DataFrame:
    """The distinct values of ``word`` for which no word class gives a lemma that the dictionary has."""
    pairs = words.select("word").distinct().select("word", F.explode(F.array(*map(F.lit, WORD_CLASSES))).alias("word_class"))
    lemmas = in_dictionary(lemmatize_pairs(pairs, dictionary, exceptions), dictionary)
    return lemmas.groupBy("word").agg(F.bool_or("in_dictionary").alias("known")).where("NOT known").select("word")
