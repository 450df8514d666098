"""Words of a dictionary that are spelled nearly like given ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_EDITS = 2


def one_letter_less(word: Column) -> Column:
    """All strings that ``word`` gives when one character is deleted."""
    less = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) > 0, less).otherwise(F.array().cast("array<string>"))


def shortened(word: Column) -> Column:
    """``word`` and all that is left of it without one or two characters."""
    once = one_letter_less(word)
    return F.array_distinct(F.concat(F.array(word), once, F.flatten(F.transform(once, one_letter_less))))


def similar_spellings(words: DataFrame, dictionary: DataFrame) -> DataFrame:
    """(word, suggestion, distance): all pairs at most two insertions, deletions or replacements apart.

    ``words`` has a column word, ``dictionary`` a column suggestion, both
    distinct. Words that near have a string in common that each gives with at
    most two characters deleted; only pairs that share one are compared.
    """
    longest = dictionary.agg(F.max(F.length("suggestion"))).first()[0] or 0
    near_enough = words.where(F.length("word") <= longest + MAX_EDITS)
    pairs = near_enough.select("word", F.explode(shortened(F.col("word"))).alias("part")).join(
        dictionary.select("suggestion", F.explode(shortened(F.col("suggestion"))).alias("part")), "part")
    return (pairs.select("word", "suggestion").distinct()
            .withColumn("distance", F.levenshtein("word", "suggestion")).where(F.col("distance") <= MAX_EDITS))
