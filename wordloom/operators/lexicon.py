"""Lexicon sentiment and emotion scoring as joins between tokens and lexicon tables.

Each text is tokenized in the JVM, exploded with its position, joined to the
lexicons (broadcast after a size check; lexicons are small resource tables)
and re-aggregated per document. Context (the previous tokens, the next
token) is read from shifted copies of the token array before exploding, or
from ``lag`` over a window that shares the document partitioning with the
final aggregation, so each job shuffles the documents once.

* polarity: mean polarity of lexicon hits with modifier, negation and ``!`` rules,
* valence: a compound score from word valences with booster, negator,
  capitals, "but" and punctuation-emphasis rules,
* emotions: counts of affect categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.functions.missing import is_present
from wordloom.functions.text import count_char, letter_runs, polarity_tokens, whitespace_pieces
from wordloom.operators.joins import maybe_broadcast

NEGATION_FACTOR = -0.5
EXCLAMATION_FACTOR = 1.25

CAPS_INCREMENT = 0.733
BOOST_DECAY = (1.0, 0.95, 0.9)
NEGATOR_FACTOR = -0.74
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_STEP, EXCLAMATION_MAX = 0.292, 4
QUESTION_STEP, QUESTION_MANY = 0.18, 0.96
COMPOUND_ALPHA = 15.0


def _shift(tokens: Column, back: int) -> Column:
    """Element i is the token ``back`` places before token i (null before the start)."""
    n = F.size(tokens)
    pad = F.array(*[F.lit(None).cast("string")] * back)
    return F.slice(F.concat(pad, tokens), 1, n)


def _next(tokens: Column) -> Column:
    n = F.size(tokens)
    return F.slice(F.concat(tokens, F.array(F.lit(None).cast("string"))), 2, n)


def polarity_scores(docs: DataFrame, polarity_lexicon: DataFrame, modifier_words: DataFrame,
                    key_cols: list[str], text_col: str) -> DataFrame:
    """(keys..., polarity, n_hits) for every row of ``docs`` (one row per key); null for a missing text.

    A hit is a token in the lexicon that is not a modifier. Its polarity is
    multiplied by the intensity of a modifier right before it, by -0.5 when
    the token before the hit (or before that modifier) is a negator, and by
    1.25 when ``!`` follows; then clamped to [-1, 1]. The document score is
    the mean over hits, 0.0 without hits.
    """
    tokens = docs.where(is_present(text_col)).select(*key_cols, polarity_tokens(text_col).alias("_t"))
    t = F.col("_t")
    zipped = tokens.select(*key_cols, F.inline(F.arrays_zip(
        t.alias("tok"), _shift(t, 1).alias("prev1"), _shift(t, 2).alias("prev2"), _next(t).alias("next1"))))
    hits_lex = maybe_broadcast(polarity_lexicon.where(~F.col("is_modifier"))
                               .select(F.col("word").alias("tok"), "polarity"))
    mods = maybe_broadcast(polarity_lexicon.where(F.col("is_modifier"))
                           .select(F.col("word").alias("prev1"), "intensity"))
    negators = modifier_words.where(F.col("is_negator")).select("word").distinct()
    neg1 = maybe_broadcast(negators.select(F.col("word").alias("prev1"), F.lit(True).alias("neg1")))
    neg2 = maybe_broadcast(negators.select(F.col("word").alias("prev2"), F.lit(True).alias("neg2")))
    hits = (zipped.join(hits_lex, "tok")
            .join(mods, "prev1", "left")
            .join(neg1, "prev1", "left")
            .join(neg2, "prev2", "left"))
    has_mod = F.col("intensity").isNotNull()
    negated = F.coalesce(F.col("neg1"), F.lit(False)) | (has_mod & F.coalesce(F.col("neg2"), F.lit(False)))
    value = (F.col("polarity") * F.coalesce(F.col("intensity"), F.lit(1.0))
             * F.when(negated, F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
             * F.when(F.col("next1") == "!", F.lit(EXCLAMATION_FACTOR)).otherwise(F.lit(1.0)))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), value))
    # Averaging as decimals makes the mean independent of summation order.
    mean = F.avg(clamped.cast("decimal(20,10)")).cast("double")
    per_doc = hits.groupBy(*key_cols).agg(mean.alias("_pol"), F.count(F.lit(1)).alias("_hits"))
    present = is_present(text_col)
    return (docs.select(*key_cols, text_col).join(per_doc, key_cols, "left")
            .select(*key_cols,
                    F.when(present, F.coalesce("_pol", F.lit(0.0))).alias("polarity"),
                    F.when(present, F.coalesce("_hits", F.lit(0)).cast("int")).alias("n_hits")))


def polarity_label(score: Column | str, long: bool = False) -> Column:
    """Positive above 0, Negative below 0, Neutral at exactly 0; null for null or NaN."""
    s = F.col(score) if isinstance(score, str) else score
    suffix = " Sentiment" if long else ""
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s > 0, F.lit("Positive" + suffix))
            .when(s < 0, F.lit("Negative" + suffix))
            .otherwise(F.lit("Neutral" + suffix)))


def valence_label(compound: Column | str) -> Column:
    """Positive Emotion at >= 0.05, Negative Emotion at <= -0.05, else Neutral Emotion; null or NaN gives null."""
    c = F.col(compound) if isinstance(compound, str) else compound
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
            .when(c >= 0.05, F.lit("Positive Emotion"))
            .when(c <= -0.05, F.lit("Negative Emotion"))
            .otherwise(F.lit("Neutral Emotion")))


def valence_scores(docs: DataFrame, valence_lexicon: DataFrame, modifier_words: DataFrame,
                   key_cols: list[str], text_col: str) -> DataFrame:
    """(keys..., compound) for every row of ``docs`` (one row per key); null for a missing text.

    Tokens are white-space pieces; a piece whose lower case is in the lexicon
    stays whole, otherwise its edge ASCII punctuation is trimmed and empty
    pieces are dropped. For each token with valence v != 0:

    * all capitals (with some token that is not) moves v 0.733 away from zero,
    * boosters 1, 2, 3 tokens back add boost x 1, 0.95, 0.9 (sign of v),
    * each negator 1 to 3 tokens back multiplies by -0.74,
    * before the first "but" it counts 0.5 times, after it 1.5 times.

    The sum moves away from zero by 0.292 per ``!`` (at most 4) and by 0.18 per
    ``?`` for two or three of them (0.96 for more); compound is
    ``s / sqrt(s^2 + 15)`` rounded to 4 places.
    """
    lex = maybe_broadcast(valence_lexicon.select(F.col("word").alias("_w"), F.col("valence")))
    mods = maybe_broadcast(modifier_words.select(F.col("word").alias("_w"), "boost", "is_negator"))
    pieces = docs.where(is_present(text_col)).select(
        *key_cols, F.posexplode(whitespace_pieces(text_col)).alias("i", "piece"))
    whole = lex.select(F.col("_w").alias("_lp"), F.lit(True).alias("_whole"))
    pieces = pieces.withColumn("_lp", F.lower("piece")).join(whole, "_lp", "left")
    token = F.when(F.col("_whole"), F.col("piece")).otherwise(
        F.regexp_replace("piece", r"^\p{Punct}+|\p{Punct}+$", ""))
    toks = pieces.select(*key_cols, "i", token.alias("tok")).where(F.col("tok") != "")
    toks = (toks.withColumn("_w", F.lower("tok"))
            .join(lex, "_w", "left")
            .join(mods, "_w", "left"))
    doc = Window.partitionBy(*key_cols)
    ordered = doc.orderBy("i")
    is_caps = F.col("tok").rlike(r"[\p{Lu}\p{Lt}]") & ~F.col("tok").rlike(r"\p{Ll}")
    toks = toks.select(
        *key_cols, "i", "_w", F.coalesce("valence", F.lit(0.0)).alias("v"), is_caps.alias("caps"),
        *[F.coalesce(F.lag("boost", k).over(ordered), F.lit(0.0)).alias(f"b{k}") for k in (1, 2, 3)],
        *[F.coalesce(F.lag("is_negator", k).over(ordered), F.lit(False)).cast("int").alias(f"n{k}") for k in (1, 2, 3)],
        F.sum(is_caps.cast("int")).over(doc).alias("_caps"),
        F.count(F.lit(1)).over(doc).alias("_tokens"),
        F.min(F.when(F.col("_w") == "but", F.col("i"))).over(doc).alias("_but"),
    )
    sign = F.signum("v")
    cap_diff = (F.col("_caps") > 0) & (F.col("_caps") < F.col("_tokens"))
    adjusted = (F.col("v")
                + F.when(F.col("caps") & cap_diff, sign * CAPS_INCREMENT).otherwise(0.0)
                + sign * (F.col("b1") * BOOST_DECAY[0] + F.col("b2") * BOOST_DECAY[1] + F.col("b3") * BOOST_DECAY[2]))
    adjusted = adjusted * F.pow(F.lit(NEGATOR_FACTOR), F.col("n1") + F.col("n2") + F.col("n3"))
    adjusted = adjusted * (F.when(F.col("_but").isNull(), 1.0)
                           .when(F.col("i") < F.col("_but"), BUT_BEFORE)
                           .when(F.col("i") > F.col("_but"), BUT_AFTER)
                           .otherwise(1.0))
    contribution = F.when(F.col("v") != 0, adjusted).otherwise(0.0)
    sums = toks.groupBy(*key_cols).agg(F.sum(contribution).alias("_s"))

    marks = docs.select(*key_cols, is_present(text_col).alias("_present"),
                        count_char(text_col, "!").alias("_ex"), count_char(text_col, "?").alias("_qm"))
    scored = marks.join(sums, key_cols, "left").withColumn("_s", F.coalesce("_s", F.lit(0.0)))
    emphasis = (F.least(F.col("_ex"), F.lit(EXCLAMATION_MAX)) * EXCLAMATION_STEP
                + F.when(F.col("_qm") > 3, QUESTION_MANY).when(F.col("_qm") > 1, F.col("_qm") * QUESTION_STEP)
                .otherwise(0.0))
    s = F.col("_s")
    boosted = F.when(s > 0, s + emphasis).when(s < 0, s - emphasis).otherwise(s)
    compound = F.round(boosted / F.sqrt(boosted * boosted + COMPOUND_ALPHA), 4)
    return scored.select(*key_cols, F.when(F.col("_present"), compound).alias("compound"))


def emotion_counts(docs: DataFrame, emotion_lexicon: DataFrame, key_cols: list[str], text_col: str) -> DataFrame:
    """(keys..., emotion, n): each letter-run token found in the lexicon adds 1 to each of its emotions."""
    lex = maybe_broadcast(emotion_lexicon.select(F.col("word").alias("_w"), "emotion").distinct())
    words = docs.select(*key_cols, F.explode(letter_runs(text_col)).alias("_w"))
    return words.join(lex, "_w").groupBy(*key_cols, "emotion").agg(F.count(F.lit(1)).alias("n"))


def emotion_maps(docs: DataFrame, counts: DataFrame, key_cols: list[str]) -> DataFrame:
    """(keys..., emotions map<string,bigint>) with an empty map for documents without hits."""
    grouped = counts.groupBy(*key_cols).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("emotion", "n")))).alias("_m"))
    empty = F.create_map().cast("map<string,bigint>")
    return docs.select(*key_cols).join(grouped, key_cols, "left").select(
        *key_cols, F.coalesce("_m", empty).alias("emotions"))
