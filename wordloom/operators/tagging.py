"""Penn Treebank part-of-speech tagging with a lexicon and rules.

Tagging is a join plus column rules: each token is looked up in a tag
lexicon (broadcast after a size check); unknown tokens get a tag from their
shape and suffix; then context rules look at the previous token's tag with
``lag`` over the document (which shares the document partitioning with the
rest of the job). It is a lexicon-and-rules tagger in the spirit of Brill
(1992), not a trained statistical model, so individual tags can differ from
one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordloom.operators.joins import maybe_broadcast

# Tags of punctuation and clitic tokens (Penn Treebank conventions).
SYMBOL_TAGS = {
    ".": ".", "!": ".", "?": ".", ",": ",", ":": ":", ";": ":", "...": ":", "--": ":", "-": ":",
    "``": "``", "“": "``", "‘": "``", "«": "``", "„": "``", "''": "''", "”": "''", "’": "''", "»": "''",
    "(": "(", "[": "(", "{": "(", ")": ")", "]": ")", "}": ")", "$": "$", "#": "#", "%": "NN", "&": "CC",
    "'s": "POS", "n't": "RB", "'m": "VBP", "'re": "VBP", "'ve": "VBP", "'ll": "MD", "'d": "MD",
}

# Common prepositions, conjunctions and adjectives that a lexicon may lack.
PREPOSITIONS = ("about", "after", "against", "as", "before", "between", "during", "from", "into", "over", "since", "than",
                "through", "under", "until", "without")
PLAIN_ADJECTIVES = {"new": "JJ", "old": "JJ", "more": "JJR", "less": "JJR", "most": "JJS", "least": "JJS"}

# Suffix rules for words missing from the lexicon, tried in order.
SUFFIX_TAGS = (
    ("ing", "VBG"), ("ed", "VBD"), ("ly", "RB"), ("ous", "JJ"), ("ful", "JJ"), ("able", "JJ"), ("ible", "JJ"),
    ("ive", "JJ"), ("less", "JJ"), ("ish", "JJ"), ("ic", "JJ"), ("al", "JJ"), ("tion", "NN"), ("sion", "NN"),
    ("ness", "NN"), ("ment", "NN"), ("ity", "NN"), ("ism", "NN"), ("ist", "NN"), ("er", "NN"), ("or", "NN"),
    ("s", "NNS"),
)


def _symbol_tag(token: Column) -> Column:
    mapping = F.create_map(*[x for k, v in SYMBOL_TAGS.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(mapping, F.lower(token))


def guess_tag(token: Column, position: Column) -> Column:
    """Tag of a token that the lexicon does not know, from its shape and suffix."""
    lower = F.lower(token)
    tag = (F.when(_symbol_tag(token).isNotNull(), _symbol_tag(token))
           .when(token.rlike(r"^[+-]?\p{N}[\p{N}.,:/]*%?$"), F.lit("CD"))
           .when(~token.rlike(r"\p{L}"), F.lit("SYM"))
           .when(lower.isin(*PREPOSITIONS), F.lit("IN")))
    for word, word_tag in PLAIN_ADJECTIVES.items():
        tag = tag.when(lower == word, F.lit(word_tag))
    tag = tag.when(token.rlike(r"^\p{Lu}") & (position > 0), F.lit("NNP"))
    for suffix, suffix_tag in SUFFIX_TAGS:
        tag = tag.when(lower.endswith(suffix) & (F.length(lower) > len(suffix) + 2), F.lit(suffix_tag))
    return tag.otherwise(F.lit("NN"))


def pos_tag(tokens: DataFrame, lexicon: DataFrame, key_cols: list[str], pos_col: str = "pos",
            token_col: str = "token") -> DataFrame:
    """Adds ``tag`` to (keys..., pos, token) rows."""
    lex = maybe_broadcast(lexicon.select(F.col("word").alias("_lw"), F.col("tag").alias("_lex_tag")))
    looked = tokens.withColumn("_lw", F.lower(token_col)).join(lex, "_lw", "left")
    base = F.coalesce(F.col("_lex_tag"), guess_tag(F.col(token_col), F.col(pos_col)))
    looked = looked.withColumn("_base", base)
    prev = F.lag("_base").over(Window.partitionBy(*key_cols).orderBy(pos_col))
    unknown = F.col("_lex_tag").isNull()
    tag = (F.when(prev.isin("MD", "TO") & F.col("_base").isin("NN", "VBP", "VBD", "VBZ") & unknown, F.lit("VB"))
           .when(prev.isin("DT", "PRP$", "JJ") & F.col("_base").isin("VB", "VBP", "VBD") & unknown, F.lit("NN"))
           .when(prev.isin("PRP") & (F.col("_base") == "NN") & unknown, F.lit("VBP"))
           .otherwise(F.col("_base")))
    return looked.withColumn("tag", tag).drop("_lw", "_lex_tag", "_base")


def word_class_of_tag(tag: Column | str) -> Column:
    """Lemma word class implied by a Penn tag: verbs v, adjectives a, adverbs r, everything else n."""
    t = F.col(tag) if isinstance(tag, str) else tag
    return (F.when(t.startswith("VB") | (t == "MD"), F.lit("v"))
            .when(t.startswith("JJ"), F.lit("a"))
            .when(t.startswith("RB"), F.lit("r"))
            .otherwise(F.lit("n")))


def noun_phrases(tagged: DataFrame, key_cols: list[str], pos_col: str = "pos", token_col: str = "token") -> DataFrame:
    """(keys..., start, phrase, n_words): longest runs of adjectives followed by nouns, lower-cased.

    Takes the rows of ``pos_tag``. A run needs a noun; an adjective after a noun starts the next one.
    """
    noun, adjective = F.col("tag").startswith("NN"), F.col("tag").startswith("JJ")
    text = Window.partitionBy(*key_cols).orderBy(pos_col)
    parts = tagged.withColumn("_noun", noun).withColumn("_part", noun | adjective)
    starts = ~F.lag("_part", 1, False).over(text) | (F.lag("_noun", 1, False).over(text) & adjective)
    parts = parts.withColumn("_starts", F.col("_part") & starts)
    runs = parts.withColumn("_run", F.count_if("_starts").over(text)).where("_part")
    words = F.array_sort(F.collect_list(F.struct(F.col(pos_col).alias("at"), F.lower(token_col).alias("word"))))
    return (runs.groupBy(*key_cols, "_run").agg(words.alias("_words"), F.bool_or("_noun").alias("_named")).where("_named")
            .select(*key_cols, F.col("_words")[0]["at"].cast("int").alias("start"),
                    F.array_join("_words.word", " ").alias("phrase"), F.size("_words").alias("n_words")))
