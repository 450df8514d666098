"""Column-level text functions.

Every function here maps a string Column to a Column and runs inside the JVM
(regular expressions and array functions), so it stays in whole-stage code
generation and never ships text to Python. Patterns are Java regular
expressions.

Several tokenizers exist on purpose, because different jobs define words
differently:

* ``profile_tokens``: the profiling word count (white space, split quote
  marks, split fused forms such as ``cannot``),
* ``term_tokens``: TF-IDF terms (runs of two or more letters, digits or ``_``),
* ``whitespace_pieces``: console words with punctuation attached,
* ``treebank_tokens``: Penn-Treebank-style tokens with punctuation and clitics
  as separate tokens,
* ``letter_runs``, ``polarity_tokens``: lexicon lookups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: Java \s, every Unicode
# separator (\p{Z}, which covers no-break and ideographic spaces), and the
# control characters U+000B, U+001C..U+001F and U+0085.
WHITESPACE_CLASS = r"\s\p{Z}\x0B\x1C-\x1F\x85"
NON_WHITESPACE_RUN = f"[^{WHITESPACE_CLASS}]+"
BLANK = f"^[{WHITESPACE_CLASS}]*$"

# The 32 ASCII punctuation characters !"#$%&'()*+,-./:;<=>?@[\]^_`{|}~
# (Java's POSIX class \p{Punct} is exactly this set).
ASCII_PUNCT = r"\p{Punct}"

# Quote marks that the profiling tokenizer always splits off as tokens.
QUOTE_MARKS = "«»“”‘’„"

# Fused forms split into two tokens when they stand as whole words.
FUSED_FORMS = (("can", "not"), ("gim", "me"), ("gon", "na"), ("got", "ta"), ("lem", "me"), ("wan", "na"))

WORD_CHAR = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fused_pattern() -> str:
    alternatives = "|".join(f"({a})({b})" for a, b in FUSED_FORMS)
    return f"(?i)(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def _fused_replacement() -> str:
    left = "".join(f"${2 * i + 1}" for i in range(len(FUSED_FORMS)))
    right = "".join(f"${2 * i + 2}" for i in range(len(FUSED_FORMS)))
    return f" {left} {right} "


def split_fused_forms(text: Column | str) -> Column:
    """Put spaces around and inside whole-word ``cannot``, ``gonna`` and the like."""
    return F.regexp_replace(_col(text), _fused_pattern(), _fused_replacement())


def strip_ascii_punctuation(text: Column | str) -> Column:
    """Delete the 32 ASCII punctuation characters; nothing is put in their place."""
    return F.regexp_replace(_col(text), ASCII_PUNCT, "")


def is_blank(text: Column | str) -> Column:
    return _col(text).rlike(BLANK)


def whitespace_pieces(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters, punctuation attached."""
    return F.regexp_extract_all(_col(text), F.lit(NON_WHITESPACE_RUN), 0)


def profile_tokens(text: Column | str) -> Column:
    """Profiling tokens of an already punctuation-stripped text.

    White-space pieces, with each of « » “ ” ‘ ’ „ split off as its own token and
    whole-word fused forms (cannot, gimme, gonna, gotta, lemme, wanna) split in two.
    """
    pattern = f"[{QUOTE_MARKS}]|[^{WHITESPACE_CLASS}{QUOTE_MARKS}]+"
    return F.regexp_extract_all(split_fused_forms(text), F.lit(pattern), 0)


def term_tokens(text: Column | str) -> Column:
    """TF-IDF tokens: lower-case, then runs of two or more letters, numbers or ``_``."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def unigrams_and_bigrams(text: Column | str) -> Column:
    tokens = term_tokens(text)
    return F.concat(tokens, bigrams(tokens))


def letter_runs(text: Column | str) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"\p{L}+"), 0)


def polarity_tokens(text: Column | str) -> Column:
    """Runs of letters, digits and the ASCII apostrophe, plus every ``!`` on its own."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(r"[\p{L}\p{Nd}']+|!"), 0)


def count_char(text: Column | str, ch: str) -> Column:
    c = _col(text)
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def char_ngrams(text: Column | str, max_chars: int = 10000) -> Column:
    """Character 1- to 3-grams of the space-padded lower-cased words of a text.

    Words are maximal runs of letters and combining marks in the first
    ``max_chars`` characters. Each word is padded with one space on both
    sides, and every substring of 1, 2 and 3 characters except a lone space
    is a gram, counted with repeats: ``ab`` gives a, b, " a", ab, "b ", " ab", "ab ".

    The padded words are joined with a separator that no gram may contain,
    so all grams come from three regular-expression scans with no per-word
    lambda.
    """
    lowered = F.lower(F.substring(_col(text), 1, max_chars))
    words = F.regexp_extract_all(lowered, F.lit(r"[\p{L}\p{M}]+"), 0)
    joined = F.concat(F.lit(" "), F.array_join(words, " \u0001 "), F.lit(" "))
    ones = F.regexp_extract_all(joined, F.lit(r"([^ \x01])"), 1)
    twos = F.regexp_extract_all(joined, F.lit(r"(?=([^\x01]{2}))"), 1)
    threes = F.regexp_extract_all(joined, F.lit(r"(?=([^\x01]{3}))"), 1)
    return F.when(F.size(words) > 0, F.concat(ones, twos, threes)).otherwise(F.array().cast("array<string>"))


def ngram_words(text: Column | str, max_chars: int = 10000) -> Column:
    """The lower-cased words (runs of letters and combining marks) of the first ``max_chars`` characters."""
    return F.regexp_extract_all(F.lower(F.substring(_col(text), 1, max_chars)), F.lit(r"[\p{L}\p{M}]+"), 0)


def word_ngrams(word: Column | str) -> Column:
    """Character 1-, 2- and 3-grams of one word padded with a space on both sides, lone space excluded."""
    w = _col(word)
    padded = F.concat(F.lit(" "), w, F.lit(" "))
    # A look-ahead is also tried inside a character beyond U+FFFF, at its second half.
    start = r"[^\x{DC00}-\x{DFFF}]"
    return F.concat(F.regexp_extract_all(w, F.lit("(.)"), 1),
                    F.regexp_extract_all(padded, F.lit(f"(?=({start}.))"), 1),
                    F.regexp_extract_all(padded, F.lit(f"(?=({start}..))"), 1))


# Treebank-style tokenization, as an ordered list of (pattern, replacement)
# rewrites followed by a white-space split. Quotes become `` and '', most
# punctuation is padded with spaces, commas and periods inside numbers stay,
# a sentence-final period is split off, and clitics are separated.
_TREEBANK_REWRITES: tuple[tuple[str, str], ...] = (
    (r'^"', " `` "),
    (r'(?<=[\s(\[{<])"', " `` "),
    (r"(?<=[\s(\[{<])'(?=\S)", " ` "),
    (r"\.\.\.", " ... "),
    (r"[;@#$%&]", " $0 "),
    (r"[?!]", " $0 "),
    (r"[\]\[(){}<>]", " $0 "),
    (r"--", " -- "),
    (r",(?!\d)|(?<!\d),", " , "),
    (r":(?!\d)|(?<!\d):", " : "),
    (r"(?<!\.)\.(?=[\]\)}>\"']*[" + WHITESPACE_CLASS + r"]*$)", " . "),
    (r"(?<!\.)\.(?=[\]\)}>\"']*[" + WHITESPACE_CLASS + r"]+[\"'`(\[]*\p{Lu})", " . "),
    (r'"', " '' "),
    (r"(?i)(?<=[^'\s])('s|'m|'d|'ll|'re|'ve|n't)(?![\p{L}\p{N}_])", " $1 "),
    (r"(?<=[^'\s])'(?=[" + WHITESPACE_CLASS + r"]|$)", " ' "),
)


def treebank_tokens(text: Column | str) -> Column:
    """Penn-Treebank-style word tokens, case kept, in text order."""
    out = split_fused_forms(_col(text))
    for pattern, replacement in _TREEBANK_REWRITES:
        out = F.regexp_replace(out, pattern, replacement)
    return F.regexp_extract_all(out, F.lit(NON_WHITESPACE_RUN), 0)


def normalize_label(col: Column | str) -> Column:
    """Trim and upper-case a category label; null stays null."""
    return F.upper(F.trim(_col(col)))


def normalize_lang(col: Column | str) -> Column:
    """Trim and lower-case a declared language code; null stays null."""
    return F.lower(F.trim(_col(col)))
