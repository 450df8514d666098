"""Token counts of whole texts by byte-pair merging, without producing token ids.

A word's count is its number of initial symbols minus the merges applied to it.
Merging keeps the symbols in a linked list and the mergeable neighbours in a
heap, so one word of n symbols costs O(n log n) however long it is.

Rows never move between tasks: every text is counted where it was read. Words
are remembered per worker process (bounded), as running text repeats them.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, tokenizer_text

# Longer strings are counted but not remembered; the memory is emptied when it is full.
REMEMBERED_LENGTH = 40
REMEMBERED_WORDS = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in byte order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols are left when the lowest-ranked neighbours, leftmost first, are merged until none can be."""
    n = len(symbols)
    symbols = symbols[:]
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    left = n
    while heap:
        _, i, (a, b) = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != a or j >= n or symbols[j] != b:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = a + b, ""
        left -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, pair))
        h = before[i]
        if h >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, pair))
    return left


class Remembered(dict):
    """A dictionary that works out missing entries and keeps those of short keys, up to a bound."""

    def __init__(self, work_out):
        super().__init__()
        self.work_out = work_out

    def __missing__(self, key):
        value = self.work_out(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value


def blank_separated(text: str) -> list[str]:
    """The text's parts between white space; no token reaches across it.

    ``str.split`` also cuts at U+001C to U+001F, which tokenizers read as
    characters of their own, so texts holding them are cut by the Unicode property.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.findall(r"\P{White_Space}+", text)
    return text.split()


class TokenCounter:
    """Counts the tokens of a text for a byte-level BPE tokenizer with word-end symbols and lower-casing."""

    def __init__(self, tokenizer_json: str):
        settings = json.loads(tokenizer_json)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(settings["model"]["merges"])}
        self.word_end = settings["model"]["end_of_word_suffix"]
        self.symbols = byte_symbols()
        split = next(p for p in settings["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")
        self.of_word = Remembered(self._count_word)
        self.of_part = Remembered(self._count_part)

    def _count_word(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode()]
        symbols[-1] += self.word_end
        return count_after_merges(symbols, self.ranks)

    def _count_part(self, part: str) -> int:
        total = len(self.specials.findall(part))
        for piece in self.specials.split(part) if total else [part]:
            # Character by character: a final capital sigma becomes a plain small one.
            lowered = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            total += sum(map(self.of_word.__getitem__, self.words.findall(lowered)))
        return total

    def count(self, text: str | None) -> int:
        return sum(map(self.of_part.__getitem__, blank_separated(text))) if text else 0


@lru_cache(maxsize=2)
def counter_for(tokenizer_json: str) -> TokenCounter:
    return TokenCounter(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_json: str, text_col: str = "text",
                      into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text (null or empty: 0); a column named ``into`` is replaced."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = counter_for(vocabulary.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.withColumn(into, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "word_bpe_49k.json",
                          limit: int = 2048) -> DataFrame:
    """Per document: bytes and tokens of the whole text, and whether it has more than ``limit`` tokens."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_text(tokenizer)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"))
