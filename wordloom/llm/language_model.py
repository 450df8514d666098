"""Scores of texts under a stupid-backoff n-gram model of the whole corpus.

A word scores its bigram's count over the count of the word before it; if the bigram
occurs nowhere else, 0.4 times its own share of all words. A document's own words are
taken off the counts first, so no text vouches for itself.

The count table is partitioned by n-gram hash, and holds 32-bit fingerprints inside a
part. To join it to the n-grams of the documents, these travel in blocks: a
block of neighbouring documents sends each of its distinct n-grams once to the part
that counts it, and gets the corpus counts back. A frequent n-gram is thus one
row per block, not per document, and a part's size depends on the number of parts only,
which follows the corpus. One n-gram in some thousands shares a fingerprint with another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.llm.similar_documents import mix, word_hashes

BACKOFF = 0.4
BLOCK_BITS = 10
PART_BYTES = 12_000_000

SENT = "block long, first_row long, last_row long, part int, prints binary, counts binary"
COUNTED = "block long, first_row long, last_row long, part int, totals binary"


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the text's words, with A to Z in lower case, and of its bigrams."""
    words = text.encode().lower().split() if text else []
    single = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    return mix(single), mix(single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:])


def placed(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Part of the count table and fingerprint in it, in one number."""
    part = ((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return part << np.uint64(32) | hashes & np.uint64(0xFFFFFFFF)


def distinct_places(hashes: list[np.ndarray], parts: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(placed(np.concatenate(hashes), parts), return_counts=True)


def send_ngrams(parts: int):
    """Rows (block, row, text) -> for each block and part its distinct n-grams with their counts, in order.

    A block may be read by two tasks; each sends what it has, and says for which rows.
    """

    def rows_of(block: int, first: int, last: int, hashes: list[np.ndarray]) -> pa.RecordBatch:
        places, counts = distinct_places(hashes, parts)
        used, starts = np.unique(places >> np.uint64(32), return_index=True)
        ends = np.append(starts[1:], len(places))
        prints, counts = places.astype(np.uint32), counts.astype(np.uint32)
        return pa.RecordBatch.from_arrays([
            *(pa.array([x] * len(used), pa.int64()) for x in (block, first, last)), pa.array(used.astype(np.int32)),
            pa.array([prints[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
            ["block", "first_row", "last_row", "part", "prints", "counts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, first, last, hashes = None, 0, 0, []
        for batch in batches:
            for block, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                if block != now or row != last + 1:
                    if hashes:
                        yield rows_of(now, first, last, hashes)
                    now, first, hashes = block, row, []
                last = row
                hashes += ngrams(text.as_py())
        if hashes:
            yield rows_of(now, first, last, hashes)

    return send


def count_part(sent: pa.Table) -> pa.Table:
    """All blocks' n-grams of one part -> the corpus counts, in the order in which each block sent them."""
    prints = [np.frombuffer(x.as_py(), np.uint32) for x in sent["prints"]]
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in sent["counts"]])
    distinct, which = np.unique(np.concatenate(prints), return_inverse=True)
    totals = np.bincount(which, counts, len(distinct)).astype(np.int64)[which]
    ends = np.cumsum([len(p) for p in prints])
    found = pa.array([part.tobytes() for part in np.split(totals, ends[:-1])], pa.binary())
    return sent.select(["block", "first_row", "last_row", "part"]).append_column("totals", found)


def backoff_scores(single: np.ndarray, double: np.ndarray, total_of, corpus_words: int) -> tuple[int, int, float]:
    """Number of words, of words whose bigram occurs in other texts, and the sum of the words' log scores."""
    if not len(single):
        return 0, 0, 0.0

    def elsewhere(hashes: np.ndarray) -> np.ndarray:
        _, which, own = np.unique(hashes, return_inverse=True, return_counts=True)
        return total_of(hashes) - own[which]

    words, pairs = elsewhere(single), elsewhere(double)
    others = corpus_words - len(single) + 1
    logs = np.log(BACKOFF * np.maximum(words, BACKOFF) / others)
    logs[0] -= np.log(BACKOFF)
    seen = np.flatnonzero(pairs > 0)
    logs[seen + 1] = np.log(pairs[seen] / np.maximum(words[seen], pairs[seen]))
    return len(single), len(seen), float(logs.sum())


def with_backoff_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, words, words with a bigram known from other texts, and the mean log score of a word.

    Texts without words (null ones too) have a null score. Repeated rows count as other texts to each other.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), r"[\x20\x09-\x0D]+"), ""))
    tagged = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
                         F.col(text_col).alias("text"), words.alias("n_words"))
    tagged = materialize(tagged.withColumn("block", F.shiftright("row", BLOCK_BITS)), "blocks")
    size, corpus_words = tagged.agg(F.sum(F.octet_length("text")), F.sum("n_words")).first()
    parts, corpus_words = 1 + (size or 0) // PART_BYTES, corpus_words or 0
    counted = (tagged.select("block", "row", "text").mapInArrow(send_ngrams(parts), SENT)
               .groupBy("part").applyInArrow(count_part, COUNTED))

    def score(texts: pa.Table, counts: pa.Table) -> pa.Table:
        texts = texts.sort_by("row")
        rows = texts["row"].to_numpy()
        hashes = [ngrams(text.as_py()) for text in texts["text"]]
        places, totals = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        sent: dict[tuple[int, int], list] = {}
        for first, last, part, found in zip(*(counts[c].to_pylist() for c in ("first_row", "last_row", "part", "totals"))):
            sent.setdefault((first, last), []).append((part, found))
        for (first, last), found in sent.items():
            inside = hashes[np.searchsorted(rows, first):np.searchsorted(rows, last, "right")]
            places.append(distinct_places([h for pair in inside for h in pair], parts)[0])
            totals += [np.frombuffer(t, np.int64) for _, t in sorted(found)]
        places, index = np.unique(np.concatenate(places), return_index=True)
        totals = np.concatenate(totals)[index]
        total_of = lambda wanted: totals[np.searchsorted(places, placed(wanted, parts))]
        scores = [backoff_scores(*pair, total_of, corpus_words) for pair in hashes]
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array([r[0] for r in scores], pa.int64()),
                         "n_known": pa.array([r[1] for r in scores], pa.int64()),
                         "mean_log_score": pa.array([r[2] / r[0] if r[0] else None for r in scores], pa.float64())})

    kind = docs.schema[id_col].dataType.simpleString()
    return tagged.drop("n_words").groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_words long, n_known long, mean_log_score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How usual the wording of each document is in the corpus."""
    return with_backoff_scores(corpus_table(spark, tables_dir, "documents"))
