"""Long byte strings that occur more than once in a corpus, found with suffix arrays and cut out.

A byte is repeated if some string of ``length`` bytes over it also starts at another
place of any text. Suffixes of a whole corpus can't be sorted in one place, so the
places where strings start are first dealt into segments: of the hashes of the
32-byte strings inside a long string, the smallest is its anchor, and
neighbouring starts with one anchor form a segment. Equal strings have equal
anchors, so each group of segments with one anchor can be searched by itself.

1. Segments with equal bytes are counted. Where there are two, all their starts repeat.
   This settles whole copies and the inside of long passages, however many there are.
2. The distinct segments of an anchor, mostly the edges of passages, are put into a
   suffix array by two-stage sorting: only suffixes smaller than their successors are
   sorted, the others follow from them in one scan over the buckets. Neighbours with a
   common prefix of ``length`` bytes repeat.
3. Anchors with very many distinct segments (edges of a passage that a large share of
   all texts has) would make an array too large for one task. They are cut into narrower ones, keyed by
   the bytes common to all their strings. Equal ones are counted again; only the strings of the
   few that are left are told apart one by one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.llm.similar_documents import mix
from wordloom.operators.joins import lookup_join

ANCHOR_BYTES = 32
# Bytes sorted at a time, and the most segments of one anchor that are sorted together.
SORTED_BYTES = 1 << 18
SORTED_SEGMENTS = 400
NARROW_STARTS = 32
# Tables of hashes are broadcast up to this many rows.
BROADCAST_HASHES = 100_000

SEGMENTS = "array<struct<start: int, starts: int, anchor: long, digest: long, loops: boolean>>"
STARTS = "array<struct<first: int, last: int>>"


def string_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 32 bytes from each position on."""
    hashes, factor, width = mix(data.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)), 0x9E3779B97F4A7C15, 1
    while width < ANCHOR_BYTES:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        factor, width = factor * factor % (1 << 64), 2 * width
    return mix(hashes)


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def segments_of(text: bytes, length: int) -> list[tuple]:
    """(start, number of starts, anchor, digest, whether its anchor stands in it twice) for each segment."""
    if len(text) < length:
        return []
    width = length - ANCHOR_BYTES + 1
    hashes = string_hashes(np.frombuffer(text, np.uint8))
    anchors = smallest_in_windows(hashes, width)
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    runs = np.diff(np.append(starts, len(anchors)))
    if runs.max() > width:  # one string over and over
        starts = np.concatenate([np.arange(a, a + n, width) for a, n in zip(starts, runs)])
        runs = np.diff(np.append(starts, len(anchors)))
    spans = runs + width - 1
    offsets = np.concatenate([[0], np.cumsum(spans)[:-1]])
    inside = np.arange(spans.sum()) + np.repeat(starts - offsets, spans)
    found = np.add.reduceat(hashes[inside] == np.repeat(anchors[starts], spans), offsets, dtype=np.int64)
    digests = [xxhash.xxh3_64_intdigest(text[a:a + n + length - 1]) for a, n in zip(starts.tolist(), runs.tolist())]
    return list(zip(starts.tolist(), runs.tolist(), anchors[starts].view(np.int64).tolist(),
                    np.array(digests, np.uint64).view(np.int64).tolist(), (found > 1).tolist()))


def suffix_array(data: bytes, depth: int) -> np.ndarray:
    """All suffixes in order of their first ``depth`` bytes at least, by two-stage sorting."""
    text, n = np.frombuffer(data, np.uint8), len(data)
    changes = np.flatnonzero(text[1:] != text[:-1])
    rises = np.append(text[changes] < text[changes + 1], False)
    # A suffix is smaller than its successor if the next different byte is larger.
    smaller = rises[np.searchsorted(changes, np.arange(n))]

    picked = np.flatnonzero(smaller)
    padded = np.frombuffer(data + bytes(depth), np.uint8)
    keys = np.ndarray((n,), f"S{depth}", padded, strides=(1,))[picked]
    picked = picked[np.argsort(keys, kind="stable")]
    sorted_in = np.searchsorted(text[picked], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        bucket = waiting[byte]
        last = np.concatenate(bucket) if bucket else np.empty(0, np.int64)
        while len(last):
            before = last[last > 0] - 1
            last = before[(text[before] == byte) & ~smaller[before]]
            bucket.append(last)
        whole = np.concatenate([*bucket, picked[sorted_in[byte]:sorted_in[byte + 1]]]).astype(np.int64)
        if not len(whole):
            continue
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        bounds = np.searchsorted(text[before], np.arange(257))
        for other in np.unique(text[before]).tolist():
            waiting[other].append(before[bounds[other]:bounds[other + 1]])
    return np.concatenate(order)


def common_prefix_reaches(data: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` have ``length`` bytes in common."""
    buffer = data + bytes(8)
    words = np.ndarray((len(data),), "<u8", buffer, strides=(1,))
    same = np.arange(len(a))
    for at in [*range(0, length - 7, 8), length - 8]:
        same = same[words[a[same] + at] == words[b[same] + at]]
    reaches = np.zeros(len(a), bool)
    reaches[same] = True
    return reaches


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece the starts whose string of ``length`` bytes stands at another place of any piece too."""
    data = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    begins = np.concatenate([[0], np.cumsum(sizes)])
    whole = np.ones(len(data), bool)
    for end in begins[1:]:
        whole[end - length + 1:end] = False
    order = suffix_array(data, length)
    order = order[whole[order]]
    same = common_prefix_reaches(data, order[:-1], order[1:], length)
    found = np.sort(np.unique(np.concatenate([order[:-1][same], order[1:][same]])))
    return [found[np.searchsorted(found, a):np.searchsorted(found, b)] - a for a, b in zip(begins, begins[1:])]


def runs_of(starts: np.ndarray) -> list[dict]:
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) != 1)
    return [{"first": int(a), "last": int(b)}
            for a, b in zip(starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)])]


def sort_segments(length: int):
    """Rows (anchor, digest, bytes), ordered by anchor -> (anchor, digest, repeated starts)."""
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()),
                        ("repeated", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])

    def search(rows: list[tuple]) -> pa.RecordBatch:
        found = repeated_starts([data for _, _, data in rows], length)
        return pa.RecordBatch.from_pylist([{"anchor": anchor, "digest": digest, "repeated": runs_of(starts)}
                                           for (anchor, digest, _), starts in zip(rows, found) if len(starts)], schema)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for anchor, digest, data in zip(*(column.to_pylist() for column in batch.columns)):
                if held >= SORTED_BYTES and anchor != rows[-1][0]:
                    yield search(rows)
                    rows, held = [], 0
                rows.append((anchor, digest, data))
                held += len(data)
        if rows:
            yield search(rows)

    return sort


def narrow_segments(length: int):
    """Rows (anchor, digest, bytes) -> rows of up to 32 starts, keyed by what all their strings have in common.

    Starts are counted back from the first anchor in their string, so equal strings get equal keys.
    """
    schema = pa.schema([("core", pa.binary()), ("piece", pa.binary()), ("anchor", pa.int64()), ("digest", pa.int64()),
                        ("start", pa.int32()), ("starts", pa.int32()), ("bytes", pa.binary())])

    def keyed(core: bytes, piece: bytes) -> dict[str, bytes]:
        shared = xxhash.xxh3_128_digest(core)
        return {"core": shared, "piece": xxhash.xxh3_128_digest(shared + piece), "bytes": piece}

    def cut(data: bytes, anchor: int) -> Iterator[tuple[bytes, int, int]]:
        n, before = len(data) - length + 1, -1
        hashes = string_hashes(np.frombuffer(data, np.uint8)).view(np.int64)
        for at in np.flatnonzero(hashes == anchor).tolist():
            for high in range(at, before, -NARROW_STARTS):
                low = high - NARROW_STARTS + 1
                first, last = max(low, before + 1), min(high, n - 1)
                if first <= last:
                    yield data[high:low + length], first, last - first + 1
            before = at

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"anchor": anchor, "digest": digest, "start": first, "starts": starts,
                     **keyed(core, data[first:first + starts + length - 1])}
                    for anchor, digest, data in zip(*(column.to_pylist() for column in batch.columns))
                    for core, first, starts in cut(data, anchor)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return narrow


def digest_strings(length: int):
    """Rows (anchor, digest, start, alone, bytes) -> a row with a digest for each string of ``length`` bytes."""
    schema = pa.schema([("string", pa.binary()), ("anchor", pa.int64()), ("digest", pa.int64()), ("start", pa.int32()),
                        ("alone", pa.bool_())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"string": xxhash.xxh3_128_digest(data[i:i + length]), "anchor": anchor, "digest": digest,
                     "start": start + i, "alone": alone}
                    for anchor, digest, start, alone, data in zip(*(column.to_pylist() for column in batch.columns))
                    for i in range(len(data) - length + 1)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return digests


def in_groups(rows: DataFrame, groups: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` joined to ``groups``, which has a row per key; a key with a large share of the rows is spread."""
    return lookup_join(rows, groups, key, how, BROADCAST_HASHES)


def repeated_in_large_groups(cut: DataFrame, length: int) -> DataFrame:
    """(anchor, digest, repeated) for segments whose anchor has too many of them for one suffix array.

    A passage's edge can stand in a large share of all texts, so groups are only counted, never brought together.
    """
    pieces = materialize(cut.select("anchor", "digest", "bytes").mapInArrow(
        narrow_segments(length),
        "core binary, piece binary, anchor long, digest long, start int, starts int, bytes binary"), "pieces")
    place = ["anchor", "digest", "start"]
    distinct = materialize(pieces.groupBy("core", "piece").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct(*place)).alias("place")), "distinct-pieces")
    settled = in_groups(pieces.drop("bytes"), distinct.where("copies > 1").select("piece"), "piece").select(
        "anchor", "digest", F.struct(F.col("start").alias("first"), (F.col("start") + F.col("starts") - 1).alias("last"))
        .alias("run"))

    varied = distinct.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    unsettled = in_groups(distinct, varied, "core").select("place.*", (F.col("copies") == 1).alias("alone"))
    strings = materialize(pieces.select(*place, "bytes").join(unsettled, place).select(*place, "alone", "bytes").mapInArrow(
        digest_strings(length), "string binary, anchor long, digest long, start int, alone boolean"), "strings")
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    single = in_groups(strings.where("alone"), repeated, "string").select(
        "anchor", "digest", F.struct(F.col("start").alias("first"), F.col("start").alias("last")).alias("run"))
    return settled.union(single).groupBy("anchor", "digest").agg(F.collect_list("run").alias("repeated"))


def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (text, wanted segments with their length) -> (anchor, digest, kinds, bytes)."""
    schema = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), ("kinds", pa.int64()), ("bytes", pa.binary())])
    for batch in batches:
        rows = []
        for text, wanted in zip(*batch.columns):
            data = text.as_py().encode()
            rows += [{"anchor": w["anchor"], "digest": w["digest"], "kinds": w["kinds"],
                      "bytes": data[w["start"]:w["start"] + w["size"]]} for w in wanted.as_py()]
        yield pa.RecordBatch.from_pylist(rows, schema)


def repeated_segments(tagged: DataFrame, text_col: str, length: int) -> DataFrame:
    """(anchor, digest, repeated): for each segment with repeated starts, runs of them."""
    segments = tagged.select("_row", F.inline("_segments"))
    place = F.struct(F.col("_row").alias("row"), "start", "starts")
    distinct = materialize(segments.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("copies"), F.min(place).alias("place"), F.max("loops").alias("loops")), "distinct-segments")
    varied = materialize(distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1"), "anchors")
    # Most anchors have one segment with one copy: nothing to find.
    distinct = materialize(in_groups(distinct, varied, "anchor", "left").fillna(1, ["kinds"])
                           .where("kinds > 1 OR copies > 1 OR loops"), "segments")
    copied = distinct.where("copies > 1").select("anchor", "digest", F.array(F.struct(
        F.lit(0).alias("first"), (F.col("place.starts") - 1).alias("last"))).cast(STARTS).alias("repeated"))

    wanted = distinct.where("kinds > 1 OR (loops AND copies = 1)").groupBy(F.col("place.row").alias("_row")).agg(
        F.collect_list(F.struct("anchor", "digest", "kinds", F.col("place.start").alias("start"),
                                (F.col("place.starts") + (length - 1)).alias("size"))).alias("wanted"))
    cut = materialize(tagged.select("_row", text_col).join(wanted, "_row").select(text_col, "wanted")
                      .mapInArrow(cut_segments, "anchor long, digest long, kinds long, bytes binary"), "segment-bytes")
    few, many = F.col("kinds") <= SORTED_SEGMENTS, F.col("kinds") > SORTED_SEGMENTS
    by_suffix = (cut.where(few).select("anchor", "digest", "bytes").repartition("anchor").sortWithinPartitions("anchor")
                 .mapInArrow(sort_segments(length), f"anchor long, digest long, repeated {STARTS}"))
    by_digest = repeated_in_large_groups(cut.where(many), length)
    # Copied segments took part as partners only.
    partly = by_suffix.unionByName(by_digest).join(copied.select("anchor", "digest"), ["anchor", "digest"], "left_anti")
    return copied.unionByName(partly)


def cut_out(text: str | None, starts: Sequence[dict], length: int) -> tuple[bytes, int, int]:
    """The text without its repeated bytes, how many they are, and in how many spans."""
    data = (text or "").encode()
    kept, at, removed, spans = [], 0, 0, 0
    end = -1
    for run in sorted(starts, key=lambda r: r["first"]):
        first, last = run["first"], run["last"] + length
        if first > end:
            kept.append(data[at:first])
            spans += 1
            removed += last - first
        else:
            removed += max(0, last - end)
        end = at = max(end, last)
    kept.append(data[at:])
    return b"".join(kept), removed, spans


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row its id, the bytes kept, and how many bytes in how many spans were removed.

    All places of a repeated string are removed, the first one too. Null and empty
    texts keep nothing; a repeated row repeats its whole text if that is long enough. A
    character may be cut in two, as bytes are compared, so ``kept`` is binary.
    """

    def segments(texts: pd.Series) -> pd.Series:
        names = ("start", "starts", "anchor", "digest", "loops")
        return pd.Series([[dict(zip(names, s)) for s in segments_of((t or "").encode(), length)] for t in texts])

    tagged = materialize(docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
        F.pandas_udf(segments, SEGMENTS)(F.col(text_col)).alias("_segments")), "segmented")
    repeated = materialize(repeated_segments(tagged, "text", length), "repeated")
    shifted = F.transform("repeated", lambda r: F.struct((r["first"] + F.col("start")).alias("first"),
                                                         (r["last"] + F.col("start")).alias("last")))
    starts = (tagged.select("_row", F.inline("_segments")).join(repeated, ["anchor", "digest"])
              .groupBy("_row").agg(F.flatten(F.collect_list(shifted)).alias("starts")))

    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut_out(t, f if f is not None else [], length) for t, f in zip(texts, found)]
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    result = F.pandas_udf(cut, "kept binary, n_removed long, n_spans long")("text", "starts")
    return (tagged.select("_row", "doc_id", "text").join(starts, "_row", "left")
            .select("doc_id", "text", result.alias("cut")).select("doc_id", "text", "cut.*"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the bytes and spans that repeat, and a digest of the rest."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
