"""Documents with nearly the same word n-grams, found by a join of parity sketches.

A text is the set of its shingles (runs of n words). Two texts are linked when the
Jaccard similarity of their sets is at least ``threshold``; links join texts to groups.

**Sketches.** A sketch has a number of 64-bit words. Each shingle flips the bits
of its hash in one of them, so equal shingles cancel out when two sketches are
compared, and the number of words in which the sketches differ is at most the
number of shingles in only one of the sets. Linked sets of at most ``n`` shingles
differ in at most D = 2n(1-t)/(1+t) of them. With more than D words, linked
sketches agree in at least one word: an equality join finds every link. Sizes are
cut into bands with a D of their own; a set that could be linked to one in the
next band is sketched for both.

**Screen.** A second, finer sketch of 2048 bits has a Hamming distance that again never exceeds
the number of shingles not shared. Long texts fill it, so pairs that pass are screened again by
sketches with two bits or more for each shingle. Only pairs that these don't rule out are compared text by text.

**Groups.** Linked pairs aren't listed; only as many are verified as it takes to join all groups.
First each member of a bucket is paired with one centre, the member that
agrees with most others. In buckets whose members aren't in one group then, each
member's closest partner from another group is verified; at last, all pairs that pass the
screen and are still apart.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table, materialize
from wordloom.llm.components import connected
from wordloom.llm.token_counts import Remembered
from wordloom.operators.joins import maybe_broadcast

BAND_RATIO = 1.5
SKETCH = "n_shingles long, first_row long, keys array<long>, bits binary, wide_bits binary"
SCREEN_BITS = 2048
PAIRS = "a long, b long"
PAIRS_ARROW = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def word_hashes() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest)


def shingle_set(text: str | None, n: int) -> np.ndarray:
    """Sorted hashes of the text's distinct runs of ``n`` words; of all its words if it has fewer; none without words.

    Words are separated by ASCII white space, and only A to Z are lower-cased.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(n, len(words))
    joined = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + hashes[i:len(words) - width + 1 + i])
    return np.unique(joined)


def screen_bits(shingles: np.ndarray, width: int = SCREEN_BITS) -> bytes:
    """The finer sketch: each shingle flips one of its bits."""
    return np.packbits(np.bincount((shingles % width).astype(np.int64), minlength=width) & 1).tobytes()


def wide_screen_bits(shingles: np.ndarray) -> bytes | None:
    """A sketch with at least two bits for each shingle; none if the usual one has them."""
    width = SCREEN_BITS
    while width < 2 * len(shingles):
        width *= 2
    return screen_bits(shingles, width) if width > SCREEN_BITS else None


def bit_rows(bits: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(bits), np.uint64).reshape(-1, SCREEN_BITS // 64)


def bits_apart(a: bytes, b: bytes) -> int:
    """In how many bits two sketches differ; the wider one is first folded to the width of the other."""
    width = min(len(a), len(b)) // 8
    fold = lambda bits: np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width), axis=0)
    return int(np.bitwise_count(fold(a) ^ fold(b)).sum())


class Sketcher:
    """Join keys of a set: one for each word of its sketches."""

    def __init__(self, threshold: float):
        self.t = threshold
        self.ratio = (1 - threshold) / (1 + threshold)

    def most_different(self, total: int) -> int:
        """How many shingles linked sets with ``total`` in both together may not share."""
        return math.floor(self.ratio * total + 1e-9)

    @staticmethod
    def band(size: int) -> int:
        band = max(0, math.ceil(math.log(size) / math.log(BAND_RATIO)) - 1)
        while Sketcher.largest(band) < size:
            band += 1
        return band

    @staticmethod
    def largest(band: int) -> int:
        return math.floor(BAND_RATIO ** (band + 1))

    @lru_cache(maxsize=256)
    def shape(self, band: int) -> tuple[int, int]:
        """Words of the band's sketches, and how many of them may be empty.

        Empty words agree by chance. With E words more than needed, linked sketches
        agree in a word with shingles, unless both have over E empty ones.
        """
        needed = self.most_different(2 * self.largest(band)) + 1
        fill = self.t * self.largest(band) / BAND_RATIO / needed
        spare = math.ceil(2.5 * needed * math.exp(-fill)) if needed > 1 else 0
        return needed + spare, spare

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        size = len(shingles)
        own = self.band(size)
        bands = [own, own + 1] if size / self.t + 1e-9 >= self.largest(own) + 1 else [own]
        found = []
        for band in bands:
            words, spare = self.shape(band)
            place = ((shingles >> np.uint64(32)) * np.uint64(words)) >> np.uint64(32)
            starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
            # Shingles are sorted, so those of one word of the sketch stand together.
            values = np.bitwise_xor.reduceat(mix(shingles), starts)
            filled = place[starts]
            if words - len(filled) > spare:
                empty = np.setdiff1d(np.arange(words, dtype=np.uint64), filled)
                filled = np.concatenate([filled, empty])
                values = np.concatenate([values, np.zeros(len(empty), np.uint64)])
            found.append(mix(values + mix(filled + np.uint64(band << 40))))
        return np.concatenate(found)


def with_sketches(docs: DataFrame, text_col: str, n: int, threshold: float) -> DataFrame:
    """(doc, _row, _part, _sketch), written once; ``doc`` has all columns. Of equal sets in a task only the first has keys."""
    sketcher = Sketcher(threshold)

    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        firsts: dict[bytes, int] = {}
        at = 0
        for texts in batches:
            rows = []
            for text in texts:
                shingles = shingle_set(text, n)
                first = firsts.setdefault(xxhash.xxh3_128_digest(shingles.tobytes()), at) if len(shingles) else at
                if first == at and len(shingles):
                    rows.append((len(shingles), first, sketcher.keys(shingles).view(np.int64), screen_bits(shingles),
                                 wide_screen_bits(shingles)))
                else:
                    rows.append((len(shingles), first, [], None, None))
                at += 1
            yield pd.DataFrame(rows, columns=["n_shingles", "first_row", "keys", "bits", "wide_bits"])

    tagged = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("_row"), F.spark_partition_id().alias("_part"),
                         F.pandas_udf(sketch, SKETCH)(F.col(text_col)).alias("_sketch"))
    return materialize(tagged, "sketched")


def fine_sketches(sketched: DataFrame) -> DataFrame:
    return sketched.select(F.col("_row").alias("row"), F.col("_sketch.n_shingles").alias("size"), F.col("_sketch.bits").alias("bits"))


def plausible(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) that the finer sketches, and for long texts the wide ones, don't rule out."""
    ratio = Sketcher(threshold).ratio

    def fits(a: pd.Series, b: pd.Series, total: pd.Series) -> pd.Series:
        distance = np.fromiter(map(bits_apart, a, b), np.int64, len(a))
        return pd.Series(distance <= np.floor(ratio * total.to_numpy() + 1e-9))

    sketches = sketched.select("_row", "_sketch.n_shingles", F.coalesce("_sketch.wide_bits", "_sketch.bits"))
    side = lambda name: sketches.toDF(name, f"{name}_size", f"{name}_bits")
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.pandas_udf(fits, "boolean")("a_bits", "b_bits", F.col("a_size") + F.col("b_size"))).select("a", "b"))


def verified(pairs: DataFrame, sketched: DataFrame, text_col: str, n: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are linked. Only texts of the pairs are moved."""
    sketcher = Sketcher(threshold)
    pairs = materialize(pairs, "pairs")
    rows = pairs.select(F.col("a").alias("row")).union(pairs.select("b")).distinct()
    texts = sketched.select(F.col("_row").alias("row"), F.col("doc")[text_col].alias("text")).join(
        maybe_broadcast(rows), "row")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, second = None, np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for b, text, other in zip(batch.column("b").to_pylist(), batch.column("a_text"), batch.column("b_text")):
                if b != last:
                    last, second = b, shingle_set(other.as_py(), n)
                first = shingle_set(text.as_py(), n)
                total = len(first) + len(second)
                differ = 2 * len(np.union1d(first, second)) - total
                linked.append(differ <= sketcher.most_different(total))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    side = lambda name: texts.select(F.col("row").alias(name), F.col("text").alias(f"{name}_text"))
    return materialize(pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_text", "b_text")
                       .mapInArrow(verify, PAIRS), "verified")


def buckets(sketched: DataFrame) -> DataFrame:
    """(key, row) of the buckets with two or more members; of buckets with the same members only one."""
    members = sketched.select(F.col("_row").alias("row"), F.explode("_sketch.keys").alias("key"))
    shared = materialize(members.withColumn("size", F.count(F.lit(1)).over(Window.partitionBy("key")))
                         .where("size > 1"), "shared-keys")
    alike = shared.groupBy("key").agg(F.bit_xor(F.xxhash64("row")).alias("x"), F.bit_xor(F.xxhash64("row", "row")).alias("y"),
                                      F.count(F.lit(1)).alias("n"))
    return materialize(shared.join(alike.groupBy("x", "y", "n").agg(F.min("key").alias("key")).select("key"), "key"),
                       "buckets")


def pairs_with_centres(members: DataFrame) -> DataFrame:
    """(a, b): each member and, in each of its buckets, the member that shares buckets with most others."""
    popular = members.groupBy("row").agg(F.sum("size").alias("popularity"))
    top = F.max(F.struct("popularity", "row")).over(Window.partitionBy("key"))["row"]
    return (members.join(popular, "row").select(F.col("row").alias("a"), top.alias("b"))
            .where("a <> b").distinct())


def screened_pairs(members: DataFrame, threshold: float, closest: bool) -> DataFrame:
    """Pairs of one bucket but different groups that may be linked, from rows (key, row, root, size, bits).

    With ``closest``, only each member's most similar one. The comparison keeps one bucket in memory, 280
    bytes a member, and goes through it in strips.
    """
    sketcher = Sketcher(threshold)

    def search(rows: np.ndarray, roots: np.ndarray, sizes: np.ndarray, bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        strip = max(1, 100_000 // len(rows))
        for at in range(0, len(rows), strip):
            part = slice(at, at + strip)
            distance = np.bitwise_count(bits[part, None] ^ bits[None]).sum(2, dtype=np.int32)
            most = np.floor(sketcher.ratio * (sizes[part, None] + sizes[None]) + 1e-9)
            fits = (distance <= most) & (roots[part, None] != roots[None])
            if closest:
                i = np.flatnonzero(fits.any(1))
                j = np.where(fits[i], distance[i], 1 << 30).argmin(1)
            else:
                i, j = np.nonzero(fits)
            if len(i):
                a, b = rows[part][i], rows[j]
                yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], schema=PAIRS_ARROW)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def parts_of(batch: pa.RecordBatch) -> Iterator[tuple]:
            key, row, root, size = (batch.column(i).to_numpy() for i in range(4))
            bits = bit_rows(batch.column(4).to_pylist())
            cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1).tolist(), len(key)]
            for a, b in zip(cuts, cuts[1:]):
                yield key[a], row[a:b], root[a:b], size[a:b], bits[a:b]

        for batch in batches:
            for key, *part in parts_of(batch) if batch.num_rows else ():
                if held and held[0][0] != key:
                    yield from search(*map(np.concatenate, zip(*(columns for _, columns in held))))
                    held = []
                held.append((key, part))
        if held:
            yield from search(*map(np.concatenate, zip(*(columns for _, columns in held))))

    return (members.select("key", "row", "root", "size", "bits").repartition("key").sortWithinPartitions("key")
            .mapInArrow(screen, PAIRS).distinct())


def similarity_links(sketched: DataFrame, text_col: str, n: int, threshold: float) -> DataFrame:
    """(a, b) rows whose links connect all linked rows that have keys."""
    members = buckets(sketched)
    links = verified(plausible(pairs_with_centres(members), sketched, threshold), sketched, text_col, n, threshold)
    for closest in (True, False):
        roots = connected(links)
        grouped = members.select("key", "row").join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn(
            "root", F.coalesce("root", "row"))
        key = Window.partitionBy("key")
        apart = grouped.withColumn("low", F.min("root").over(key)).withColumn("high", F.max("root").over(key)).where(
            "low <> high")
        pairs = screened_pairs(apart.join(fine_sketches(sketched), "row"), threshold, closest)
        links = links.union(verified(plausible(pairs, sketched, threshold), sketched, text_col, n, threshold))
    return links


def member_of(id_col: str) -> Column:
    return F.struct(F.col("doc")[id_col].isNull().alias("no_id"), F.col("doc")[id_col].alias("id"), F.col("_row").alias("row"))


def linked_rows(sketched: DataFrame, text_col: str, n: int, threshold: float, id_col: str) -> DataFrame:
    """(_row, _stays) for each row linked to another, with the row that stays for its group."""
    first = F.shiftleft(F.col("_part").cast("long"), 33) + F.col("_sketch.first_row")
    equal = sketched.select(F.col("_row").alias("a"), first.alias("b")).where("a <> b")
    roots = connected(similarity_links(sketched, text_col, n, threshold).union(equal))
    grouped = sketched.select("_row", member_of(id_col).alias("member")).join(roots, F.col("_row") == F.col("node"))
    stays = materialize(grouped.groupBy("root").agg(F.min("member").alias("_stays")), "group-heads")
    return roots.join(stays, "root").select(F.col("node").alias("_row"), "_stays")


def grouped_by_similarity(docs: DataFrame, n: int = 5, threshold: float = 0.8, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc, _row, _part, _sketch, _stays): all columns in ``doc``, and per group of linked texts one row (id and row number).

    It is the row with the smallest id of all that links reach (null ids last). Texts
    without words are linked to nothing, repeated rows to each other.
    """
    sketched = with_sketches(docs, text_col, n, threshold)
    placed = linked_rows(sketched, text_col, n, threshold, id_col)
    return sketched.join(placed, "_row", "left").withColumn("_stays", F.coalesce("_stays", member_of(id_col)))


def without_similar(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row for each group of linked texts, columns as they came."""
    sketched = with_sketches(docs, "text", n, threshold)
    dropped = materialize(linked_rows(sketched, "text", n, threshold, "doc_id").where("_row <> _stays.row").select("_row"),
                          "dropped")
    return sketched.join(maybe_broadcast(dropped), "_row", "left_anti").select("doc.*")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the number of its three-word shingles and the group of texts at least 90 % similar."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return grouped_by_similarity(docs, n=3, threshold=0.9).select(
        "doc.doc_id", F.col("_sketch.n_shingles").alias("n_shingles"), F.col("_stays.id").alias("component_id"))
