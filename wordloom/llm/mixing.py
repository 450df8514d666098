"""Interleaving document sources so that each keeps its target share all along.

Every row of a source has a release time and a deadline that follow from the source's
weight, and of the released rows the one with the earliest deadline takes the next place
(proportionate fair scheduling). One pass over all places would be a single task, so the mix is
cut into stretches that are scheduled side by side. How many rows of each source stand before
a stretch follows by formula: of two sources, the smaller one has its share of the rows so far,
rounded, and more sources are joined in pairs, the lightest first. In a stretch with L places and q rows of
a source, row k is released at ``k * L / q`` and due by ``(k + 1) * L / q``, which can always be kept.
So a source is never three rows away from its exact share, at any size of input.

When a source runs out, a new phase begins, in which the others go on in the same
proportions. The places are joined to the rows, which are numbered inside their
source in the order of a hash. The numbering runs in hash ranges, so no task sees
a whole source.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom.llm.common import corpus_table

# Places that are scheduled together, and such stretches per task.
STRETCH = 1024
STRETCHES = 4096
# Sources with a weight of their own; all smaller ones together are mixed in as one more source.
OWN_SHARES = 64
# A source's rows are numbered in 2**12 ranges of their order.
RANGE_BITS = 12
OTHERS = "(others)"

PHASES = ("start long, length long, sources array<struct<name: string, first_row: long, "
          "path: array<struct<share: double, lesser: boolean>>>>")


def pair_paths(weights: dict[str, float]) -> dict[str, list[tuple[float, bool]]]:
    """For each source the pairs that it is in, from the inmost: the lesser side's share, and whether the source is on it."""
    paths: dict[str, list[tuple[float, bool]]] = {name: [] for name in weights}
    heap = [(weight, i, [name]) for i, (name, weight) in enumerate(sorted(weights.items()))]
    heapq.heapify(heap)
    while len(heap) > 1:
        (lesser, i, few), (greater, _, many) = heapq.heappop(heap), heapq.heappop(heap)
        for names, side in ((few, True), (many, False)):
            for name in names:
                paths[name].append((lesser / (lesser + greater), side))
        heapq.heappush(heap, (lesser + greater, i, few + many))
    return paths


def rows_among(m: int, share: float, lesser: bool) -> int:
    """How many of a pair's first ``m`` rows are from the given side."""
    few = math.floor(m * share + 0.5)
    return few if lesser else m - few


def place_in_pair(k: int, share: float, lesser: bool) -> int:
    """The place in the pair of row ``k`` of the given side: the last one before which there are at most k of its rows."""
    near = math.floor((k + 0.5) / (share if lesser else 1 - share)) - 1
    return near - 1 + sum(rows_among(near + i, share, lesser) <= k for i in range(4))


def phases_of(rows: dict[str, int], weights: dict[str, float]) -> list[tuple]:
    """(start, length, sources) of each phase; each source with the first of its rows that is in the phase, and its pairs."""
    left = {name: n for name, n in rows.items() if n}
    done = dict.fromkeys(left, 0)
    phases, start = [], 0
    while left:
        paths = pair_paths({name: weights[name] for name in left})
        length = None
        for name, path in paths.items():
            last = left[name] - 1
            for pair in path:
                last = place_in_pair(last, *pair)
            length = last + 1 if length is None else min(length, last + 1)
        phases.append((start, length, [(name, done[name], path) for name, path in paths.items()]))
        for name, path in paths.items():
            taken = length
            for pair in reversed(path):
                taken = rows_among(taken, *pair)
            done[name] += taken
            left[name] -= taken
        start += length
        left = {name: n for name, n in left.items() if n}
    return phases


def rows_before(place: Column, path: Column) -> Column:
    """How many of a source's rows stand before a place of the phase: ``rows_among`` through all its pairs."""
    def inward(m: Column, pair: Column) -> Column:
        few = F.floor(m * pair["share"] + 0.5)
        return F.when(pair["lesser"], few).otherwise(m - few)

    return F.aggregate(F.reverse(path), place, inward)


def earliest_deadline_first(quotas: Column, length: Column) -> Column:
    """An array with (source, row) for each place of a stretch; ``quotas`` are the sources' rows in it, ``length`` their sum."""
    def take(state: Column, place: Column) -> Column:
        def due(quota: Column, i: Column) -> Column:
            row = F.get(state["taken"], i)
            released = (row < quota) & (F.floor(row * length / quota) <= place)
            return F.when(released, F.struct(F.ceil((row + 1) * length / quota).alias("deadline"), i.alias("source"), row.alias("row")))

        # The choice is bound to a variable, so that it is made once.
        return F.element_at(F.transform(F.array(F.array_min(F.transform(quotas, due))), lambda next_one: F.struct(
            F.transform(state["taken"], lambda n, i: n + (i == next_one["source"]).cast("long")).alias("taken"),
            F.concat(state["places"], F.array(F.struct(next_one["source"].alias("source"), next_one["row"].alias("row"))))
            .alias("places"))), 1)

    start = F.struct(F.transform(quotas, lambda q: F.lit(0).cast("long")).alias("taken"),
                     F.array().cast("array<struct<source: int, row: bigint>>").alias("places"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), length - 1), start, take, lambda state: state["places"])


def schedule(spark: SparkSession, phases: list[tuple]) -> DataFrame:
    """(_mixed, _number, _position): the place of every source's rows in the mix."""
    task = STRETCH * STRETCHES
    parts = spark.createDataFrame(phases, PHASES).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(task).cast("long"))).alias("part"))
    last = F.least(F.col("part") + task, "length") - 1
    # With a given number, as so few bytes would otherwise be put together in one task.
    stretches = parts.select("*", F.explode(F.sequence("part", last, F.lit(STRETCH).cast("long"))).alias("from")).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start", "from")
    until = F.least(F.col("from") + STRETCH, "length")
    counted = stretches.select("start", "from", (until - F.col("from")).alias("places"), F.transform(
        "sources", lambda s: F.struct(s["name"].alias("name"), (s["first_row"] + rows_before(F.col("from"), s["path"])).alias("first"),
                                      (rows_before(until, s["path"]) - rows_before(F.col("from"), s["path"])).alias("quota")))
        .alias("sources"))
    found = counted.select("start", "from", "sources", F.posexplode(
        earliest_deadline_first(F.col("sources.quota"), F.col("places"))).alias("place", "taken"))
    source = F.get("sources", F.col("taken.source"))
    return found.select(source["name"].alias("_mixed"), (source["first"] + F.col("taken.row")).alias("_number"),
                        (F.col("start") + F.col("from") + F.col("place")).alias("_position"))


def numbered(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` with ``_number`` from 0 in the group by ``_range`` and ``_order``, and the group's ``_size``."""
    whole = Window.partitionBy(group)
    starts = rows.groupBy(group, "_range").count().select(
        group, "_range", (F.sum("count").over(whole.orderBy("_range")) - F.col("count")).alias("_start"),
        F.sum("count").over(whole).alias("_size"))
    number = F.row_number().over(Window.partitionBy(group, "_range").orderBy("_order")) - 1
    return (rows.withColumn("_number", number).join(starts, [group, "_range"])
            .withColumn("_number", F.col("_start") + F.col("_number")).drop("_start"))


def spread_evenly(rows: DataFrame) -> DataFrame:
    """``rows`` with an order in which each source ``_own`` has its share of the rows all along: row k of n is due at k/n to (k+1)/n."""
    offset = F.pmod(F.xxhash64("_own"), F.lit(1 << 20)) / (1 << 20)
    return (numbered(rows, "_own")
            .withColumn("_order", F.floor((F.col("_number") + offset) / F.col("_size") * (1 << 52)))
            .withColumn("_range", F.shiftright("_order", 52 - RANGE_BITS)).select(*rows.columns))


def mixed(docs: DataFrame, weights: dict[str, float] | None = None, source_col: str = "source",
          power: float = 0.5) -> DataFrame:
    """(doc, mixed_as, position) per row of ``docs``: its columns, its source in the mix, and its place from 0 without gaps.

    ``weights`` gives target weights by source; all other sources form one
    more, weighted by their mean, in which each has the share of its size. Without it, the 64 largest sources weigh the
    given power of their size. Every row has a position: none is dropped or
    repeated, and rows without a source belong to the others. An empty table stays empty.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).count()
    if weights is None:
        largest = sizes.where("source IS NOT NULL").orderBy(F.desc("count"), "source").limit(OWN_SHARES).collect()
        weights = {row["source"]: row["count"] ** power for row in largest}
    weights = {name: float(weight) for name, weight in weights.items() if weight > 0}
    weights[OTHERS] = sum(weights.values()) / len(weights) if weights else 1.0

    def named(source: Column) -> Column:
        return F.when(source.isin([n for n in weights if n != OTHERS]), source).otherwise(F.lit(OTHERS))

    source = F.col(source_col).cast("string")
    # Rows of equal content have equal hashes; which of them comes first makes no difference.
    order = F.xxhash64(F.lit("mix"), *[F.col(c) for c in docs.columns])
    ranged = docs.select(F.struct("*").alias("doc"), named(source).alias("_mixed"), F.coalesce(source, F.lit("")).alias("_own"),
                         order.alias("_order"), F.shiftright(order, 64 - RANGE_BITS).cast("long").alias("_range"))
    totals = {row["_mixed"]: row["n"] for row in sizes.groupBy(named(F.col("source")).alias("_mixed"))
              .agg(F.sum("count").alias("n")).collect()}
    if OTHERS in totals:
        rest = F.col("_mixed") == OTHERS
        ranged = ranged.where(~rest).unionByName(spread_evenly(ranged.where(rest)))
    places = schedule(docs.sparkSession, phases_of(totals, weights))
    return numbered(ranged, "_mixed").join(places, ["_mixed", "_number"]).select(
        "doc", F.col("_mixed").alias("mixed_as"), F.col("_position").alias("position"))


def interleaved(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """All rows of ``docs``, laid out in the order of the mix: any stretch of the output has the target shares."""
    return mixed(docs, weights).repartitionByRange("position").sortWithinPartitions("position").select("doc.*")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in the mix of its sources."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mixed(docs).select("doc.doc_id", "doc.source", "mixed_as", "position")
