"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

A sound conversation follows the grammar

    Dialogue -> (nothing) | Turns | system Turns
    Turns -> Pair | Turns Pair
    Pair -> user assistant

The repair is a generalised LR parse that may also change its input: a message is kept,
given another role or deleted, and empty messages are inserted, each at a price. All
cheapest ways are followed at once on a graph-structured stack. Where stacks have the same
top they continue alike, so only the one with the smallest (cost, audit) lives on; the
audit is the edits' initials in order. As the rule for turns is left-recursive the stacks
stay shallow, and there are never more than five of them.

One shuffle brings each conversation's messages together in order. A task reads them one
after another and keeps no texts, only the surviving stacks, so a conversation may be of any
length. Its digest is taken on the way and can't be split over tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The grammar's LR table. States: 0 start, 1 after system, 2 after user, 3 a whole pair,
# 4 turns, 5 turns after system, 6 first pair of the turns, 7 a further pair.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (4, "u"): 2, (5, "u"): 2, (2, "a"): 3}
# Whole right-hand sides: how many states they leave, and the symbol that they become.
REDUCE = {3: (2, "Pair"), 6: (1, "Turns"), 7: (2, "Turns")}
GOTO = {(0, "Pair"): 6, (1, "Pair"): 6, (4, "Pair"): 7, (5, "Pair"): 7, (0, "Turns"): 4, (1, "Turns"): 5}
ACCEPT = {0, 4, 5}

NEW_ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# Whatever follows, no stack can make up for being this much dearer than the cheapest.
HOPELESS = DELETE + 2 * INSERT + TRUNCATED

IN_ORDER = {"su", "ua", "au"}
VISIBLE = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"
PLAN = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")


@cache
def after(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after reading a role's initial and reducing; None where the grammar has no place for it."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        length, symbol = REDUCE[stack[-1]]
        stack = stack[:-length]
        stack += (GOTO[stack[-1], symbol],)
    return stack


class Way(NamedTuple):
    """A way to repair what was read so far. ``audit`` leaves out the part that all ways share."""

    cost: int
    audit: str
    stack: tuple[int, ...]
    # Of the repaired messages up to, and without, ``last``; None before the first one.
    digest: Any = None
    last: str | None = None

    def then(self, cost: int, edit: str, stack: tuple[int, ...], message: str | None = None) -> Way:
        return Way(self.cost + cost, self.audit + edit, stack, self.digest, message)

    def digested(self) -> Way:
        if self.last is None:
            return self
        digest = self.digest.copy() if self.digest else hashlib.sha256()
        digest.update((("\n" if self.digest else "") + self.last).encode())
        return self._replace(digest=digest, last=None)


def merged(ways: Iterable[Way]) -> list[Way]:
    """Of the ways with the same stack top, the one with the smallest (cost, audit)."""
    best: dict[int, Way] = {}
    for way in ways:
        rival = best.get(way.stack[-1])
        if rival is None or way[:2] < rival[:2]:
            best[way.stack[-1]] = way
    return [way.digested() for way in best.values()]


def with_insertions(ways: list[Way]) -> list[Way]:
    """The ways and those that insert messages next, as long as that leads to a better stack top."""
    found, latest = ways, ways
    while latest:
        more = [way.then(INSERT, "I", stack, f"{name}:") for way in latest for role, name in NEW_ROLES.items()
                if (stack := after(way.stack, role))]
        known = {way[:2] for way in found}
        found = merged(found + more)
        latest = [way for way in found if way[:2] not in known]
    return found


class Repair:
    """Reads one conversation message by message: its faults and its cheapest repair."""

    def __init__(self):
        self.first_turn = self.last_turn = self.role = None
        self.n_turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.settled: list[str] = []
        self.ways = [Way(0, "", (0,))]

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None:
            self.n_turns += turn != self.last_turn
            self.first_turn, self.last_turn = turn if self.first_turn is None else self.first_turn, turn
        self.illegal += self.role is not None and self.role + role[:1] not in IN_ORDER
        self.role = role[:1]
        if fault:
            self.faults[fault] += 1
        self.edit(role, text, fault)

    def edit(self, role: str, text: str, fault: str | None) -> None:
        found = []
        for way in with_insertions(self.ways):
            found.append(way.then(DELETE, "D", way.stack))
            if fault in ("blank", "duplicate"):
                continue
            extra = TRUNCATED if fault else 0
            if stack := after(way.stack, role[:1]):
                found.append(way.then(extra, "K", stack, f"{role}:{text}"))
            found += [way.then(REROLE + extra, "R", stack, f"{name}:{text}") for initial, name in NEW_ROLES.items()
                      if (stack := after(way.stack, initial))]
        enough = min(way.cost for way in found) + HOPELESS
        self.ways = merged(way for way in found if way.cost <= enough)
        if len(self.ways[0].audit) > 64:
            shared = os.path.commonprefix([way.audit for way in self.ways])
            self.settled.append(shared)
            self.ways = [way._replace(audit=way.audit[len(shared):]) for way in self.ways]

    def plan(self) -> tuple:
        """The values of ``PLAN`` after conv_id."""
        gaps = self.last_turn - self.first_turn + 1 - self.n_turns if self.n_turns else 0
        best = min((way for way in with_insertions(self.ways) if way.stack[-1] in ACCEPT), key=lambda way: way[:2])
        return (gaps, *self.faults.values(), self.illegal, best.cost, "".join(self.settled) + best.audit,
                (best.digest or hashlib.sha256()).hexdigest())


def plans_of(rows: Iterable[tuple]) -> Iterator[tuple]:
    """A plan for each conversation of the rows of ``in_order``."""
    for conv_id, its_rows in groupby(rows, key=itemgetter(0)):
        repair = Repair()
        for _, is_message, *message in its_rows:
            if is_message:
                repair.read(*message)
        yield conv_id, *repair.plan()


def edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """The repaired messages of the rows of ``in_order``, whose headers hold the audits."""
    for conv_id, its_rows in groupby(rows, key=itemgetter(0)):
        _, is_message, _, _, audit, _ = next(its_rows)
        place, stack = 0, (0,)
        for edit in "" if is_message else audit:
            role, text = ("", "") if edit == "I" else next(its_rows)[3:5]
            if edit == "D":
                continue
            initial = role[:1] if edit == "K" else next(i for i in NEW_ROLES if after(stack, i))
            stack = after(stack, initial)
            yield conv_id, place, role if edit == "K" else NEW_ROLES[initial], text
            place += 1


def in_order(messages: DataFrame, headers: DataFrame | None) -> DataFrame:
    """(conv_id, is_message, turn, role, text, fault): each conversation's rows together, headers (conv_id, text) first."""
    rows = messages.select("conv_id", F.lit(True).alias("is_message"), F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    if headers is not None:
        rows = rows.unionByName(headers.select("conv_id", F.lit(False).alias("is_message"), "text"),
                                allowMissingColumns=True)
    # The window's keys hold conv_id, so it needs no shuffle of its own.
    seen = F.row_number().over(Window.partitionBy("conv_id", "is_message", "role", "text").orderBy("turn"))
    fault = (F.when(~F.col("text").rlike(VISIBLE), "blank").when(seen > 1, "duplicate")
             .when(~F.col("text").rlike(ENDED), "truncated"))
    return (rows.repartition("conv_id").withColumn("fault", fault)
            .sortWithinPartitions("conv_id", "is_message", "turn", "role", "text", F.col("fault") == "duplicate"))


def in_tasks(rows: DataFrame, work: Callable[[Iterable[tuple]], Iterator[tuple]], columns: str) -> DataFrame:
    """``work`` on the rows of each partition, with conv_id and ``columns`` as result."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = work(row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in some], to_arrow_schema(schema))

    return rows.mapInArrow(run, schema)


def repair_plans(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults and its cheapest repair.

    ``messages`` has conv_id, turn, role and text, and may have more. Messages are in
    order of turn (null first), then role and text; null roles and texts count as
    one space. Each message has at most one fault: blank, duplicate (role
    and text stood earlier), or truncated (doesn't end in . ! or ?). ``illegal`` counts
    neighbours that the grammar never has, ``gaps`` the turns missing between the first and
    the last. ``audit`` has a letter per edit: Keep, Delete, Rerole, Insert. Of equally
    cheap repairs the one with the alphabetically first audit is taken.
    ``conversations`` may name further conv_ids, which then get a row without faults or edits.
    """
    headers = conversations and conversations.select("conv_id").distinct().withColumn("text", F.lit(None).cast("string"))
    return in_tasks(in_order(messages, headers), plans_of, PLAN)


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the messages after the edits that ``plans`` has for them, places from 0."""
    headers = plans.select("conv_id", F.col("audit").alias("text"))
    return in_tasks(in_order(messages, headers), edited, "place long, role string, text string")
