"""Common lines, centroid clusters and repaired conversations, against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from wordloom.llm import clusters, common_lines, conversations
from wordloom.operators import joins

BLANKS = " \t\n\v\f\r"


def as_multiset(rows):
    return Counter(tuple(row) for row in rows)


# Common lines ------------------------------------------------------------------


def line_rows():
    """Made-up documents that share lines, some long enough to matter, with repeated rows, null ids and texts."""
    pick = random.Random(3)
    shared = ["Ünser Hinweis: all rights of this page are kept by its owner", "x" * 40, "y" * 39, "", "short",
              "ONLY three documents have this line, so it stays in them"]
    rows = []
    for i in range(40):
        lines = [pick.choice([str(pick.random()) * 3, pick.choice(shared[:5])]) for _ in range(pick.randint(1, 12))]
        lines = [pick.choice(["", " ", "\t"]) + (line.upper() if pick.random() < 0.3 and line.isascii() else line) + pick.choice(["", "\r"])
                 for line in lines]
        rows.append((i, "\n".join(lines + shared[5:] * (i < 3)), "a", i))
    return rows + [rows[7], rows[7], (None, shared[0], "b", 1), (90, None, None, None), (91, "", "c", 2), (92, "\n\n", "c", 2),
                   (93, "long " * 20_000 + "\n" + shared[1], "c", 2)]


@pytest.mark.parametrize("broadcast", [True, False])
def test_common_lines(spark, broadcast, monkeypatch):
    if not broadcast:
        monkeypatch.setattr(common_lines, "lookup_join", lambda a, b, on: joins.lookup_join(a, b, on, max_rows=0))
    rows = line_rows()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANKS))
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[key(line)].add(doc_id)
    goes = lambda line, doc: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and doc != max(holders[key(line)])
    expected = []
    for doc_id, text, source, key_ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not goes(line, doc_id)]
        expected.append((doc_id, source, key_, "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, _line string, _row long").repartition(3)
    got = common_lines.cleaned(docs).select("others.*", "text", "n_lines", "n_dropped").collect()
    assert as_multiset(got) == as_multiset(expected)
    assert any(n for *_, n in expected)
    clean = common_lines.without_common_lines(docs)
    assert clean.columns == docs.columns
    assert as_multiset(clean.collect()) == as_multiset((d, text, a, b) for d, a, b, text, *_ in expected)
    assert common_lines.without_common_lines(docs.limit(0)).count() == 0


# Clusters ------------------------------------------------------------------------


def nearest(vector, centroids):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))


def test_clusters(spark):
    pick = random.Random(5)
    made = [[pick.choice([-1.0, -0.5, 0.0, 0.3, 2.0]) for _ in range(3)] for _ in range(60)]
    odd = [None, [], [1.0, 2.0], [1.0, None, 2.0], [math.nan, 0.0, 0.0], [math.inf, 0.0, 0.0], [1e300, 0.0, 0.0]]
    rows = [(i, v, i) for i, v in enumerate(made + odd)] + [(3, made[3], 3), (None, made[4], 0)]
    points = [(i, [math.floor(4 * x) for x in v]) for i, v, _ in rows if v in made]
    order = sorted((hashlib.sha256(f"9:{'' if i is None else i}".encode()).hexdigest(), p) for i, p in points)
    centroids = [p for _, p in order[:7]]
    for _ in range(2):
        members = defaultdict(list)
        for _, p in points:
            members[nearest(p, centroids)[1]].append(p)
        centroids = [[sum(x) // len(x) for x in zip(*members[i])] if members[i] else c for i, c in enumerate(centroids)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int").repartition(4)
    got, final = clusters.clustered(vectors, k=7, rounds=2, size=3, scale=4, seed=9)
    assert final == centroids
    assert as_multiset(got.select("row.vec_id", "cluster", "distance").collect()) == as_multiset(
        (i, nearest(p, centroids)[1], nearest(p, centroids)[0]) for i, p in points)
    few, final = clusters.clustered(vectors.where("vec_id < 2"), size=3)
    assert (few.count(), len(final)) == (2, 2)
    none, final = clusters.clustered(vectors.limit(0), size=3)
    assert (none.count(), final) == (0, [])


# Conversations -------------------------------------------------------------------


def cheapest(messages):
    """(cost, audit, repaired messages) by trying all edits; ``messages`` are (role, text, must go, truncated)."""
    best = [(3 * len(messages) + 1, "", ())]

    def look(i, cost, audit, roles, kept):
        if cost > best[0][0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            best[0] = min(best[0], (cost, audit, kept))
        if i < len(messages):
            role, text, must_go, truncated = messages[i]
            look(i + 1, cost + 3, audit + "D", roles, kept)
            if not must_go:
                if role[:1]:
                    look(i + 1, cost + truncated, audit + "K", roles + role[0], kept + ((role, text),))
                for new in ("user", "assistant"):
                    look(i + 1, cost + 2 + truncated, audit + "R", roles + new[0], kept + ((new, text),))
        for new in ("user", "assistant"):
            look(i, cost + 2, audit + "I", roles + new[0], kept + ((new, ""),))

    look(0, 0, "", "", ())
    return best[0]


def chat_rows():
    """Made-up conversations of up to six messages with all kinds of faults."""
    pick = random.Random(11)
    rows = []
    for conv in range(250):
        for _ in range(pick.randint(1, 6)):
            rows.append((conv, pick.choice([None, 0, 1, 2, 3, 5, 9]),
                         pick.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
                         pick.choice(["Yes.", "No!\n", "Why?", "and so", "é", "", " \t", None, "Yes.", "a.\nb"])))
    return rows


def test_repaired_conversations(spark):
    rows = chat_rows()
    grouped = defaultdict(list)
    for conv, turn, role, text in rows:
        grouped[conv].append((turn is not None, turn or 0, " " if role is None else role, " " if text is None else text))
    expected, repaired = {}, []
    for conv, messages in grouped.items():
        faults, seen, judged = Counter(), set(), []
        for _, _, role, text in sorted(messages):
            blank, repeated = not text.strip(BLANKS), (role, text) in seen
            truncated = not blank and not repeated and text.strip(BLANKS)[-1] not in ".!?"
            faults.update(["blank"] * blank + ["duplicate"] * (repeated and not blank) + ["truncated"] * truncated)
            seen.add((role, text))
            judged.append((role, text, blank or repeated, truncated))
        turns = [turn for known, turn, *_ in messages if known]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, kept = cheapest(judged)
        digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        expected[conv] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, faults["blank"], faults["duplicate"],
                          faults["truncated"], illegal, cost, audit, digest)
        repaired += [(conv, place, *message) for place, message in enumerate(kept)]
    expected[1000] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())

    messages = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(3)
    ids = spark.createDataFrame([(1000,), (1000,), (3,)], "conv_id int")
    plans = conversations.repair_plans(messages.selectExpr("*", "1 AS fault", "2 AS is_message"), ids)
    assert {row[0]: tuple(row)[1:] for row in plans.collect()} == expected
    assert as_multiset(conversations.repaired_messages(messages, plans).collect()) == as_multiset(repaired)
    assert conversations.repair_plans(messages.limit(0)).count() == 0


def test_long_conversation():
    """Sound for long stretches, with a fault here and there; ways that can't win any more are dropped."""
    repair = conversations.Repair()
    for i in range(30_000):
        repair.read(i, "user" if i % 2 == 0 or i % 1000 == 501 else "assistant", f"{i}.", None)
        assert len(repair.ways) <= 5 and len(repair.ways[0].audit) < 100
    _, _, _, _, illegal, cost, audit, _ = repair.plan()
    assert (illegal, cost) == (60, 60)
    assert audit == "".join("R" if i % 1000 == 501 else "K" for i in range(30_000))
