"""Small documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, _row string, key string, row long, "
          "_row_id long, _stratum string, _measures string, _kept string, _order long, _number long, _own string, _position long")

# Columns of the user's own that are named like internal ones.
OWN = (7, "own", "own", "own", 5, 3, "own", 4)


@pytest.fixture(scope="session")
def rows():
    """Random words with exact and near copies, repeated rows, null ids and texts; columns named like internal ones."""
    pick = random.Random(7)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    base = [text(n) for n in (3, 40, 200, 200, 400, 900)]
    texts = [None, "", " \n\t", "one", "two words", *base]
    for original in base[1:]:
        for _ in range(6):
            changed = original.split()
            for _ in range(pick.randint(0, max(1, len(changed) // 40))):
                changed[pick.randrange(len(changed))] = pick.choice(words)
            texts.append(" ".join(changed))
    texts += [base[2], base[2].replace(" ", "  "), base[4].upper(), text(30) + " " + base[3][:700], "ab" * 700]
    made = [(i, t, "en", f"s{i % 3}", 0, "x", "k", 1, *OWN) for i, t in enumerate(texts)]
    return made + [made[6], (None, base[1], None, None, None, None, None, None, *OWN), (None,) * 16]


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
